"""Property tests: extraction round trip and page cutoffs against a brute-force walk."""

from __future__ import annotations

import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators import pages as P
from blotter.operators.html_blocks import FIELD_CONTAINERS, parse_blocks

# Field text as a listing would print it: no surrounding whitespace, any inner text.
field_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x85\xa0"),
    min_size=0,
    max_size=30,
).map(str.strip)

listing = st.fixed_dictionaries({"incident_number": field_text, **{f: field_text for f in FIELD_CONTAINERS}})


def render(block: dict) -> str:
    parts = []
    if block["incident_number"]:
        parts.append(f'<h2><span class="field field--name-title">{html.escape(block["incident_number"])}</span></h2>')
    for field, container in FIELD_CONTAINERS.items():
        if block[field]:
            parts.append(
                f'<div class="field {container}"><div class="field__label">L</div>'
                f'<div class="field__item">{html.escape(block[field])}</div></div>'
            )
    return '<div class="views-row">\n  ' + "\n  ".join(parts) + "\n</div>"


@settings(max_examples=200, deadline=None)
@given(st.lists(listing, max_size=6))
def test_render_then_extract_returns_the_fields(blocks):
    page = "<html><body><main><p>Page 1\n<div class='view-content'>" + "\n".join(render(b) for b in blocks) + "</div></main></body></html>"
    assert parse_blocks(page) == blocks


def brute_force_kept(pages: dict[int, tuple[bool, int]], cap: int = 100, run: int = 3) -> list[int]:
    """Walk pages 0, 1, ... like the crawler: ``pages`` maps number -> (good, records)."""
    kept, empties = [], []
    p = 0
    while p in pages and p < cap:
        good, records = pages[p]
        if not good:
            break
        if records == 0:
            empties.append(p)
            if len(empties) == run:
                break
        else:
            kept.extend(empties)
            empties = []
            kept.append(p)
        p += 1
    else:
        kept.extend(empties)
        return kept
    if len(empties) < run:
        kept.extend(empties)
    return kept


page_spec = st.one_of(st.none(), st.tuples(st.booleans(), st.integers(0, 2)))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(page_spec, max_size=14), min_size=1, max_size=4))
def test_page_cutoffs_match_brute_force(spark, runs):
    rows, expected = [], set()
    for crawl, specs in enumerate(runs):
        pages = {}
        for number, spec in enumerate(specs):
            if spec is None:
                continue
            good, records = spec
            pages[number] = (good, records)
            rows.append((crawl, "Ashford", number, good, True, 9000 if good else 100, records, records))
        expected |= {(crawl, p) for p in brute_force_kept(pages)}
    df = spark.createDataFrame(
        rows, "crawl_id long, campus string, page int, ok boolean, has_html boolean, chars int, records long, block_count long"
    )
    got = {(r["crawl_id"], r["page"]) for r in P.page_cutoffs(df).collect()}
    assert got == expected
    whole = P.on_kept_pages(df, P.last_kept_pages(df))
    assert sorted((r["crawl_id"], r["page"]) for r in whole.collect()) == sorted(expected) and set(whole.columns) == set(df.columns)
