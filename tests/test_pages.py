"""Block extraction and page-run rules on hand-written pages (invented content)."""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
import pytest

from blotter.operators import extract as X
from blotter.operators import html_blocks
from blotter.operators import pages as P
from blotter.operators.filters import choose_campus
from blotter.operators.html_blocks import parse_blocks


def block(inner: str, cls: str = "views-row") -> str:
    return f'<div class="{cls}">{inner}</div>'


def item(container: str, text: str) -> str:
    return f'<div class="field field--name-field-{container}"><div class="field__item">{text}</div></div>'


TITLE = '<h2><span class="field field--name-title">24MC001</span></h2>'


def one(html: str) -> dict:
    (b,) = parse_blocks(html)
    return b


def test_full_block():
    b = one(block(TITLE + item("reported", "12/31/2024 11:00 PM") + item("offenses1", "THEFT\nTRESPASS") + item("location", " Lot 1 ")))
    assert b == {
        "incident_number": "24MC001",
        "reported_datetime": "12/31/2024 11:00 PM",
        "occurred_datetime": "",
        "nature_of_incident": "",
        "offenses": "THEFT\nTRESPASS",
        "location": "Lot 1",
    }


@pytest.mark.parametrize(
    "inner,field,expected",
    [
        (item("offenses1", "THEFT<br>TRESPASS"), "offenses", "THEFTTRESPASS"),
        (item("occurred", "<time>a</time> to <time>b</time>"), "occurred_datetime", "atob"),
        (item("nature-of-incident1", "A &amp; B<!-- note -->"), "nature_of_incident", "A & B"),
        (
            '<div class="field--name-field-location"><div class="field__item">first</div><div class="field__item">second</div></div>',
            "location",
            "first",
        ),
        (item("location", "<script>var x = '</p>';</script>Hall<style>.a{}</style>"), "location", "Hall"),
    ],
)
def test_field_text_rules(inner, field, expected):
    assert one(block(TITLE + inner))[field] == expected


def test_blocks_need_exact_class_and_keep_document_order():
    html = block(TITLE, "views-row-extra") + block(item("location", "A")) + block(item("location", "B"), "x views-row")
    assert [b["location"] for b in parse_blocks(html)] == ["A", "B"]


def test_unclosed_and_void_tags():
    html = "<p>intro<p>more<ul><li>a<li>b</ul>" + block(TITLE + "<img src=x><br/>" + item("reported", "01/01/2024 01:00 AM"))
    (b,) = parse_blocks(html)
    assert b["reported_datetime"] == "01/01/2024 01:00 AM" and b["incident_number"] == "24MC001"


def test_pages_without_blocks():
    assert parse_blocks("<html><body><nav><li>x</nav><article><h1>News</h1></article></body></html>") == []
    assert parse_blocks(None) == []
    assert parse_blocks("") == []


LISTING = "<!-- log --><p>Page 1" + 3 * block(TITLE + item("reported", "01/01/2024 01:00 AM") + item("location", "Lot <b>1</b> &amp; 2") + "<br>")


def test_only_unusual_markup_is_left_to_the_standard_parser(monkeypatch):
    read = []
    standard = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda parser, i: read.append(parser.rawdata[i : i + 5]) or standard(parser, i))
    (b, _, _) = parse_blocks(LISTING + "<IMG src=x><p>end")
    assert (b["incident_number"], b["location"]) == ("24MC001", "Lot1& 2") and read == ["<IMG "]


def test_a_repeated_tag_is_judged_once(monkeypatch):
    judged, judge = [], html_blocks._role
    monkeypatch.setattr(html_blocks, "_role", lambda tag, classes: judged.append(tag) or judge(tag, classes))
    html_blocks._plain_tag.cache_clear()
    assert len(parse_blocks(3 * block(TITLE))) == 3
    assert judged == ["div", "h2", "span"]


def test_nested_containers_and_blocks():
    both = '<div class="field--name-field-location field--name-field-reported"><div class="field__item">A</div></div>'
    outer, inner = parse_blocks(block(both + block(TITLE + item("location", "B")) + '<div class="field__item">C</div>'))
    assert (outer["location"], outer["reported_datetime"], outer["incident_number"], outer["offenses"]) == ("A", "A", "24MC001", "")
    assert (inner["location"], inner["reported_datetime"], inner["incident_number"]) == ("B", "", "24MC001")


@pytest.mark.parametrize(
    "old,new",
    [
        ('"', "'"),
        ("<div ", "<DIV "),
        ("<div class", '<div title="1 > 0" class'),
        ("<div class", '<div title="a class=" class'),
        ("<div class", '<div data-class="views-row" id="x" class'),
        ("views-row", "views&#45;row"),
        ("</div>", "</div >"),
        ("<br>", "<br/><script>if (a < b) { '</div>' }</script><!-- </div> -->"),
        ("<br>", f'<img alt="{"x" * 500}">'),
    ],
)
def test_blocks_do_not_depend_on_how_tags_are_written(old, new):
    assert old in LISTING and len(parse_blocks(LISTING)) == 3
    assert parse_blocks(LISTING.replace(old, new)) == parse_blocks(LISTING)


def _counted(spark, runs):
    """runs: list of per-page specs; int = records on a good page, 'fail', 'short', None = missing."""
    rows = []
    for page, spec in enumerate(runs):
        if spec is None:
            continue
        ok = spec != "fail"
        chars = 499 if spec == "short" else (500 if isinstance(spec, tuple) else 9000)
        records = spec[0] if isinstance(spec, tuple) else (1 if spec == "short" else (0 if spec == "fail" else spec))
        rows.append((1, "Marlow Central", page, ok, ok, chars, records, records))
    return spark.createDataFrame(
        rows, "crawl_id long, campus string, page int, ok boolean, has_html boolean, chars int, records long, block_count long"
    )


@pytest.mark.parametrize(
    "runs,kept",
    [
        ([2, 0, 0, 3], 5),
        ([2, 0, 0, 0, 3], 2),
        ([0, 0, 1, 0, 0, 1], 2),
        ([2, "fail", 3], 2),
        ([2, None, 3], 2),
        ([2, "short", 3], 2),
        ([2, (1,), 3], 6),
        ([1] * 101, 100),
        ([2, 0, 0], 2),
    ],
)
def test_page_sequences(spark, runs, kept):
    cut = P.page_cutoffs(_counted(spark, runs))
    assert sum(r["records"] for r in cut.collect()) == kept


def test_pages_without_a_key_are_never_kept(spark):
    rows = [(1, "Ashford", 0), (1, "Ashford", -1), (1, "Ashford", None), (None, "Ashford", 0), (1, None, 0)]
    counted = spark.createDataFrame(rows, "crawl_id long, campus string, page int").selectExpr(
        "*", "true AS ok", "true AS has_html", "9000 AS chars", "1L AS records", "1L AS block_count"
    )
    assert [tuple(r)[:3] for r in P.on_kept_pages(counted, P.last_kept_pages(counted)).collect()] == [(1, "Ashford", 0)]


def test_trailing_empty_run_is_dropped(spark):
    pages = sorted(r["page"] for r in P.page_cutoffs(_counted(spark, [2, 0, 0, 0, 3])).collect())
    assert pages == [0]
    pages = sorted(r["page"] for r in P.page_cutoffs(_counted(spark, [2, 0, 0, 3])).collect())
    assert pages == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "text,expected",
    [("mar", ["Marlow Central"]), ("GREAT", ["Greater Ashby"]), ("vale", ["Great Vale"]), ("Marlow Ctr", []), (None, None)],
)
def test_campus_choice(spark, text, expected):
    catalogue = spark.createDataFrame(
        [(1, "Marlow Ctr", "Marlow Central"), (2, "Glenmarra", "Glenmarra"), (3, "Grtr Ashby", "Greater Ashby"), (4, "Grt Vale", "Great Vale")],
        "ordinal int, campus_filter string, campus_name string",
    )
    names = [r["campus_name"] for r in choose_campus(catalogue, text).collect()]
    assert names == (expected if expected is not None else ["Marlow Central", "Glenmarra", "Greater Ashby", "Great Vale"])


def test_many_pages_at_once_are_parsed_in_small_runs():
    pages = 3 * X.PAGES_AT_ONCE + 1
    html = [block(TITLE + item("location", f"Hall {i}")) for i in range(pages - 1)] + [None]
    columns = {
        "crawl_id": pa.array([1] * pages, pa.int64()),
        "campus": pa.array(["Marlow Central"] * pages),
        "campus_ord": pa.array([1] * pages, pa.int32()),
        "page": pa.array(range(pages), pa.int32()),
        "fetched_at": pa.array([0] * pages, pa.timestamp("us", tz="UTC")),
        "ok": pa.array([True] * pages),
        "html": pa.array(html),
    }
    runs = list(X._parse_batches(iter([pa.RecordBatch.from_pydict(columns)])))
    assert [r.num_rows for r in runs] == [X.PAGES_AT_ONCE] * 3 + [1]
    rows = [row for r in runs for row in r.to_pylist()]
    assert [r["page"] for r in rows] == list(range(pages))
    assert [b["location"] for r in rows for b in r["blocks"]] == [f"Hall {i}" for i in range(pages - 1)]
