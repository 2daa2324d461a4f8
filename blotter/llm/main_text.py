"""Main text of web pages by two passes of block rules.

The first pass decides blocks by where they stand, their link density, length
and share of stop words. The second gives undecided blocks the label of the
nearest decided block around them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from blotter.llm.columns import with_results

PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that continue the line they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role names, whose content is not the article's text.
ASIDE = frozenset("nav footer aside form menu button dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navbar navigation "
    "newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that for it was on with as are this by be at or from an not have "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des du un une que est pour qui dans par sur au pas plus "
    "el los las y en del se por con para una su al lo como más de a".split()
)
LONG, SHORT = 30, 10


@dataclass
class Block:
    text: str
    linked: int
    outside: bool
    article: int
    heading: bool


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with link characters and surroundings."""
    found: list[Block] = []
    open_: list[tuple[str, bool, int]] = []
    text: list[str] = []
    linked = links = articles = 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append(
                Block(joined, linked, any(o for _, o, _ in open_), max((n for _, _, n in open_), default=0), any(t in HEADINGS for t, _, _ in open_))
            )
        text.clear()
        linked = 0

    for piece in PIECES.finditer(page):
        tag = piece[3]
        if tag is None:
            raw = piece[0]
            if raw[0] != "<" or raw == "<":
                text.append(raw)
                linked += len(raw) if links else 0
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag == "a":
            links = 0 if piece[2] else 1
        if tag in INLINE:
            continue
        close_block()
        links = 0
        if piece[2]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if at is not None:
                del open_[at:]
        elif tag not in VOID:
            if tag in ("p", "li", *HEADINGS) and open_ and open_[-1][0] == tag:
                open_.pop()
            in_article = any(n for _, _, n in open_)
            # Within an article only a whole name tells, as parts of names also occur in those of its sections.
            parts = r"\s+" if in_article else r"[\W_]+"
            names = {w for m in NAMES.finditer(piece[4]) for w in re.split(parts, (m[1] or m[2] or m[3] or "").lower())}
            aside = tag in ASIDE or (tag == "header" and not in_article) or (bool(names & ASIDE_NAMES) and tag not in ("html", "body", *ARTICLE))
            articles += tag in ARTICLE
            open_.append((tag, aside, articles if tag in ARTICLE else 0))
    close_block()
    return found


def first_label(block: Block) -> bool | None:
    """True for main text, False for anything else, None where the block alone does not tell."""
    if block.outside or block.linked > 0.5 * len(block.text):
        return False
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    if len(words) >= SHORT and stops >= 0.1 and not block.heading:
        return True
    if len(words) >= LONG:  # long enough to tell by its links, in any language
        return block.linked <= 0.2 * len(block.text)
    return None


def main_text(page: str | None) -> str:
    """Blocks of the main text, joined by an empty line; '' for null or a page without any.

    An undecided block looks for decided ones within its own article element
    first, and follows the text after it when both sides are equally near. In an
    article element without decided text, undecided blocks are the article.
    """
    found = blocks(page or "")
    labels = [first_label(b) for b in found]
    before, after = list(range(len(found))), list(range(len(found)))

    def decided(i: int, j: int) -> bool:
        return labels[j] is not None and found[i].article == found[j].article and not (found[i].article and found[j].outside)

    for order, nearest, step in ((range(len(found)), before, -1), (range(len(found) - 1, -1, -1), after, 1)):
        last: dict[int, int] = {}
        for i in order:
            nearest[i] = last.get(found[i].article, -1)
            if decided(i, i):
                last[found[i].article] = i
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            near = [(abs(j - i), -j) for j in (before[i], after[i]) if j >= 0]
            label = labels[-min(near)[1]] if near else block.article > 0
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def _extract(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(h) for h in batch]
        yield pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html); null html gives ''."""
    return with_results(pages, ["page_id", "url"], "html", _extract, "text string, n_chars long")
