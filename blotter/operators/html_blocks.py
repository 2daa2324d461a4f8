"""Listing blocks of one HTML page, read with the standard library's html.parser.

This is the per-page helper the extraction job runs inside Spark tasks. It
matches only what the listing needs -- tag, class and descendant selectors --
following how a browser-style tree is built from html.parser events:

* void elements (``br``, ``img``, ...) never contain anything;
* an end tag closes the most recent open element of that name and every
  element opened after it; an end tag with no open element is ignored;
* text of comments, ``script``, ``style`` and ``template`` is ignored;
  entities are decoded;
* an element's text is every text node under it, each stripped of
  whitespace, empty ones dropped, joined with no separator (``A<br>B`` gives
  ``AB``; a newline inside one node stays).

A block is any element whose class list holds ``views-row`` exactly, in
document order. Each field is the text of the first element inside the block
that matches the field's selector, else ''.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Class that marks one listing block.
BLOCK_CLASS = "views-row"

# Field -> selector inside a block. The title is ``span.field--name-title``; the
# others are ``div.<container> .field__item``.
TITLE_SELECTOR = ("span", "field--name-title")
ITEM_CLASS = "field__item"
FIELD_CONTAINERS = {
    "reported_datetime": "field--name-field-reported",
    "occurred_datetime": "field--name-field-occurred",
    "nature_of_incident": "field--name-field-nature-of-incident1",
    "offenses": "field--name-field-offenses1",
    "location": "field--name-field-location",
}
FIELDS = ["incident_number", *FIELD_CONTAINERS]

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
HIDDEN_TEXT_ELEMENTS = frozenset(["script", "style", "template"])
_CONTAINER_FIELD = {cls: field for field, cls in FIELD_CONTAINERS.items()}


class Role(NamedTuple):
    """What an element is to a listing."""

    is_block: bool
    is_title: bool
    is_item: bool
    fields: list[str]  # whose container it is
    is_hidden: bool


def _role(tag: str, classes: list[str]) -> Role | None:
    """The role of an element, None if it has none."""
    fields = [field for cls, field in _CONTAINER_FIELD.items() if cls in classes] if tag == "div" else []
    is_title = tag == TITLE_SELECTOR[0] and TITLE_SELECTOR[1] in classes
    role = Role(BLOCK_CLASS in classes, is_title, ITEM_CLASS in classes, fields, tag in HIDDEN_TEXT_ELEMENTS)
    return role if any(role) else None


# A tag as templates write it: lower case, double quotes, one space before each attribute, no
# entity among its classes. Elements whose content is not markup stay with html.parser.
_OTHER_ATTRIBUTES = r'(?: (?!class=)[a-z][a-z0-9-]*="[^"]*")*'
_PLAIN_TAG = re.compile(
    r"<(?:/(?P<closed>[a-z][a-z0-9]*)"
    r"|(?!script|style|title|textarea|iframe|xmp|noembed|noframes|noscript|plaintext)(?P<opened>[a-z][a-z0-9]*)"
    rf'{_OTHER_ATTRIBUTES}(?: class="(?P<classes>[^"&]*)"{_OTHER_ATTRIBUTES})?)>'
)
# Longer tags are left to html.parser.
PLAIN_TAG_CHARS = 200


@lru_cache(maxsize=1000)
def _plain_tag(source: str) -> tuple[str, bool, Role | None] | None:
    """Name, whether it is an end tag, and role of a plainly written tag; None for any other text.

    A page repeats the few tags of its template, so most are looked up, not read again.
    """
    tag = _PLAIN_TAG.fullmatch(source)
    if tag is None:
        return None
    if tag["closed"]:
        return tag["closed"], True, None
    return tag["opened"], False, _role(tag["opened"], (tag["classes"] or "").split())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []  # names of open elements
        self.roles: list[tuple[int, Role]] = []  # (depth, role) of open elements that have one
        self.blocks: list[dict[str, str | None]] = []
        self.open_blocks: list[int] = []  # block indices of open block elements
        self.open_fields: list[str] = []  # fields of open containers, one entry for each
        self.hidden = 0
        self.collectors: list[tuple[int, list[str], int, str]] = []  # (depth, parts, block, field), deepest last
        self.pending: list[str] = []

    # -- text ---------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def _flush(self) -> None:
        if not self.pending:
            return
        if self.collectors and not self.hidden:
            text = "".join(self.pending).strip()
            if text:
                for _, parts, _, _ in self.collectors:
                    parts.append(text)
        self.pending = []

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()
        if data.startswith("CDATA["):
            self.pending.append(data[len("CDATA[") :])
            self._flush()

    # -- elements -----------------------------------------------------------
    def parse_starttag(self, i: int) -> int:
        """Read the tag at ``i`` and all plainly written tags and texts after it; returns where that ends.

        html.parser calls this at each start tag. It spends most of its time on spellings
        that templates do not use, so it only gets the tags that are written otherwise.
        """
        page, at = self.rawdata, i
        while True:
            end = page.find(">", at, at + PLAIN_TAG_CHARS) + 1
            tag = _plain_tag(page[at:end])
            if tag is None:
                return at if at > i else super().parse_starttag(i)
            name, closed, role = tag
            if closed:
                self.handle_endtag(name)
            else:
                self._open(name, role)
            at = page.find("<", end)
            if at < 0:
                return end
            if at > end:
                self.pending.append(unescape(page[end:at]))

    def handle_starttag(self, tag: str, attrs) -> None:
        classes = [c for name, value in attrs if name == "class" and value for c in value.split()]
        self._open(tag, _role(tag, classes))

    def _open(self, tag: str, role: Role | None) -> None:
        self._flush()
        depth = len(self.stack)
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)
        if role is None:
            return
        # Fields are matched against blocks already open (descendants only).
        if role.is_title:
            self._collect("incident_number", depth)
        if role.is_item:
            for field in self.open_fields:
                self._collect(field, depth)
        if role.is_block:
            self.blocks.append({f: None for f in FIELDS})
        if tag in VOID_ELEMENTS:
            self._close_collectors(depth)
            return
        self.roles.append((depth, role))
        if role.is_block:
            self.open_blocks.append(len(self.blocks) - 1)
        self.open_fields += role.fields
        self.hidden += role.is_hidden

    def _collect(self, field: str, depth: int) -> None:
        """Take the text of the element at ``depth`` for a field of the open blocks that lack it."""
        for b in self.open_blocks:
            if self.blocks[b][field] is None:
                self.blocks[b][field] = ""
                self.collectors.append((depth, [], b, field))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._pop_to(i)
                return

    def _pop_to(self, index: int) -> None:
        """Close the element at stack position ``index`` and everything above it."""
        del self.stack[index:]
        self._close_collectors(index)
        while self.roles and self.roles[-1][0] >= index:
            _, role = self.roles.pop()
            if role.is_block:
                self.open_blocks.pop()
            if role.fields:
                del self.open_fields[-len(role.fields) :]
            self.hidden -= role.is_hidden

    def _close_collectors(self, depth: int) -> None:
        while self.collectors and self.collectors[-1][0] >= depth:
            _, parts, b, field = self.collectors.pop()
            self.blocks[b][field] = "".join(parts)

    def finish(self) -> list[dict[str, str]]:
        self.close()
        self._flush()
        self._pop_to(0)
        return [{f: (v if v is not None else "") for f, v in block.items()} for block in self.blocks]


def parse_blocks(html: str | None) -> list[dict[str, str]]:
    """Every listing block of a page as a dict of the six fields ('' when absent)."""
    if not html:
        return []
    parser = _BlockParser()
    try:
        parser.feed(html)
        return parser.finish()
    except Exception:
        # A page the tokenizer cannot finish keeps the blocks completed so far.
        return [{f: (v if v is not None else "") for f, v in block.items()} for block in parser.blocks]
