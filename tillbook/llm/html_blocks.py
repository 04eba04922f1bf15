"""Parse an HTML page into blocks of visible text, each attached to a node in the tree of block-level elements.

Inline markup does not end a block. As in a browser, missing end tags are inferred from what follows, and unmatched
end tags are ignored. Time and memory are linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by how they are handled during text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_STRUCTURAL_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing an integer with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element. ``parent`` is an index into the page's elements; ``names`` are its class, id and role."""

    parent: int
    tag: str
    style: str
    names: str


@dataclass(slots=True)
class Block:
    """A run of text directly inside ``element``. ``link_share`` is the fraction of the text that is inside links."""

    element: int
    text: str
    link_share: float


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first, root at index 0) and the non-empty text blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element(-1, "body", "", "")]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        # Link depth is the number of elements that were open when the current link started, or 0 outside links.
        self._link_depth, self._link_length = 0, 0
        self._skipped_tag, self._skipped_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _VOID_TAGS or tag in _STRUCTURAL_TAGS:
            return
        elif tag in _SKIPPED_TAGS or (tag in _INLINE_TAGS and _is_hidden(attributes)):
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes else 0
        elif tag not in _INLINE_TAGS:
            self._start_element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped_tag:
            self._skipped_depth -= 1
        elif self._skipped_depth and self._skipped_tag in _SKIPPED_TAGS:
            return
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            self._end_block()
            self._skipped_depth = 0
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._pieces.append(data)
            self._link_length += len(" ".join(data.split())) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _start_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_block()
        while (
            open_tag := self.elements[self._open[-1]].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        names = [attributes.get(name) or "" for name in ("class", "id", "role")]
        if _is_hidden(attributes):
            names.append("hidden")
        self.elements.append(
            Element(self._open[-1], tag, names[0], " ".join(names).strip())
        )
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag = self.elements[self._open.pop()].tag
        self._open_tags[tag] -= 1
        # End an unclosed link with its parent, otherwise the rest of the page would count as link text.
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1], text, min(self._link_length / len(text), 1))
            )
        self._pieces, self._link_length = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
