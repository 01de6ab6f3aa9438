"""Parse a web page into lines of text with weighted tag counts, using a streaming HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from wikiloom.functions.markup import shorten_numeric_entities

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SECTION_TAGS = frozenset("html body main article section div td center form".split())

# Tag names grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset("""
    script style title template noscript svg iframe object canvas audio video select textarea button
    """.split())
BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = frozenset("""
    p pre blockquote ul ol li dl dt dd table caption tr th figure figcaption details summary
    address fieldset hgroup br hr
    """.split()).union(HEADING_TAGS, SECTION_TAGS, BOILERPLATE_TAGS)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# These tags format article text and are weak evidence of boilerplate, so they are down-weighted.
_PROSE_TAGS = HEADING_TAGS.union("""
    p br section blockquote ul ol li dl dt dd table caption thead tbody tr th td figure figcaption
    pre code b i u em strong sub sup
    """.split())
PROSE_TAG_WEIGHT = 0.1
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``names`` holds its class, id and role attributes, separated by spaces.
    """

    tag: str
    parent: "Block | None"
    first: int
    end: int = 0
    css_class: str = ""
    names: str = ""


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the weighted tag count since the previous line."""

    text: str
    tags: float
    link_chars: int
    block: Block


def parse_page(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order, starting with the root."""
    parser = _PageParser()
    parser.feed(shorten_numeric_entities(html))
    parser.close()
    return parser.lines, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", None, 0)]
        self._block = self.blocks[0]
        self._open: list[tuple[str, Block | None, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._unseen = 0
        self._in_link = False
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
            self._close(self._block.tag)
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += (
            PROSE_TAG_WEIGHT if tag in _PROSE_TAGS or self._open_counts["pre"] else 1
        )
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        is_invisible = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        block = None
        if tag in _BLOCK_TAGS:
            names = [attributes.get(name, "") for name in ("class", "id", "role")]
            block = Block(
                tag, self._block, len(self.lines), 0, names[0], " ".join(names)
            )
            self.blocks.append(block)
            self._block = block
        self._in_link |= tag == "a" and "href" in attributes
        self._open.append((tag, block, is_invisible))
        self._open_counts[tag] += 1
        self._unseen += is_invisible

    def handle_endtag(self, tag):
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        """Flush the remaining text and discard any unterminated tag or comment, as browsers do."""
        self.feed("<br>")
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self.blocks[0].end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, is_invisible = self._open.pop()
            if block:
                self._end_line()
                block.end, self._block = len(self.lines), block.parent
            self._open_counts[closed_tag] -= 1
            self._unseen -= is_invisible
            self._in_link &= closed_tag != "a"

    def _end_line(self) -> None:
        if self._unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
