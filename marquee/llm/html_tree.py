"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is code, metadata, a fallback or a form control.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object option script select style svg template"
    " textarea title video".split()
)
# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
# Truncate long numeric character references, since `int()` rejects strings with thousands of digits.
# Eight digits are enough to tell that the code point is out of range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its subtree spans the preorder indices from `number` (inclusive) to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    number: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text between block-level tags or line breaks.

    `owner` is the enclosing block element, and `pieces` pairs each text fragment with its parent element.
    """

    owner: Element
    pieces: list[tuple[str, Element]] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds the element tree, indexing open elements by tag to avoid scanning the stack on deeply nested pages."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("body", {}, None, 0)
        self.elements, self.blocks = [root], []
        self._open, self._open_blocks = [root], [root]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._block: Block | None = None

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max(
            (indices[-1] for tag in tags if (indices := self._open_by_tag[tag])),
            default=0,
        )

    def _close_from(self, element_idx: int) -> None:
        while element_idx and self._open[-1].number >= element_idx:
            element = self._open.pop()
            element.end = len(self.elements)
            self._open_by_tag[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block = None
            if self._open_blocks[-1].tag == "p":
                self._close_from(self._open_blocks[-1].number)
        if tag in _IMPLIED_END_TAGS:
            close_idx, boundary_idx = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close_from(close_idx if close_idx > boundary_idx else 0)
        if tag == "br":
            self._block = None
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            element = Element(tag, dict(attrs), self._open[-1], len(self.elements))
            self.elements.append(element)
            self._open.append(element)
            self._open_by_tag[tag].append(element.number)
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        element_idx = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        # A misnested inline end tag must not close blocks opened after its start tag.
        if (
            tag in BLOCK_TAGS
            or tag in IGNORED_TAGS
            or element_idx > self._open_blocks[-1].number
        ):
            self._close_from(element_idx)
        if tag in BLOCK_TAGS:
            self._block = None

    def handle_data(self, data: str) -> None:
        if self._block is None:
            if data.isspace():
                return
            self._block = Block(self._open_blocks[-1])
            self.blocks.append(self._block)
        self._block.pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, dropping any unterminated tag or comment at the end of the page.

        The base class would emit it as text, which takes quadratic time.
        """
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        for element in self._open:
            element.end = len(self.elements)


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (root first) and text blocks in document order, with character references decoded."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.elements, builder.blocks
