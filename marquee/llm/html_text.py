"""Extract the main text of web pages by scoring each page's DOM tree. Runs in a single scan with no shuffle.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
An element's score is then discounted by its link density. The top-scoring element is selected, along with any
siblings that score well or look like prose.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import accumulate, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.batches import make_text_udf
from marquee.llm.expressions import text_or_empty
from marquee.llm.html_tree import HEADINGS, IGNORED_TAGS, Block, Element, parse_page

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 5
MAX_LINK_DENSITY = 0.5
MIN_PROSE_CHARACTERS = 80
# Score multiplier for each main-content hint: a name like `content`, a name like `article`, or the page title.
MARKUP_HINT_FACTOR = 2

_BOILERPLATE_TAGS = IGNORED_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Matched against tokens in class names and ids.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer discussion foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice overlay pager pagination popup promo recommended related replies reply respond"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_SUBHEADINGS = HEADINGS - {"h1"}
_PARAGRAPH_TAGS = HEADINGS | {
    "address",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "summary",
}
# Elements that group paragraphs within an article, so they cannot be its container.
_GROUPING_TAGS = frozenset("blockquote details dl figure header hgroup ol ul".split())
# Modifier classes such as `has-sidebar` or `tag-social` do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
# Headings of sections that follow an article, such as comments, in four languages.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?i)[\d\W]*(?:(?:readers?'? )?comments?|leave a (?:comment|reply)|related (?:articles|posts|stories)|replies"
    r"|kommentare|commentaires|comentarios)[\d\W]*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    link_characters: int


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return {element.tag}
    names = " ".join(
        element.attributes.get(name) or ""
        for name in ("class", "id", "itemprop", "role")
    )
    return {
        element.tag,
        *map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        ),
    }


def _is_boilerplate(element: Element) -> bool:
    """Return whether an element's tag, ARIA role or visibility marks it as boilerplate."""
    attributes = element.attributes
    return element.tag in _BOILERPLATE_TAGS or (
        bool(attributes)
        and (
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
    )


def _drop_trailing_sections(paragraphs: Iterable[_Paragraph]) -> Iterator[_Paragraph]:
    """Drop sections that start with a heading such as "3 comments", through the end of the heading's parent."""
    previous_idx, skipped = 0, range(0)
    for paragraph in paragraphs:
        owner = paragraph.owner
        if (
            owner.tag in _SUBHEADINGS
            and previous_idx < owner.parent.number
            and _TRAILING_SECTION_PATTERN.fullmatch(paragraph.text)
        ):
            skipped = (
                skipped
                if owner.number in skipped
                else range(owner.parent.number, owner.parent.end)
            )
        previous_idx = owner.number
        if owner.number not in skipped:
            yield paragraph


class _ScoredPage:
    """A page's paragraphs, with per-element features and scores stored in lists indexed by element number."""

    def __init__(self, html: str) -> None:
        self.elements, blocks = parse_page(html)
        self._label_elements()
        self.paragraphs = list(
            _drop_trailing_sections(
                filter(attrgetter("text"), map(self._paragraph, blocks))
            )
        )
        self.paragraph_counts = self._totals(lambda paragraph: 1)
        self.characters = self._totals(lambda paragraph: len(paragraph.text))
        link_chars = self._totals(lambda paragraph: paragraph.link_characters)
        self.link_density = [
            count / (total or 1) for count, total in zip(link_chars, self.characters)
        ]
        self.scores = self._score()

    @cached_property
    def _tags_before(self) -> dict[str, list[int]]:
        return {
            tag: [0, *accumulate(element.tag == tag for element in self.elements)]
            for tag in ("main", "h1", "p")
        }

    def _count(self, tag: str, subtree: Element) -> int:
        return (
            self._tags_before[tag][subtree.end] - self._tags_before[tag][subtree.number]
        )

    def _is_named_as_furniture(self, element: Element, tokens: set[str]) -> bool:
        """Return whether an element is a form or has a boilerplate name, unless it appears to contain the article."""
        if element.tag == "form" or tokens & _BOILERPLATE_WORDS:
            wraps_page = (
                element.tag == "form"
                and element.end - element.number > 0.8 * len(self.elements)
            )
            has_article = self._count("p", element) > 1 and (
                wraps_page or self._count("h1", element)
            )
            return not (has_article or self._count("main", element))
        if tokens & _HEADER_WORDS:
            parent = element.parent.number
            has_title = self.in_content[parent] and self._count("h1", element)
            return not (has_title or self.in_article[parent] or tokens & _ARTICLE_WORDS)
        return False

    def _lacks_its_end_tag(self, element: Element) -> bool:
        """Return whether a `nav` or `header` looks unclosed: it reaches the page end and contains a title and text."""
        reaches_end = element.tag in ("header", "nav") and element.end == len(
            self.elements
        )
        return (
            reaches_end
            and self._count("h1", element) > 0
            and self._count("p", element) > 1
        )

    def _label_elements(self) -> None:
        self.dropped, self.linked, self.in_content, self.in_article, in_code = (
            [False] for _ in range(5)
        )
        for element in self.elements[1:]:
            parent = element.parent.number
            # Ignore names inside code: syntax highlighters use a `comment` class, which would look like boilerplate.
            tokens = set() if in_code[parent] else _extract_name_tokens(element)
            is_boilerplate = _is_boilerplate(element) or self._is_named_as_furniture(
                element, tokens
            )
            self.dropped.append(
                self.dropped[parent]
                or is_boilerplate
                and not self._lacks_its_end_tag(element)
            )
            self.linked.append(
                self.linked[parent]
                or element.tag == "a"
                and "href" in element.attributes
            )
            self.in_content.append(
                self.in_content[parent] or not tokens.isdisjoint(_CONTENT_WORDS)
            )
            self.in_article.append(
                self.in_article[parent] or not tokens.isdisjoint(_ARTICLE_WORDS)
            )
            in_code.append(in_code[parent] or element.tag in ("pre", "code"))

    def _paragraph(self, block: Block) -> _Paragraph:
        fragments = [
            (text, element)
            for text, element in block.pieces
            if not self.dropped[element.number]
        ]
        link_chars = sum(
            len(" ".join(text.split()))
            for text, element in fragments
            if self.linked[element.number]
        )
        return _Paragraph(
            block.owner,
            " ".join("".join(text for text, _ in fragments).split()),
            link_chars,
        )

    def _totals(self, metric: Callable[[_Paragraph], int]) -> list[int]:
        """Sum `metric` over the paragraphs in each element's subtree."""
        totals = [0] * len(self.elements)
        for paragraph in self.paragraphs:
            totals[paragraph.owner.number] += metric(paragraph)
        for element in reversed(self.elements[1:]):
            totals[element.parent.number] += totals[element.number]
        return totals

    def _is_part_of_a_text(self, element: Element) -> bool:
        """Return whether an element is a paragraph, list or similar block that cannot be the article container."""
        is_content_root = (
            self.in_content[element.number]
            and not self.in_content[element.parent.number]
        )
        is_paragraph_div = (
            element.tag == "div"
            and self.paragraph_counts[element.number] == 1
            and not is_content_root
        )
        return (
            is_paragraph_div
            or element.tag in _PARAGRAPH_TAGS
            or element.tag in _GROUPING_TAGS
        )

    def _score(self) -> list[float]:
        raw_scores = [0.0] * len(self.elements)
        has_title = [False] * len(self.elements)
        containers = list(self.elements)
        for element in filter(self._is_part_of_a_text, self.elements[1:]):
            containers[element.number] = containers[element.parent.number]
        for owner, text, _ in self.paragraphs:
            score = (
                min(len(text) / 25, 1)
                + len(text) / 100
                + text.count(",")
                + text.count("，")
            )
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(containers[owner.number])
            ):
                raw_scores[ancestor.number] += weight * score
            has_title[containers[owner.number].number] |= owner.tag == "h1"
        for element in self.elements[1:]:
            has_title[element.number] |= has_title[element.parent.number]
        return [
            score * (1 - density) * MARKUP_HINT_FACTOR ** sum(hints)
            for score, density, *hints in zip(
                raw_scores,
                self.link_density,
                self.in_content,
                self.in_article,
                has_title,
            )
        ]

    def _best_container(self) -> Element:
        """Return the top-scoring element, expanded to a nearby enclosing `article` if there is one.

        Otherwise, expand to the outermost wrapper that adds no text.
        """
        best = max(self.elements, key=lambda element: self.scores[element.number])
        for ancestor in islice(
            _iter_self_and_ancestors(best), len(ANCESTOR_WEIGHTS) + 1
        ):
            if ancestor.tag == "article":
                return ancestor
        while (
            best.parent
            and self.characters[best.parent.number] == self.characters[best.number]
        ):
            best = best.parent
        return best

    def _continues(self, sibling: Element, best: Element, top_score: float) -> bool:
        """Return whether a sibling of the best container is part of the same article."""
        if self.link_density[sibling.number] > MAX_LINK_DENSITY / 2:
            return False
        if best.tag in ("article", "main"):
            return sibling.tag == "h1" and self.in_content[sibling.number]
        if sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUPING_TAGS:
            is_heading = sibling.tag in HEADINGS or sibling.tag in ("header", "hgroup")
            is_long_enough = self.characters[sibling.number] >= MIN_PROSE_CHARACTERS
            return (
                is_long_enough
                or self.in_content[sibling.number]
                or is_heading
                and sibling.number < best.number
            )
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        if same_tag_and_class and (
            best.tag == "section" or best.attributes.get("class")
        ):
            return True
        return max(self.scores[sibling.number : sibling.end]) >= max(
            MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * top_score
        )

    def main_paragraphs(self) -> Iterator[str]:
        """Return the paragraphs of the best container and its selected siblings, excluding nested link lists."""
        best = self._best_container()
        top_score = max(self.scores)
        selected = [False] * len(self.elements)
        for element in self.elements:
            if element.parent is best.parent:
                selected[element.number] = top_score > 0 and (
                    element is best or self._continues(element, best, top_score)
                )
            elif element.parent and selected[element.parent.number]:
                is_link_heavy = self.link_density[element.number] > MAX_LINK_DENSITY
                selected[element.number] = (
                    element.tag in _PARAGRAPH_TAGS or not is_link_heavy
                )
        return (
            paragraph.text
            for paragraph in self.paragraphs
            if selected[paragraph.owner.number]
        )


def main_text(html: str) -> str:
    """Return a page's main text in document order, with whitespace collapsed to single spaces."""
    return " ".join(_ScoredPage(html).main_paragraphs())


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    decoded_pages = (
        page.decode(errors="replace") for page in pages.cast(pa.binary()).to_pylist()
    )
    return pa.array(map(main_text, decoded_pages), pa.string())


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add `text_col` with each page's main text, stripped of menus, ads, forms, comments and markup.

    Duplicate rows are preserved, and pages are parsed in full regardless of length or nesting depth. A page that is
    null, empty or contains only boilerplate and links yields an empty string. Score ties go to the first container.
    """
    return pages.withColumn(
        text_col,
        make_text_udf(pages.sparkSession, _extract_main_text_batch, "string")(
            text_or_empty(html_col)
        ),
    )
