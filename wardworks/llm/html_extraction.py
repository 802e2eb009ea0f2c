"""Extract the main text of web pages by scoring their element trees. Pages are independent, so no shuffle is needed.

Each text block adds a score to its ancestors based on its length and comma count. A container's score is then
discounted by its link density. The highest-scoring container is kept, along with any qualifying siblings.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wardworks.llm.documents import sanitize_text
from wardworks.llm.html_tree import BLOCKS, HEADINGS, PARAGRAPHS, Element, parse
from wardworks.llm.workers import apply_to_column

# Tags, roles and class or ID names that classify an element as non-text, boilerplate or main content.
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea".split()
)
_BOILERPLATE_TAGS = frozenset("header footer nav menu aside form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "banner contentinfo navigation menu menubar complementary search dialog alertdialog alert".split()
)
_BOILERPLATE_NAMES = frozenset(
    """header masthead topbar footer copyright nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    toolbar sidebar aside widget related recommended share sharing social notice cookie cookies consent gdpr banner
    popup modal newsletter subscribe signup login ad ads advert adverts advertisement advertising adsbygoogle
    sponsor sponsored promo comment comments reply replies respond responses feedback disqus""".split()
)
_CONTENT_NAMES = frozenset("article story post entry content main".split())
_HEADER_NAMES = frozenset({"header"})

# Class names such as "has-sidebar" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(has|with|without|no|tag|category)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = 1, 1 / 2, 1 / 6, 1 / 9, 1 / 12
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_ARTICLE_POINTS, _CONTENT_POINTS = 25, 10
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 6
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5
_ENTER, _LEAVE = 1, -1
_GROUPING_TAGS = frozenset("div section ul ol dl table".split())
_PROSE_TAGS = PARAGRAPHS | frozenset("blockquote ul ol dl figure".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of `html`, one block per line in document order.

    Character references are decoded, and whitespace within a block, including a single `<br>`, collapses to one space.
    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup and arbitrarily deep nesting are
    supported. Score ties go to the first container. An existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_to_column(
            pages.sparkSession,
            _extract_main_text_batch,
            sanitize_text("html"),
            "string",
        ),
    )


def main_text(html: str) -> str:
    """Extract the main text from a single page."""
    elements = parse(html)
    # A form or misnamed wrapper may enclose the whole page. Exempt it from boilerplate removal if it contains the main
    # element or an article with an h1. If that yields no text, retry, exempting wrappers with any content signal.
    h1_ancestors = _collect_ancestors(
        element for element in elements if element.tag == "h1"
    )
    main_elements = (
        x for x in elements if _is_main(x) or (x.tag == "article" and x in h1_ancestors)
    )
    if text := _extract_best_text(
        _PageLayout(elements[0], _filter_wrappers(_collect_ancestors(main_elements)))
    ):
        return text
    return _extract_best_text(
        _PageLayout(
            elements[0],
            _filter_wrappers(
                h1_ancestors | _collect_ancestors(filter(_initial_score, elements))
            ),
        )
    )


class _TextBlock(NamedTuple):
    """A block of text with its enclosing tag and nearest ancestor containers, innermost first."""

    text: str
    tag: str
    link_density: float
    containers: list[Element]


class _PageLayout:
    """A page's non-boilerplate text `blocks`, with `spans` mapping each block element to its range of block indices."""

    def __init__(self, root: Element, exempt: set[Element]):
        self.blocks: list[_TextBlock] = []
        self.spans: dict[Element, range] = {}
        self._chars, self._link_chars = [0], [0]
        self._open: list[tuple[str, int]] = []
        self._containers: list[Element] = []
        self._pieces = []
        self._linked = 0
        self._after_break = False

        link_depth = content_depth = 0
        stack: list[tuple[Element | str, int]] = [(root, _ENTER)]
        while stack:
            node, direction = stack.pop()
            if isinstance(node, str):
                self._add_text(node, link_depth > 0)
                continue
            if direction == _ENTER:
                children = (
                    node.children
                    if node in exempt
                    else _content_children(node, content_depth > 0)
                )
                stack += [
                    (node, _LEAVE),
                    *((child, _ENTER) for child in reversed(children)),
                ]
                self._enter(node)
            elif node.tag in BLOCKS:
                self._leave(node)
            link_depth += direction * (node.tag == "a" and "href" in node.attributes)
            content_depth += direction * (_initial_score(node) > 0)

    def chars(self, element: Element) -> int:
        """Return the length of an element's text."""
        return (
            self._chars[self.spans[element].stop]
            - self._chars[self.spans[element].start]
        )

    def link_density(self, element: Element) -> float:
        """Return the fraction of an element's text that is inside links."""
        span = self.spans[element]
        return (self._link_chars[span.stop] - self._link_chars[span.start]) / max(
            self.chars(element), 1
        )

    def _add_text(self, text: str, is_link: bool) -> None:
        self._pieces.append(text)
        self._linked += len(text.strip()) if is_link else 0
        self._after_break &= text.isspace()

    def _enter(self, element: Element) -> None:
        # A single <br> counts as whitespace; two in a row end the block.
        if element.tag in BLOCKS or (element.tag == "br" and self._after_break):
            self._end_block()
        if element.tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if element.tag in BLOCKS:
            self._open.append((element.tag, len(self.blocks)))
            if element.tag not in _PROSE_TAGS:
                self._containers.append(element)

    def _leave(self, element: Element) -> None:
        self._end_block()
        self.spans[element] = range(self._open.pop()[1], len(self.blocks))
        if element is self._containers[-1]:
            self._containers.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._linked, len(text))
            ancestors = self._containers[: -len(_ANCESTOR_WEIGHTS) - 1 : -1]
            self.blocks.append(
                _TextBlock(text, self._open[-1][0], link_chars / len(text), ancestors)
            )
            self._chars.append(self._chars[-1] + len(text))
            self._link_chars.append(self._link_chars[-1] + link_chars)
        self._pieces, self._linked = [], 0


def _extract_best_text(page: _PageLayout) -> str:
    """Return the text of the highest-scoring container and its qualifying siblings, excluding nested link lists."""
    scores = _score_containers(page)
    if not scores:
        return ""
    best = max(
        scores, key=lambda element: (scores[element], -page.spans[element].start)
    )
    main = next(
        (element for element in _self_and_ancestors(best) if element.tag == "article"),
        best,
    )
    *_, wrapper = (
        element
        for element in _self_and_ancestors(main)
        if page.spans.get(element) == page.spans[main]
    )
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * scores[best])
    siblings = wrapper.parent.children if wrapper.parent else [wrapper]
    selected = [
        x
        for x in siblings
        if x is wrapper
        or _should_include_sibling(page, main, x, scores.get(x, 0) >= min_score)
    ]

    groups = {
        element for element in page.spans if element.tag in _GROUPING_TAGS
    }.difference(_self_and_ancestors(best))
    menu_indices = set().union(
        *{page.spans[g] for g in groups if page.link_density(g) > _MENU_LINK_DENSITY}
    )
    block_indices = (
        i for element in selected for i in page.spans[element] if i not in menu_indices
    )
    return "\n".join(page.blocks[i].text for i in block_indices)


def _score_containers(page: _PageLayout) -> dict[Element, float]:
    raw_scores = Counter()
    for text, tag, link_density, containers in page.blocks:
        if link_density <= _MENU_LINK_DENSITY or tag == "p":
            length_score = min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + min(
                len(text) // 100, 3
            )
            block_score = length_score + sum(map(text.count, _COMMAS))
            for container, weight in zip(containers, _ANCESTOR_WEIGHTS, strict=False):
                raw_scores[container] += block_score * weight
    scores = {
        x: (total + _initial_score(x)) * (1 - page.link_density(x))
        for x, total in raw_scores.items()
    }
    return {container: score for container, score in scores.items() if score > 0}


def _should_include_sibling(
    page: _PageLayout, main: Element, sibling: Element | str, meets_min_score: bool
) -> bool:
    """Return whether a sibling is part of the main content. For `<article>` or `<main>`, only its title qualifies."""
    span = page.spans.get(sibling)
    has_semantic_tag = main.tag in ("article", "main")
    if not span or page.link_density(sibling) > _PROSE_LINK_DENSITY:
        return False
    if sibling.tag in HEADINGS:
        return not has_semantic_tag or (
            sibling.tag == "h1" and span.stop == page.spans[main].start
        )
    if has_semantic_tag:
        return False
    if sibling.tag in _PROSE_TAGS:
        return page.chars(sibling) > _LONG_PARAGRAPH_CHARS or page.blocks[
            span[-1]
        ].text.endswith(".")
    return meets_min_score or sibling.attributes.get(
        "class", ""
    ) == main.attributes.get("class")


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _filter_wrappers(elements: set[Element]) -> set[Element]:
    return {
        element
        for element in elements
        if element.tag in ("div", "section", "form", "main", "article")
    }


def _class_and_id_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class names and ID."""
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    # Ignore heading IDs, which are usually generated from the heading text.
    element_id = "" if element.tag in HEADINGS else element.attributes.get("id", "")
    names = f"{element.attributes.get('class', '')} {element_id}".split()
    return {
        part.lower()
        for name in names
        if not _MODIFIER_CLASS_PATTERN.match(name)
        for part in _NAME_PART.findall(name)
    }


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _initial_score(element: Element) -> int:
    if element.tag == "article":
        return _ARTICLE_POINTS
    return (
        _CONTENT_POINTS
        if _is_main(element) or _class_and_id_words(element) & _CONTENT_NAMES
        else 0
    )


def _content_children(element: Element, in_content: bool) -> list[Element | str]:
    """Return the children that may be main text: none for boilerplate, and only the headings for an article header."""
    attributes = element.attributes
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        element.tag in _IGNORED_TAGS
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return []
    markers = (
        _class_and_id_words(element) & _BOILERPLATE_NAMES
        | {element.tag} & _BOILERPLATE_TAGS
    )
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or markers
        and not (in_content and markers == _HEADER_NAMES)
    ):
        return []
    if markers and element.tag not in HEADINGS:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag in HEADINGS
        ]
    return element.children
