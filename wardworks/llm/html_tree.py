"""A lenient HTML tree builder based on the standard library's tokenizer."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by layout role, as defined in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre li dt dd caption figcaption address summary".split()
)
BLOCKS = PARAGRAPHS | frozenset(
    """html body main article section div center blockquote figure details header footer nav aside form fieldset
    dialog hgroup hr menu ul ol dl table thead tbody tfoot tr th td""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline formatting tags are ignored: they are often misnested, and nothing here depends on them.
_FORMATTING_TAGS = frozenset("b big code em font i nobr s strike strong tt u".split())

# The open block elements that each start tag implicitly closes, in addition to `<p>`.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# A numeric character reference too long for Python to parse. Like `&#0`, it represents the replacement character.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,}")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element with its child elements and decoded text, in document order."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: "list[Element | str]" = field(default_factory=list)


def parse(html: str) -> list[Element]:
    """Return all elements in document order, root first. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    # A trailing tag flushes buffered text. `close` would also reparse a truncated tag as text, in quadratic time.
    builder.feed(_OVERSIZED_CHAR_REF.sub("&#0", html) + "<br>")
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("div", {}, None)]
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORMATTING_TAGS:
            return
        if tag in BLOCKS:
            while (
                current_block := self._open_blocks[-1].tag
            ) == "p" or current_block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_block)
        elif tag == self._open[-1].tag == "a":
            self._close(tag)
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCKS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        current_block = self._open_blocks[-1].tag
        if tag in HEADINGS and current_block in HEADINGS:
            self._close(current_block)
        elif self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCKS:
                self._open_blocks.pop()
