"""Lenient parsing of possibly malformed HTML into an element tree and a sequence of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by their role in parsing and rendering.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NO_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
           | !-- (?:-?> | .*? (?:--!?> | \Z))
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_IMPLIED_END_DEPTH = 32


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int
    hidden: bool


class Block(NamedTuple):
    """Text between two block-level tags. ``runs`` holds the length and innermost element of each text run."""

    text: str
    element: Element
    runs: list[tuple[int, Element]]


class Page:
    """A parsed HTML page, with its ``elements`` in document order and its visible text ``blocks``."""

    def __init__(self, html: str):
        self.elements = [Element("", {}, None, 0, False)]
        self.blocks = []
        self._current, self._enclosing_blocks = self.elements[0], [self.elements[0]]
        self._open_tags, self._runs = Counter(), []
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._read_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(html, pos).start()
                )
            elif tag:
                self._start(tag, attributes)
        self._read_text(html[pos:])
        self._end_block()

    def _read_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._runs.append((_decode_entities(text), self._current))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self._end("p")
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS or tag in NO_PROSE_TAGS and raw_attributes.endswith("/"):
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        hidden = (
            tag in NO_PROSE_TAGS
            or "hidden" in attributes
            or _NOT_DISPLAYED.search(attributes.get("style", ""))
        )
        parent = self._current
        self._current = Element(
            tag, attributes, parent, parent.depth + 1, parent.hidden or bool(hidden)
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._enclosing_blocks.append(self._current)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its open descendants. Unmatched end tags are ignored."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._current.tag in BLOCK_TAGS:
                self._end_block()
                self._enclosing_blocks.pop()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        element = self._current
        while (
            element
            and element.tag not in scope_tags
            and self._current.depth - element.depth < _IMPLIED_END_DEPTH
        ):
            if element.tag in tags_to_close:
                return self._end(element.tag)
            element = element.parent

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(text for text, _ in self._runs).split()):
                runs = [(len(text.strip()), element) for text, element in self._runs]
                self.blocks.append(Block(text, self._enclosing_blocks[-1], runs))
            self._runs = []


def _decode_entities(text: str) -> str:
    """Unescape HTML entities, first replacing huge numeric references that could exceed Python's int digit limit."""
    return unescape(re.sub(r"&#\d{1000,};?", "�", text) if "&#" in text else text)
