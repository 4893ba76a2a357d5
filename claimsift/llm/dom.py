"""A lenient HTML parser that stores the element tree in flat lists to avoid deep recursion."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import regex

# Block-level HTML elements: containers of other blocks, and text blocks.
CONTAINERS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form
    header hgroup main menu nav ol section table tbody td tfoot thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = frozenset(
    "address caption dd dt figcaption hr legend li p pre summary th".split()
)
_BLOCKS = CONTAINERS | HEADINGS | _TEXT_BLOCKS
# Elements without an end tag, and elements whose content isn't visible prose.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Unterminated markup matches through to the end of the page. This keeps the scan linear,
# whereas the standard library's parser takes quadratic time on unterminated tags.
_MARKUP = regex.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    regex.VERBOSE | regex.DOTALL,
)
_ATTRIBUTE = regex.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?|"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Inside raw text elements, only the matching end tag is parsed as markup.
_RAW_TEXT_END = {
    tag: regex.compile(rf"</{tag}\b|\Z", regex.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_HUGE_REFERENCE = regex.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = regex.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", regex.IGNORECASE
)


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """A DOM node with its nearest ``article`` and container (``box``), and subtree statistics."""

    tag: str
    parent: Element | None = None
    attributes: dict[str, str] = field(default_factory=dict)
    article: Element | None = None
    box: Element | None = None
    block_tag: str = "body"
    in_link: bool = False
    unseen: bool = False
    has_title: bool = False
    first_run: TextRun | None = None
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    @property
    def look(self) -> tuple[str, str | None]:
        """The (tag, class) signature shared by elements that serve the same purpose."""
        return self.tag, self.attributes.get("class")

    def path_to_body(self) -> Iterator[Element]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class TextRun(NamedTuple):
    """Decoded text directly inside ``element``; runs in the same ``block`` render inline."""

    element: Element
    block: int
    text: str


class Page(NamedTuple):
    """A page's elements (body first) and visible text runs, both in document order."""

    elements: list[Element]
    runs: list[TextRun]


def parse_page(html: str) -> Page:
    """Parse any text as HTML, closing elements with their parent and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    # Replace huge numeric character references, which can exceed Python's int parsing limit.
    html = _HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        (closing, tag, attributes), pos = markup.groups(""), markup.end()
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag and not (tag in _NON_CONTENT_TAGS and attributes.endswith("/")):
            attribute_pairs = _ATTRIBUTE.findall(attributes) if attributes else ()
            builder.open(tag, {name.lower(): value for name, value in attribute_pairs})
            if tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.page


class _TreeBuilder:
    def __init__(self) -> None:
        self._current = Element("body")
        self._open: Counter[str] = Counter()
        self._block = 0
        self.page = Page([self._current], [])

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        self._block += tag in _BLOCKS or tag == "br"
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCKS and self._current.block_tag == "p":
            self._end("p")
        if tag == "a" == self._current.tag:
            self._end("a")
        while self._current.block_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._current.block_tag)
        parent = self._current
        element = Element(tag, parent, attributes)
        element.article = element if tag in ("article", "main") else parent.article
        element.box = element if tag in CONTAINERS else parent.box
        element.block_tag = tag if tag in _BLOCKS else parent.block_tag
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        style = attributes.get("style")
        hidden = "hidden" in attributes or (style and _HIDING_STYLE.search(style))
        element.unseen = parent.unseen or tag in _NON_CONTENT_TAGS or bool(hidden)
        if not element.unseen:
            self.page.elements.append(element)
        if tag not in _VOID:
            self._current = element
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._block += tag in _BLOCKS
        if self._open[tag]:
            self._end(tag)

    def add_text(self, text: str) -> None:
        if text and not self._current.unseen:
            self.page.runs.append(TextRun(self._current, self._block, unescape(text)))

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all of its open descendants."""
        for element in self._current.path_to_body():
            self._open[element.tag] -= 1
            if element.tag == tag:
                self._current = element.parent
                return
