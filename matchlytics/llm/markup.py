"""A lenient, single-pass, non-recursive HTML parser that produces a page's elements and text nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe|noframes|noembed)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Document structure tags and void tags, for which no Element is created.
UNTRACKED_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers define the page layout; the other block-level tags structure the text within them.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
        "table tbody tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open blocks it implicitly closes. Every block-level tag closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: str
    parent: Element | None
    number: int
    block: Element | None = None
    """The nearest block-level ancestor, or this element if it is a block."""


@dataclass(slots=True)
class TextNode:
    raw: str
    element: Element
    paragraph: int
    """Paragraph ID, shared by text nodes with no block boundary between them."""


class ParsedPage:
    """A page's ``elements`` and ``texts`` in document order. The root is first and parents precede their children."""

    def __init__(self, html: str):
        root = Element("body", "", None, 0)
        root.block = root
        self.elements, self.texts = [root], []
        self._current = root
        self._paragraph = 0
        self._after_break = False
        self._open = defaultdict(list)
        position = 0
        for token in TOKEN_PATTERN.finditer(html):
            self._add_text(html[position : token.start()])
            position = token.end()
            _, closing_slash, tag, attributes = token.groups()
            if tag:
                self._take_tag(tag.lower(), bool(closing_slash), attributes)
        self._add_text(html[position:])

    def _add_text(self, raw: str) -> None:
        if raw:
            self.texts.append(TextNode(raw, self._current, self._paragraph))
            self._after_break = self._after_break and raw.isspace()

    def _take_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        self._paragraph += is_block
        if tag == "br":
            # Some pages use two consecutive <br> tags as a paragraph break.
            self._paragraph += self._after_break
            self._add_text(" ")
            self._after_break = True
        elif is_end_tag:
            # An inline end tag does not close blocks that were opened inside the element.
            if self._open[tag] and (
                is_block or self._open[tag][-1].block is self._current.block
            ):
                self._close(self._open[tag][-1])
        else:
            while is_block and self._current.block.tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(self._current.block)
            if tag not in UNTRACKED_TAGS and (
                is_block or tag == "a" or not attributes.endswith("/")
            ):
                element = Element(tag, attributes, self._current, len(self.elements))
                element.block = element if is_block else self._current.block
                self.elements.append(element)
                self._open[tag].append(element)
                self._current = element

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
