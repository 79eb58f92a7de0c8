"""Parse possibly malformed HTML into an element tree and a sequence of text blocks.

Parsing takes a single linear-time pass, with no recursion and no regex that can fail after a long scan.
"""

import html
import re
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TAGS = "iframe noembed noframes script style textarea title".split()
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>{"|".join(_RAW_TAGS)})(?=[\s/>])(?![^>]*/>).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``article`` is the closest enclosing ``<article>``, which may be the element itself.
    """

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    end: int = 0
    article: "Element | None" = None


# The text between two block boundaries, as (text fragment, containing element) pairs.
Block = list[tuple[str, Element]]


class ParsedPage:
    """A parsed page, with ``elements`` in preorder and text ``blocks`` in document order."""

    def __init__(self, markup: str):
        self.elements = [Element("", "", None, 0)]
        self.blocks: list[Block] = [[]]
        self._stack = self.elements[:]
        self._open_at: dict[str, list[int]] = {}
        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), attributes, bool(is_end_tag))
        self._add_text(markup[position:])
        self._end_block()
        self._close_from(0)
        self.blocks.pop()

    def _add_text(self, text: str) -> None:
        current_block = self.blocks[-1]
        if current_block or text.strip():
            if "&" in text:
                text = html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            current_block.append((text, self._stack[-1]))

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if is_end_tag:
            self._close(tag)
            return
        if tag in BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > scope_depth:
                self._close_from(sibling_depth)
        if tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
            element = Element(tag, attributes, self._stack[-1], len(self.blocks) - 1)
            element.article = element if tag == "article" else element.parent.article
            self._open_at.setdefault(tag, []).append(len(self._stack))
            self._stack.append(element)
            self.elements.append(element)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open ``tag`` element, or 0 if there is none."""
        depths = self._open_at.get(tag)
        return depths[-1] if depths else 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element. A misnested inline end tag does not close its block."""
        depth = self._depth(tag)
        if depth and (tag in BLOCK_TAGS or self._stack[-1].tag not in BLOCK_TAGS):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            element.end = len(self.blocks) - 1
            if element.parent:
                self._open_at[element.tag].pop()

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
