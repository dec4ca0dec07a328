"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks in linear time."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from cartlake.llm.html_marks import (
    HIDDEN_TAGS,
    INLINE_TAGS,
    RAW_TEXT_TAGS,
    VOID_TAGS,
    is_hidden_inline_element,
)

# Matches a comment, a tag with its attributes, or a declaration. Each may be truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# These character references are outside the Unicode range, and the longest exceed Python's int parsing limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")

# An item with an omitted end tag is closed by the next item of its kind, unless a nested list or table separates them.
_IMPLIED_END_TAG_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
_DOCUMENT_TAGS = ("html", "head", "body")


@dataclass
class Element:
    """A block element and the index of its parent. The root is element 0 and has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: int | None


@dataclass
class TextBlock:
    """The text between two block tags or line breaks. `owner` is the index of the containing element."""

    owner: int
    text: str
    linked_chars: int
    links: int


@dataclass
class _OpenElement:
    tag: str
    owner: int
    owner_depth: int
    is_linked: bool = False
    is_hidden: bool = False


class ParsedPage:
    """A parsed HTML page, with its `elements` (parents before children) and text `blocks` in document order.

    Character references are decoded, and consecutive whitespace in a block is collapsed to a single space. Text in
    scripts, styles, comments, form controls and hidden inline elements is dropped.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", {}, None)]
        self.blocks = []
        self._open = [_OpenElement("body", 0, 0)]
        self._depths = defaultdict(list)
        self._pieces = []
        self._linked_chars = 0
        self._links = 0
        for text, markup in _tokenize_html(html):
            self._add_text(text)
            tag = markup and markup["tag"] and markup["tag"].lower()
            if not tag or tag in _DOCUMENT_TAGS or tag in RAW_TEXT_TAGS:
                continue
            if not markup["slash"]:
                self._start(
                    tag,
                    {
                        name: value.strip("\"'")
                        for name, value in _ATTRIBUTE_PATTERN.findall(markup["rest"])
                    },
                )
            if markup["slash"] or tag in VOID_TAGS or _is_self_closing(markup):
                self._end(tag)
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        attributes = {name.lower(): value for name, value in attributes.items()}
        if tag == "a":
            self._end("a")
        current = self._open[-1]
        if current.is_hidden or tag in INLINE_TAGS or tag in HIDDEN_TAGS:
            is_link = tag == "a" and "href" in attributes
            is_hidden = current.is_hidden or is_hidden_inline_element(tag, attributes)
            open_element = _OpenElement(
                tag,
                current.owner,
                current.owner_depth,
                current.is_linked or is_link,
                is_hidden,
            )
            self._links += is_link
        else:
            self._end_block()
            self._close_implied(tag)
            self.elements.append(Element(tag, attributes, self._open[-1].owner))
            open_element = _OpenElement(
                tag, len(self.elements) - 1, len(self._open), self._open[-1].is_linked
            )
        self._depths[tag].append(len(self._open))
        self._open.append(open_element)

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if it is unmatched or closes an inline element that contains an open block."""
        depth = self._deepest([tag])
        if depth and self._open[depth].owner_depth == depth:
            self._end_block()
            self._close(depth)
        elif depth > self._open[-1].owner_depth:
            self._close(depth)
        elif tag in ("p", "br"):
            self._end_block()

    def _close_implied(self, tag: str) -> None:
        current = self._open[-1]
        if self.elements[current.owner].tag == "p":
            self._close(current.owner_depth)
        item_tags, container_tags = _IMPLIED_END_TAG_RULES.get(tag, ((), ()))
        if self._deepest(item_tags) > self._deepest(container_tags):
            self._close(self._deepest(item_tags))

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _deepest(self, tags: tuple[str, ...] | list[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            self._pieces.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            )
            if self._open[-1].is_linked:
                self._linked_chars += len(_normalize_whitespace(self._pieces[-1]))

    def _end_block(self) -> None:
        if text := _normalize_whitespace("".join(self._pieces)):
            self.blocks.append(
                TextBlock(self._open[-1].owner, text, self._linked_chars, self._links)
            )
            self._linked_chars = self._links = 0
        self._pieces = []


def _tokenize_html(html: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, markup) pairs, skipping the contents of raw text elements such as `script`."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        yield html[position : markup.start()], markup
        position = markup.end()
        end_tag_pattern = _RAW_TEXT_END_PATTERNS.get((markup["tag"] or "").lower())
        if end_tag_pattern and not markup["slash"] and not _is_self_closing(markup):
            position = end_tag_pattern.search(html, position).end()
    yield html[position:], None


def _is_self_closing(markup: re.Match) -> bool:
    """Return whether a tag is self-closing. In `<a href=/news/>`, the trailing slash is part of the URL."""
    return markup["rest"] == "/" or markup["rest"].endswith((" /", '"/', "'/"))


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
