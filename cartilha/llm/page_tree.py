"""Parse an HTML page into a tree of block-level elements and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# PARAGRAPHS contain text directly; CONTAINERS wrap other block-level elements.
PARAGRAPHS = HEADINGS | set("p pre li dt dd caption figcaption summary address".split())
CONTAINERS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header"
    " hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPHS | CONTAINERS
# Elements whose content is not readable page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
# Void elements, plus document-level wrappers that are often left unclosed.
_NON_NESTING_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr body head html".split()
)
# Maps a start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A class such as "has-sidebar" or "tag-cookies" describes the page and not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A block-level element. ``words`` holds the tokens of its class, id, role and itemprop.

    Elements with the same tag and class share a ``kind``.

    ``compute_text_stats`` sets the subtree statistics: ``chars``, ``link_chars``, ``size`` (block
    count), ``titles`` (``h1`` block count) and ``first_block``.
    """

    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        self.tag = tag
        self.parent = parent
        self.kind = (tag, attributes.get("class"))
        self.words = frozenset(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names)))
        )
        self.article = self if tag == "article" else parent and parent.article

    def ancestry(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def prose(self) -> int:
        return self.chars - self.link_chars

    @property
    def link_density(self) -> float:
        return self.link_chars / max(1, self.chars)


@dataclass
class Block:
    """The text between two block boundaries, with its count of link characters."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first) and blocks in document order. Tolerates malformed HTML."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but HTMLParser can raise on them.
    builder.feed(html.replace("<![", "<!"))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


def compute_text_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's text statistics in place, aggregating the ``blocks`` in its subtree."""
    for element in elements:
        element.chars = element.link_chars = element.size = element.titles = 0
        element.first_block = None
    for block in blocks:
        element = block.element
        element.chars += len(block.text)
        element.link_chars += block.link_chars
        element.size += 1
        element.titles += element.tag == "h1"
        while element and not element.first_block:
            element.first_block, element = block, element.parent
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.size += element.size
        element.parent.titles += element.titles


class _OpenTag(NamedTuple):
    tag: str
    innermost_block: str
    silent: bool = False
    linked: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = [_OpenTag("body", "body")]
        self._open_count = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr") and not self._open[-1].silent:
            self.end_block()
        if tag in _NON_NESTING_TAGS:
            return
        if tag in _BLOCK_TAGS:
            while self._open[-1].innermost_block in (
                "p",
                *HEADINGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._open[-1].innermost_block)
        elif tag == "a":
            self.handle_endtag("a")

        parent, attributes = self._open[-1], dict(attrs)
        skip_text = parent.silent or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        block_tag = tag if tag in _BLOCK_TAGS else parent.innermost_block
        is_heading_anchor = block_tag in HEADINGS and (
            attributes.get("href") or ""
        ).startswith("#")
        in_link = parent.linked or (
            tag == "a" and "href" in attributes and not is_heading_anchor
        )
        self._open.append(_OpenTag(tag, block_tag, skip_text, in_link))
        self._open_count[tag] += 1
        if tag in _BLOCK_TAGS and not skip_text:
            self.end_block()
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        while self._open_count[tag]:
            innermost_tag, _, skip_text, _ = self._open[-1]
            if innermost_tag in _BLOCK_TAGS and not skip_text:
                # A misnested inline end tag must not close the enclosing block.
                if tag not in _BLOCK_TAGS:
                    return
                self.end_block()
                self._current = self._current.parent
            self._open.pop()
            self._open_count[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        *_, skip_text, in_link = self._open[-1]
        if not skip_text:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._current, text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
