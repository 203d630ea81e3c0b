"""Extract the main text of web pages by scoring each page's DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors.
Each element's score is discounted by its link density. The article consists of the highest-scoring
container and any siblings that continue it.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.llm.batches import annotate_text
from cartilha.llm.furniture import ARTICLE_WORDS, MAX_LINK_DENSITY, find_boilerplate
from cartilha.llm.page_tree import (
    HEADINGS,
    PARAGRAPHS,
    Block,
    Element,
    compute_text_stats,
    parse_page,
)

# Tags that can be part of an article but are never its container.
_CONTENT_TAGS = (
    frozenset("blockquote details dl figure hgroup ol ul".split()) | PARAGRAPHS
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_FULL_PARAGRAPH_CHARS = 25
_LOOSE_PARAGRAPH_CHARS = 80
_MENU_LINE_DENSITY = 0.75
_MIN_SIBLING_SCORE = 8
_SIBLING_SCORE_RATIO = 0.2


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article extracted from each full page, and ``n_chars``, its length.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed,
    and blocks are joined with newlines. Ties between containers are broken by smaller size, then
    by document order.

    Null pages, empty pages and pages without an article give an empty string. Malformed markup of
    any length and depth is accepted. Rows are processed independently, including duplicates, and
    empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """

    def kernel(column: pa.Array) -> dict:
        texts = ["\n".join(_ScoredPage(page).article()) for page in column.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return annotate_text(pages, html_col, lambda: kernel, "text string, n_chars long")


def _score_text(text: str) -> float:
    commas = sum(map(text.count, ",،、，"))
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + min(len(text) // 100, 3) + commas


def _is_menu_line(block: Block) -> bool:
    is_mostly_links = block.link_chars > _MENU_LINE_DENSITY * len(block.text)
    return (
        is_mostly_links
        and not block.element.article
        and block.element.tag not in HEADINGS
    )


class _ScoredPage:
    """A parsed page with content scores for its candidate containers.

    Nested elements that wrap the same text count as one ``box``, represented by the outermost.
    """

    def __init__(self, html: str):
        self.elements, blocks = parse_page(html)
        compute_text_stats(self.elements, blocks)
        boilerplate = find_boilerplate(self.elements)
        self.blocks = [block for block in blocks if block.element not in boilerplate]
        compute_text_stats(self.elements, self.blocks)

        self.box, self.signs = {}, Counter()
        for element in self.elements:
            fills_parent = element.parent and element.parent.chars == element.chars
            box = self.box[element] = (
                self.box[element.parent] if fills_parent else element
            )
            has_article_marker = element.tag == "main" or bool(
                element.words & ARTICLE_WORDS
            )
            self.signs[box] = max(
                self.signs[box], 2 * (element.tag == "article") + has_article_marker
            )

        self.points = Counter()
        self.own_points = Counter()
        titled_boxes = set()
        for block in self.blocks:
            score, boxes = _score_text(block.text), list(self._boxes_around(block))
            self.own_points[boxes[0]] += score
            for weight, box in zip(_ANCESTOR_WEIGHTS, boxes, strict=False):
                self.points[box] += weight * score
            if block.element.tag == "h1":
                titled_boxes.update([box for box in boxes if box.size > 1][:1])
        self.signs.update(titled_boxes)

    def _boxes_around(self, block: Block) -> Iterator[Element]:
        box = self.box[block.element]
        if box.tag in PARAGRAPHS:
            box = self.box[box.parent]
        for _ in _ANCESTOR_WEIGHTS:
            yield box
            if not (box := self.box.get(box.parent)):
                return

    def _score(self, box: Element) -> float:
        """Return the content score, boosted by article signals and discounted by link density."""
        signals = self.signs[box]
        return (self.points[box] + signals) * (1 + signals / 2) * (1 - box.link_density)

    def _container(self) -> Element:
        """Return the highest-scoring box, or the enclosing article if it is only part of one."""
        best = max(self.points, key=lambda box: (self._score(box), -box.chars))
        if best.article:
            return self.box[best.article]
        while best.tag in _CONTENT_TAGS or (
            best.parent and best.parent.tag == "main" and not best.titles
        ):
            best = self.box[best.parent]
        return best

    def _continuations(self, container: Element) -> Iterator[Element]:
        """Yield siblings holding the article's title, standalone paragraphs or other sections."""
        min_score = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self.points[container]
        )
        is_complete = container.first_block.element.article or container.tag == "main"
        siblings = [
            element
            for element in self.elements
            if element.parent is container.parent and element.size
        ]
        for sibling, next_sibling in zip(siblings, [*siblings[1:], None], strict=True):
            is_same_kind = sibling.kind == container.kind
            # Use the direct score, since a comment thread only scores through its many small boxes.
            has_high_score = (
                self.own_points[sibling] * (1 - sibling.link_density) >= min_score
            )
            is_section = is_same_kind and (sibling.kind[1] or sibling.tag == "section")
            is_standalone = (
                sibling.tag in _CONTENT_TAGS and sibling.prose >= _LOOSE_PARAGRAPH_CHARS
            )
            is_title = sibling.titles == sibling.size or (
                sibling.tag in HEADINGS
                and next_sibling
                and next_sibling.kind == container.kind
            )
            if is_complete:
                is_continuation = (
                    is_same_kind and has_high_score or is_title and not container.titles
                )
            else:
                is_continuation = (
                    has_high_score
                    or is_section
                    or (is_standalone or is_title)
                    and not container.titles
                )
            if is_continuation and sibling.link_density <= MAX_LINK_DENSITY:
                yield sibling

    def article(self) -> list[str]:
        if not self.blocks:
            return []
        container = self._container()
        article_elements = {container, *self._continuations(container)}
        for element in self.elements:
            if element.parent in article_elements:
                article_elements.add(element)
        return [
            block.text
            for block in self.blocks
            if block.element in article_elements and not _is_menu_line(block)
        ]
