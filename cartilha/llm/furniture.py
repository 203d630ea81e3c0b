"""Boilerplate detection for web pages: menus, notices, adverts, teasers and reader comments."""

import re
from collections import Counter

from cartilha.llm.page_tree import HEADINGS, PARAGRAPHS, Element

MAX_LINK_DENSITY = 0.5

# Keywords in class names, ids and roles that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Tags and keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright"
    " discussion disqus foot footer gdpr header legal login masthead menu meta modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond responses share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar trending widget".split()
)
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader'?s?'? )?(?:comments?|responses|replies)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_LABEL_CHARS = 60
_FORM_CHARS = 500
_COMMENT_BLOCKS = 5


def find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return boilerplate elements and their descendants. Text stats must already be computed."""
    wrappers = _find_article_wrappers(elements)
    comments = _find_comments_and_teasers(elements)
    boilerplate, truncated_parents = set(), set()
    for element in elements[1:]:
        if element.tag in HEADINGS and _has_boilerplate_heading(element):
            truncated_parents.add(element.parent)
        is_candidate = (
            element.parent in truncated_parents
            or element in comments
            or _looks_like_boilerplate(element)
        )
        if element.parent in boilerplate or (is_candidate and element not in wrappers):
            boilerplate.add(element)
    return boilerplate


def _has_boilerplate_heading(element: Element) -> bool:
    """Return whether the element starts with a comments or related-articles heading."""
    first = element.first_block
    is_subheading = first and first.element.tag in HEADINGS and not element.titles
    return bool(is_subheading and _BOILERPLATE_HEADING.fullmatch(first.text))


def _looks_like_boilerplate(element: Element) -> bool:
    markers = (element.words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
    if element.titles:
        has_article_title = element.article or element.words & ARTICLE_WORDS - {"main"}
        return bool(markers - {"header"} if has_article_title else markers)
    if element.tag in HEADINGS or not element.size:
        return False
    is_link_list = (
        element.link_density > MAX_LINK_DENSITY
        and element.tag not in PARAGRAPHS | {"td", "th"}
        and (element.tag in ("ol", "ul") or element.prose < _LABEL_CHARS)
    )
    return bool(markers or is_link_list or _has_boilerplate_heading(element))


def _find_article_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that wrap the article regardless of their names, such as page-wide forms."""
    main_elements = (
        element
        for element in elements
        if element.tag == "main" or (element.article and element.titles)
    )
    half_page_prose = elements[0].prose / 2
    return set(next(main_elements, elements[0]).ancestry()) | {
        element
        for element in elements
        if element.prose > half_page_prose
        and element.size > 2
        and (
            element.titles
            and element.tag not in _BOILERPLATE_TAGS
            or element.tag == "form"
            and element.prose > _FORM_CHARS
        )
    }


def _find_comments_and_teasers(elements: list[Element]) -> set[Element]:
    """Find unlabelled comments and teasers: similar siblings that each start with a byline."""
    parents = {element.parent for element in elements}

    def starts_with_byline(element: Element) -> bool:
        is_small = 2 <= element.size <= _COMMENT_BLOCKS and not element.titles
        if not (
            is_small and element.tag in ("article", "div", "li") and element in parents
        ):
            return False
        first = element.first_block
        has_distinct_markup = first.element.tag not in PARAGRAPHS or (
            first.element.tag == "p" and first.element.words
        )
        is_label = first.link_chars or (
            has_distinct_markup and not first.text.endswith(".")
        )
        return bool(is_label) and len(first.text) - first.link_chars < _LABEL_CHARS

    items = list(filter(starts_with_byline, elements))
    sibling_counts = Counter((item.parent, item.kind) for item in items)
    return {item for item in items if sibling_counts[item.parent, item.kind] > 1}
