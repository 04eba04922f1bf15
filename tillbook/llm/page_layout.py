"""Detect boilerplate and locate the main article from a page's HTML markup."""

import re
from collections.abc import Callable
from functools import lru_cache

from tillbook.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags that structure body text, as opposed to page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_KEYWORDS = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|dialog"
    r"|footer|header|hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*"
    r"|related|repl(y|ies)|share|sidebar|signup|social|sponsor\w*|subscribe|widgets?)\b"
)
_WORD_BREAK = re.compile(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])")
# A headline's ancestor is a content container if it has most of the prose, or this share across several blocks.
_STORY_SHARE, _STORY_BLOCKS = 0.25, 3


def flag_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Return whether each element is boilerplate.

    A boilerplate keyword or ``form`` tag is ignored on an element that wraps the headline and most of the page's
    prose. Headings inside an article's header are not flagged.
    """
    lengths = _sum_subtree_prose(elements, blocks, _unlinked_length)
    landmark_counts = _subtree_sums(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    flags = [False]
    in_article = [False]
    in_header = [False]
    for index, element in enumerate(elements[1:], 1):
        parent = element.parent
        keyword = _find_boilerplate_keyword(element.names) if element.names else ""
        is_wrapper = landmark_counts[index] and 2 * lengths[index] > lengths[0]
        has_marker = element.tag in _BOILERPLATE_TAGS or bool(
            (keyword or element.tag == "form") and not is_wrapper
        )
        is_article_header = (
            "header" in (element.tag, keyword)
            and in_article[parent]
            and not flags[parent]
        )
        in_article.append(in_article[parent] or element.tag in ("article", "main"))
        in_header.append(is_article_header or (in_header[parent] and not has_marker))
        flags.append(
            (has_marker or flags[parent])
            and not (in_header[index] and element.tag in HEADING_TAGS)
        )
    return flags


def find_article_elements(elements: list[Element], blocks: list[Block]) -> set[int]:
    """Return the indices of the elements that the markup identifies as the article, if any.

    Prefers the ``article`` enclosing a headline, then a headline's nearest content container, then any ``article``
    or ``main`` that is a content container. Sibling containers with the same class are included as continuations.
    """
    lengths = _sum_subtree_prose(elements, blocks, _unlinked_length)
    counts = _sum_subtree_prose(elements, blocks, lambda block: 1)
    nearest_article, nearest_content = [0], [0]
    for index, element in enumerate(elements[1:], 1):
        min_share = _STORY_SHARE if counts[index] >= _STORY_BLOCKS else 0.5
        is_container = element.tag == "td" or element.tag not in PROSE_TAGS
        nearest_article.append(
            index
            if element.tag == "article" and lengths[index]
            else nearest_article[element.parent]
        )
        nearest_content.append(
            index
            if is_container and lengths[index] > min_share * lengths[0]
            else nearest_content[element.parent]
        )

    headlines = (
        block.element for block in blocks if elements[block.element].tag == "h1"
    )
    candidates = {
        nearest_article[headline] or nearest_content[headline] for headline in headlines
    } - {0}
    for tag in ("article", "main"):
        candidates = candidates or {
            index for index in nearest_content if elements[index].tag == tag
        }
    if not candidates:
        return set()
    best = max(candidates, key=lambda index: (lengths[index], -index))
    return {best} | {
        index
        for index, element in enumerate(elements)
        if element.style and element == elements[best]
    }


@lru_cache(maxsize=2**12)
def _find_boilerplate_keyword(names: str) -> str:
    match = _BOILERPLATE_KEYWORDS.search(_WORD_BREAK.sub(" ", names).lower())
    return match[0] if match else ""


def _unlinked_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _sum_subtree_prose(
    elements: list[Element], blocks: list[Block], metric: Callable[[Block], float]
) -> list[float]:
    """Sum ``metric`` over the non-heading blocks in each element's subtree."""
    totals = [0.0] * len(elements)
    for block in blocks:
        if elements[block.element].tag not in HEADING_TAGS:
            totals[block.element] += metric(block)
    return _subtree_sums(elements, totals)


def _subtree_sums(elements: list[Element], values: list) -> list:
    for index in range(len(elements) - 1, 0, -1):
        values[elements[index].parent] += values[index]
    return values
