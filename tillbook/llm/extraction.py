"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

The paragraphs of an article share a tag path from the root, and that path has high text and punctuation counts,
both in total and per node. Menus and notices do not. For each page:

1. text length and punctuation count are summed per path, then divided by its node count to give two ratios;
2. the four features are combined using their geometric mean;
3. scores are smoothed over the path tree, so that headings, lists and short lines next to a high-scoring path
   inherit part of its score;
4. paths that reach a given fraction of the highest score are classified as content.

Markup acts as a prior (see :mod:`tillbook.llm.page_layout`). Paths through elements marked up as a menu, advert
or comment score zero. Paths away from the page's headline are penalised, as are those in repeated containers
that each have a byline, such as comments and teasers. Pages are processed independently, so there is no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_or_empty
from tillbook.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from tillbook.llm.page_layout import PROSE_TAGS, find_article_elements, flag_boilerplate
from tillbook.llm.tasks import prepare_tasks

CONTENT_THRESHOLD = 0.25

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_CONTAINER_TAGS = ("article", "div", "li")
_OTHER_TAG_FACTOR = 0.6
_TOP_LEVEL_FACTOR = 0.2
_OFF_FOCUS_FACTOR = 0.02
_MAX_BYLINE_LENGTH = 50
_MAX_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html`` in document order, one per line.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.
    Null, empty or boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    All input rows and columns are preserved, except that an existing ``text`` column is overwritten.
    """
    prepare_tasks(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), threshold) for html in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn("text", extract(text_or_empty("html")))


def extract_page_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    elements, blocks = parse_blocks(html)
    is_boilerplate = flag_boilerplate(elements, blocks)
    blocks = [block for block in blocks if not is_boilerplate[block.element]]
    paths, element_paths = _build_tag_paths(
        elements, find_article_elements(elements, blocks)
    )
    for block in blocks:
        element_paths[block.element].add(block)
    _penalise_comment_threads(paths)
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    return "\n".join(
        block.text
        for block in blocks
        if element_paths[block.element].is_content(min_score)
    )


@dataclass(slots=True, eq=False)
class _TagPath:
    """Text statistics for one tag path. ``coupling`` scales the scores propagated to and from its parent."""

    parent: _TagPath | None
    tag: str
    coupling: float
    prior: float
    elements: int = 0
    nodes: int = 0
    length: int = 0
    link_length: float = 0
    punctuation: int = 0
    score: float = 0

    def add(self, block: Block) -> None:
        self.nodes += 1
        self.length += len(block.text)
        self.link_length += len(block.text) * block.link_share
        self.punctuation += len(_PUNCTUATION.findall(block.text))

    def is_prose(self) -> bool:
        return self.link_length < _MAX_LINK_DENSITY * self.length

    def fused(self) -> float:
        if not self.is_prose():
            return 0
        length = self.length - self.link_length
        punctuation = self.punctuation + 1
        text_ratio = length / self.nodes
        punctuation_ratio = punctuation / self.nodes
        return (
            self.prior * (length * text_ratio * punctuation * punctuation_ratio) ** 0.25
        )

    def is_content(self, min_score: float) -> bool:
        return self.score >= min_score and self.is_prose()


def _build_tag_paths(
    elements: list[Element], article_indices: set[int]
) -> tuple[list[_TagPath], list[_TagPath]]:
    """Return the distinct paths, parents first, and each element's path. A path segment is a tag and its class."""
    element_paths = [
        _TagPath(None, elements[0].tag, 0, _OFF_FOCUS_FACTOR if article_indices else 1)
    ]
    paths = {(): element_paths[0]}
    for index, element in enumerate(elements[1:], 1):
        parent = element_paths[element.parent]
        key = (parent, element.tag, element.style, index in article_indices)
        if key not in paths and index in article_indices:
            paths[key] = _TagPath(parent, "main", _OFF_FOCUS_FACTOR, 1)
        elif key not in paths:
            decay = _OTHER_TAG_FACTOR if element.parent else _TOP_LEVEL_FACTOR
            paths[key] = _TagPath(
                parent,
                element.tag,
                1 if element.tag in PROSE_TAGS else decay,
                parent.prior,
            )
        paths[key].elements += 1
        element_paths.append(paths[key])
    return list(paths.values()), element_paths


def _penalise_comment_threads(paths: list[_TagPath]) -> None:
    """Penalise paths in repeated containers that each have a byline and body text, if prose precedes them."""
    with_byline = set()
    with_prose = set()
    lead_path = None
    for path in paths[1:]:
        containers = (
            p
            for p in (path, path.parent)
            if p.tag in _CONTAINER_TAGS and p.elements > 1
        )
        if path.length > _MAX_BYLINE_LENGTH * path.nodes:
            lead_path = lead_path or (
                path if path.prior == 1 and path.tag not in HEADING_TAGS else None
            )
            with_prose.update([path, path.parent, path.parent.parent])
        elif path.tag not in HEADING_TAGS and lead_path:
            with_byline.update(
                container
                for container in containers
                if container.elements == path.nodes
            )
    thread_paths = with_byline & with_prose
    while lead_path:
        thread_paths.discard(lead_path)
        lead_path = lead_path.parent
    for path in paths[1:]:
        if path in thread_paths:
            path.coupling = _OFF_FOCUS_FACTOR
        if path in thread_paths or path.parent in thread_paths:
            thread_paths.add(path)
            path.prior *= _OFF_FOCUS_FACTOR


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Assign each path the maximum fused score over all paths, each decayed by the coupling factors between them."""
    for path in reversed(paths):
        path.score = max(path.score, path.fused())
        if path.parent:
            path.parent.score = max(path.parent.score, path.score * path.coupling)
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * path.coupling)
