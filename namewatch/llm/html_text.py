"""Extract the main text of web pages by text-to-tag ratio (Weninger, Hsu and Han, "CETR", 2010).

Each line is scored by its ratio of non-link text to tags. Lines that the markup identifies as boilerplate (menus,
ads, comments, etc.) score 0. The ratios are smoothed with a Gaussian kernel and clustered into high- and low-density
groups. The high-density lines determine the article region, which may span adjacent elements. Short lines within
that region are retained.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from namewatch.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    apply_batch_udf,
)
from namewatch.llm.documents import valid_utf8_text
from namewatch.llm.html_lines import Element, Line, LineReader

# Gaussian weights with a standard deviation of one line, truncated at three lines.
_KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)
# Score multiplier for the text following the headline when selecting the article region.
_HEADLINE_BONUS = 4
# A headline belongs to a region that starts at most this many lines after it.
_LEAD_LINES = 3
# Maximum length, in characters, of a comment's author byline.
_BYLINE_CHARS = 60
# Root tags do not delimit an article. Text directly under them spans the first to the last high-density line.
_ROOT_TAGS = ("", "html", "body")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's `html` into `text`, replacing any existing column. Requires no shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Null pages and
    pages containing only markup and boilerplate yield an empty string. Malformed markup is parsed on a best-effort
    basis, but an unterminated tag or comment consumes the rest of the page. Pages are never truncated. Duplicate
    rows are preserved, and empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, batch.to_pylist()), pa.string())

    return limit_arrow_batch_size(pages).withColumn(
        "text", apply_batch_udf(extract_batch, valid_utf8_text("html"), "string")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = LineReader(html)
    lines = page.lines
    non_link_chars = np.array([len(line.text) - line.linked for line in lines])
    candidate_mask = _candidate_line_mask(page, non_link_chars)
    ratios = np.log1p(
        non_link_chars * candidate_mask / np.maximum([line.tags for line in lines], 1)
    )
    if not ratios.any():
        return ""
    smoothed = smooth(ratios)
    dense_mask = candidate_mask & (smoothed >= threshold(smoothed[candidate_mask]))
    dense_indices = (
        np.flatnonzero(dense_mask * ratios).tolist() or np.flatnonzero(ratios).tolist()
    )
    headline_idx = next(
        (i for i, line in enumerate(lines) if line.is_headline and candidate_mask[i]),
        None,
    )
    article_mask = (
        _find_article_region(lines, dense_indices, headline_idx) & candidate_mask
    )
    return " ".join(
        line.text
        for line, is_dense in compress(zip(lines, dense_mask), article_mask)
        if not _is_menu(line, is_dense)
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    return np.convolve(
        np.pad(ratios, len(_KERNEL) // 2), _KERNEL / _KERNEL.sum(), "valid"
    )


def threshold(values: np.ndarray) -> float:
    """Compute the cutoff between two k-means clusters, with the lower centroid fixed at 0."""
    cutoff = values.max() / 2
    while (next_cutoff := values[values >= cutoff].mean() / 2) < cutoff:
        cutoff = next_cutoff
    return cutoff


def _is_menu(line: Line, is_dense: bool) -> bool:
    """Return whether a line is mostly links, excluding headlines and single links in high-density text."""
    return (
        2 * line.linked > len(line.text)
        and not line.is_headline
        and not (is_dense and line.tags <= 2)
    )


def _element_line_mask(n_lines: int, elements: list[Element]) -> np.ndarray:
    """Return a mask of length `n_lines` marking the lines covered by any of the elements."""
    depth_deltas = np.zeros(n_lines + 1, int)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _candidate_line_mask(page: LineReader, non_link_chars: np.ndarray) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to the declared content unless that is only a teaser.

    An element containing the headline, other lines and most of the text is treated as a page wrapper, even if it
    is labelled as boilerplate.
    """
    char_offsets = lengths_to_offsets(non_link_chars)
    headline_offsets = lengths_to_offsets([line.is_headline for line in page.lines])

    def is_page_wrapper(element: Element) -> bool:
        n_headlines = headline_offsets[element.end] - headline_offsets[element.start]
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.start])
            > char_offsets[-1]
        )
        return (
            element.tag in ("article", "div", "form", "main")
            and has_most_text
            and 0 < n_headlines < element.end - element.start
        )

    content_mask = ~_element_line_mask(
        len(page.lines),
        [element for element in page.furniture if not is_page_wrapper(element)],
    )
    declared_mask = content_mask & np.array(
        [line.container.content is not None for line in page.lines], bool
    )
    has_headline = (np.diff(headline_offsets) * non_link_chars) @ declared_mask > 0
    return (
        declared_mask
        if has_headline
        or 3 * non_link_chars @ declared_mask > non_link_chars @ content_mask
        else content_mask
    )


def _find_article_region(
    lines: list[Line], dense_indices: list[int], headline_idx: int | None
) -> np.ndarray:
    """Return the article's line mask, expanding from the group of similar elements with the most high-density text."""
    containers = list(map(_find_container, lines))
    headline_container = (
        None
        if headline_idx is None or containers[headline_idx].tag in _ROOT_TAGS
        else containers[headline_idx]
    )
    group_keys = [
        (
            (container.parent, container.tag, container.classes)
            if container.classes
            or container.tag == "section"
            or container.parent is headline_container
            else container
        )
        for container in containers
    ]
    char_counts = Counter()
    for i in dense_indices:
        char_counts[group_keys[i]] += len(lines[i].text) - lines[i].linked
    scores = char_counts.copy()
    if headline_idx is not None and headline_idx < dense_indices[-1]:
        scores[
            group_keys[dense_indices[bisect_right(dense_indices, headline_idx)]]
        ] *= _HEADLINE_BONUS
    best_key = max(scores, key=scores.get)
    best_indices = [i for i in dense_indices if group_keys[i] == best_key]
    region = _element_line_mask(
        len(lines),
        [
            container
            for container, key in zip(containers, group_keys)
            if key == best_key
        ],
    )
    if containers[best_indices[0]].tag in _ROOT_TAGS:
        region[: best_indices[0]] = region[best_indices[-1] + 1 :] = False
    has_headline = (
        headline_container and headline_container.end > best_indices[0]
    ) or (headline_idx is not None and region.argmax() - headline_idx <= _LEAD_LINES)
    if has_headline:
        region[headline_idx : best_indices[0]] = True
    article = containers[best_indices[0]]
    if article.tag == "article":
        return region

    # The article container must cover the headline, the selected element and the one with the most non-comment text.
    start = min(headline_idx, best_indices[0]) if has_headline else 0
    content_mask = region | ~_element_line_mask(
        len(lines), _find_unmarked_comments(lines, containers, best_indices[0])
    )
    candidate_indices = [i for i in dense_indices if i >= start and content_mask[i]]
    largest_group_line = max(
        candidate_indices, key=lambda i: char_counts[group_keys[i]]
    )
    if not has_headline and article.parent:
        article = article.parent.container
    while has_headline and article.start > start:
        article = article.parent.container
    while article.parent and not article.start <= largest_group_line < article.end:
        article = article.parent.container
    article_indices = [i for i in candidate_indices if article.start <= i < article.end]
    first, end = _find_line_span(containers, article_indices, best_indices)
    while first > article.start and lines[first - 1].is_heading:
        first -= 1
    first = start if has_headline else first
    # Comments come after an article, so keep comment-like lines within its text or inside one of its sections.
    content_mask |= _element_line_mask(
        len(lines),
        [containers[i] for i in article_indices if containers[i] is not article],
    )
    content_mask[: article_indices[-1]] = True
    region[first:end] = content_mask[first:end]
    return region


def _find_line_span(
    containers: list[Element], article_indices: list[int], best_indices: list[int]
) -> tuple[int, int]:
    """Return the line range spanned by the containers of `article_indices`. Root-level lines count only if adjacent."""
    elements = [
        containers[i] for i in article_indices if containers[i].tag not in _ROOT_TAGS
    ]
    first = min([best_indices[0], *(element.start for element in elements)])
    end = max([best_indices[-1] + 1, *(element.end for element in elements)])
    index_set = set(article_indices)
    while first - 1 in index_set:
        first -= 1
    while end in index_set:
        end += 1
    return first, end


def _find_unmarked_comments(
    lines: list[Line], containers: list[Element], article_line: int
) -> list[Element]:
    """Find unlabelled comments: similar elements that all start with a byline, in a wrapper outside the article."""

    def is_byline(line: Line) -> bool:
        return (
            len(line.text) <= _BYLINE_CHARS
            and not line.is_heading
            and not line.text.endswith((".", "!", "?"))
        )

    threads = defaultdict(list)
    for container in dict.fromkeys(containers):
        if (
            container.parent
            and container.tag != "tr"
            and not container.parent.start <= article_line < container.parent.end
        ):
            threads[
                container.parent.container, container.tag, container.classes
            ].append(container)
    threads_with_bylines = (
        thread
        for thread in threads.values()
        if all(is_byline(lines[entry.start]) for entry in thread)
    )
    return [
        entry for thread in threads_with_bylines if len(thread) > 1 for entry in thread
    ]


def _find_container(line: Line) -> Element:
    """Return the line's enclosing article, falling back to the nearest element that spans multiple lines."""
    element = line.container
    if element.content and element.content.tag == "article":
        return element.content
    while element.parent and element.end - element.start == 1:
        element = element.parent.container
    return element
