"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio, while navigation has a low one. Per-line ratios are smoothed
with a Gaussian kernel so that short lines surrounded by content are retained, and two-means
clustering finds the threshold between content and boilerplate. Link text and elements marked up as
boilerplate do not count towards the text length.

Smoothing blurs article boundaries, which can drop the title or a short final paragraph. To
compensate, the content region with the most text is expanded to the bounds of its container.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.html_lines import (
    COMMENTS_CAPTION,
    BOILERPLATE_CAPTION,
    HEADINGS,
    TEXT_BLOCKS,
    Block,
    Line,
    parse_page,
)
from plumbline.llm.kernels import map_column, sanitize_text

#: Standard deviation of the Gaussian smoothing kernel, in lines.
SMOOTHING = 1.0

# Score multiplier for containers with a line in the _MAX_TITLE_DISTANCE lines starting at an <h1>.
_TITLE_BONUS = 4
_MAX_TITLE_DISTANCE = 3

# Minimum share of the page's text required to trust article markup that excludes the title.
_MIN_ARTICLE_SHARE = 0.1

# Line-count thresholds for classifying links as a menu and a captioned container as an advert.
_MIN_MENU_LINES = 3
_MAX_ADVERT_LINES = 3

# Minimum share of all lines for an element to count as spanning the page.
_PAGE_SHARE = 0.8

# Maximum length of a comment's byline (author and date), in characters.
_MAX_BYLINE_CHARS = 60

_PAGE_TAGS = ("", "html", "body")
_CAPTION_TAGS = HEADINGS | {"p", "div"}


def extract_main_text(pages_df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's full ``html``.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. Null, empty and boilerplate-only pages produce an empty string. Malformed
    or truncated markup is parsed on a best-effort basis.
    """

    def main_texts(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html, smoothing) for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", map_column(main_texts, sanitize_text("html"), "string")
    )


def extract_article(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_page(html)
    if not lines:
        return ""
    n_chars, n_link_chars, n_tags, is_title = np.array(
        [
            (len(line.text), line.link_chars, line.n_tags, line.block.tag == "h1")
            for line in lines
        ]
    ).T
    layout_containers = _find_layout_containers(lines, blocks)
    non_link_chars = n_chars - n_link_chars
    is_candidate = ~_detect_boilerplate_by_markup(
        lines, blocks, non_link_chars, is_title
    )
    is_candidate &= ~_detect_boilerplate_by_caption(
        lines, layout_containers, is_candidate, is_title
    )
    is_candidate &= ~_detect_unmarked_comments(lines, blocks, is_candidate)
    is_candidate = _restrict_to_marked_article(
        lines, is_candidate, non_link_chars, is_title
    )
    content_chars = non_link_chars * is_candidate
    if not content_chars.any():
        return ""

    # Use a log scale so that one very long paragraph does not make normal ones look like navigation.
    density = (
        gaussian_smooth(np.log1p(content_chars / np.maximum(n_tags, 1)), smoothing)
        * is_candidate
    )
    is_dense = density >= min(
        two_means_threshold(density), density[content_chars > 0].max()
    )

    is_link = np.fromiter(map(_is_link, lines), bool)
    title_indices = np.flatnonzero(is_title & is_candidate)
    containers = [
        line.block.article or container
        for line, container in zip(lines, layout_containers)
    ]
    region_mask = _find_main_region(
        lines, containers, content_chars * is_dense, title_indices, is_link
    )
    selected_mask = (
        region_mask & is_candidate & ~_detect_navigation(lines, is_link, is_dense)
    )
    return "\n".join(
        line.text for line, is_selected in zip(lines, selected_mask) if is_selected
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, using zero padding at both ends."""
    radius = int(3 * sigma)
    if not radius:
        return values
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, weights / weights.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises within-cluster variance.

    A zero is appended so that a page with no boilerplate still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_low = np.arange(1, len(sorted_values))
    prefix_sums = sorted_values.cumsum()
    n_high = len(sorted_values) - n_low
    mean_diff = (prefix_sums[-1] - prefix_sums[:-1]) / n_high - prefix_sums[:-1] / n_low
    return sorted_values[1 + np.argmax(n_low * n_high * mean_diff**2)]


def _detect_boilerplate_by_markup(
    lines: list[Line],
    blocks: list[Block],
    non_link_chars: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines in elements whose tag or attributes indicate boilerplate."""
    prefix_sums = np.zeros((len(lines) + 1, 3), np.int64)
    np.cumsum(
        np.array([non_link_chars, is_title, is_title & _article_markup_mask(lines)]).T,
        axis=0,
        out=prefix_sums[1:],
    )

    def is_article_wrapper(block: Block) -> bool:
        """Check for an article wrapper, such as a page-wide form or a ``sidebar-left`` layout."""
        block_chars, n_titles, n_marked_titles = (
            prefix_sums[block.end] - prefix_sums[block.first]
        )
        has_most_text = 2 * block_chars > prefix_sums[-1, 0]
        return (
            n_marked_titles > 0
            or has_most_text
            and (n_titles > 0 or is_page_form(block))
        )

    def is_page_form(block: Block) -> bool:
        """Check for a page-wide form containing an article, or a menu and multiple paragraphs."""
        if block.tag != "form" or block.end - block.first < _PAGE_SHARE * len(lines):
            return False
        block_lines = lines[block.first : block.end]
        n_links = sum(map(_is_link, block_lines))
        n_paragraphs = sum(
            line.block.tag == "p" and not _is_link(line) for line in block_lines
        )
        has_article = any(
            line.block.article is not block.article for line in block_lines
        )
        return has_article or n_links >= _MIN_MENU_LINES and n_paragraphs > 1

    def is_article_header(block: Block) -> bool:
        """Check for a header with the page's only title, directly followed by a sibling paragraph."""
        if (
            not block.is_header
            or block.end == len(lines)
            or block.parent.tag in _PAGE_TAGS
        ):
            return False
        next_block = lines[block.end].block
        has_sole_title = (
            prefix_sums[block.end, 1] - prefix_sums[block.first, 1]
            == prefix_sums[-1, 1]
            == 1
        )
        return (
            has_sole_title
            and next_block.tag == "p"
            and next_block.parent is block.parent
        )

    flagged_blocks = (block for block in blocks if block.is_furniture)
    boilerplate = (
        block
        for block in flagged_blocks
        if not (is_article_wrapper(block) or is_article_header(block))
    )
    return _block_line_mask(boilerplate, len(lines))


def _detect_boilerplate_by_caption(
    lines: list[Line],
    containers: list[Block],
    is_candidate: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Return a mask of captions like "Advertisement", their containers, and trailing comments.

    A heading followed by regular headings with the same signature is treated as part of the
    article rather than as a caption.
    """
    candidate_indices = np.flatnonzero(is_candidate & ~is_title)
    caption_indices = {idx for idx in candidate_indices if _is_caption(lines[idx])}
    if not caption_indices:
        return np.zeros(len(lines), bool)

    non_captions = [
        (idx, lines[idx].block)
        for idx in candidate_indices
        if idx not in caption_indices
    ]
    last_idx_by_signature = {
        _block_signature(block): idx for idx, block in non_captions
    }
    text_start_by_container = {
        containers[idx]: idx
        for idx, block in reversed(non_captions)
        if block.tag == "p"
    }
    cumulative_titles = np.cumsum(is_title & is_candidate)

    def find_span_end(idx: int) -> int:
        line, container = lines[idx], containers[idx]
        if line.block.tag not in HEADINGS:
            extends_to_end = (
                idx == container.first and container.end - idx <= _MAX_ADVERT_LINES
            )
        elif last_idx_by_signature.get(_block_signature(line.block), -1) > idx:
            return idx
        else:
            follows_text = text_start_by_container.get(container, idx) < idx
            starts_comments = follows_text and COMMENTS_CAPTION.fullmatch(line.text)
            extends_to_end = idx == container.first or starts_comments
        is_above_title = cumulative_titles[container.end - 1] > cumulative_titles[idx]
        return container.end if extends_to_end and not is_above_title else idx + 1

    return _span_line_mask(
        ((idx, find_span_end(idx)) for idx in caption_indices), len(lines)
    )


def _detect_unmarked_comments(
    lines: list[Line], blocks: list[Block], is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask of comment threads that follow the text, detected by their structure.

    A thread is a run of same-class sibling divs at the end of their parent, each with a linked
    byline followed by a message. List items and containers that start with a heading are not
    flagged, because articles use those for their own entries.
    """
    paragraph_indices = (
        idx for idx in np.flatnonzero(is_candidate) if lines[idx].block.tag == "p"
    )
    text_start = next(paragraph_indices, len(lines))
    sibling_groups: dict[tuple, list[Block]] = {}
    for block in blocks:
        if block.tag == "div" and block.end - block.first > 1 and not block.article:
            sibling_groups.setdefault((block.parent, block.css_class), []).append(block)

    def is_comment(block: Block) -> bool:
        byline = lines[block.first]
        message = lines[block.first + 1]
        has_byline = byline.link_chars > 0 and len(byline.text) <= _MAX_BYLINE_CHARS
        return (
            has_byline and byline.block.tag not in TEXT_BLOCKS and not _is_link(message)
        )

    thread_spans = (
        (siblings[0].first, siblings[-1].end)
        for (parent, _), siblings in sibling_groups.items()
        if len(siblings) > 1
        and text_start < siblings[0].first
        and all(map(is_comment, siblings))
        if all(
            prev_block.end == next_block.first
            for prev_block, next_block in pairwise(siblings)
        )
        if not is_candidate[siblings[-1].end : parent.end].any()
    )
    return _span_line_mask(thread_spans, len(lines))


def _restrict_to_marked_article(
    lines: list[Line],
    is_candidate: np.ndarray,
    non_link_chars: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Restrict ``is_candidate`` to lines in article or main markup, if that markup is reliable."""
    is_marked = is_candidate & _article_markup_mask(lines)
    is_reliable = is_title[is_marked].any() or not is_title[is_candidate].any()
    if not is_reliable:
        # Multiple article elements without any heading are treated as comments.
        marked_blocks = [lines[idx].block for idx in np.flatnonzero(is_marked)]
        is_single_article = len({block.article for block in marked_blocks}) == 1
        has_heading = any(block.tag in HEADINGS for block in marked_blocks)
        has_enough_text = (
            non_link_chars[is_marked].sum()
            >= _MIN_ARTICLE_SHARE * non_link_chars[is_candidate].sum()
        )
        is_reliable = has_enough_text and (is_single_article or has_heading)
    return (
        is_marked if non_link_chars[is_marked].any() and is_reliable else is_candidate
    )


def _find_main_region(
    lines: list[Line],
    containers: list[Block],
    content_chars: np.ndarray,
    title_indices: np.ndarray,
    is_link: np.ndarray,
) -> np.ndarray:
    """Return a line mask for the highest-scoring container, its related sections and its title."""
    dense_indices = np.flatnonzero(content_chars)
    chars_by_container: Counter[Block] = Counter()
    for idx in dense_indices:
        chars_by_container[containers[idx]] += content_chars[idx]
    title_containers = {
        block
        for idx in title_indices
        for block in containers[idx : idx + _MAX_TITLE_DISTANCE]
    }
    main_block = max(
        chars_by_container,
        key=lambda block: chars_by_container[block]
        * (_TITLE_BONUS if block in title_containers else 1),
    )
    if main_block.article or main_block.tag == "main":
        return _block_line_mask([main_block], len(lines))

    # An article may be split across sibling sections with the same signature.
    sections = {main_block}
    if main_block.css_class or main_block.tag == "section":
        siblings = (
            block for block in chars_by_container if block.parent is main_block.parent
        )
        sections |= {
            block
            for block in siblings
            if _block_signature(block) == _block_signature(main_block)
        }
    if main_block.parent and main_block.parent.tag not in _PAGE_TAGS:
        if any(containers[idx] is main_block.parent for idx in title_indices):
            sections |= _find_text_siblings(
                main_block, chars_by_container, lines, containers, is_link
            )
    region_mask = _block_line_mask(sections, len(lines))

    # Extend past the dense lines only to text blocks and lines that share a dense line's signature.
    dense_signatures = {
        _block_signature(lines[idx].block) for idx in dense_indices if region_mask[idx]
    }

    def is_content_line(idx: int) -> bool:
        block = lines[idx].block
        container = containers[idx]
        if container in sections:
            return (
                block.tag in TEXT_BLOCKS or _block_signature(block) in dense_signatures
            )
        return container.tag == "section" and container in chars_by_container

    content_indices = list(filter(is_content_line, np.flatnonzero(region_mask)))
    region_mask[: content_indices[0]] = region_mask[content_indices[-1] + 1 :] = False

    # Include a title above the container unless a menu separates them. If the container has its
    # own heading, a linked title above it is treated as the site name.
    start = content_indices[0]
    preceding_titles = title_indices[title_indices < start]
    has_heading = lines[start].block.tag in HEADINGS
    if region_mask[title_indices].any():
        return region_mask
    if len(preceding_titles) and not (has_heading and is_link[preceding_titles[-1]]):
        header_span = slice(preceding_titles[-1], start)
        region_mask[header_span] = is_link[header_span].sum() < _MIN_MENU_LINES
    if start and not has_heading and containers[start - 1] is main_block.parent:
        region_mask[start - 1] |= lines[start - 1].block.tag in HEADINGS
    return region_mask


def _find_text_siblings(
    main_block: Block,
    candidates: Iterable[Block],
    lines: list[Line],
    containers: list[Block],
    is_link: np.ndarray,
) -> set[Block]:
    """Return paragraph-only siblings of ``main_block`` (no links, nested containers or bylines)."""

    def has_only_paragraphs(block: Block) -> bool:
        return all(
            lines[idx].block.tag == "p"
            and containers[idx] is block
            and not is_link[idx]
            for idx in range(block.first, block.end)
        )

    return {
        block
        for block in candidates
        if block.parent is main_block.parent and has_only_paragraphs(block)
    }


def _find_layout_containers(lines: list[Line], blocks: list[Block]) -> list[Block]:
    """Return each line's nearest enclosing layout element that spans multiple lines."""
    container_by_block = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        is_layout = block.tag not in TEXT_BLOCKS and block.end - block.first > 1
        container_by_block[block] = (
            block if is_layout else container_by_block[block.parent]
        )
    return [container_by_block[line.block] for line in lines]


def _detect_navigation(
    lines: list[Line], is_link: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Return a mask of link-heavy lines, except sentences, titles and isolated links in content."""
    is_navigation = is_link.copy()
    for idx in np.flatnonzero(is_link):
        line = lines[idx]
        is_isolated = is_link[max(idx - 1, 0) : idx + 2].sum() == 1
        is_sentence = line.block.tag == "p" and 5 * line.link_chars < 4 * len(line.text)
        is_in_content = is_dense[idx] and line.block.tag in TEXT_BLOCKS
        if line.block.tag == "h1" or is_sentence:
            is_navigation[idx] = False
        elif is_isolated and (is_in_content or line.block.tag in HEADINGS):
            is_navigation[idx] = False
    return is_navigation


def _block_signature(block: Block) -> tuple:
    return block.depth, block.tag, block.css_class


def _is_link(line: Line) -> bool:
    return 2 * line.link_chars > len(line.text)


def _is_caption(line: Line) -> bool:
    return line.block.tag in _CAPTION_TAGS and bool(
        BOILERPLATE_CAPTION.fullmatch(line.text)
    )


def _article_markup_mask(lines: list[Line]) -> np.ndarray:
    return np.array([bool(line.block.article or line.block.in_main) for line in lines])


def _block_line_mask(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    return _span_line_mask(((block.first, block.end) for block in blocks), n_lines)


def _span_line_mask(spans: Iterable[tuple[int, int]], n_lines: int) -> np.ndarray:
    depth_deltas = np.zeros(n_lines + 1, np.int64)
    for start, end in spans:
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
    return depth_deltas.cumsum()[:-1] > 0
