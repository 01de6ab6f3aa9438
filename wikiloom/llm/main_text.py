"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Article content has a high text-to-tag ratio, while the surrounding boilerplate has a low one. The
ratio is computed per line, counting link text and boilerplate text as markup. The ratios are then
smoothed with a Gaussian kernel along an axis where lines of the same element share a position, so
that a short line is classified with its neighboring paragraphs and regions end at element
boundaries. K-means clustering (k=2) finds a per-page threshold, and the lines above it form the
content regions. The article is the largest region plus any others in the same element.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from wikiloom.llm.arrays import Texts, apply_text_udf
from wikiloom.llm.furniture import detect_boilerplate_lines
from wikiloom.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAG_WEIGHT,
    SECTION_TAGS,
    Block,
    Line,
    parse_page,
)

# Expand from the densest section until the article includes the headline or this share of content.
_MIN_ARTICLE_SHARE = 0.6
# Score multiplier for sections that contain a headline, used when choosing the densest section.
_HEADLINE_WEIGHT = 3
# Cap on characters per tag; higher ratios are no stronger evidence of prose.
_MAX_DENSITY = 64
# Smoothing weights each position by its estimated HTML source length, up to a cap.
_TAG_CHARS, _HEAVIEST = 16, 200
# Kernel radius in standard deviations.
_KERNEL_RADIUS_SIGMAS = 3


def extract_main_text(pages: DataFrame, sigma: float = 0.5) -> DataFrame:
    """Replace ``html`` with the article's ``text`` and its ``n_chars``, without a shuffle.

    Blocks are joined with a newline, and whitespace within them is collapsed to a single space.
    Null or empty pages, and pages with no article, produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Existing ``text`` and ``n_chars`` columns are overwritten.
    ``sigma`` is measured in sections.

    Pages are never truncated. Duplicate rows are preserved, and empty input produces empty output.
    """

    def extract_batch(batch: Texts) -> pa.Array:
        return pa.array(
            [main_text(html, sigma) for html in batch.strings.to_pylist()], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", "html")
    ).drop("html")
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str, sigma: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_page(html)
    if not lines:
        return ""
    section_by_block: dict[Block, Block] = {}
    for block in blocks:
        section_by_block[block] = (
            block if _is_section(block) else section_by_block[block.parent]
        )
    sections = [section_by_block[line.block] for line in lines]
    char_counts = np.array(
        [_count_prose_chars(line) for line in lines]
    ) * ~detect_boilerplate_lines(lines, blocks)
    tag_counts = np.maximum([line.tags for line in lines], PROSE_TAG_WEIGHT)
    density = _smooth_ratios(char_counts / tag_counts, tag_counts, sections, sigma)
    article_indices = _find_main_region(
        lines, blocks, sections, density >= threshold(density)
    )
    return "\n".join(lines[i].text for i in article_indices)


def gaussian_smooth(
    values: np.ndarray, sigma: float, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Apply weighted Gaussian smoothing, renormalizing the kernel at the array boundaries."""
    radius = _kernel_radius(sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weight_sums = np.convolve(np.ones(len(values)) * weights, kernel)
    return (np.convolve(values * weights, kernel) / np.maximum(weight_sums, 1e-12))[
        radius:-radius
    ]


def threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the best 2-means split with the lower centroid at 0."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[np.argmax(explained_sum_squares)] if descending[0] > 0 else np.inf


def _count_prose_chars(line: Line) -> int:
    """Count a line's prose characters, discounting link text.

    Link text counts half in paragraphs and headings. Elsewhere it is excluded, and a line that is
    mostly links counts as zero.
    """
    if line.block.tag in HEADING_TAGS or line.block.tag == "p":
        return len(line.text) - line.link_chars // 2
    return (
        len(line.text) - line.link_chars
        if line.link_chars < 0.7 * len(line.text)
        else 0
    )


def _smooth_ratios(
    ratios: np.ndarray, tag_counts: np.ndarray, sections: list[Block], sigma: float
) -> np.ndarray:
    """Smooth the text-to-tag ratios across sections.

    Adjacent sections are one step apart. Markup-only lines are placed beyond the kernel radius so
    that they are not averaged with text lines.
    """
    steps = np.array(
        [previous is not current for previous, current in pairwise(sections)], int
    )
    steps[np.diff(ratios > 0)] = _kernel_radius(sigma) + 1
    positions = np.append(0, steps.cumsum())
    tag_totals = np.bincount(positions, tag_counts)
    char_totals = np.bincount(positions, ratios * tag_counts)
    log_density = np.log1p(
        np.minimum(char_totals / np.maximum(tag_totals, PROSE_TAG_WEIGHT), _MAX_DENSITY)
    )
    return gaussian_smooth(
        log_density, sigma, np.minimum(char_totals + _TAG_CHARS * tag_totals, _HEAVIEST)
    )[positions]


def _kernel_radius(sigma: float) -> int:
    return max(round(_KERNEL_RADIUS_SIGMAS * sigma), 1)


def _find_main_region(
    lines: list[Line],
    blocks: list[Block],
    sections: list[Block],
    is_content: np.ndarray,
) -> list[int]:
    """Return the headline and content line indices of the element with the largest region."""
    content_lengths = np.array([len(line.text) for line in lines]) * is_content
    section_chars: Counter[Block] = Counter()
    for i in np.flatnonzero(is_content):
        section_chars[sections[i]] += content_lengths[i]
    if not section_chars:
        return []
    headline_indices = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
    headline_sections = {sections[i] for i in headline_indices}
    main_section = max(
        section_chars,
        key=lambda s: section_chars[s]
        * (_HEADLINE_WEIGHT if s in headline_sections else 1),
    )
    article_blocks = _find_article_blocks(
        main_section,
        headline_sections,
        blocks,
        np.append(0, np.cumsum(content_lengths)),
    )
    content_indices = [
        i
        for block in article_blocks
        for i in range(block.first, block.end)
        if is_content[i]
    ]
    # The headline may be inside the article's header or on the line just before the article.
    start = article_blocks[0].first
    is_whole_page = article_blocks[0].tag in ("html", "body")
    outside_header = {
        i: lines[i].block.parent.tag != "header" for i in headline_indices
    }
    candidates = [
        i
        for i in headline_indices
        if content_indices and start - outside_header[i] <= i < content_indices[0]
    ]
    if (
        candidates
        and set(headline_indices).isdisjoint(content_indices)
        and (outside_header[candidates[-1]] or not is_whole_page)
    ):
        return [candidates[-1], *content_indices]
    return content_indices


def _find_article_blocks(
    main_section: Block,
    headline_sections: set[Block],
    blocks: list[Block],
    cumulative_chars: np.ndarray,
) -> list[Block]:
    """Return the article's container element, plus matching siblings if it spans several."""
    for block in _self_and_ancestors(main_section):
        if block.tag == "article":
            return [block]
    for container in _self_and_ancestors(main_section):
        content_chars = (
            cumulative_chars[container.end] - cumulative_chars[container.first]
        )
        if (
            container in headline_sections
            or content_chars >= _MIN_ARTICLE_SHARE * cumulative_chars[-1]
        ):
            break
    if container.tag != "section" and (
        container in headline_sections or not container.css_class
    ):
        return [container]
    if container.parent in headline_sections and container.parent.tag not in (
        "html",
        "body",
    ):
        return [container.parent]
    return [
        block
        for block in blocks
        if _block_signature(block) == _block_signature(container)
    ]


def _block_signature(block: Block) -> tuple:
    return block.parent, block.tag, block.css_class


def _is_section(block: Block) -> bool:
    """Return whether a block groups lines. A single-line wrapper counts as that line's markup."""
    if block.parent is None or block.tag in ("article", "main"):
        return True
    return block.tag in SECTION_TAGS and block.end - block.first > 1


def _self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent
