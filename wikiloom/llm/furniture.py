"""Detect boilerplate in a web page, such as menus, adverts, forms and reader comments.

Nothing is removed here. Boilerplate text is only counted as markup in the text-to-tag ratios used
to extract the article.
"""

import re
from collections.abc import Iterable

import numpy as np

from wikiloom.llm.html_lines import BOILERPLATE_TAGS, HEADING_TAGS, Block, Line

# Words that identify boilerplate, and generic words that only describe position or content type.
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS.union("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search
    header masthead banner footer contentinfo sidebar aside complementary widget related
    cookie cookies consent notice alert dialog popup modal newsletter subscribe signup
    ad ads advert advertisement sponsor sponsored promo share sharing social
    """.split())
_GENERIC_NAME_WORDS = frozenset("""
    site page main top bottom left right side primary secondary inline inner user reader
    post posts article articles stories link links list item items text body buttons icons this
    box bar area block container wrap wrapper section panel slot unit thread form
    """.split())
_NAME_PARTS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")
# An author name followed by a verb such as "says" or a timestamp. A byline is not a sentence, so it
# must not end with a full stop.
_BYLINE = re.compile(
    r"""[^\W\d]\S*+(?:\ \S++){0,4}?\ (?:
        (?:says|said|writes|wrote|replied|commented)\b
        | (?:(?<=[,·|–—-]\ )|on\ |at\ )(?:today|yesterday|\d+[-/.:]\d|\w+\ \w+,?\ \d{4})
        | \w+\ \w+\ ago\b
    )(?:\S*+\ ){0,6}\S*+(?<![.!?])""",
    re.VERBOSE | re.IGNORECASE,
)


def detect_boilerplate_lines(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Return a boolean mask of the lines that are boilerplate.

    A keyword in a class or id is not sufficient on its own. The name must contain no other specific
    words, and the element must not be a section named after its heading or contain the article.
    """
    cum_text_chars = np.cumsum(
        [0, *(len(line.text) - line.link_chars for line in lines)]
    )
    candidates = [
        block
        for block in blocks
        if block.end > block.first and _is_marked_as_boilerplate(block, lines)
    ]
    in_boilerplate_tag = _line_coverage_mask(
        (b for b in candidates if b.tag in BOILERPLATE_TAGS - {"form"}), len(lines)
    )
    heading_indices = [
        n for n, line in enumerate(lines) if line.block.tag in HEADING_TAGS
    ]
    title_tag = min(
        (lines[n].block.tag for n in heading_indices if not in_boilerplate_tag[n]),
        default="h1",
    )
    cum_titles = np.cumsum(
        [0, *(line.block.tag in (title_tag, "h1") for line in lines)]
    )

    def contains_article(block: Block) -> bool:
        text_fraction = (cum_text_chars[block.end] - cum_text_chars[block.first]) / max(
            cum_text_chars[-1], 1
        )
        if cum_titles[block.end] > cum_titles[block.first]:
            return text_fraction > 1 / 3 and block.tag not in (
                "header",
                "aside",
                "nav",
                "footer",
            )
        return (
            text_fraction > 0.9
            and not cum_titles[-1]
            and not in_boilerplate_tag[block.first]
        )

    is_boilerplate = _line_coverage_mask(
        (block for block in candidates if not contains_article(block)), len(lines)
    )
    prose_indices = (
        n
        for n, line in enumerate(lines)
        if not is_boilerplate[n] and line.text[-1] in ".!?"
    )
    article_start = next(
        (n for n in prose_indices if cum_titles[n] or not cum_titles[-1]), len(lines)
    )
    containers = (
        block
        for block in blocks
        if block.first > article_start and block.end - block.first > 1
    )
    is_boilerplate |= _line_coverage_mask(
        (b for b in containers if _has_comment_byline(b, lines[b.first])), len(lines)
    )
    for i, line in enumerate(lines):
        is_boilerplate_heading = (
            line.block.tag in HEADING_TAGS and is_boilerplate[i + 1 : i + 2].any()
        )
        if (line.block.tag == "div" or is_boilerplate_heading) and not is_boilerplate[
            i
        ]:
            is_boilerplate[i] = _is_boilerplate_name(line.text)
    return is_boilerplate


def _is_marked_as_boilerplate(block: Block, lines: list[Line]) -> bool:
    if block.tag in BOILERPLATE_TAGS:
        return True
    if block.tag in HEADING_TAGS or block.tag in (
        "html",
        "body",
        "main",
        "pre",
        "td",
        "th",
    ):
        return False
    names = [name for name in block.names.split() if _is_boilerplate_name(name)]
    if names and (first_line := lines[block.first]).block.tag in HEADING_TAGS:
        heading_tokens = _tokenize_name(first_line.text) - _COMMENT_WORDS
        return not all(_tokenize_name(name) <= heading_tokens for name in names)
    return bool(names)


def _has_comment_byline(block: Block, first_line: Line) -> bool:
    """Return whether a block starts with the byline of a reader comment."""
    has_byline_tag = first_line.block.tag in ("div", "p", "li", "article")
    return (
        block.tag in ("div", "li", "article")
        and has_byline_tag
        and bool(_BYLINE.fullmatch(first_line.text))
    )


def _is_boilerplate_name(name: str) -> bool:
    specific_tokens = _tokenize_name(name) - _GENERIC_NAME_WORDS
    return bool(specific_tokens) and specific_tokens <= _BOILERPLATE_WORDS


def _tokenize_name(name: str) -> set[str]:
    return {part.lower() for part in _NAME_PARTS.findall(name)}


def _line_coverage_mask(blocks: Iterable[Block], num_lines: int) -> np.ndarray:
    coverage_diff = np.zeros(num_lines + 1, int)
    for block in blocks:
        coverage_diff[block.first] += 1
        coverage_diff[block.end] -= 1
    return np.cumsum(coverage_diff[:-1]) > 0
