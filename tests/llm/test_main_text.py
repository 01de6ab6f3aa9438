"""Tests for main text extraction. All HTML pages, including malformed ones, are synthetic."""

import re
import time

import numpy as np
import pytest

from tests.llm.support import clean_text
from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from wikiloom.llm.main_text import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    threshold,
)

LONG_PARAGRAPHS = [clean_text(seed, 4).replace("\n", " ") for seed in range(6)]
BLOCKS = [
    "A headline",
    LONG_PARAGRAPHS[0],
    "Short.",
    LONG_PARAGRAPHS[1],
    "A subheading",
    LONG_PARAGRAPHS[2],
    "End.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
COMMENT = f"<div><div><b>Reader</b>, today</div><p>{LONG_PARAGRAPHS[4]}</p></div>"
WIDGET = "<div>" + "<div><img><span>12</span><span>°C</span></div>" * 5 + "</div>"
HEAD = '<head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>'

LAYOUTS = {
    "semantic": f"""{HEAD}<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <div class="ad">{LONG_PARAGRAPHS[3]}</div><article>{ARTICLE}</article>
        <aside><p>{LONG_PARAGRAPHS[4]}</p></aside><footer>{LONG_PARAGRAPHS[5]}</footer>""",
    "density alone": f"""<body><div>{LINKS}</div><div><span>Buy now</span></div>
        <div>{ARTICLE}</div><div>{LINKS}<p>All about us.</p></div>""",
    "named parts": f"""<div id="cookieBar"><p>{LONG_PARAGRAPHS[3]}</p></div><div class="page has-sidebar">
        <div class="post">{ARTICLE}<div class="share">Share this</div><form>Sign up</form></div>
        <div id="comments"><h3>Replies</h3>{f"<div><p>{LONG_PARAGRAPHS[4]}</p></div>" * 9}</div></div>""",
    "undeclared comments that outweigh it": f"<div>{ARTICLE}</div><div>{COMMENT * 9}</div>",
    "undeclared comments within it": f"<article>{ARTICLE}<div>{COMMENT * 2}</div></article>",
    "an undeclared label": "<div>{}<div>Advertisement</div><h2>{}".format(
        *ARTICLE.split("<h2>")
    ),
    "boxes for paragraphs": f"{LINKS}<div>{ARTICLE.replace('p>', 'div>')}</div>",
    "breaks for paragraphs": f"{LINKS}<div>{re.sub('</?p>', '<br>', ARTICLE)}</div>",
    "sections": "<div>{}</h1><section>{}</section><section><h2>{}</section></div>{}".format(
        *re.split("</h1>|<h2>", ARTICLE), LINKS
    ),
    "a form around everything": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Imprint</table>",
    "a header in the article": "<article><header>{}</h1><p>By us</p></header>{}</article>".format(
        *ARTICLE.split("</h1>")
    ),
    "the headline above": "{}<div>{}</h1><div>{}</div></div>".format(
        LINKS, *ARTICLE.split("</h1>")
    ),
    "unclosed tags": f"<nav>{LINKS}</nav><article>{ARTICLE.replace('</p>', '<b><br>')}",
    "hidden parts": f'<main>{ARTICLE}<p hidden>No</p><p style="display: none">No</p><!-- <p>No -->',
    "links in the article": f"<article>{ARTICLE}{LINKS}</article>",
    "one undeclared comment within it": f"<article>{ARTICLE}{COMMENT}</article>",
    "an undeclared widget within it": "<article>{0}{2}<h2>{1}".format(
        *ARTICLE.split("<h2>"), WIDGET
    ),
    "no element around it": f"{WIDGET}{ARTICLE}{WIDGET}{WIDGET}",
    "a lesser headline in a wrapper": '{}<div class="content-sidebar-wrap">{}</div>'.format(
        LINKS, ARTICLE.replace("h1", "h2")
    ),
    "a lesser headline in a form": f"<form>{LINKS}<div>{ARTICLE.replace('h1', 'h2')}</div></form>",
}
ARTICLE_FRAGMENTS = [
    *(
        f'<section id="{name}"><h2>{title}</h2><p>{LONG_PARAGRAPHS[3]}</p></section>'
        for name, title in (
            ("binary-search", "How"),
            ("related-work", "Who"),
            ("search", "Search"),
        )
    ),
    '<p>The <span class="share-price">42 dollar</span> <span class="ad">offer</span></p>',
    f"<div><table>{'<tr><td>1</td><td>ab</td></tr>' * 200}</table></div>",
    f"<div><div>Step 1</div><p>{LONG_PARAGRAPHS[3]}</p></div><div><div>Step 2</div><p>{LONG_PARAGRAPHS[4]}</p></div>",
    "".join(f"<div><p><b>Step {n}</b></p><p>Boil water.</p></div>" for n in range(6)),
    f"<div><div>3 May 2021</div><p>{LONG_PARAGRAPHS[3]}</p></div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_disabling_threshold_retains_boilerplate(monkeypatch):
    monkeypatch.setattr("wikiloom.llm.main_text.threshold", lambda values: -np.inf)
    failed_layouts = {
        name for name, html in LAYOUTS.items() if main_text(html).split("\n") != BLOCKS
    }
    assert {
        "an undeclared widget within it",
        "no element around it",
        "named parts",
    } < failed_layouts


@pytest.mark.parametrize("part", ARTICLE_FRAGMENTS, ids=range(len(ARTICLE_FRAGMENTS)))
@pytest.mark.parametrize(
    "around", ["", f"<nav>{LINKS}</nav>"], ids=["bare", "with menus"]
)
def test_keeps_article_content_with_boilerplate_like_attributes_or_short_lines(
    around, part
):
    block_html = re.sub(r"</?(span|b)\b[^>]*>", "", part)
    expected = [*BLOCKS, *filter(None, re.split("<[^>]*>", block_html))]
    assert (
        main_text(f"{around}<article>{ARTICLE}{part}</article>{around}").split("\n")
        == expected
    )


def test_keeps_lists_tables_quotes_and_code():
    fragments = """<ul><li>one<li>two</ul><table><tr><th>k<td>v</table><blockquote><p>q</blockquote>
        <pre><code>x <span class="comment"># why</span></code></pre>"""
    text = main_text(f"<nav>{LINKS}</nav><div>{ARTICLE}{fragments}</div>")
    assert text.split("\n") == [*BLOCKS, "one", "two", "k", "v", "q", "x # why"]


def test_gaussian_smooth_and_threshold():
    assert gaussian_smooth(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert threshold(np.array([5.0, 0.1, 4.0, 0.3, 6.0])) == 4
    assert threshold(np.array([5.0, 5.1, 5.2])) == 5


def test_returns_one_row_per_page_without_shuffle(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("plain text", "plain text"),
        (
            "<p> un<b>believ</b>able \n\t&amp;lt; &#x1F6A7;&nbsp;&copy </p>",
            "unbelievable &lt; 🚧 ©",
        ),
        (f"<p>&#{'9' * 5000};</div></p></p><![bogus <a", "\N{REPLACEMENT CHARACTER}"),
    ]
    pages_df = create_df(
        spark, "page_id long, html string", [(n, c[0]) for n, c in enumerate(cases)]
    )
    extracted_df = extract_main_text(pages_df)
    assert collect_sorted_tuples(extracted_df) == [
        (n, text, len(text)) for n, (_, text) in enumerate(cases)
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_extracts_large_deeply_nested_page_without_truncation():
    start_time = time.monotonic()
    text = main_text("<div>" * 20_000 + f"<p>{LONG_PARAGRAPHS[0]}</i>" * 20_000)
    assert text.split("\n") == [LONG_PARAGRAPHS[0]] * 20_000
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<![", "</", "<?", '<a b="', "&#"])
def test_parses_unterminated_markup_in_linear_time(opening):
    start_time = time.monotonic()
    assert main_text(f"<p>{LONG_PARAGRAPHS[0]}</p>{opening * 100_000}").startswith(
        LONG_PARAGRAPHS[0]
    )
    assert time.monotonic() - start_time < 10
