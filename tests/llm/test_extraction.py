"""Tests for main-text extraction from HTML. All pages defined here are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import content, create_df, values
from tillbook.llm import queries
from tillbook.llm.extraction import extract_main_text, extract_page_text

ARTICLE_LINES = [
    f"Paragraph {n} tells, at some length, what happened; then it says why. It ends here."
    for n in range(4)
]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in ARTICLE_LINES)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30)) + "</ul>"
)
COMMENT = "<div><b>Reader</b><p>Well, I think, for what it is worth, that this is wrong. Quite wrong, in fact.</div>"
COMMENTS = COMMENT * 4
MARKUP_PARTS = '< > </ <! <![ ]]> <? -- / p div a h1 script article &# ; x " ='.split()
PAGE_COLUMNS = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{MENU}</header><main><article>"
        f"<header><h1>Title</h1><p>By us, today.</header>{PARAGRAPHS}"
        f"<aside>{PARAGRAPHS}</aside><form><p>Sign up, now.</form></article></main><footer>{PARAGRAPHS}</footer>",
        '<div class="cookieNotice">We use cookies, sorry.</div>'
        '<div class="page has-sidebar"><div id="post"><h1>Title</h1>'
        f'{PARAGRAPHS}<div class="ad_300">{PARAGRAPHS}</div></div></div><div id="comments">{COMMENTS}</div>',
        f'<div class="a">{MENU}</div><div class="b"><div class="c">'
        f'<div><h1>Title</h1></div><div class="d">{PARAGRAPHS}</div>'
        f'{MENU}</div><div class="e">{COMMENTS}</div></div><div class="f">All rights reserved.</div>',
        f"<form><table><tr><td>{MENU}<td><h1>Title</h1>{PARAGRAPHS}<td>Buy now!</table></form>",
        f"<div>{MENU}</div><div>Welcome back</div><h2>Title</h2>{PARAGRAPHS}<div>© 2020, Example Ltd.</div>",
        f"<article><h1>Title</h1>{PARAGRAPHS}</article>"
        f'<section class="comments">{("<article>" + COMMENTS + "</article>") * 99}',
        f"<div>{MENU}</div><div class=a><h2>Title</h2>{PARAGRAPHS}<div class=b>{COMMENTS * 5}</div></div>",
    ],
    ids=[
        "semantic",
        "telling classes",
        "opaque classes",
        "layout table",
        "ratios alone",
        "long thread",
        "bare thread",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page).split("\n") == ["Title", *ARTICLE_LINES]


@pytest.mark.parametrize(
    "layout",
    [
        "<article><section><h1>Title</h1>{0}</section><section>{0}</section></article>",
        '<div class="x"><h1>Title</h1>{0}</div><div class="y">Buy now!</div><div class="x">{0}</div>',
        "<div><div><h1>Title</h1></div><div><div>{0}</div><div>{0}</div></div></div>",
    ],
)
def test_extracts_full_article_split_across_containers(layout):
    assert extract_page_text(layout.format(PARAGRAPHS)).split("\n") == [
        "Title",
        *ARTICLE_LINES,
        *ARTICLE_LINES,
    ]


def test_smoothing_keeps_short_article_blocks():
    blocks = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Quote</blockquote><table><tr><td>1<td>2</table><p>End"
    page = f"<div>Menu</div><div class=x>{PARAGRAPHS}{blocks}</div>"
    assert extract_page_text(page).split("\n") == [
        *ARTICLE_LINES,
        "Part",
        "one",
        "two",
        "Quote",
        "1",
        "2",
        "End",
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x1F600; &copy &am</p>", "a &lt; bé😀 © &am"),
        (
            "<P> one\n\t two<br>three&nbsp; <B>fo</B><a href=x>u</a>r </P>",
            "one two three four",
        ),
        (
            '<title>T</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p>z',
            "z",
        ),
        (
            '<p>a<span hidden>b</span><svg><text>c</text></svg><p style="display: none">d<p>e<select><option>f',
            "a\ne",
        ),
        ('<p title="a > b"><b>open<p>next</i></div> 1 < 2', "open\nnext 1 < 2"),
        ("<nav><a href=x>never closed</nav><p>text", "text"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{PARAGRAPHS}</nav><div>{MENU}</div>", ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@given(strategies.lists(strategies.sampled_from(MARKUP_PARTS)))
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extraction_returns_one_row_per_edge_case_row(spark):
    expected = {
        None: "",
        "": "",
        "<div>" * 50_000 + "deep": "deep",
        PARAGRAPHS * 5000: "\n".join(ARTICLE_LINES * 5000),
        f"<p>&#{'9' * 5000}; big": "� big",
    }
    pages_df = create_df(
        spark, [{"html": page} for page in [*expected, *expected]], PAGE_COLUMNS
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", F.lit(0))
    )
    assert content(extracted_df.select("html", "text")) == Counter(
        [*expected.items()] * 2
    )
    assert extract_main_text(create_df(spark, [], PAGE_COLUMNS)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_sample_table(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*?)(</article>|$)", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(queries.page_texts(spark, sample_dir)) == sorted(expected)
