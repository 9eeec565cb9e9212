"""Tests for extracting the main text from HTML. All pages are synthetic."""

import re
from html import unescape
from time import process_time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namewatch.llm import queries
from namewatch.llm.html_text import extract_main_text, main_text, smooth, threshold
from tests.llm.corpus import run_corpus_sql, generate_text, with_clashing_columns
from tests.support.builders import make_df, rows

PARAGRAPHS = [
    generate_text("first", 60),
    "Short.",
    generate_text("second", 45),
    "The end.",
]
ARTICLE_TEXT = " ".join(["Headline", *PARAGRAPHS])
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = f"<h1>Headline</h1>{BODY_HTML}"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a></li>" for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(('remark', n), 50)}</p></div>"
    for n in range(5)
)
BLURB = generate_text("blurb", 25)
FRAGMENTS = [
    *"<div> </div> <p> </p> <h1> <nav> </nav> <main> <article> <!-- <![ < & text".split(),
    "<a href>",
]

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Headline</h1></header>{BODY_HTML}"
        f"<aside>{BLURB}</aside><footer>tags</footer></article><section id='comments'><article>{COMMENTS_HTML}</article>"
        f"</section></main><footer>{BLURB}</footer>"
    ),
    "class names": (
        f"<div class='cookieBanner'>{BLURB}</div><div id='site-header'>{BLURB}</div><div class='page has-sidebar'>"
        f"<div class='post'>{ARTICLE_HTML}<div class='ad_slot'>{BLURB}</div></div></div><div id='footer'>{BLURB}</div>"
    ),
    "no hints": (
        f"<div>{LINKS_HTML}</div><div>{BLURB}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div>"
        f"<div>{COMMENTS_HTML}</div></div><div>{BLURB}</div>"
    ),
    "headline beside the body": (
        f"<div class='x1'>{LINKS_HTML}</div><div class='x2'><h1>Headline</h1><div class='x3'>{BODY_HTML}</div>"
        f"<div class='x4'>{COMMENTS_HTML}</div></div>"
    ),
    "paragraphs as divisions": (
        f"<div>{LINKS_HTML}</div><div><h1>Headline</h1>{BODY_HTML.replace('p>', 'div>')}{LINKS_HTML}</div><div>{BLURB}</div>"
    ),
    "sections": (
        f"<div>{BLURB}</div><main><h1>Headline</h1><section><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</section>"
        f"<section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</section></main>"
    ),
    "table": (
        f"<table><tr><td>{LINKS_HTML}<td><h1>Headline</h1>{'<br><br>'.join(PARAGRAPHS)}<td>{BLURB}"
        f"<tr><td colspan=3>{BLURB}</table>"
    ),
    "one form around all": f"<form>{LINKS_HTML}<div>{ARTICLE_HTML}</div></form><form>{BLURB}<button>Send</button></form>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div><article><h2>Next</h2>{BLURB}</article></div>",
    "wrapper without a headline": f"<div class='sidebar-wrap'><main><h2>Headline</h2>{BODY_HTML}</main>{BLURB}</div>",
    "subjects as classes": f"<article class='post category-social tag-cookies'><h2>Headline</h2>{BODY_HTML}</article>",
    "link left open": f"<article><h1>Headline</h1><p>{PARAGRAPHS[0]}<a href='/'><p>{'<p>'.join(PARAGRAPHS[1:])}",
    "jump target left open": f"<article><a name='top'>{ARTICLE_HTML}</article>",
    "notice left open": f"<article><h1>Headline</h1><p class='notice'><b class='red'>{BLURB}{BODY_HTML}</article>",
    "inline adverts": f"<article>{ARTICLE_HTML}<a class='ad' href='/'>{BLURB}</a><page-ad><p>{BLURB}</page-ad></article>",
    "comments as microdata": f"<article>{ARTICLE_HTML}<div itemprop='comment'>{COMMENTS_HTML}</div></article>",
    "bare body": f"{LINKS_HTML}{ARTICLE_HTML}<hr>{LINKS_HTML}<div><a href='/'>Home</a> 2025</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f"<head><title>{BLURB}</title><style>p {{}}</style><script>let p = '</p>{BLURB}'</script></head>"
    assert (
        main_text(
            f"<!DOCTYPE html><html>{head}<body class='no-sidebar'>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>Headline</h1><div class=intro>{intro}</div><div class=text>{text}</div>",
        "<div><h1>Headline</h1><div class=intro>{intro}</div><div class=text>{text}</div></div><div>{blurb}</div>",
        "<div><div class=intro><h1>Headline</h1>{intro}</div><div class=text>{text}</div></div>",
        "<div><h2>Headline</h2><div class=intro>{intro}</div><div class=text>{text}</div></div>",
        "<main><h1>Headline</h1>{intro}<div class=ad>{blurb}</div>{links}<div><div>{text}</div></div></main>",
        "<div><h1>Headline</h1><div class=intro>{intro}</div><div class=text>{text}</div><div>{remarks}</div></div>",
    ],
)
@pytest.mark.parametrize("count", [3, 12])
def test_extracts_full_article_split_across_dissimilar_elements(layout, count):
    paragraphs = [generate_text(seed, 40) for seed in range(2 + count)]
    intro, text = (
        "".join(f"<p>{paragraph}</p>" for paragraph in part)
        for part in (paragraphs[:2], paragraphs[2:])
    )
    page = layout.format(
        intro=intro, text=text, blurb=BLURB, links=LINKS_HTML, remarks=COMMENTS_HTML
    )
    assert main_text(f"<body>{LINKS_HTML}{page}<footer>{BLURB}</footer>") == " ".join(
        ["Headline", *paragraphs]
    )


@pytest.mark.parametrize(
    "rest",
    [
        "<div class=text>{body}{boxes}</div>",
        "{boxes}<div class=text>{body}</div>",
        "<div class=text>{body}</div>{table}",
    ],
)
def test_boxes_and_tables_in_split_article_are_not_classified_as_comments(rest):
    boxes = "".join(
        f"<div><b>Fact {n}</b><p>{generate_text(n, 20)}</p></div>" for n in range(3)
    )
    table = "".join(f"<tr><td>Row {n}<td>{generate_text(n, 20)}" for n in range(3))
    rest = rest.format(
        body=BODY_HTML, boxes=f"<div>{boxes}</div>", table=f"<table>{table}</table>"
    )
    page = f"<div><h1>Headline</h1><div class=intro>{BODY_HTML}</div>{rest}</div>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;&amp;amp;</p>",
            "a&b <p> é😀 &amp;",
        ),
        (
            "<p> in<b>li</b>ne \n\t <a href=x>link</a>s<br>next<!-- note --></p>",
            "inline links next",
        ),
        (
            "<article><p>seen<span hidden>not</span><p style='display: none'>nor<p><i>open</article>out",
            "seen open",
        ),
        (
            "<article><table><tr><td>1<td>2</table><ul><li>x<li>y</ul></article>",
            "1 2 x y",
        ),
        ("plain <![odd]>text", "plain text"),
        ("<p>cut off <a href='/nex", "cut off"),
        ("<p>cut off <!-- a note", "cut off"),
        ("<p>1 < 2 &amp", "1 < 2 &"),
        ("<p>seen<noframes><p>not</noframes><datalist><option>nor</datalist>", "seen"),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
        (f"<nav>{LINKS_HTML}</nav><footer>{BLURB}</footer>", ""),
    ],
)
def test_converts_markup_to_plain_text(html, text):
    assert main_text(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "</", "<!--", "<?", "<!["])
def test_parses_unterminated_markup_in_linear_time(opening):
    start_time = process_time()
    assert (
        main_text(f"<article>{ARTICLE_HTML}</article>{opening * 200_000}")
        == ARTICLE_TEXT
    )
    assert process_time() - start_time < 10


def test_smoothing_keeps_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([0.5, 0, 0, 0, 6, 0.5, 6, 0, 0, 0, 2, 0]))
    assert list(np.flatnonzero(smoothed >= threshold(smoothed))[1:-1]) == [4, 5, 6]


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in run_corpus_sql("FROM pages ORDER BY page_id", sample_dir).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_texts(spark, sample_dir)) == expected


def test_extracts_text_from_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    edge_cases = [
        (None, "<p>no id", "no id"),
        (1, None, ""),
        (2, "", ""),
        (2, "", ""),
        (3, "<div>" * 50_000 + long_text, long_text),
    ]
    pages = with_clashing_columns(
        make_df(
            spark,
            "page_id bigint, html string, text int",
            [row[:2] for row in edge_cases],
        )
    )
    assert rows(extract_main_text(pages), "page_id", "text", "key") == [
        (n, text, "mine") for n, _, text in edge_cases
    ]
    assert extract_main_text(pages.limit(0)).count() == 0
