"""Test that article text is extracted exactly from synthetic HTML pages with various layouts."""

import pytest
from pyspark.sql import functions as F

from linemill.llm import queries
from linemill.llm.corpus import load_corpus_table
from linemill.llm.html_text import find_dense_runs, extract_main_text
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    LONG_TEXT,
    assert_passed_through,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
)

TEXT_BLOCKS = [
    "A headline",
    generate_text(50, 1),
    "Short.",
    generate_text(40, 2),
    "The end.",
]
ARTICLE_TEXT = "\n".join(TEXT_BLOCKS)
HEADLINE = f"<h1>{TEXT_BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in TEXT_BLOCKS[1:]]
BODY_HTML = HEADLINE + "".join(PARAGRAPHS)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(3, i)}</a>' for i in range(6))
    + "</ul>"
)
NOTICE = generate_text(20, 10)
LONG_COMMENT = generate_text(300, 11)
AD_HTML = f'<div class="ad-slot">{generate_text(15, 12)}</div>'

LAYOUTS = {
    "semantic": f"<header>{NOTICE}</header><nav>{MENU_HTML}</nav><p>{NOTICE}</p><main><article>{BODY_HTML}</article>"
    f"<section><p>{LONG_COMMENT}</p></section></main><aside>{NOTICE}</aside><footer>{NOTICE}</footer>",
    "furniture inside the article": f"<article><header>{HEADLINE}</header>{AD_HTML.join(PARAGRAPHS)}{MENU_HTML}"
    f'<form><p>{NOTICE}</p></form><div id="comments"><article><p>{LONG_COMMENT}</p></article></div></article>',
    "named divs": f'<body class="sidebar"><div class="has-sidebar"><div class="cookieNotice">{NOTICE}</div>'
    f'<div class="content">{BODY_HTML}</div><div class="user_comments"><p>{LONG_COMMENT}</p></div></div>',
    "nameless divs": f"<div>{MENU_HTML}</div><div>{NOTICE}</div><div><div>{BODY_HTML}</div><div><h3>More</h3><p>{NOTICE}</p>"
    f"</div></div><div><div><b>Ann</b><p>{generate_text(60, 13)}</p></div></div><div>{NOTICE}</div>",
    "teasers as articles": f'<div class="post"><header>{HEADLINE}</header>{"".join(PARAGRAPHS)}</div>'
    f"<div><article><h2>Next</h2><p>{NOTICE}</p></article></div>",
    "a form around the page": f'<form><div class="sidebar-left">{MENU_HTML}<div>{BODY_HTML}</div></div><footer>{NOTICE}</form>',
    "long nameless comments": f"<div>{BODY_HTML}</div><div><p>{LONG_COMMENT}</p><p>{LONG_COMMENT}</p></div>",
    "a comments heading": f"<section>{BODY_HTML}</section><section><h2>2 Comments</h2><p>{LONG_COMMENT}</p></section>",
    "a site title": f"<div><h1>My site</h1></div>{MENU_HTML}<div>{BODY_HTML}</div><div>{NOTICE}</div>",
    "the headline apart": f"<main>{HEADLINE}<article>{''.join(PARAGRAPHS)}</article></main>",
    "an inset": f"<div>{HEADLINE}{PARAGRAPHS[0]}<div>{''.join(PARAGRAPHS[1:3])}</div>{PARAGRAPHS[3]}</div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td><p>{NOTICE}</p><p>Buy now</p></table><p>{NOTICE}</p>",
    "no containers": f"<p>Welcome</p>{MENU_HTML}{BODY_HTML}{MENU_HTML}<p>All rights reserved</p>",
    "divs as paragraphs": f"{MENU_HTML}<div>{''.join(f'<div>{block}</div>' for block in TEXT_BLOCKS)}</div><div>{NOTICE}</div>",
    "sections": f"<div>{HEADLINE}<section>{''.join(PARAGRAPHS[:2])}</section>{AD_HTML}"
    f"<section>{''.join(PARAGRAPHS[2:])}</section></div><div>{NOTICE}</div>",
    "line breaks": f"<div>{NOTICE}</div><div>{'<br><br/>'.join(TEXT_BLOCKS)}</div><div>{MENU_HTML}</div>",
    "unclosed tags": f'<ARTICLE><H1>{TEXT_BLOCKS[0]}</H1><p class="promo">{NOTICE}<P><b>{"<p><i>".join(TEXT_BLOCKS[1:])}',
    "indented": "<div>\n  "
    + "\n\n\n\n  ".join([HEADLINE, *PARAGRAPHS]).replace(" the ", "\n\t the ")
    + "\n</div>",
    "scripts": f'<title>{NOTICE}</title><article>{HEADLINE}<script>x = "</p></article>{NOTICE}"</script>'
    f'<style>p > a {{}}</style><!-- <p>{NOTICE}</p> -->{"".join(PARAGRAPHS)}<p hidden>{NOTICE}</p></article>',
}


def extract_texts(spark, pages: list[str | None]) -> list[str]:
    return [
        row.text
        for row in extract_main_text(
            spark.createDataFrame(zip(pages), "html string")
        ).collect()
    ]


def test_dense_runs_span_from_density_rise_to_next_drop():
    lengths = [5, 0, 0, 0, 10, 0, 60, 30, 0, 0, 4, 0, 0, 0, 20, 0, 0, 0, 90]
    runs = find_dense_runs(lengths, window=3, surge=80)
    assert [
        [length for length in lengths[run.start : run.stop] if length] for run in runs
    ] == [[10, 60, 30, 4], [90]]
    assert find_dense_runs([0, 0], 3, 80) == find_dense_runs([], 3, 80) == []


def test_extracts_article_from_every_layout(spark):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, list(LAYOUTS.values())))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_handles_html_entities_inline_tags_and_whitespace(spark):
    page = '<p title="a > b"> 1 < 2 &amp;amp; &lt;b&gt; caf&eacute;&nbsp;&#x1F600;\n un<b>bro</b>ken <a href>link'
    assert extract_texts(spark, [page]) == ["1 < 2 &amp; <b> café 😀 unbroken link"]


def test_pages_without_article_return_empty_text(spark):
    pages = [
        None,
        "",
        "<p> </p>",
        f"<nav>{MENU_HTML}</nav><footer>{NOTICE}</footer>",
        "<script>a",
    ]
    assert set(extract_texts(spark, pages)) == {""}


def test_long_and_pathological_pages_parse_in_linear_time(spark):
    long_page = "<article><p><b>" + LONG_TEXT.replace("\n", "<p><b>")
    malformed_pages = [
        "<a " * 100_000,
        "<div>" * 50_000,
        "</b>" * 50_000,
        '<a b="' * 50_000,
        "<!--" * 50_000,
        "<![x[ ]]>",
    ]
    assert extract_texts(spark, [long_page, *malformed_pages, f"&#{'9' * 9_000};"]) == [
        LONG_TEXT,
        *[""] * len(malformed_pages),
        "�",
    ]


def test_query_extracts_article_element_from_every_sample_page(spark, sample_tables):
    article_html = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    blocks = F.transform(
        F.split(article_html, "<[^>]*>"),
        lambda block: F.trim(F.regexp_replace(block, r"\s+", " ")),
    )
    joined = F.array_join(F.array_remove(blocks, ""), "\n")
    decoded = F.replace(
        F.replace(joined, F.lit("&quot;"), F.lit('"')), F.lit("&amp;"), F.lit("&")
    )
    expected = load_corpus_table(spark, sample_tables, "pages").select(
        "page_id", "url", decoded, F.length(decoded)
    )
    texts = queries.page_texts(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(texts)
    assert sorted(map(tuple, texts.collect())) == sorted(map(tuple, expected.collect()))


def test_edge_case_rows(spark):
    rows = assert_passed_through(
        extract_main_text(
            make_edge_case_documents(spark).withColumn("html", F.col("text"))
        )
    )
    assert all(row.text == " ".join((row.html or "").split()) for row in rows)
    assert (
        extract_main_text(
            make_empty_documents(spark).withColumnRenamed("text", "html")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="positive"):
        extract_main_text(make_empty_documents(spark), window=0)
