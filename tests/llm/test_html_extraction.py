"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

from tests.llm.samples import generate_text, with_clashing_columns
from tillwise.llm import queries
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.tables import read_corpus_table
from tillwise.operators.frames import create_literal_table

FIRST, SECOND, OTHER = (generate_text(seed, 60) for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def extract_texts(spark, *pages):
    pages_df = create_literal_table(
        spark, [(page, "stale") for page in pages], "html string, text string"
    )
    rows = extract_main_text(with_clashing_columns(pages_df)).collect()
    assert all(row.record == "mine" for row in rows)
    return [row.text for row in rows]


def article(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<.*?>", " ", b)).split()) for b in blocks),
        )
    )


def test_full_table_matches_article_text(spark, tables):
    expected = {
        row.page_id: article(row.html)
        for row in read_corpus_table(spark, tables, "pages").collect()
    }
    rows = queries.page_texts(spark, tables).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_heuristics_extract_articles_without_semantic_tags_or_classes(spark, tables):
    pages = [row.html for row in read_corpus_table(spark, tables, "pages").collect()]
    actual = extract_texts(
        spark,
        *(
            re.sub('(</?)(?:nav|article|footer|div class="ad")>', r"\1div>", p)
            for p in pages
        ),
    )
    expected = list(map(article, pages))
    assert all(
        article_text in text
        for article_text, text in zip(expected, actual, strict=True)
    )
    assert sum(map(len, actual)) < 1.01 * sum(map(len, expected))


def test_short_blocks_are_classified_by_neighbours_without_markup_hints(spark):
    keywords = " ".join(f"keyword{n}" for n in range(40))
    blocks = [
        "Welcome!",
        MENU,
        "Sign in",
        "<h1>Title</h1>",
        FIRST,
        "A caption",
        "12",
        SECOND,
        "<p>The end.</p>",
    ]
    blocks += [
        keywords,
        '<a href="/x">More like this</a>',
        "<p>Stray line</p>",
        f"&copy; 2024 {OTHER[:90]}",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_texts(spark, page) == [
        f"Title\n{FIRST}\nA caption\n12\n{SECOND}\nThe end."
    ]


def test_removes_boilerplate_that_resembles_prose(spark):
    page = f"""<html><head><title>Tab</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div><nav>{MENU}</nav>
        <div class="content-sidebar-wrap"><main><article class="post tag-cookies">
          <header><h1>Headline</h1><span>Posted today</span></header>
          <p>{FIRST}<span class="share">Share</span><div class="ad-slot">{OTHER}</div>
          <script>document.write("<p>no</p>")</script><!-- note --><p hidden>{OTHER}
          <ul><li>One<li>Two with <a href="/y">a link</a> in it</ul><p><a href="/z">Read next</a></p>
          <p>{SECOND}</p><form><p>{OTHER}</p><button>Send</button></form>
          <section class="comments"><article><p>{OTHER}</p></article></section>
        </article><div><p>{OTHER}</p></div></main><aside>{OTHER}</aside></div><footer>{OTHER}</footer>"""
    assert extract_texts(spark, page) == [
        f"Headline\n{FIRST}\nOne\nTwo with a link in it\n{SECOND}"
    ]


def test_wrapper_containing_headline_is_not_boilerplate(spark):
    body = f'{MENU}<article><h1>Title</h1><p>{FIRST}</p></article><div class="comments"><h1>Replies</h1>{OTHER}</div>'
    pages = (
        f'<div class="layout-sidebar-left">{body}</div>',
        f"<form>{body.replace('article', 'div')}</form>",
    )
    assert extract_texts(spark, *pages) == [f"Title\n{FIRST}"] * 2


def test_teaser_is_not_selected_as_main_content(spark):
    page = f'<p>{FIRST}</p><p>{SECOND}</p>{MENU}<article><a href="/x">Elsewhere</a> today</article>'
    assert extract_texts(spark, page) == [f"{FIRST}\n{SECOND}"]


def test_decodes_html_entities_and_normalizes_whitespace(spark):
    page = "<article><p>\n Fish &amp;amp;\tchips&#33; &lt;b&gt; un<i>break</i>able<br>line &#x1F600;<br> <br>Next</p>"
    assert extract_texts(spark, page) == [
        "Fish &amp; chips! <b> unbreakable line 😀\nNext"
    ]


def test_edge_case_rows(spark):
    empty_pages = [
        None,
        "",
        "<",
        "<html></p></div>",
        MENU,
        "<script>never closed <p>text",
    ]
    malformed_page = f"<![odd]><p>{FIRST}</b></td><p>&#{'9' * 5000};<p>{SECOND}"
    large_pages = ["<div>" * 20_000 + FIRST, f"<p>{FIRST}<p>Short" * 5000]
    assert extract_texts(
        spark,
        *empty_pages,
        "<p>Only this</p>",
        malformed_page,
        malformed_page,
        *large_pages,
    ) == [
        *[""] * len(empty_pages),
        "Only this",
        *[f"{FIRST}\n�\n{SECOND}"] * 2,
        FIRST,
        "\n".join([FIRST, "Short"] * 5000),
    ]
    assert extract_texts(spark) == []
