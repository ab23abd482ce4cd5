"""Main text of web pages, on made-up pages and on the stored ones."""

from __future__ import annotations

import html
import re

import pytest
from corpus_texts import prose, tables

from tweetflow.llm.main_text import main_text, page_texts

LONG, LONGER, LAST = prose(1, 60), prose(2, 90), prose(3, 40)
EXPECTED = "\n\n".join(["Tea & <cake>", LONG, "Short.", LONGER, LAST])
ARTICLE = f"<h1>Tea &amp; &lt;cake&gt;</h1><p>{LONG}</p>\n<p>Short.</p><p>{LONGER.replace(' ', chr(10), 5)}</p><p><b>{LAST}</b></p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'

PAGES = {
    "article": f"<header><h2>Site</h2></header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{prose(9, 80)}</aside><footer>{prose(8, 30)}</footer>",
    "named divs": f'<div id="top-menu">{MENU}</div><div class="post">{ARTICLE}</div><div class="sidebar">{prose(9, 80)}</div><div id="comments"><p>{prose(8, 90)}</div>',
    "plain divs": f"<div>{MENU}</div><div><div>{ARTICLE}</div></div>",
    "headline above": f"<div><h1>Tea &amp; &lt;cake&gt;</h1><div>{ARTICLE.partition('</h1>')[2]}</div></div>",
    "plain body": f'<body class="has-sidebar"><p hidden>{prose(7, 50)}</p>{ARTICLE}<form>{prose(6, 50)}</form>',
    "one form": f'<form><div class="cookie-notice">{prose(6, 50)}</div><main><header><h1>Tea &amp; &lt;cake&gt;</h1></header>{ARTICLE.partition("</h1>")[2]}</main></form>',
    "open tags": f"<nav>{MENU}</nav><article>{ARTICLE.replace('</p>', '').replace('</b>', '')}<div class=ad>{prose(5, 50)}</article><footer>end",
    "scripts": f"<script>if (a < b) document.write('<p>{LONG}</p>')</script><style>p {{}}</style><article>{ARTICLE}<script>x</script></article><!-- {LONG} -->",
    "comments as articles": f'<main><article>{ARTICLE}</article><section class="comments"><article>{prose(4, 200)}</article></section></main>',
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(name):
    assert main_text(f"<!DOCTYPE html><html><head><title>Tea</title></head>{PAGES[name]}") == EXPECTED


def test_white_space_and_inline_markup():
    page = "<article><p>one<br>two <i>th</i>ree&nbsp;\n four<button>Share</button></p> loose <table><tr><td>a<td>b<tr><td>c</table></article>"
    assert main_text(page) == "one two three four\n\nloose\n\na b\n\nc"


@pytest.mark.parametrize("page", [None, "", " \n", "<p>", "<nav>Home</nav>", "<!-- <p>x</p> -->", "<script>x"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_text_without_markup_and_very_long_pages():
    assert main_text("just  text") == "just text"
    paragraphs = [prose(i, 30) for i in range(5000)]
    assert main_text(f"<nav>{MENU}</nav>" + "<div>" * 3000 + "".join(f"<p>{p}" for p in paragraphs)) == "\n\n".join(paragraphs)


def test_table_of_pages(spark):
    rows = [(1, "u", PAGES["article"], "x"), (1, "u", PAGES["article"], "x"), (None, None, None, None), (2, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, page_texts(pages).collect()), key=str)
    assert found == [(1, "u", EXPECTED), (1, "u", EXPECTED), (2, "v", ""), (None, None, "")]
    assert page_texts(pages.limit(0)).count() == 0


def test_stored_pages_keep_their_whole_articles(spark):
    pages = spark.read.parquet(f"{tables('odd')}/pages.parquet")
    for row, page in zip(page_texts(pages).collect(), pages.collect(), strict=True):
        article = re.search(r"<article>(.*?)</article>", page.html or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h\d)>", article[1]) if article else []
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert row.text == "\n\n".join(t for t in texts if t)
