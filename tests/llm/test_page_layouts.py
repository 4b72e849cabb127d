"""Articles in page layouts whose names or structure could mislead; all pages are made up."""

from __future__ import annotations

import pytest

from gondola.llm.page_wrappers import extract_articles
from tests.llm.test_text_operators import prose

MENU = "<ul><li>Home</li><li>Contact us</li></ul>"


def _articles(spark, body, n=6):
    """Texts of ``n`` pages of one host; ``body`` gives the html of page i and the expected text."""
    made = [body(i) for i in range(n)]
    rows = [(i, f"https://one.example/{i}", f"<html><body><nav>{MENU}</nav>{html}<footer>All rights reserved</footer></body></html>")
            for i, (html, _) in enumerate(made)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_articles(pages).orderBy("page_id").collect()], [text for _, text in made]


@pytest.mark.parametrize("open_,close", [
    ('<div class="content has-sidebar">', "</div>"), ('<article class="post comments-open">', "</article>"),
    ('<article class="card overflow-hidden">', "</article>"), ('<div class="no-sidebar">', "</div>"),
    ('<form id="page-form"><main>', "</main></form>"), ('<div class="widget-page"><article>', "</article></div>"),
])
def test_names_of_layouts_do_not_hide_the_article(spark, open_, close):
    got, want = _articles(spark, lambda i: (f"{open_}<h1>{prose(i, 5)}</h1><p>{prose(i + 50, 60)}</p>{close}", f"{prose(i, 5)}\n{prose(i + 50, 60)}"))
    assert got == want


def test_comments_and_sidebars_stay_out(spark):
    got, want = _articles(spark, lambda i: (
        f"<main><p>{prose(i, 40)}</p></main><div class='sidebar'>{prose(i + 9, 90)}</div>"
        f"<section id='comments-list'><article class='comment'>{prose(i + 99, 90)}</article></section>", prose(i, 40)))
    assert got == want


def test_adverts_within_a_line_go(spark):
    got, want = _articles(spark, lambda i: (
        f"<article><p>{prose(i, 20)} <span class='ad'>Buy <span>this</span> {i}</span> {prose(i + 70, 20)}</p>"
        f"<p>x <span class=ad>never closed</p><p>{prose(i + 80, 9)}</p></article>",
        f"{prose(i, 20)} {prose(i + 70, 20)}\nx\n{prose(i + 80, 9)}"))
    assert got == want


def test_deep_menus_are_menus(spark):
    deep, end = "<div>" * 80, "</div>" * 80
    got, want = _articles(spark, lambda i: (
        f"<main><p>{prose(i, 40)}</p>{deep}<nav><div><p>menu of page {i}</p></div></nav><p>{prose(i + 60, 9)}</p>{end}</main>",
        f"{prose(i, 40)}\n{prose(i + 60, 9)}"))
    assert got == want


def test_headings_and_headlines_of_the_article_stay(spark):
    got, want = _articles(spark, lambda i: (
        f"<article><header><h1>{prose(i, 4)}</h1></header><h2>Ingredients</h2><p>{prose(i + 20, 20)}</p><h2>Method</h2><p>{prose(i + 40, 30)}</p>"
        "<blockquote>Thank you for reading</blockquote></article>",
        f"{prose(i, 4)}\nIngredients\n{prose(i + 20, 20)}\nMethod\n{prose(i + 40, 30)}"))
    assert got == want


def test_no_pages_and_further_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "y")], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in extract_articles(pages).collect()) == [(1, None, "", 0), (2, "u", "", 0)]
    assert extract_articles(pages.limit(0)).count() == 0
