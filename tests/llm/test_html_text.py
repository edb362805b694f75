"""Main text of pages; all of them are made up for the tests."""

import html
import re
import time

import pytest

from cityline.llm import html_text
from cityline.llm.common import read_table

LONG = " ".join(["quite a long sentence that could well belong to an article about something else"] * 20)
ARTICLE = f"<h1>The old mill</h1><p>{'The mill stood by the river for two hundred years. ' * 2}</p><p>It burnt down in a dry summer and nobody built it up again.</p>"
TEXT = " ".join(re.sub("<[^>]*>", " ", ARTICLE).split())


@pytest.mark.parametrize("furniture", [
    f"<section class=comments><p>{LONG}</p><p>{LONG}</p></section>", f'<div id="user-comments"><p>{LONG}</p></div>',
    f"<footer><p>{LONG}</p></footer>", f'<div class="site-footer dark">{LONG}</div>', f"<div class='cookie-notice'><p>{LONG}</p></div>",
    f"<aside><h2>More</h2><p>{LONG}</p></aside>", f"<form action=/s><p>{LONG}</p><label>Name</label></form>", f"<div class=ad>{LONG}</div>",
    "<nav><ul>" + "<li><a href=/x>Some page of this site</a>" * 30 + "</ul></nav>", "<ul>" + "<li><a href=/x>Another page</a>" * 30 + "</ul>",
    f"<div role=dialog>{LONG}</div>", f"<div style='display: none'>{LONG}</div>", f"<script src=/a/>{LONG}</script>", f"<style>{LONG}</style>",
    f"<noscript>{LONG}</noscript>", f"<!-- {LONG} <p> -->", f"<textarea>{LONG}</textarea>", f"<select><option>{LONG}</select>"])
@pytest.mark.parametrize("around", ["{}", "<article>{}</article>", '<div class="content with-sidebar">{}</div>'])
def test_furniture_goes_at_any_length(furniture, around):
    assert html_text.main_text(f"<html><body>{furniture}{around.format(ARTICLE)}</body></html>") == TEXT
    assert html_text.main_text(f"<html><body>{around.format(ARTICLE)}{furniture}") == TEXT


@pytest.mark.parametrize(("page", "text"), [
    (f"<form id=aspnetForm class=form><a href=/>Home</a>{ARTICLE}<input type=submit></form>", TEXT),
    (f"<form>{ARTICLE}<article><p>Inside.</p></article></form>", TEXT + " Inside."),
    (ARTICLE.replace("<p>", '<p class="form-text" id="social-history">').replace("<h1>", '<h1 id="search-for-answers">'), TEXT),
    ("<article><header class=entry-header><h1>A &amp; B</h1></header><p>First <b>pa</b>rt.<br>Second\n&nbsp;line.<p>Short.</article>",
     "A & B First part. Second line. Short."),
    (f"<title>Not closed{ARTICLE}", f"Not closed {TEXT}"), (f"{ARTICLE}<script>if (a < b) '<p>{LONG}'", TEXT),
    (f"<p title='a > b'>{TEXT}</p><span class=ad>Buy <span>two</span> of these now, they are good</span>", TEXT),
    ("", ""), ("<p", ""), ("<nav><a href=/>Home</a></nav>", "")])
def test_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<i \"'>", "<div>", "<title>", "<", '<a "', "<!--", '<p class="', "</x>"])
def test_broken_markup_takes_linear_time(part):
    page = part * (1_000_000 // len(part)) + ">" * (part != "<a ")
    started = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - started < 10


def test_tree_uses_links_and_neighbours():
    def used(node):
        return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()

    assert {0, 1} < used(html_text.trained_tree().root)
    assert used(html_text.trained_tree().root) & {4, 6} and used(html_text.trained_tree().root) & {5, 7}


def test_pages_give_their_article(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    rows = {r.page_id: r.html for r in pages.collect()}
    found = html_text.extract_text(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        article = re.search("<article>(.*?)(</article>|<footer>)", rows[r.page_id] or "", re.S)
        text = re.sub("</?(?:b|i|a)\\b[^>]*>", "", article[1]) if article else ""
        assert r.text == " ".join(html.unescape(re.sub("<[^>]+>", "\n", text)).split())
        assert r.n_chars == len(r.text)


def test_odd_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None, None, 1), (None, "v", "", 2), (2, "w", ARTICLE, 3), (2, "w", ARTICLE, 3)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, html_text.extract_text(rows).collect()), key=str) == [(1, None, "", 0), (2, "w", TEXT, len(TEXT)), (2, "w", TEXT, len(TEXT)), (None, "v", "", 0)]
    assert html_text.extract_text(rows.limit(0)).collect() == []
