"""Main text extraction on pages made up for the test, and on the given pages."""

import html
import itertools
import random
import re

import pytest

from barsmith.llm import html_text

BODY = "<h1>A  title</h1><p>First <b>bo</b>ld word&amp;s, caf&eacute;.<br>Next line<p>Second one has a fair number of words in it.</p>"
TEXT = "A title First bold word&s, café. Next line Second one has a fair number of words in it."
FRAME = ("<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a='</p><article>';</script></head><body>"
         "<header><p>Site name and a long slogan that nobody needs at all</p></header><nav><ul><li><a href=/>Home</a></ul></nav>"
         "<div class='cookie-notice'>We use cookies and ask you to agree to all of them now</div>{}"
         "<div id=comments><p>Reader: I do not agree with any of this, and here is why.</p></div>"
         "<form><label>Your name</label><input></form><footer>&copy; Someone, all rights reserved by someone</footer></body></html>")


@pytest.fixture(scope="module")
def weights():
    return html_text.learn_weights([FRAME.format(f"<article>{BODY}</article>")] * 3)


@pytest.mark.parametrize("element", ["article", "main", "div", "section"])
def test_article_without_its_frame(weights, element):
    assert html_text.main_text(FRAME.format(f"<{element}>{BODY}</{element}>"), weights) == TEXT


def test_parts_inside_the_article_that_are_not_text(weights):
    inner = BODY + "<aside>See also this and that</aside><div class='share-buttons'>Share it</div><!-- not <p>this</p> --><p>Last words.</p>"
    assert html_text.main_text(FRAME.format(f"<article>{inner}</article>"), weights) == TEXT + " Last words."


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<", "<"), ("plain words", "plain words"), ("<article>open <b>only", "open only"), ("<article>cut <a hre", "cut"),
    ("<div class=ad>left open<article>a b c</article>", "a b c"), ("<article>1 < 2 &lt; 3 &nbsp; x</article>", "1 < 2 < 3 x"),
    ("<article><p>a<p>b</article><article><p>c d e</article>", "a b c d e"), ("<nav>only menu</nav>", ""), ("<script>never closed", "")])
def test_odd_pages(weights, page, text):
    assert html_text.main_text(page, weights) == text


@pytest.mark.parametrize("name", ["layout with-sidebar", "post no-comments", "entry share-enabled", "related-topics-page"])
def test_names_on_an_element_around_the_article(weights, name):
    inner = f"<div id=main-nav><a href=/>Home</a></div><div class='{name}'><div>{BODY}</div><div class='side sidebar'>Read this too</div></div>"
    assert html_text.main_text(FRAME.format(f"<div class='{name}'>{inner}</div>"), weights) == TEXT
    aside = f"<div>{BODY}</div><div class='sidebar-left'><p>Something else to read, with a number of words in it.</p></div>"
    assert html_text.main_text(FRAME.format(aside), weights) == TEXT


def test_text_outside_one_element_is_kept(weights):
    half = "<p>Half of a text that goes on in the next element.</p>"
    two = html_text.main_text(FRAME.format(f"<article>{half}</article><article>{half}</article>"), weights)
    assert two == " ".join(["Half of a text that goes on in the next element."] * 2)
    teaser = html_text.main_text(FRAME.format(f"<div>{BODY}<article>Read on about some other matter</article></div>"), weights)
    assert teaser == TEXT + " Read on about some other matter"


def test_articles_inside_asides_are_not_text(weights):
    comments = "<div id=comments><article>I disagree</article><article>So do I</article></div>"
    assert html_text.main_text(FRAME.format(f"<article>{BODY}</article>{comments}"), weights) == TEXT


def test_best_stretch_equals_all_stretches():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3, -1, 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        first, stop = html_text.best_stretch(scores)
        best = max((sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=0)
        assert sum(scores[first:stop]) == max(best, 0)


def test_reading_takes_linear_time(weights):
    for piece in ("<a ", "<!-- ", "<b x=\"", "<", "</p>", "<div>", "<script>", "<div class=no-menu>a"):
        html_text.main_text(piece * 60_000, weights)


def test_given_pages(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        assert got[row.page_id] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article.replace("<b>", ""))).split())
    assert html_text.extracted(pages.limit(0)).count() == 0
