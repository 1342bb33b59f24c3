"""Which parts of a page are article text. All pages are made up."""

import time

import pytest

from panelkit.llm.main_text import extract_main_text, page_text


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ('<h2 id="advertising-revenue">Revenue</h2><section id="related-work">Work</section><p class="share-price">Price', "Revenue\nWork\nPrice"),
        ('A <span class="advert">buy <span>now</span> or never</span>b<button>c</button><select><option>1</select> d', "A b d"),
        ("before<menu><li>x</menu>after", "before\nafter"),
        ('<p>a <span class="ad">never closed</p><p>b', "a\nb"),
        ('<div class="comment-list"><p>no</div><div class="siteFooter">no</div><div class="post with-sidebar">yes</div>', "yes"),
        ("1 < 2 &lt;b&gt; &amp;amp;<br>x<!-- > -->y<style>p > a</style>", "1 < 2 <b> &amp; xy"),
        ("<!-- no text -->", "Call us"),
    ],
)
def test_what_is_article_text(body, text):
    assert page_text(f"<nav>Home</nav><article>{body}</article><div>Call us</div>")[0] == text


def test_an_article_in_a_form_around_the_page_stays():
    assert page_text("<form><div>Search</div><article>Text</article></form>")[0] == "Text"


@pytest.mark.parametrize("part", ["<a ", '<a href="', "<!", "<script", "<div>", "<div>x", "</div>", "<span class=ad>", "<a b='\""])
def test_broken_pages_are_read_in_one_pass(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    page_text(page)
    assert time.process_time() - start < 10  # a second or less, where going back would take hours


def test_a_list_that_articles_share_stays(spark):
    page = "<ul><li>Home</ul><article><p>Text {0}</p><ul><li>One<li>Two</ul><table><tr><td>Three</table></article>"
    pages = spark.createDataFrame([(i, "http://h.org/", page.format(i)) for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Text {i}\nOne\nTwo\nThree" for i in range(12)}
