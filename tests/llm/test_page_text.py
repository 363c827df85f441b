"""Main text of pages: markup, differencing of neighbours, and stored pages."""

from __future__ import annotations

import os
import random

from kiltie.llm.page_text import chosen_lines, main_text, own_blocks, page_blocks, shared_lines


def lines_of(page):
    blocks, reasons = page_blocks(page)
    own = [b for b, kept in zip(blocks, own_blocks(blocks, reasons)) if kept]
    return chosen_lines([b.text for b in own], [b.marks for b in own], set())


def test_blocks():
    page = """<html><head><title>T</title><script>var a = "</p><article>";</script></head><body><header>Site</header>
    <nav><ul><li>Menu</li></ul></nav><article><header><h1>A&amp;B
      c</h1></header><p>One <b>t</b>wo<br>three<p>&eacute;&nbsp;x &lt;p&gt;</p><!-- <p>no</p> -->
      <div class="ad">Buy</div><aside>Side</aside><table><tr><td>1</td><td>2</td></tr></table>
      <section id='comments'><article>me</article></section><form>f</form></article><footer>&copy;</footer>"""
    assert lines_of(page) == ["A&B c", "One two three", "é x <p>", "1 2"]
    assert lines_of(None) == []
    assert lines_of("a < b <p class=\"x>y\">c<") == ["a < b", "c<"]


def test_elements_set_apart_end_where_html_implies_it():
    for page, blocks in {
        '<ul><li class="menu-item">Home<li>About</ul><p>Text': ["About", "Text"],
        '<ul><li class="menu-item"><b>Home</ul><p>Text': ["Text"],
        '<div><p class="ad">Buy<p>One</div>Two': ["One", "Two"],
        '<div><p class="ad">Buy <b>now</b></div>Two': ["Two"],
        '<p class="ad">Buy<h2>Title</h2>': ["Title"],
        '<ul><li class="ad">Buy<ul><li>a<li>b</ul>c<li>Two</ul>': ["Two"],
        '<table><tr><td class="ad">Buy<td>One<tr><td>Two</table>': ["One", "Two"],
        '<div class="ad"><embed class="ad"><p>Buy</p></b></div>One': ["One"],
        'One<embed class="ad"> two <source class="ad"> three': ["One two three"],
    }.items():
        assert lines_of(page) == blocks, page


def test_articles_in_common_markup():
    for page, text in {
        '<body><div class="page no-sidebar"><p>Text</p></div>': ["Text"],
        '<main><div class="page has-sidebar"><p>Text</p></div><div class="sidebar">Side</div></main>': ["Text"],
        '<main><div>the story</div><article>a teaser</article></main>': ["the story", "a teaser"],
        '<article></article><main>the text</main>': ["the text"],
        '<p>Text</p><script>var a = 1; if (a < 2) {}': ["Text"],
        '<form id="page"><nav>Home</nav><main>Text<div class="ad">A much longer advert</div></main></form>': ["Text"],
        '<div class="content-sidebar-wrap"><p>The story</p><aside>Side</aside></div><footer>Us</footer>': ["The story"],
        '<article>One</article><div class="post-comments">A much longer remark</div>': ["One"],
        '<div class="comments">A remark alone</div>': [],
    }.items():
        assert lines_of(page) == text, page


def test_common_lines():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        found = [a[k] for k in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest(a, b) and all(x in rest for x in found)


def test_neighbours_share_the_site(spark):
    page = "<div>Home</div><p>Text {0}</p><p>Both</p><p>More {0}</p><div>Contact</div>"
    rows = [(i, f"http://h{i % 2}/news/{i}", page.format(i)) for i in range(10)]
    rows += [(20, "http://alone/x", page.format("a")), (21, None, None), (22, "http://h0/z", "<article>Home</article>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as lines", "2 as host")
    got = {r.page_id: r.text for r in main_text(df).collect()}
    assert got == {i: f"Text {i}\n\nMore {i}" for i in range(10)} | {
        20: "Home\n\nText a\n\nBoth\n\nMore a\n\nContact", 21: "", 22: "Home"}
    assert main_text(df.limit(0)).count() == 0


def test_copies_have_no_say_and_runs_don_t_matter(spark, monkeypatch):
    page = "<div>Home</div><p>{0}</p><p>{1}</p><div>Contact</div>"
    rows = [(1, "http://twice/a", page.format("One", "two")), (2, "http://twice/b", page.format("One", "two"))]
    rows += [(i, f"http://many/{i}", page.format(f"Text {i}", f"More {i // 20}")) for i in range(100, 800)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text(df).collect()}
    assert got[1].text == got[2].text == "Home\n\nOne\n\ntwo\n\nContact" and got[1].n_shared == 0
    assert all(r.text.startswith(f"Text {i}") and "Home" not in r.text and r.n_shared >= 2 for i, r in got.items() if i > 2)
    assert {i: r.text for i, r in got.items()} == {r.page_id: r.text for r in main_text(df.repartition(5)).collect()}


def test_stored_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    got = main_text(pages).collect()
    assert len(got) == pages.count()
    assert all(r.text and r.n_chars == len(r.text) and "track(" not in r.text and "\xa9" not in r.text for r in got)
