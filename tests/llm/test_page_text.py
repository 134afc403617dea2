"""The main text of pages, against plain statements of what it is.

All pages are made up for these tests.
"""

from __future__ import annotations

import json
import os
import random
import re
import time
from html import unescape

import pytest

from bestshelf.llm import page_text

BLOG = """<!DOCTYPE html><html><head><title>Post {n}</title><script>if (a<b) "</p>"</script></head>
<body class="has-sidebar"><div id="header">Site</div><div class="menu-top">home {n}</div>
<div class="post"><h1>Title&nbsp;{n} &amp; more</h1><p>First  <b>bold{n}</b>
text<br>goes on.<p>Second &lt;b&gt; {n}.<ul><li>one {n}<li>two</ul><div>Read our other posts</div></div>
<div class="comments"><p>Nice post {n}!</p></div><form>Mail <input></form>
<div class="sidebar">Tags {n}</div><footer>Footer {n}</footer></body></html>"""


def _texts(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x", 3) for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, text string, n_chars int")
    rows = page_text.main_text(table).collect()
    assert all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in rows)
    return [r.text for r in sorted(rows, key=lambda r: r.page_id)]


def test_wrapper_of_a_host(spark):
    pages = [(f"http://Blog.example/{n}", BLOG.format(n=n)) for n in range(12)]
    pages += [("http://one.example/", BLOG.format(n=99)), (None, None), ("", ""), (None, "plain &lt; text"),
              ("http://blog.example/x", "<div><p>other page</p></div>"), (None, "<nav>menu</nav>")]
    want = [f"Title {n} & more\n\nFirst bold{n} text goes on.\n\nSecond <b> {n}.\n\none {n}\n\ntwo"
            for n in [*range(12), 99]]
    want[12] += "\n\nRead our other posts"
    assert _texts(spark, pages) == [*want, "", "", "plain < text", "other page", ""]
    assert page_text.main_text(spark.createDataFrame(
        [], "page_id long, url string, html string")).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    html = "<body><article><header><h1>A</h1></header><p>same</p><div class='ad'>x</div></article>y"
    assert _texts(spark, [("http://a.example", html)] * 30) == ["A\n\nsame"] * 30


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_articles_of_real_pages(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for row in page_text.page_texts(spark, root).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", pages[row.page_id] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        words = [" ".join(unescape(re.sub(r"</?(?:b|br)>", " ", b)).split()) for b in blocks]
        assert row.text == "\n\n".join(w for w in words if w), row.page_id


def _plain_match(a, b):
    """The size of the largest match of two trees (signature, children)."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + _plain_match(x, y))
    return 1 + best[-1][-1]


def test_tree_matching():
    rng = random.Random(3)

    def tree(depth):
        if depth == 0 or rng.random() < 0.3:
            return "#", ()
        return rng.choice("ab"), tuple(tree(depth - 1) for _ in range(rng.randint(1, 4)))

    def shapes(root):
        found = []

        def number(node):
            shape = [node[0], [number(c) for c in node[1]]]
            found.append(shape)
            return len(found) - 1
        return json.dumps([number(root), found])

    for _ in range(200):
        a, b = ("r", (tree(3), tree(3))), ("r", (tree(3), tree(3)))
        match = page_text.TreeMatch(shapes(a), shapes(b))
        assert match.score(match.left_root, match.right_root) == _plain_match(a, b)
        places = [p for p in match.places() if p >= 0]
        assert places == sorted(set(places))


@pytest.mark.parametrize("html", ["<a " * 300_000, "<div>" * 200_000 + "x", "<p><div>a</div>" * 60_000,
                                  "<svg>" * 200_000, "<a '" * 200_001 + ">", "<!--" * 200_000])
def test_broken_markup_takes_linear_time(html):
    start = time.monotonic()
    page = page_text._Page(html, {})
    assert time.monotonic() - start < 10
    page_text.content_places(json.dumps([page.root, page.shapes]), set())
