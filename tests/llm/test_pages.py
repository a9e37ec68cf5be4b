"""Main text of small pages written for the tests, and of the stored ones against their only article element."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from leadlens.llm.pages import main_text, page_texts

LONG = "A long sentence, with commas, that goes on for a while. And another one; it ends here."

PAGES = {
    f"<html><body><div id=menu><a>Home</a></div><div class='content'><h2>Title</h2><p>{LONG}<p>{LONG}</div><div class=sidebar>{LONG}</div></body>": f"Title\n{LONG}\n{LONG}",
    f"<body><header><h1>Site</h1></header><main><header><h1>T &amp; U</h1></header><p>a<br>b <i>c</i>d\n\n e</p><ul><li>x<li>y</ul><p>{LONG}</p></main><footer>f</footer>": f"T & U\na b cd e\nx\ny\n{LONG}",
    f"<article><p>{LONG}</p><section id='comments'><p>{LONG}</p></section><div class=\"ad\">buy</div><form><p>Your mail</p></form><p>End</p></article>": f"{LONG}\nEnd",
    f"<body><div style='overflow:hidden'><p>{LONG} <a href='/hidden-valley'>One</a> <a href=/p?id=search>two</a> <a title='a class=ad' data-id=menu>three</a></p></div></body>": f"{LONG} One two three",
    f"<article><p>{LONG}</p><p hidden>no</p><p aria-hidden='true'>no</p><div data-x='1' CLASS=ad>no</div></article>": LONG,
    f"<body><div><a>Home</a></div><div><h1>Title</h1><p>By me</p><div class=body><h2>Part</h2><p>{LONG}</p></div></div></body>": f"Title\nBy me\nPart\n{LONG}",
    f"<body><div><a>Home</a></div><div><section><h2>A</h2><p>{LONG}</p><p>{LONG}</p></section><section><h2>B</h2><p>{LONG}</p></section></div>": f"A\n{LONG}\n{LONG}\nB\n{LONG}",
    f"<body><div><h1>Title</h1>By me</div><div><a>Home</a></div><div><p>{LONG}</p><p>{LONG}</p></div></body>": f"Title\nBy me\n{LONG}\n{LONG}",
    f"<body><header><h1>Site</h1></header><div><h2><a>Title</a></h2><div class=body><p>{LONG}</p></div></div></body>": f"Title\n{LONG}",
    f"<body><h1>Title</h1><div><a>Home</a></div><article><p>{LONG}</p></article><div>End</div></body>": f"Title\n{LONG}",
    f"<body><div><article><p>{LONG}</p><p>{LONG}</p></article><article><p>{LONG}</p></article></div><div>End</div></body>": f"{LONG}\n{LONG}\n{LONG}",
    f"<article><h2 id=related-work>A</h2><p>{LONG} <span class=comment># b</span></p><section id=social-history><p>Short</p></section><div class='x share'>no</div></article>": f"A\n{LONG} # b\nShort",
    f"<body><div class=has-sidebar><h1>A</h1><section id=history><p>{LONG}</p></section><section id=social-history><h2>B</h2><p>{LONG}</p></section><div class=related-posts><ul><li>C</ul></div></div>": f"A\n{LONG}\nB\n{LONG}",
    f"<body><div class=no-sidebar><p>{LONG}</p></div><div class=site-footer>Us</div>": LONG,
    f"<article><p>{LONG}</p><svg class='x' /><p>a</p><math/><p>b</p><svg href=/x/>no</svg><p>c</p><svg><path/>no</svg><p>End</p></article>": f"{LONG}\na\nb\nc\nEnd",
    f"<body><form id=aspnet><div id=menu><a>Home</a></div><h1>A</h1><p>{LONG}</p><p>{LONG}</p></form></body>": f"A\n{LONG}\n{LONG}",
    f"<body><form><p>{LONG}</p></form></body>": LONG,
    f"<body><div class=social><article><h1>A</h1><p>{LONG}</p></article></div></body>": f"A\n{LONG}",
    f"<body><div class=banner><article><h1>A</h1><p>{LONG}</p></article></div></body>": f"A\n{LONG}",
    **{f"<article><h1>A</h1><p>{LONG}</p><div class={name}><p>{LONG}</p></div><p>End</p></article>": f"A\n{LONG}\nEnd"
       for name in ("comment-list", "cookie-bar", "related-posts", "notice", "'x sponsored'", "newsletter-box")},
    f"<article><h1>A</h1><p>{LONG}</p><div class=share-buttons><a>Mail</a> <a>Print</a></div></article>": f"A\n{LONG}",
    f"<body><article><h1>A</h1><p>{LONG}</p></article><div class=comments-list>{f'<article><h3>Me</h3><p>{LONG}</p></article>' * 9}</div></body>": f"A\n{LONG}",
    f"<article><h1>A</h1><p>{LONG}</p><section id=navigation><h2>B</h2><p>{LONG}</p></section><section class=search><p>{LONG}</p></section></article>": f"A\n{LONG}\nB\n{LONG}\n{LONG}",
    f"<article><p>{LONG} Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold, <svg><text>no</text></svg>so.</p></article>": f"{LONG} Let x=1 hold, so.",
    f"<article><p class=\"lead\"\">{LONG}</p><p>It <a title=it's href=x>was</a> a <b class='x'>dog's</b> day</p></article>": f"{LONG}\nIt was a dog's day",
    f"<article><p>{LONG}</p><p>a <a href=\"x>b</a> c</p><p>d": f"{LONG}\na",
    "<p>only": "only",
    f"<article><script>if (a < b) '<p>no</p>'</script><style>p</style><!-- <p>no</p> --><p>{LONG} 1 &lt; 2 &eacute;</p": f"{LONG} 1 < 2 é",
    "": "",
    "<div></div>": "",
    "<div class=site-menu></div>": "",
    "a < b": "a < b",
}


@pytest.mark.parametrize("page", PAGES)
def test_small_pages(page):
    assert main_text(page) == PAGES[page]


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<b>", "<div>", "<p x=", "</p", "<!-", "<li><b>", "<script>", "<div class=menu>a"])
def test_broken_markup_takes_no_longer(part):
    began = time.process_time()
    main_text(f"<article><p>{LONG}</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 5


def test_stored_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    found = {r.page_id: r for r in page_texts(pages.withColumn("text", F.lit(1))).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub(r"<[^>]+>", " " if "br" in b else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert found[r.page_id].text == "\n".join(b for b in blocks if b)
        assert found[r.page_id].n_chars == len(found[r.page_id].text)


def test_null_and_long_pages(spark):
    rows = [(1, None, None), (None, "u", ""), (2, "u", f"<article>{'<p>word, word.</p>' * 50_000}</article>"), (2, "u", "<p>x")]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.n_chars for r in found) == [0, 0, 1, 50_000 * len("word, word.\n") - 1]
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
