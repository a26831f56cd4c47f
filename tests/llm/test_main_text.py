"""Main text of pages that the classifier hasn't seen.  All pages are made up for the tests."""

from __future__ import annotations

from tidelog.llm import main_text

BLOG = """<!doctype html><html><head><title>Bread</title><style>p{color:red}</style><script>if (a < b) document.write("<p>no</p>")</script>
</head><body class=home><div id='nav-bar'><a href='/'>Home</a> | <a href="/about">About</a></div>
<!-- <p>not shown</p> --><main><article><h1>Bread &amp; butter</h1>
<p>Flour,   water,\nsalt &lt;and&gt; time are all that a good loaf needs<br>if the oven is hot.
<p class=lead>Wait.<p>Then <b>bake</b> it for an hour &#8211; no less, on the lowest shelf of the oven.</p>
<div class="ad-slot"><p>Buy our knives, they cut everything from bread to rope and never need grinding.</p></div></article>
<div class="comments-area"><p>I tried this on Sunday and my whole family loved it, thank you so much for the recipe!</p></div></main>
<aside>Written by a baker</aside><form><p>Leave a reply</p><textarea>Hello</textarea></form><footer>&copy; The baker</footer>"""
PLAIN = """<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>
<h1>A walk along the canal</h1><p>The path begins behind the old station and follows the water for about three miles to the lock.</p>
<p>Bring boots.</p><p>In spring the meadows on both sides are under water and the geese come up close to the path.</p>
<div><a href=4>Imprint and contact</a></div>"""


def texts(spark, pages, **options):
    df = spark.createDataFrame([(i, p, "old", "x") for i, p in enumerate(pages)], "page_id long, html string, text string, words string")
    rows = main_text.main_text(df, **options).orderBy("page_id").collect()
    assert all(r.n_chars == len(r.text) and r.words == "x" for r in rows)
    return [r.text for r in rows]


def test_main_text_of_unseen_layouts(spark):
    blog, plain = texts(spark, [BLOG, PLAIN])
    assert blog.split("\n") == [
        "Bread & butter", "Flour, water, salt <and> time are all that a good loaf needs if the oven is hot.", "Wait.",
        "Then bake it for an hour – no less, on the lowest shelf of the oven."]
    assert plain.split("\n") == [
        "A walk along the canal",
        "The path begins behind the old station and follows the water for about three miles to the lock.", "Bring boots.",
        "In spring the meadows on both sides are under water and the geese come up close to the path."]


def test_odd_pages(spark):
    long = "<article>" + "<p>word</p>" * 30000 + "</article>"
    pages = [None, "", "  ", "<", "<p", "<!-- open", "<script>x", "<nav>a</nav>", '<article><p class="x>y</article>', long, long,
             "<article>1 < 2 &am", "<article></div></p>a</article></article><nav>b",
             *[f"<article><p>{'word ' * n}</p></article>" for n in range(1, 9)]]
    found = texts(spark, pages)
    assert found[:8] == [""] * 3 + [found[3]] + [""] * 4
    assert found[9] == found[10] == "\n".join(["word"] * 30000)
    assert found[11:13] == ["1 < 2 &am", "a"]
    assert found[13:] == [" ".join(["word"] * n) for n in range(1, 9)]


def test_blocks_know_links_and_places():
    page = "<nav><li><a>one two</a> three</nav><article><header><h1>T</h1></header><p id=promo>x<p>y <a>z</a></article>"
    assert main_text.text_blocks(page) == [
        ("one two three", 3, 2 / 3, 0, 0, 1), ("T", 1, 0.0, 1, 1, 0), ("x", 1, 0.0, 0, 1, 1), ("y z", 2, 0.5, 0, 1, 0)]
