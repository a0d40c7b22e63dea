"""Main text of invented pages that the field was not fitted on, and of odd markup."""

import pytest

from tickerscope.llm import main_text as mt


@pytest.fixture(scope="module")
def field():
    return mt.fit(mt.example_pages())


def test_held_out_pages(field):
    pages = list(mt.example_pages(200, seed=9))
    assert sum(field.main_text(page) == text for page, text in pages) >= 0.9 * len(pages)


def test_markup(field):
    page = """<!DOCTYPE html><head><title>no</title><script>var t="</p>";</script></head><body>
        <nav><ul><li><a href="/x">menu</a></ul></nav><!-- <p>gone</p> --><div class="ad">Buy this.</div>
        <article><h1>A &amp; B</h1><p><b>One &lt;two&gt;<br>three&nbsp;
        four.<p>Fi<i>ve</i> <a title="a>b" href=x>six</a>.</article><footer>&copy; me</footer>"""
    assert field.main_text(page) == "A & B\nOne <two> three four.\nFive six."
    assert field.main_text("") == field.main_text("<") [:0] == ""


@pytest.mark.parametrize("before", [
    '<head><meta charset="utf-8"><title>no</title><script>"<body><p>no"</script><body>',
    "<head><title>no<body>", "<head><title>no</head><body>", '<svg viewBox="0 0 1 1"/>',
    "<svg><path d='M0'><text>no</text>", "<svg><path>", "<select><option>no", "<canvas>", "<template>",
    "<svg><svg><text>no</text></svg><text>no</text></svg>"])
def test_hidden_elements_end(field, before):
    article = "<article><h1>Title</h1><p>The text <svg><text>no</text></svg>stays.</p></article>"
    assert field.main_text(before + article) == "Title\nThe text stays."


#: Pages in common markup, with the text that a reader would take for the article.
WRITTEN = {
    "<body><p>First.</p><p>Second.</p></body>": "First.\nSecond.",
    "<body><div><p>First.</p><p>Second.</p></div></body>": "First.\nSecond.",
    "<body><h1>Head</h1><p>First.</p><p>Second.</p></body>": "Head\nFirst.\nSecond.",
    """<article><h1>Bread</h1><p>Bake it.</p></article><section id="disqus_thread"><p>Nice one!</p></section>""":
        "Bread\nBake it.",
    """<article><h1>Bread</h1><p>Bake it.</p></article><h2>2 thoughts</h2><ol class="comment-list"><li>Nice!</ol>""":
        "Bread\nBake it.",
    """<body class="single"><header id="masthead" class="site-header"><p>A blog</p></header>
    <nav id="site-navigation"><ul><li><a href="/">Home</a></li></ul></nav><div id="content" class="site-content">
    <main id="main" class="site-main"><article id="post-1" class="post type-post"><h1 class="entry-title">Bread</h1>
    <div class="entry-content"><p>Flour first.</p><h2>Oven</h2><p>Make it <a href="x">hot</a>.</p><ul><li>Salt</li></ul>
    </div></article><div id="comments" class="comments-area"><h2 class="comments-title">2 thoughts on Bread</h2>
    <ol class="comment-list"><li class="comment"><p>I agree.</p></li></ol><div id="respond"><h3>Leave a reply</h3>
    <form><p>Your email</p></form></div></div></main><aside id="secondary" class="widget-area"><h2>Recent</h2>
    <ul><li><a href=x>Other</a></li></ul></aside></div><footer id="colophon"><p>Proudly powered.</p></footer></body>""":
        "Bread\nFlour first.\nOven\nMake it hot.\nSalt",
    """<body><div class="top-nav"><a href=/>News</a> <a href=/s>Sport</a></div><div class="page"><div class="story">
    <h1>Storm</h1><p>Rain fell.</p><div class="ad">Buy now.</div><p>It stopped.</p></div><div class="related">
    <h3>More</h3><ul><li><a href=1>Wind</a></li></ul></div></div><div class="footer">&copy; News</div></body>""":
        "Storm\nRain fell.\nIt stopped.",
}


@pytest.mark.parametrize("page", WRITTEN)
def test_common_markup(field, page):
    assert field.main_text(page) == WRITTEN[page]


def test_custom_elements_are_text(field):
    page = "<article><title-card>One card.</title-card><select-box>Two boxes.</select-box></article>"
    assert field.main_text(page) == "One card.\nTwo boxes."


def test_unclosed_script_is_code(field):
    assert field.main_text("<article><p>Yes it is.</p></article><script>a = '<p>No.</p>'") == "Yes it is."


def test_many_unclosed_elements_take_linear_time(field):
    page = "<article>" + "<p>word<svg><title>" * 20_000
    assert field.main_text(page) == "\n".join(["word"] * 20_000)


def test_rows(spark, field):
    pages = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "<article><p>Yes it is.</p></article>", 5),
         (4, "<article>" + "<p>word</p>" * 20_000, 5)], "page_id long, html string, text int")
    got = {r["page_id"]: r["text"] for r in mt.extract(pages, field).collect()}
    assert got[1] == got[2] == "" and got[3] == "Yes it is." and got[4] == "\n".join(["word"] * 20_000)
    assert mt.extract(pages.limit(0), field).count() == 0


def test_given_pages(spark, sf_small):
    for row in mt.page_texts(spark, sf_small).join(
            spark.read.parquet(f"{sf_small}/pages.parquet").select("page_id", "html"), "page_id").collect():
        inside = (row["html"] or "").partition("<article>")[2].partition("</article>")[0]
        assert row["text"] == "\n".join(b[0] for b in mt.blocks(inside)), row["page_id"]
