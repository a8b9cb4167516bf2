"""Main text is kept whole; what surrounds it goes."""

import re

from tavola.llm.extraction import extract


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as common", "2 as host")
    return {r["page_id"]: r["text"] for r in extract(pages).collect()}


def test_named_parts_go(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/a">a</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
    <article><h1>One &amp; two&nbsp;</h1><p><b>First
      line <i>now</i>.<br><p>a &lt; b &#233;</p><form>Name</form><div class="comments"><p>Nice</p></div></article>
    <aside>More</aside><div id="cookie-notice">Ok?</div><footer>&copy; me</footer>"""
    got = texts(spark, [(1, "http://a.example/", page), (2, "http://a.example/", None), (3, None, ""), (4, None, "plain\n text"),
                        (5, "x", "<div>cut <p"), (1, "http://a.example/", page)])
    assert got == {1: "One & two\nFirst line now.\na < b é", 2: "", 3: "", 4: "plain text", 5: "cut"}


def test_repeated_branches_go(spark):
    def page(i):
        return (f"<body><div class='top'><div>Welcome</div><div>Our shop</div></div><div class='x{i % 2}'><p>Story {i}</p>"
                f"<p>The end</p></div><div class='low'>Call us</div></body>")
    got = texts(spark, [(i, "http://shop.example/p", page(i)) for i in range(40)] + [(99, "http://other.example/", page(99))])
    assert all(got[i] == f"Story {i}\nThe end" for i in range(40))
    assert got[99] == "Welcome\nOur shop\nStory 99\nThe end\nCall us"  # nothing to compare it with


def test_constant_frame_keeps_its_articles(spark):
    def page(i):
        return (f"<body><div id='page'><div>Our shop</div><article><p>Story {i}</p><div>Join our club</div>"
                f"<div><p>More of {i}</p></div></article></div></body>")
    got = texts(spark, [(i, "http://shop.example/p", page(i)) for i in range(30)])
    assert got == {i: f"Story {i}\nMore of {i}" for i in range(30)}


def test_names_do_not_outweigh_differing_text(spark):
    def page(i):
        return (f"<body><div class='content has-sidebar'>Story {i}</div><div class='sidebar'>Hot {i}</div></body>",
                f"<body><form><div>Menu</div><p>{f'Long {i} ' * 100}</p></form><footer>Page {i}</footer></body>")
    got = texts(spark, [(2 * i + k, f"http://{k}.example/", page(i)[k]) for i in range(30) for k in (0, 1)])
    assert got == {2 * i + k: (f"Story {i}", " ".join([f"Long {i}"] * 100))[k] for i in range(30) for k in (0, 1)}


def test_comments_adverts_and_quoted_markup_go(spark):
    # Comments and adverts made up for this test.
    cases = [
        (f"<article>News</article><div class='comments'>{'I agree. ' * 100}</div>", "News"),
        ("<p>One</p><p class='advert'>Buy <b>now</b></p><p>Two</p>", "One\nTwo"),
        ("<p>One</p><p class='advert'>Buy<p>Two", "One\nTwo"),
        ("<p>One <span class=ad>Buy <span>it</span> now</span>two</p>", "One two"),
        ("<div><span class='ad'>Buy</div><p>Two</p>", "Two"),
        ("<p><span class='ad'>Buy</p><p>Two</p><a class='ad'><p>Buy</p></a><p>Three</p>", "Two\nThree"),
        ("<p>See <a title='a > b' href=\"x>y\">link</a> <b title=\"c>here</b></p>", "See link here"),
        ("<p class='shadow address'>Real</p>", "Real"),
    ]
    got = texts(spark, [(i, f"http://{i}.example/", page) for i, (page, _) in enumerate(cases)])
    assert got == {i: text for i, (_, text) in enumerate(cases)}


def test_articles_of_the_tables(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    whole = {r["page_id"]: r["html"] for r in pages.collect()}
    for row in extract(pages).collect():
        article = re.search("<article>(.*)</article>", whole[row["page_id"]], re.S)[1]
        lines = [" ".join(x.replace("&amp;", "&").replace("&quot;", '"').split()) for x in re.split("<[^>]*>", article)]
        assert row["text"] == "\n".join(filter(None, lines))
