"""Rules on urls and their spread over redirects."""

from tavola.llm import url_filter as U


def judged(spark, rows, aliases=(), **options):
    pages = spark.createDataFrame(rows, "page_id long, url string")
    links = spark.createDataFrame(list(aliases), "source string, target string")
    return {r["page_id"]: r for r in U.judge(pages, links, **options).collect()}


def test_longest_rule_and_odd_urls(spark):
    rows = [(1, "http://A.Example.ORG/en/25?x=/es/#a"), (2, "https://example.org/en/1"), (3, "https://example.org"),
            (4, "https://x.com/de/1"), (5, "https://x.com/fr/"), (6, "https://notexample.org/es/"), (7, None),
            (8, "example.org/es/"), (9, "https://example.org?/es/"), (10, "https://b.net/x"), (10, "https://b.net/x")]
    got = judged(spark, rows)
    assert {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in got.items()} == {
        1: ("a.example.org", "/en/25", "org/", "allow"), 2: ("example.org", "/en/1", "example.org/en/1", "block"),
        3: ("example.org", "", None, "allow"), 4: ("x.com", "/de/1", "com/de/", "block"),
        5: ("x.com", "/fr/", "com/fr/", "allow"), 6: ("notexample.org", "/es/", "org/", "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("example.org", "", None, "allow"),
        10: ("b.net", "/x", None, "allow")}


def test_verdicts_reach_aliases(spark):
    chain = [f"https://s{i}.net/" for i in range(9)]
    aliases = list(zip(chain, chain[1:])) + [(chain[8], "https://x.com/de/9"), ("https://p.net/", "https://x.com/de/9b"),
                                            ("https://p.net/", "https://x.com/fr/1"), (None, "https://q.net/")]
    rows = list(enumerate(chain)) + [(20, "https://p.net/"), (21, "https://q.net/"), (22, "https://x.com/fr/1")]
    got = judged(spark, rows, aliases)
    assert {i: r["verdict"] for i, r in got.items()} == dict.fromkeys(range(9), "block") | {20: "allow", 21: "allow", 22: "allow"}


def test_aliases_of_pages(spark):
    html = "<head><LINK href='/de/1' rel='canonical'><meta http-equiv=refresh content='0; url=https://b.net/x.html'>"
    pages = spark.createDataFrame([(1, "http://www.x.com/a/?p=1", html), (2, None, html), (3, "https://y.net/", None)],
                                  "page_id long, url string, html string")
    found = {(r["url"], r["alias"]) for r in U.page_aliases(pages).collect()}
    page = "http://www.x.com/a/?p=1"
    assert {(page, "https://x.com/a?p=1"), (page, "http://www.x.com/de/1"), (page, "https://b.net/x"),
            ("https://y.net/", "https://y.net")} <= found
    assert U.judge(pages.drop("html"), U.page_aliases(pages)).where("verdict = 'block'").count() == 1
    assert U.judge(pages.limit(0), U.page_aliases(pages.limit(0))).count() == 0


def test_queries_name_pages(spark):
    html = "<link rel=canonical href='https://x.com/de/1'>"
    rows = [(1, "https://y.net/view?id=1", html), (2, "https://y.net/view?id=2", None),
            (3, "http://www.y.net/view?utm_source=a&id=1&gclid=b#top", None), (4, "https://y.net/view?utm_source=a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in U.judge(pages.drop("html"), U.page_aliases(pages)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_relative_targets(spark):
    page = "https://x.com/a/b/c?q=1"
    targets = {"d": "/a/b/d", "./d/": "/a/b/d/", "../d?x=http://y.net/": "/a/d?x=http://y.net/", "../../../d": "/d", "..": "/a/",
               "?q=2": "/a/b/c?q=2", "/d": "/d", "#top": None, "mailto:a": None, "": None}
    rows = spark.createDataFrame([(page, t) for t in [*targets, "//y.net/d"]] + [("https://x.com", "d")], "page string, target string")
    got = {(r[0], r[1]): r[2] for r in rows.select("page", "target", U.resolved(rows["page"], rows["target"])).collect()}
    assert got == {(page, t): u and f"https://x.com{u}" for t, u in targets.items()} | {
        (page, "//y.net/d"): "https://y.net/d", ("https://x.com", "d"): "https://x.com/d"}
