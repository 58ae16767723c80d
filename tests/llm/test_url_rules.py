"""Page verdicts on small invented pages."""

from hashline.llm.url_rules import Rule, judged

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]

canonical = lambda to: f"<head><LINK href='{to}' rel=canonical></head>"
refresh = lambda to: f'<meta http-equiv="Refresh" content="0; url={to}">'

PAGES = [
    (1, "http://Example.COM/en/a?x#y", None, "example.com", "/en/a", "example.com/en/", "block"),
    (2, "https://www.example.com/en/a", "", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
    (3, "https://a.b.example.com/en/", "", "a.b.example.com", "/en/", "example.com/en/", "block"),
    (4, "https://notexample.com/en/", "", "notexample.com", "/en/", "com/", "allow"),
    (5, "https://example.com", "", "example.com", "", None, "allow"),
    (6, None, canonical("http://x.net/es/"), "", "", None, "allow"),
    (7, "no scheme.net/es/", "", "", "", None, "allow"),
    (8, "http://a.org/1", canonical("http://b.org/2"), "a.org", "/1", None, "block"),
    (9, "http://b.org/2#top", refresh("/3"), "b.org", "/2", None, "block"),
    (10, "https://b.org/3", refresh("http://x.net/es/4"), "b.org", "/3", None, "block"),
    (11, "http://c.org/d/1", canonical("2?a=1&amp;b=2"), "c.org", "/d/1", None, "allow"),
    (12, "http://c.org/d/2?a=1&b=2", refresh("//x.net/es/5"), "c.org", "/d/2", None, "allow"),
    (13, "http://ok.com/", canonical("http://c.org/d/1"), "ok.com", "/", "com/", "allow"),
    (14, "http://x.net/es/5", canonical("http://ok.com/"), "x.net", "/es/5", "net/es/", "block"),
    (15, "http://a.org/1", "", "a.org", "/1", None, "block"),
    (16, "http://e.org/?u=http://x.net/es/", "", "e.org", "/", None, "allow"),
]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([(*p[:3], "r", 0) for p in PAGES], "page_id long, url string, html string, rule string, host int")
    got = {r.page_id: tuple(r) for r in judged(pages, RULES).collect()}
    for page in PAGES:
        assert got[page[0]] == (page[0], *page[3:])
    assert len(got) == len(PAGES)
    assert judged(pages.where("false"), RULES).count() == 0
