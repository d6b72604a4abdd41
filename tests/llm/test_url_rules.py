"""URL verdicts: given rules by hand-written cases, mined rules on made-up hosts."""

from ledgerline.llm.url_rules import judge_urls

CASES = {
    "http://WWW.Site.org/En/5?x=/es/": ("www.site.org", "/En/5", "org/", "allow"),
    "https://example.org/es/1#top": ("example.org", "/es/1", "example.org/es/", "block"),
    "https://a.example.org/en/17": ("a.example.org", "/en/17", "example.org/en/1", "block"),
    "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
    "http://x.com/de/2": ("x.com", "/de/2", "com/de/", "block"),
    "http://x.org": ("x.org", "", None, "allow"),
    "x.com/de/2": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_given_rules_and_odd_rows(spark):
    urls = [*CASES, "http://x.com/de/2"]
    pages = spark.createDataFrame([(i, u, "t") for i, u in enumerate(urls)], "page_id long, url string, tokens string")
    for r in judge_urls(pages).collect():
        host, path, rule, verdict = CASES[urls[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert rule is None or r.verdict == verdict
    assert judge_urls(pages.limit(0)).collect() == []


def test_mined_rules(spark):
    urls = [f"http://spam.h{i}.com/de/{i}" for i in range(60)] + [f"http://www.h{i}.com/fr/{i}" for i in range(60)]
    urls += ["http://spam.net/de/1", "http://www.net/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found[120] == (None, "block") and found[121] == (None, "allow")


def test_mined_rules_of_deep_folders_and_long_hosts(spark):
    """The made-up pages differ only in their fifth folder, or in the fifth label of their host."""
    urls = [f"http://h{i}.com/{lang}/{i}/x/y/{kind}" for i in range(60) for lang, kind in (("de", "bin"), ("fr", "lib"))]
    urls += [f"http://{kind}.a.b.c.com/{lang}/{i}" for i in range(60) for lang, kind in (("de", "ads"), ("fr", "www"))]
    urls += ["http://h.net/q/1/x/y/bin", "http://h.net/q/1/x/y/lib", "http://ads.a.b.c.net/q", "http://www.a.b.c.net/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert [found[i] for i in range(240, 244)] == [(None, "block"), (None, "allow")] * 2
