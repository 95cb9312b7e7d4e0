from urllib.parse import urlsplit

from orderlens.llm.queries import URL_RULES
from orderlens.llm.urls import UrlRule, filter_urls


def slow_decide(host, path, rules):
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host) + len(r.path), default=None)


def test_longest_rule_wins_on_real_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    urls = {r.page_id: r.url for r in pages.collect()}
    for limit in (200_000, 2):
        rows = filter_urls(pages, URL_RULES, rules_at_once=limit).collect()
        assert len(rows) == len(urls)
        for r in rows:
            parts = urlsplit(urls[r.page_id])
            rule = slow_decide(parts.netloc, parts.path, URL_RULES)
            assert (r.host, r.path) == (parts.netloc, parts.path)
            assert (r.rule, r.verdict) == ((rule.host + rule.path, rule.verdict) if rule else (None, "allow"))


def test_odd_urls(spark):
    rules = [UrlRule("b.org", "/x/y", "block"), UrlRule("b.org", "/x/", "allow"), UrlRule("org", "/", "block")]
    cases = {
        None: ("", "", None),
        "": ("", "", None),
        "b.org/x/y": ("", "", None),
        "http://B.ORG/x/yes?q=/": ("b.org", "/x/yes", "b.org/x/y"),
        "http://a.b.org/x/z#y": ("a.b.org", "/x/z", "b.org/x/"),
        "http://ab.org/X/y": ("ab.org", "/X/y", "org/"),
        "http://b.org": ("b.org", "", None),
        "http://b.org?u=http://c.org/x/": ("b.org", "", None),
        "//://b.org/x": ("b.org", "/x", "org/"),
        "http://b.org/x/\ny": ("b.org", "/x/\ny", "b.org/x/"),
    }
    pages = spark.createDataFrame([(i, u, "r", 1) for i, u in enumerate(cases)], "page_id long, url string, rule string, best int")
    found = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages, []).where("verdict = 'allow'").count() == len(cases)
    assert filter_urls(pages.where("false"), rules).count() == 0


def test_slices_of_the_list_change_nothing(spark):
    rules = [
        UrlRule("b.org", "/xx", "block"),
        UrlRule("a.b.org", "/", "allow"),
        UrlRule("a.b.org", "/", "block"),  # repeated: the first one counts
        UrlRule("org", "/xx/", "allow"),
        UrlRule("b.org", "/x", "allow"),
    ]
    urls = ["http://a.b.org/xx/1", "http://b.org/xx/1", "http://c.org/xx/1", "http://b.org/x", "http://a.b.org/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    answers = [[(r.rule, r.verdict) for r in filter_urls(pages, rules, rules_at_once=n).orderBy("page_id").collect()] for n in (1, 2, 3, 9)]
    assert answers[0] == answers[1] == answers[2] == answers[3]
    assert answers[0] == [("a.b.org/", "allow"), ("b.org/xx", "block"), ("org/xx/", "allow"), ("b.org/x", "allow"), ("a.b.org/", "allow")]
