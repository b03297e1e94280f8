"""Verdicts on addresses that are made up for these tests."""

from facetspark.llm.url_filter import judge_urls

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"))


def judged(spark, urls, **settings):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return [tuple(r)[1:] for r in judge_urls(rows, **settings).orderBy("page_id").collect()]


def test_the_longest_fitting_rule_decides(spark):
    urls = ["https://Casino.COM/a", "http://m.example.com/en/1", "http://WWW.example.com/en/1?x", "http://myexample.com/en/", "http://example.com/EN/", "http://casino.com", "http://example.com:80/en/"]
    assert [(host, path, rule, verdict) for host, path, rule, verdict, _ in judged(spark, urls, rules=RULES)] == [
        ("casino.com", "/a", "com/", "allow"),
        ("m.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("myexample.com", "/en/", "com/", "allow"),
        ("example.com", "/EN/", "com/", "allow"),
        ("casino.com", "", None, "block"),
        ("example.com:80", "/en/", None, "allow"),
    ]


def test_terms_count_as_words_of_their_own(spark):
    urls = ["http://free-bets.org/", "http://free.org/free/FREE", "http://essex.org/casinos", "http://essex.org/sextet", "http://a.org/c%61sino24#x", "http://a.org/ok?casino", "http://a.org/#casino"]
    assert [(verdict, terms) for *_, verdict, terms in judged(spark, urls, rules=())] == [
        ("block", ["bets", "free"]),
        ("allow", ["free"]),
        ("block", ["casinos"]),
        ("allow", []),
        ("block", ["casino"]),
        ("allow", []),
        ("allow", []),
    ]


def test_odd_addresses(spark):
    long = "http://a.org/" + "x/" * 500_000 + "casino"
    assert [x[:4] for x in judged(spark, [None, "", "casino.org/", "://"])] == [("", "", None, "allow")] * 4
    assert judged(spark, [long, "a\nb://c.org\n/d", "http://a.org://b"])[0][3] == "block"
    assert judged(spark, ["http://casino.org/"], strict=[], soft=[])[0][3] == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
