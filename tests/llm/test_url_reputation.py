from tidemark.llm.url_reputation import judge_urls

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))


def judged(spark, urls, outcomes=(), **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame(list(outcomes), "page_id long, good int")
    return {r.page_id: r for r in judge_urls(pages, labels, **options).collect()}


def test_longest_rule_wins(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "HTTP://Blog.EXAMPLE.com/en/1?q=/x": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/ES/a": ("x.net", "/ES/a", None, "allow"),
        "http://x.net?u=http://y.com/": ("x.net", "", None, "allow"),
        "http:/x.net": ("", "", None, "allow"),
        "://É.Net/ü\n?": ("É.net", "/ü\n", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, cases, rules=RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == list(cases.values())


def test_bad_hosts_are_blocked_and_small_ones_borrow(spark):
    urls = ["http://good.org/"] * 40 + ["http://bad.spam.org/"] * 40 + ["http://new.spam.org/", "http://one.good.org/", "http://one.good.org/"]
    got = judged(spark, urls, [(i, int(i < 40)) for i in range(80)] + [(81, 0), (7, None)])
    assert {got[i].verdict for i in range(40)} == {"allow"} and {got[i].verdict for i in range(40, 80)} == {"block"}
    assert got[80].good_share < 0.2 < 0.5 < got[0].good_share
    assert got[81].verdict == "allow"  # one bad page is no proof against a host of a good domain
    assert judged(spark, []) == {}


def test_crowded_host_is_judged_alike_with_and_without_broadcast(spark):
    urls = ["http://big.org/"] * 2000 + [f"http://h{i}.org/" for i in range(20)]
    outcomes = [(i, int(i % 4 == 0)) for i in range(2020)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    got = []
    try:
        for size in ("10m", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
            got.append(judged(spark, urls, outcomes))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(got[0]) == len(urls) and got[0] == got[1]
