"""Rules and reputations of hosts; all addresses are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm import site_reputation as sr


def test_parts_and_rules(spark):
    urls = {
        "HTTP://WWW.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/"), "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/"), "https://notexample.org": ("notexample.org", "", None), "x://a.com/fr/": ("a.com", "/fr/", "com/fr/"),
        "a://b://c/d": ("b:", "//c/d", None), "no host": ("", "", None), "://É.com/de/\n?": ("É.com", "/de/\n", "com/de/"), "u://com/fr": ("com", "/fr", None), None: ("", "", None), "": ("", "", None),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    got = sr.judge_pages(pages, spark.createDataFrame([], "url string, good boolean")).collect()
    assert {r.url: (r.site_host, r.site_path, r.rule) for r in got} == urls
    assert {r.verdict for r in got if r.rule is None} == {"allow"}
    assert all(r.verdict == sr.RULES[r.rule] for r in got if r.rule)


def test_reputation_borrows_from_the_domain(spark):
    rows = [(f"h://good{i}.fine.net/", k > 0) for i in range(8) for k in range(10)]
    rows += [(f"h://bad{i}.farm.net/", k == 0) for i in range(8) for k in range(20)]
    rows += [("h://new.farm.net/", False)] * 2 + [("h://new.fine.net/", False)] * 2 + [(None, True), ("h://x.fine.net/", None)]
    outcomes = spark.createDataFrame(rows, "url string, good boolean")
    judged = sr.judge_pages(outcomes.select("url").distinct(), outcomes)
    verdict = {r.url: r.verdict for r in judged.collect()}
    assert verdict["h://bad3.farm.net/"] == verdict["h://new.farm.net/"] == "block"
    assert verdict["h://good3.fine.net/"] == verdict["h://new.fine.net/"] == verdict["h://x.fine.net/"] == verdict[None] == "allow"
    assert "Python" not in judged._jdf.queryExecution().toString()


def test_hosts_without_labels_are_judged_by_what_is_above_them(spark):
    rows = [(f"h://bad{i}.farm.net/", k == 0) for i in range(8) for k in range(20)] + [(f"h://good{i}.fine.net/", k > 0) for i in range(8) for k in range(20)]
    rows += [(f"h://s{i}.spam{i}.biz/", False) for i in range(30) for _ in range(20)]
    want = {"h://unseen.farm.net/": "block", "h://unseen.fine.net/": "allow", "h://unseen.new.biz/": "block", "no host": "allow"}
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    for outcomes, expected in ((rows, want), ([r for r in rows if not r[1]], dict.fromkeys(want, "block") | {"no host": "allow"})):
        judged = sr.judge_pages(pages, spark.createDataFrame(outcomes, "url string, good boolean"))
        assert {r.url: r.verdict for r in judged.collect()} == expected


def test_mean_lies_between_outcomes_and_prior(spark):
    hosts = spark.createDataFrame([("a.co.uk", i < 3) for i in range(4)] + [("b.co.uk", False)] * 4, "host string, good boolean")
    got = {r.host: r for r in sr.host_reputation(hosts).withColumn("ok", F.col("upper") >= F.col("mean")).collect()}
    assert got["b.co.uk"].mean < got["a.co.uk"].mean < 0.75
    assert all(r.ok for r in got.values())
