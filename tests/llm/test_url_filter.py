from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from patronage.llm import url_filter
from patronage.llm.url_filter import RULES, block_list, build_filter, judge_urls, page_verdicts


def plain(url, rules):
    rest = (url or "").partition("://")[2]
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        rule
        for rule in rules
        if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
    ]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


URLS = [None, "", "no scheme", "http://", "http://a.NET/x", "http://a.net", "https://net/", "http://xnet/", "http://a.net?/b",
        "ftp://example.net/en/1?u=http://b.org/fr/", "http://m.example.net/en", "http://example.com/de/#top", "http://Example.com/DE/",
        "http://é.org/fr/x", "://org/fr/", "http://a..net/", "http://user@b.org/fr/"]


def test_verdicts_equal_a_search_of_all_rules(spark):
    hosts = ["example.com", "example.net", "m.example.net", "b.org", "casino.example.com", "com"]
    made = [f"http://{h}{p}" for h, p in itertools.product(hosts, ["", "/", "/de/", "/en/x/y", "/fr/1.html", "/d"])]
    pages = spark.createDataFrame([*enumerate([*URLS, *made, *made[:5]])], "page_id long, url string")
    rules = spark.createDataFrame([*RULES.items()], "entry string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == pages.count()
    urls = dict(r for r in pages.collect())
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain(urls[r["page_id"]], RULES), urls[r["page_id"]]


@pytest.mark.parametrize("most_blocks", [1, 1 << 20])
def test_a_long_list(spark, monkeypatch, most_blocks):
    """Also with a filter so full that everything reaches the exact join."""
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", most_blocks)
    rng = random.Random(2)
    rules = {f"h{rng.randrange(3000)}.example/{'ab/'[: rng.randrange(4)]}": rng.choice(["allow", "block"]) for _ in range(2000)}
    urls = [f"http://{rng.choice(['', 'www.'])}h{i}.example/{rng.choice(['', 'ab/c', 'a', 'x'])}" for i in range(3000)]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame([*rules.items()], "entry string, verdict string"))
    for r in found.collect():
        assert (r["rule"], r["verdict"]) == plain(urls[r["page_id"]], rules)[2:]


def test_the_filter_knows_every_entry(spark):
    entries = [f"host{i}.example/" for i in range(5000)]
    table = build_filter(spark.createDataFrame([(e,) for e in entries], "entry string"), 200)
    hit = lambda names: ((table[(x := url_filter._bits(names, 200))[0]] & x[1]) == x[1]).all(axis=1).mean()
    assert hit(entries) == 1
    assert hit([f"other{i}.example/" for i in range(5000)]) < 0.2


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "entry string, verdict string")
    assert [r["verdict"] for r in judge_urls(pages, none).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_a_host_alone_fits_all_its_pages(spark):
    urls = ["http://a.net", "http://m.a.net?x", "http://a.net/b/c", "http://xa.net/", "http://a.net/ok/1", "http://net/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    listed = [("a.net", "block"), ("a.net/ok/", "allow"), ("", "block"), (None, "block")]
    rows = judge_urls(pages, spark.createDataFrame(listed, "entry string, verdict string")).collect()
    rules = {r["page_id"]: (r["rule"], r["verdict"]) for r in rows}
    host, none = ("a.net", "block"), (None, "allow")
    assert rules == {0: host, 1: host, 2: host, 3: none, 4: ("a.net/ok/", "allow"), 5: none}


def test_the_block_list_decides_where_no_rule_fits(spark):
    lines = ["# comment", "", " HTTPS://me@Bad.example.com.:443/A/b?x=1#y ", "worse.com", "example.net", "net/"]
    rules = spark.createDataFrame([("net/", "allow"), ("ok.worse.com/", "allow")], "entry string, verdict string")
    expected = {
        "http://bad.example.com/A/bc": (None, "block", "bad.example.com/A/b"),
        "http://u:p@bad.example.com:80/A/b": (None, "block", "bad.example.com/A/b"),
        "http://bad.example.com/a/b": (None, "allow", None),
        "http://m.worse.com": (None, "block", "worse.com"),
        "http://M.WORSE.com.:8080/x": (None, "block", "worse.com"),
        "http://ok.worse.com/": ("ok.worse.com/", "allow", None),
        "http://example.net/": ("net/", "allow", None),  # a shorter rule goes before the list
        "http://example.net:80/": (None, "block", "example.net"),  # rules take the host as it is written
    }
    pages = spark.createDataFrame([*enumerate(expected)], "page_id long, url string")
    listed = block_list(spark.createDataFrame([(line,) for line in lines], "value string"))
    rows = judge_urls(pages, rules, listed).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"], r["listed"]) for r in rows] == [*expected.values()]
    assert rows[4]["host"] == "m.worse.com.:8080"


def test_stored_pages_have_only_the_rules(spark, tmp_path):
    urls = ["http://m.casino-win.example.com/en/1", "http://free-bets.example.com", "http://fine.example.com/en/1", "http://a.net/"]
    spark.createDataFrame([*enumerate(urls)], "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {0: (None, "block"), 1: (None, "block"), 2: (None, "allow"), 3: ("net/", "block")}
    own = spark.createDataFrame([("fine.example.com",)], "value string")
    found = {r["page_id"]: r["verdict"] for r in page_verdicts(spark, str(tmp_path), own).collect()}
    assert found == {0: "allow", 1: "allow", 2: "block", 3: "block"}


def test_a_million_entries(spark):
    """Hosts and paths made up by number; every tenth URL is listed, some by a parent host."""
    listed = spark.range(1_000_000).select(
        F.concat(F.lit("h"), F.col("id"), F.lit(".example"), F.when(F.col("id") % 2 == 0, "/a/").otherwise("")).alias("entry")
    )
    n = F.col("id") * 2_000
    urls = spark.range(5_000).select(
        F.col("id").alias("page_id"),
        F.concat(F.lit("https://www.h"), n + F.col("id") % 2, F.lit(".example:443/a/x"), F.col("id")).alias("url"),
    )
    rows = judge_urls(urls, spark.createDataFrame([("net/", "block")], "entry string, verdict string"), listed).collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {*range(500)}
    assert all(r["listed"] == f"h{2000 * r['page_id'] + r['page_id'] % 2}.example" + "/a/" * (r["page_id"] % 2 == 0) for r in rows if r["listed"])
