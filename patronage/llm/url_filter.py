"""Judging URLs by lists of hosts and paths.

A listed entry is a host with the start of a path, such as ``example.com/de/``; it fits that host
and its subdomains.  A host alone fits whatever the path, also none.  Lists run to millions of
entries while few URLs are on them.  A blocked Bloom filter of the list, which every
task holds, is asked for a URL's host and parent hosts first, and only for those
it knows for the beginnings of the path.  What it lets through is joined exactly with the list, so
false hits fall away, and the longest entry decides.

A few rules with verdicts of their own go first.  A block list decides where none of them fits;
its entries and the URLs looked up there are made canonical.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import broadcast_if_small, read

#: Entries and verdicts: web hosts to leave out, with the exceptions among them.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

#: A short example of a block list; pass a real one to ``page_verdicts``.
EXAMPLE = os.path.join(os.path.dirname(__file__), "blocked_urls.txt")

_HOST = "="  # before a host in the filter: entries of this host are listed
LANES = 8  # a block is eight 64-bit words, and an entry sets one bit in each
_ODD = np.random.default_rng(11).integers(1, 1 << 63, LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The filter is never larger; a longer list only lets more URLs through to the exact join.
MAX_BLOCKS = 1 << 20


def _bits(entries: list[str], blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and one bit per lane for each entry."""
    hashes = np.array([xxhash.xxh3_64_intdigest(e) for e in entries], dtype=np.uint64)
    with np.errstate(over="ignore"):
        places = (hashes[:, None] * _ODD) >> np.uint64(58)
    return (hashes % np.uint64(blocks)).astype(np.int64), np.uint64(1) << places


def build_filter(entries: DataFrame, blocks: int) -> np.ndarray:
    """Blocked Bloom filter of the column ``entry`` and of the entries' hosts, merged by block."""
    lanes = [f"lane{i}" for i in range(LANES)]

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            listed = batch["entry"].tolist()
            block, bits = _bits([*listed, *{_HOST + e.partition("/")[0] for e in listed}], blocks)
            yield pd.DataFrame({"block": block, **dict(zip(lanes, bits.reshape(-1, LANES).view(np.int64).T))})

    parts = entries.select("entry").mapInPandas(hashed, "block long, " + ", ".join(f"{c} long" for c in lanes))
    table = np.zeros((blocks, LANES), np.uint64)
    for row in parts.groupBy("block").agg(*[F.bit_or(c).alias(c) for c in lanes]).toLocalIterator():
        table[row["block"]] = np.array(row[1:], dtype=np.int64).view(np.uint64)
    return table


def _known(table: np.ndarray, entries: list[str]) -> list[bool]:
    """Whether the filter has each entry; now and then it says so of one that it hasn't."""
    block, bits = _bits(entries, len(table))
    return ((table[block] & bits) == bits).all(axis=1).tolist()


def _parents(host: str) -> list[str]:
    labels = host.split(".")
    return [h for h in (".".join(labels[i:]) for i in range(len(labels))) if h]


def _host_and_path(rest: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query and fragment, of a URL behind its scheme."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _canonical(host: Column) -> Column:
    """A host without user name, port and final dots."""
    without_user_and_port = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    return F.regexp_replace(without_user_and_port, r"\.+$", "")


def block_list(lines: DataFrame) -> DataFrame:
    """Entries of a block list: column ``value`` has a host or URL a line, or a comment after ``#``."""
    host, path = _host_and_path(F.regexp_replace(F.trim("value"), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    return lines.select(F.trim(F.concat(_canonical(host), path)).alias("entry")).where("entry <> ''").distinct()


def fitting_entries(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """The longest entry that fits each of ``urls`` (row, host, path): row and entry, where there is one."""
    entries = entries.select("entry").where("entry <> ''").distinct().checkpoint()
    blocks = min(MAX_BLOCKS, max(1, entries.count() // 16))
    table = urls.sparkSession.sparkContext.broadcast(build_filter(entries, blocks))
    start = F.length("entry") - F.length(F.substring_index("entry", "/", 1))
    lengths = sorted(r[0] for r in entries.select(start).distinct().collect())  # path lengths, not entries

    @F.pandas_udf("array<string>")
    def possible(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            parents = [*map(_parents, hosts)]
            hits = iter(_known(table.value, [_HOST + h for own in parents for h in own]))
            listed = [[h for h in own if next(hits)] for own in parents]
            starts = [
                [h + path[:n] for h in own for n in lengths if n <= len(path)] for own, path in zip(listed, paths)
            ]
            hits = iter(_known(table.value, [e for own in starts for e in own]))
            yield pd.Series([[e for e in own if next(hits)] for own in starts], dtype=object)

    found = urls.select("row", possible("host", "path").alias("possible")).select("row", F.explode("possible").alias("entry"))
    longest = F.struct(F.length("entry"), F.length(F.substring_index("entry", "/", 1)))
    return found.join(broadcast_if_small(entries), "entry").groupBy("row").agg(F.max_by("entry", longest).alias("entry"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """Host, path, deciding rule, verdict and block list entry of every row of ``pages`` (page_id, url).

    ``rules`` has entry (a host, or one with the start of a path, from its slash) and verdict, and the
    longest rule that fits decides.  ``blocked`` has entries that block where no rule
    fits; the one that does so is in ``listed``.  All other URLs are allowed.

    A null url, or one without ``://``, has an empty host and path.  If a rule is listed twice, the smaller
    verdict counts.  Repeated rows stay; other columns are not looked at.
    """
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.split(url, "://", 2)[1]).otherwise("")
    host, path = _host_and_path(rest)
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    verdicts = rules.groupBy("entry").agg(F.min("verdict").alias("verdict"))
    judged = urls.join(
        fitting_entries(urls, rules).join(broadcast_if_small(verdicts), "entry").withColumnRenamed("entry", "rule"),
        "row",
        "left",
    )
    listed = F.lit(None).cast("string")
    if blocked is not None:
        open_urls = judged.where("rule is null").select("row", _canonical(F.col("host")).alias("host"), "path")
        judged = judged.join(fitting_entries(open_urls, blocked), "row", "left")
        listed = F.col("entry")
    verdict = F.coalesce("verdict", F.when(listed.isNotNull(), "block"), F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), listed.alias("listed"))


def example_list(spark: SparkSession) -> DataFrame:
    """The lines of the block list that comes with the library."""
    with open(EXAMPLE, encoding="utf-8") as file:
        return spark.createDataFrame([(line,) for line in file.read().splitlines()], "value string")


def page_verdicts(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Verdict on the url of every stored page, by the rules above and a block list.

    ``lines`` is the list as text, for example ``spark.read.text(path)``; without it the short
    example list is used.
    """
    rules = spark.createDataFrame([*RULES.items()], "entry string, verdict string")
    blocked = block_list(example_list(spark) if lines is None else lines)
    return judge_urls(read(spark, tables_dir, "pages"), rules, blocked)
