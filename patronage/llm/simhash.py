"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Candidate pairs come from a generalised pigeonhole argument.  The 64 bits are
split into groups of correlated bits.  If the allowed differences per group add
up to ``max_bits - groups + 1``, any two fingerprints within ``max_bits`` agree
within the allowance of some group (an allowance of -1 skips a group).
Allowances are chosen by dynamic programming on estimated candidate counts, the
groups are probed, and candidates are verified on all bits.

Fingerprints of large families of near copies agree on whole groups and would
all pair up.  Where a group value is crowded, its fingerprints are linked
through bit patterns half-way between them instead: each pattern has at most a
few dozen distinct fingerprints around it, so work stays linear and no link is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import keep_rows, read, row_id
from patronage.llm.components import connected_components

BITS = 64
#: Group values shared by more fingerprints than this are linked by half-way patterns.
CROWDED = 64


def simhash(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words.

    A to Z are lower-cased, words end at ASCII blanks, repeated shingles count
    again, and a text shorter than one shingle is a shingle itself.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], seed) for a, b in zip(starts, ends[last:])), dtype="<u8"
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):  # long texts stay within a small buffer
        block = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def _simhash_column(words_per_shingle: int):
    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = [simhash(t, words_per_shingle) for t in batch]
            yield pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprint


def _bit_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task, how often each pair of bits is set together (and each bit alone)."""
    together, rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        block = batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(block, axis=1, bitorder="little").astype(np.float32)
        together += bits.T @ bits
        rows += len(bits)
    yield pd.DataFrame(
        {"cell": np.arange(BITS * BITS + 1), "n": [*together.ravel().astype(np.int64), rows]}
    )


def correlated_groups(fingerprints: DataFrame, groups: int) -> list[list[int]]:
    """Split the bit positions into equal groups, strongly correlated bits together."""
    cells = fingerprints.select("fp").mapInPandas(_bit_counts, "cell int, n long")
    counts = {r["cell"]: r["n"] for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    rows = max(1, counts.get(BITS * BITS, 0))
    joint = np.array([counts.get(i, 0) for i in range(BITS * BITS)]).reshape(BITS, BITS) / rows
    mean = joint.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    related = np.abs((joint - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for g in range(groups):
        size = (BITS - g + groups - 1) // groups
        group = [max(free, key=lambda b: (related[b, sorted(free)].max(), -b))]
        free -= {*group}
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def allowances(same_value: list[int], widths: list[int], max_bits: int) -> list[int]:
    """Differing bits to allow per group, adding up to max_bits - groups + 1.

    ``same_value`` is the number of pairs agreeing on a whole group; allowing t
    bits to differ is estimated to multiply it by the number of patterns within
    t bits.  The cheapest split is found group by group for each partial sum.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for pairs, width in zip(same_value, widths):
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1):
                patterns = sum(comb(width, k) for k in range(t + 1))
                new = (cost + pairs * patterns, [*chosen, t])
                if spent + t not in following or new < following[spent + t]:
                    following[spent + t] = new
        best = following
    return best[max_bits - len(widths) + 1][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(positions: list[int], most: int) -> list[int]:
    """Bit masks that flip up to ``most`` of the positions, the empty one included."""
    return [
        _signed(sum(1 << b for b in chosen))
        for k in range(most + 1)
        for chosen in combinations(positions, k)
    ]


def _halfway_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints within ``max_bits``, without forming the pairs.

    Two fingerprints are that close exactly when some pattern lies within half
    the distance (rounded down) of one and half (rounded up) of the other.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = F.array(
        *[
            F.struct(F.lit(m).alias("flip"), F.lit((m % (1 << BITS)).bit_count() <= near).alias("near"))
            for m in _flips(list(range(BITS)), far)
        ]
    )
    around = fingerprints.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("m.flip")).alias("pattern"), "m.near"
    )
    centre = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("pattern"))
    return (
        around.select(F.col("fp").alias("a"), centre.alias("b")).where("a <> b").distinct()
    )


def near_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits``."""
    groups = correlated_groups(fingerprints, max_bits + 1)
    masks = [_signed(sum(1 << b for b in g)) for g in groups]

    def keyed(allowed: list[int]) -> DataFrame:
        """Each fingerprint under every group value within the group's allowance."""
        probes = [
            F.struct(F.lit(g).alias("g"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip"))
            for g, mask in enumerate(masks)
            if allowed[g] >= 0
            for flip in _flips(groups[g], allowed[g])
        ]
        return fingerprints.select("fp", F.explode(F.array(*probes)).alias("p")).select(
            "fp", "p.g", F.col("fp").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key")
        )

    values = keyed([0] * len(groups)).groupBy("g", "key").count().where("count > 1").checkpoint()
    pairs = {
        r["g"]: r["pairs"]
        for r in values.groupBy("g").agg(
            F.sum(F.col("count").cast("double") * F.col("count")).alias("pairs")
        ).collect()
    }
    allowed = allowances([pairs.get(g, 0) for g in range(len(groups))], list(map(len, groups)), max_bits)

    index = keyed([0 if t >= 0 else -1 for t in allowed])
    probes = keyed(allowed) if max(allowed) > 0 else index
    if max(allowed) > 0:  # a probe may reach a value that only one fingerprint has
        values = index.groupBy("g", "key").count()
    quiet = values.where(F.col("count") <= CROWDED).drop("count")
    crowded = values.where(F.col("count") > CROWDED).drop("count")
    few = index.join(quiet, ["g", "key"]).withColumnRenamed("fp", "other")
    differing = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    links = (
        probes.join(few, ["g", "key"])
        .where((F.col("fp") != F.col("other")) & (differing <= max_bits))
        .select(F.greatest("fp", "other").alias("a"), F.least("fp", "other").alias("b"))
    )
    many = probes.join(crowded, ["g", "key"], "left_semi").select("fp").distinct()
    return links.union(_halfway_links(many, max_bits)).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every row: doc_id, fp, component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and the group is named by its smallest doc_id.  Null and empty texts
    have fingerprint 0.  Repeated rows fall into one group; null ids never name a
    group unless it has no other.  Columns besides doc_id and text are not looked at.
    """
    marked = docs.select(
        "doc_id", _simhash_column(words_per_shingle)("text").alias("fp")
    ).checkpoint()  # two numbers a row: the texts are read once
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(distinct.select("fp"), max_bits))
    groups = distinct.join(linked, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("of_fp"), F.coalesce("component", "fp").alias("root"), "first_id"
    )
    names = groups.groupBy(F.col("root").alias("of_root")).agg(
        F.min("first_id").alias("component_id")
    )
    groups = groups.join(names, F.col("root") == F.col("of_root")).select("of_fp", "component_id")
    return marked.join(groups, F.col("fp") == F.col("of_fp")).select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Rows with equal ids but different texts are different documents, also where the id is
    null; of rows that are equal in both one stays.
    """
    found = near_duplicates(docs.select(row_id(docs).alias("doc_id"), "text"), words_per_shingle, max_bits)
    kept = found.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").count().checkpoint()
    rows = keep_rows(docs, kept)
    if kept.where("count > 1").isEmpty():
        return rows
    equal = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return rows.withColumn("__copy", F.row_number().over(equal)).where("__copy = 1").drop("__copy")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every stored document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")
