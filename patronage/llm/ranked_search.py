"""Ranked search for many short texts at once, without an index of the documents.

All terms of the searched items go into one Aho-Corasick automaton, each between two
blanks so that it only matches whole terms.  Every document runs through it once,
which counts how often it holds each term.  The corpus figures behind the
ranking (documents, lengths, documents per term) are added up from these counts, and a second pass
over the counts turns them into scores: every term leads to the items that have it.
Tasks keep the best documents of each item, and those lists are merged.

The automaton holds a bounded number of item terms.  More items are searched in several
groups, each with its own pass over the documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import read

#: ASCII letters and digits, and everything beyond ASCII, make up terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of items (repeats within an item once) in one automaton.
GROUP_TERMS = 2_000_000
#: Lists of best documents are merged in this many lanes per item before the last merge.
LANES = 64

_PLAIN = bytes(
    b if b >= 128 or chr(b).isalnum() else ord(" ") for b in bytes(range(256)).lower()
)  # by byte: ASCII letters in lower case, a blank for what separates terms
_LAST = (1 << 63) - 1  # stands for a null doc_id, which sorts last


def _plain(text: str) -> bytes:
    return text.encode().translate(_PLAIN)


def item_terms(items: DataFrame) -> DataFrame:
    """Terms of every item: item_id, term, repeats.  Rows that share an item_id are one item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        items.select("item_id", "text")
        .distinct()
        .select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("repeats"))
    )


def _count_terms(automaton):
    """Per document its length in terms, and the numbers and counts of the item terms it holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(automaton.value):
            find.add_word(f" {term} ", number)
        find.make_automaton()
        for batch in batches:
            lengths, counts = [], []
            for text in batch.column(1):
                plain = _plain(text.as_py() or "")
                lengths.append(len(plain.split()))
                # One character a byte: terms end at ASCII bytes, so matches are the same.
                hits = np.fromiter((n for _, n in find.iter(f" {plain.decode('latin-1')} ")), np.int64) if find else []
                terms, times = np.unique(np.asarray(hits, np.int64), return_counts=True)
                packed = np.stack([np.diff(terms, prepend=0), times]).astype("<i8")
                counts.append(zlib.compress(packed.tobytes(), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(counts, pa.binary())],
                ["doc_id", "length", "counts"],
            )

    return count


def _unpack(counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.frombuffer(zlib.decompress(counts), "<i8").reshape(2, -1)
    return np.cumsum(steps), times


def _holders(terms: int):
    """Number of documents that hold each term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total[_unpack(counts.as_py())[0]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "holders"])

    return add


def _best(shared, top: int, item_ids: pa.DataType):
    """A task's best documents for every item."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weights, starts, items, repeats, documents, length = shared.value
        floor = np.zeros(len(ids), np.int64)  # the last score on an item's list, once it is full
        best = [np.empty(0, np.int64)] * 3  # item, score, doc_id

        def trim(rows: list[np.ndarray]) -> list[np.ndarray]:
            order = np.lexsort((rows[2], -rows[1], rows[0]))
            item, score, doc = (column[order] for column in rows)
            place = np.arange(len(item)) - np.searchsorted(item, item)
            full = place == top - 1
            floor[item[full]] = score[full]
            return [column[place < top] for column in (item, score, doc)]

        for batch in batches:
            found, held = [best], 0
            docs = batch.column(0).fill_null(_LAST).to_numpy()
            for doc_id, n, counts in zip(docs, batch.column(1).to_pylist(), batch.column(2)):
                terms, times = _unpack(counts.as_py())
                if not len(terms):
                    continue
                m = 75 + 25 * n * documents // length
                value = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * m))
                many = starts[terms + 1] - starts[terms]
                ends = np.cumsum(many)
                at = np.arange(ends[-1]) + np.repeat(starts[terms] - ends + many, many)
                scores = np.zeros(len(ids), np.int64)
                np.add.at(scores, items[at], repeats[at] * np.repeat(value, many))
                good = np.flatnonzero((scores > 0) & (scores >= floor))
                found.append([good, scores[good], np.full(len(good), doc_id)])
                held += len(good)
                if held > 1_000_000:
                    found, held = [trim([*map(np.concatenate, zip(*found))])], 0
            best = trim([*map(np.concatenate, zip(*found))])
        item, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in item], item_ids), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"]
        )

    return rank


def _search(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """Best documents of each task for one group of items, whose terms fit in one automaton."""
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    rows = terms.orderBy("term").toArrow()  # bounded by GROUP_TERMS
    vocabulary, number = np.unique(np.array(rows["term"].to_pylist(), dtype=object), return_inverse=True)
    ids = list(dict.fromkeys(rows["item_id"].to_pylist()))
    place = {item: i for i, item in enumerate(ids)}
    items = np.array([place[i] for i in rows["item_id"].to_pylist()], np.int64)
    starts = np.searchsorted(number, np.arange(len(vocabulary) + 1))

    automaton = spark.sparkContext.broadcast([t.encode().decode("latin-1") for t in vocabulary])
    counted = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_count_terms(automaton), "doc_id long, length long, counts binary")
        .where("length > 0")
        .checkpoint()  # the texts are read once
    )
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in (
        counted.select("counts")
        .mapInArrow(_holders(len(vocabulary)), "term long, holders long")
        .groupBy("term")
        .agg(F.sum("holders"))
        .collect()  # one row a term of the group
    ):
        holders[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    shared = spark.sparkContext.broadcast(
        (ids, np.array(weights, np.int64), starts, items, rows["repeats"].to_numpy(), documents, length)
    )
    item_type = terms.schema["item_id"].dataType
    return counted.mapInArrow(
        _best(shared, top, to_arrow_type(item_type)), f"item_id {item_type.simpleString()}, doc_id long, score long"
    )


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents for every item: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are not looked at.  A
    rare term weighs more, and a repeated one adds less each time and less in long documents.
    Scores are whole numbers above 0; equal scores rank by ascending doc_id, null last.

    Null and empty texts match nothing, and an item without matches has no rows.  Repeated documents
    rank one by one.  Rows that share an item_id are one item with the terms of all its different texts.
    """
    terms = item_terms(items).checkpoint()
    groups = -(-terms.count() * 2 // GROUP_TERMS) or 1
    best = None
    for group in range(groups):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        found = _search(docs, own, top)
        best = found if best is None else best.union(found)

    def first(rows: DataFrame, *lane: str) -> DataFrame:
        order = Window.partitionBy("item_id", *lane).orderBy(F.desc("score"), "doc_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    lanes = best.withColumn("lane", F.spark_partition_id() % LANES)
    return first(first(lanes, "lane")).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "score"
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 stored documents that come closest to every benchmark item."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
