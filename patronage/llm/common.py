"""Helpers shared by the text operators: reading, checked broadcasts, filtering by id."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.sinks import shared_dir

#: A table of at most this many narrow rows may be broadcast.
BROADCAST_ROWS = 100_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, in a session that has a folder for the checkpoints of the operators."""
    shared_dir(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which a cluster sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after counting that it has at most ``max_rows`` rows.

    A larger table is returned unmarked, so the join that follows shuffles and
    adaptive execution splits its crowded keys.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def same(left: Column, right: Column) -> Column:
    """Equality under which two nulls are equal."""
    return left.eqNullSafe(right)


def row_id(docs: DataFrame) -> Column:
    """Tells rows of ``docs`` apart by doc_id and text; sorts by doc_id, null last."""
    return F.struct(
        docs["doc_id"].isNull().alias("missing"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text")
    )


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_id` is among the doc_id column of ``kept``.

    Columns and repeats stay as they are; rows with equal id and text are kept or dropped together.
    """
    ids = kept.select(F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text").alias("__text")).hint("shuffle_hash")
    fits = same(docs["doc_id"], ids["__id"]) & (F.xxhash64(docs["text"]) == ids["__text"])
    return docs.join(ids, fits, "left_semi")
