"""Document lengths from flat token files without an index.

Such a file is one long row of fixed-width token ids, with a separator id after
each document.  Blocks of a file are searched for separators independently and
in any order.  A document may cross blocks, so what a block needs to know from
earlier ones (how many documents ended, and where the last did) is carried over
by running totals on one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import shuffle_partitions

BLOCK_BYTES = 1 << 22


def _store(file: str) -> tuple[fs.FileSystem, str]:
    """The file system of a file as Spark names it, and the file's path there."""
    return fs.FileSystem.from_uri(quote(file.replace("file:/", "file:///", 1) if file[:7] != "file://" else file, safe=":/@"))


def _read_ranges(block_bytes: int):
    """The bytes of each range (file, start), read one at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                store, path = _store(file)
                with store.open_input_file(path) as opened:
                    data = opened.read_at(block_bytes, start)
                yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "data": pa.array([data], pa.binary())})

    return read


def read_blocks(spark: SparkSession, path: str | list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stored token files as rows (file, start, data), ``start`` counted in bytes.

    A multiple of the token width is the right ``block_bytes``.  Tasks read only
    their own ranges, so files may have any size.  In a store that Arrow cannot open,
    Spark's binary source reads whole files, which have to stay below its 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))
    first = files.select("path").first()
    try:
        if first:
            _store(first["path"])
        ranges = files.select(F.col("path").alias("file"), F.explode(starts).alias("start"))
        return ranges.repartition(shuffle_partitions(spark)).mapInArrow(
            _read_ranges(block_bytes), "file string, start long, data binary"
        )
    except (pa.ArrowException, OSError):
        pass
    return (
        files
        .select("path", "content", F.explode(starts).alias("start"))
        .select(
            F.col("path").alias("file"),
            "start",
            F.substring("content", (F.col("start") + 1).cast("int"), F.lit(block_bytes)).alias("data"),
        )
    )


def _separators(separator: int, width: int):
    """Token positions of the separators of each block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, tokens = [], []
            for start, data in zip(batch.column("start").to_pylist(), batch.column("data").to_pylist()):
                ids = np.frombuffer(data or b"", f"<u{width}")
                ends.append(np.flatnonzero(ids == separator) + start // width)
                tokens.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("start"), pa.array(tokens, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "start", "tokens", "ends"],
            )

    return find


def document_lengths(blocks: DataFrame, separator: int, width: int = 4) -> DataFrame:
    """Every document of the token files: file, document, first_token, n_tokens.

    ``blocks`` has file, start (in bytes) and data; the blocks of a file cover it
    without gaps.  ``width`` is the bytes per id.  Documents count from 0 in each
    file, and separators belong to none.  Two separators in a row enclose an empty
    document; tokens behind the last one are a document if there are any.  Null and
    empty data hold no tokens.
    """
    found = blocks.select("file", F.col("start").cast("long"), "data").mapInArrow(
        _separators(separator, width), "file string, start long, tokens long, ends array<long>"
    ).checkpoint()  # positions only: the files are read once
    before = Window.partitionBy("of_file").orderBy("of_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        F.col("file").alias("of_file"),
        F.col("start").alias("of_start"),
        F.size("ends").alias("n"),
        F.try_element_at("ends", F.lit(-1)).alias("last_end"),
    ).select(
        "of_file",
        "of_start",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.last("last_end", ignorenulls=True).over(before), F.lit(-1)).alias("end_before"),
    )
    joined = found.join(
        carried, F.col("file").eqNullSafe(F.col("of_file")) & (F.col("start") == F.col("of_start"))
    )
    previous = F.when(F.col("i") == 0, F.col("end_before")).otherwise(F.get("ends", F.col("i") - 1))
    ended = joined.select("*", F.posexplode("ends").alias("i", "end")).select(
        "file",
        (F.col("documents_before") + F.col("i")).alias("document"),
        (previous + 1).alias("first_token"),
        (F.col("end") - previous - 1).alias("n_tokens"),
    )
    last = found.groupBy("file").agg(
        F.sum(F.size("ends").cast("long")).alias("document"),
        (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("first_token"),
        F.sum("tokens").alias("tokens"),
    )
    unended = last.withColumn("n_tokens", F.col("tokens") - F.col("first_token")).where("n_tokens > 0")
    return ended.union(unended.select("file", "document", "first_token", "n_tokens"))
