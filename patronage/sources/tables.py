"""Reading the input tables with their declared schemas.

Each table is one Parquet dataset named ``<table>.parquet`` under a tables
folder.  A read first compares the file's own schema with the declared one and
stops with :class:`SchemaMismatch` if a column is missing or has another type;
only then is the scan built, restricted to the declared columns so that later
projections prune further.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    declared = TABLES[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    check_schema(name, raw.schema, declared)
    return raw.select(*[f.name for f in declared.fields])


def _oldest_file(spark: SparkSession, path: str) -> Row | None:
    """Modification time, path and length of a table's oldest file, from file metadata only."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]


def _single_file(spark: SparkSession, path: str) -> bool:
    oldest = _oldest_file(spark, path)
    return oldest is not None and oldest["path"].endswith("/" + os.path.basename(path.rstrip("/")))


def file_fingerprint(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Tells a table that has grown from one that was written anew, by its oldest file.

    New files leave the oldest one as it is, and a stream picks them up from its
    checkpoint.  A table that was replaced has another oldest file; it is a new
    input, and a stream must read it afresh.
    """
    oldest = _oldest_file(spark, table_path(tables_dir, name))
    if oldest is None:
        return ""
    return f"{oldest['path']}:{oldest['length']}:{oldest['modificationTime'].isoformat()}"


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read one input table as a stream of its files, in file order.

    The table may be a folder of Parquet files or a single Parquet file; a
    single file is streamed from its folder through a file-name filter.  New
    files added later arrive in later micro-batches.  Each micro-batch takes
    at most ``max_files_per_trigger`` files: enough that a large backlog does
    not turn into one tiny batch (and one result rewrite) per file, few
    enough that a batch stays a bounded job.
    """
    declared = TABLES[name]
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    check_schema(name, batch.schema, declared)
    base = os.path.basename(path.rstrip("/"))
    reader = spark.readStream.schema(declared).option("maxFilesPerTrigger", max_files_per_trigger)
    if _single_file(spark, path):
        return reader.option("pathGlobFilter", base).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, tables_dir, n) for n in names]
