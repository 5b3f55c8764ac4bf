"""Tables with one row per key that streams keep up to date.

A batch adds the new rows of the keys it changes, in a folder of its own, and nothing else is
written.  Readers take the newest row of each key.  Spark moves a batch's
folder into place when all its files are written, so a table shows either the whole batch or
none of it; a batch that runs again after a stop replaces its own folder.

Every hundredth batch writes all keys, and readers start from the last one that did.  What is
older may be deleted once nobody reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder levels: the last batch that wrote all keys, and the batch itself.
WHOLE, BATCH = "since_batch", "in_batch"
WHOLE_EVERY = 100


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The table as it stands: the newest row of every key.

    ``schema`` names the table's columns and types.  A table that no batch has written is empty.
    """
    columns = T.StructType.fromDDL(schema)
    stored = T.StructType([*columns, *(T.StructField(c, T.LongType()) for c in (WHOLE, BATCH))])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
    last_whole = rows.agg(F.max(WHOLE)).first()[0]
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return (
        rows.where(F.col(WHOLE) == F.lit(last_whole))
        .withColumn("_newest", F.row_number().over(newest))
        .where("_newest = 1")
        .select(*columns.names)
    )


def upsert(rows: DataFrame, batch: int, path: str, keys: Sequence[str], whole_every: int = WHOLE_EVERY) -> None:
    """Write the rows of one batch, each key at most once, in place of the keys' earlier rows.

    Batches are numbered from 0 in order, as ``foreachBatch`` does.
    """
    whole = batch - batch % whole_every
    if batch == whole and batch > 0:
        columns = rows.schema
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
        earlier = read_keyed(rows.sparkSession, path, keys, ddl)
        same = [earlier[k].eqNullSafe(rows[k]) for k in keys]
        rows = earlier.join(rows, same, "left_anti").union(rows)
    (
        rows.withColumns({WHOLE: F.lit(whole), BATCH: F.lit(batch)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WHOLE, BATCH)
        .parquet(path)
    )
