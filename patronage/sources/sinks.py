"""Writing result tables and locating the shared working folder.

Results are Parquet datasets written with ``mode("overwrite")``: a rerun after
a stop replaces the whole table and never appends.  A sorted result is written
range-partitioned, so its part files in name order hold the rows in order.

Jobs that need a working area (stream checkpoints, their result tables) place
it under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, order_by: list[Column] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing what was there."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(path)
    return path


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A session without one gets a temporary folder when it runs in this process
    alone; on a cluster other machines would not see that, so there it is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        found = tempfile.mkdtemp(prefix="patronage-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(found)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared folder.

    The same job over the same input paths maps to the same folder, so a
    restarted stream finds its checkpoint and a rerun replaces its outputs.
    """
    key = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "patronage", job, key)


def write_results(
    spark: SparkSession,
    results: Sequence[tuple[str, DataFrame]],
    output_dir: str,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Write each named result to ``output_dir/<name>``; return ``analysis, rows``.

    The writes are independent Spark jobs, submitted from a few threads at
    once so that small jobs share the cluster instead of queueing behind each
    other.  Sorted results keep their order in the written part files.  The
    returned row counts are read back from the written tables, so they
    describe what was stored.
    """

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        path = os.path.join(output_dir, name)
        df.write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        paths = list(pool.map(write, results))
    summaries = [
        spark.read.parquet(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("analysis"), "rows"
        )
        for (name, _), path in zip(results, paths)
    ]
    return reduce(DataFrame.unionByName, summaries)
