"""Overdue deliveries from a stream: whole table, any cut into batches, restarts, and bounded state."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from patronage.plans import reference_sql
from patronage.sources import read_table
from patronage.streaming.overdue import streaming_overdue_deliveries
from tests.compare import assert_same
from tests.conftest import tables_dir

SQL = reference_sql("streaming", "streaming_overdue_deliveries")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_result_equals_sql(spark, duck_odd, duck_sf001, folder):
    work = tempfile.mkdtemp(prefix="run-")
    duck = {"odd": duck_odd, "sf0.01": duck_sf001}[folder]
    assert_same(streaming_overdue_deliveries(spark, tables_dir(folder), work), duck, SQL)
    aside = spark.read.parquet(os.path.join(work, "set_aside"))
    late = "SELECT * FROM delivery_updates WHERE NOT COALESCE(received_at >= event_time AND received_at <= event_time + INTERVAL 60 MINUTES, FALSE)"
    assert_same(aside, duck, late)


def test_batches_and_restarts_change_nothing(spark, duck_odd):
    """Messages arrive in four runs; what is over is forgotten between them."""
    root = tempfile.mkdtemp(prefix="run-")
    target, work = os.path.join(root, "tables", "delivery_updates.parquet"), os.path.join(root, "work")
    messages = read_table(spark, tables_dir("odd"), "delivery_updates")
    parts = ["2019-01-01", "2020-01-05", "2020-11-11", "2021-06-01", "2030-01-01"]
    for start, end in zip(parts, parts[1:]):
        part = (F.col("received_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("received_at") < F.lit(end).cast("timestamp_ntz"))
        messages.where(part).orderBy("received_at").coalesce(1).write.mode("append").parquet(target)
        found = streaming_overdue_deliveries(spark, os.path.dirname(target), work)
    assert_same(found, duck_odd, SQL)
    held = spark.read.format("statestore").load(os.path.join(work, "checkpoint_overdue"))
    assert held.count() < messages.select("order_id").distinct().count() / 20
