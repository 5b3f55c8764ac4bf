"""Keyed tables: batches write their own keys only, and readers see whole batches."""

from __future__ import annotations

import glob
import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from patronage.plans import reference_sql
from patronage.sources import read_keyed, read_table, upsert
from patronage.streaming import jobs
from tests.compare import assert_same
from tests.conftest import tables_dir
from tests.test_streaming import _arrive, _split_table, same

SCHEMA = "k string, v int"


def stored(path: str, batch: int) -> int:
    import pyarrow.parquet as pq

    files = glob.glob(os.path.join(path, "*", f"in_batch={batch}", "*.parquet"))
    return sum(pq.read_metadata(f).num_rows for f in files)


def test_batches_write_only_their_own_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    assert read_keyed(spark, path, ["k"], SCHEMA).collect() == []
    expected = {}
    batches = [{f"k{i}": 0 for i in range(100)}, {"k1": 1, "new": 1}, {}, {"k1": 3}, {"k2": 4, None: 4}, {None: 5}, {"k3": 6}]
    for number, batch in enumerate(batches):
        expected |= batch
        rows = spark.createDataFrame([*batch.items()], SCHEMA)
        upsert(rows, number, path, ["k"], whole_every=5)
        assert stored(path, number) == (len(expected) if number == 5 else len(batch))
        assert {r["k"]: r["v"] for r in read_keyed(spark, path, ["k"], SCHEMA).collect()} == expected
    # The last batch runs again after a stop.
    upsert(spark.createDataFrame([("k3", 6)], SCHEMA), 6, path, ["k"], whole_every=5)
    assert {r["k"]: r["v"] for r in read_keyed(spark, path, ["k"], SCHEMA).collect()} == expected


def test_an_unfinished_batch_is_not_seen(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "table")
    upsert(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0, path, ["k"])
    broken = spark.range(2).select(
        F.lit("a").alias("k"), F.when(F.col("id") == 1, F.raise_error(F.lit("stopped")).cast("int")).otherwise(2).alias("v")
    )
    with pytest.raises(Exception, match="stopped"):
        upsert(broken, 1, path, ["k"])
    assert {r["k"]: r["v"] for r in read_keyed(spark, path, ["k"], SCHEMA).collect()} == {"a": 1, "b": 1}


@pytest.mark.parametrize("job", ["streaming_order_status", "streaming_corrected_subscriptions"])
def test_result_equals_sql(spark, duck_odd, duck_sf001, job):
    for folder, duck in (("odd", duck_odd), ("sf0.01", duck_sf001)):
        found = getattr(jobs, job)(spark, tables_dir(folder), tempfile.mkdtemp(prefix="run-"))
        assert_same(found, duck, reference_sql("streaming", job))


@pytest.mark.parametrize("lines_first", [True, False])
def test_either_side_of_an_order_may_come_first(spark, duck_odd, lines_first):
    root = tempfile.mkdtemp(prefix="run-")
    tables, work = os.path.join(root, "tables"), os.path.join(root, "work")
    staged = {name: _split_table(spark, tables_dir("odd"), name, 3, root) for name in ("customer_orders", "runner_orders")}
    order = ("customer_orders", "runner_orders") if lines_first else ("runner_orders", "customer_orders")
    # The first file of each table must be there for the stream to start; the rest follows side by side.
    for name in order:
        _arrive(staged[name][0], os.path.join(tables, f"{name}.parquet"), 0)
    jobs.streaming_order_status(spark, tables, work)
    for name in order:
        for part in (1, 2):
            _arrive(staged[name][part], os.path.join(tables, f"{name}.parquet"), part)
            found = jobs.streaming_order_status(spark, tables, work)
    assert_same(found, duck_odd, reference_sql("streaming", "streaming_order_status"))


def test_messages_read_in_reverse(spark, duck_odd):
    root = tempfile.mkdtemp(prefix="run-")
    log = read_table(spark, tables_dir("odd"), "plan_change_log")
    target = os.path.join(root, "tables", "plan_change_log.parquet")
    for newer in (True, False):
        part = (F.year("received_at") >= 2021) == newer
        log.where(part).coalesce(1).write.mode("append").parquet(target)
        found = jobs.streaming_corrected_subscriptions(spark, os.path.dirname(target), os.path.join(root, "work"))
    assert_same(found, duck_odd, reference_sql("streaming", "streaming_corrected_subscriptions"))


def test_running_at_an_interval_until_stopped(spark):
    root = tempfile.mkdtemp(prefix="run-")
    target, work = os.path.join(root, "tables", "customer_orders.parquet"), os.path.join(root, "work")
    staged = _split_table(spark, tables_dir("odd"), "customer_orders", 2, root)
    _arrive(staged[0], target, 0)
    found = []
    job = threading.Thread(
        target=lambda: found.append(jobs.streaming_daily_orders(spark, os.path.dirname(target), work, "1 second"))
    )
    job.start()

    def wait_for(batch: int) -> None:
        until = time.monotonic() + 60
        while not glob.glob(os.path.join(work, "checkpoint", "commits", str(batch))) and time.monotonic() < until:
            time.sleep(0.2)

    wait_for(0)
    _arrive(staged[1], target, 1)
    wait_for(1)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert same(found[0], jobs.streaming_daily_orders(spark, tables_dir("odd"), tempfile.mkdtemp(prefix="run-")))
