"""Streaming jobs: final results equal the batch analyses; restarts neither lose nor repeat rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from patronage.plans.delivery import analyses as dlv
from patronage.plans.loyalty import analyses as loy
from patronage.plans.orders import analyses as o
from patronage.plans.subscriptions import analyses as sub
from patronage.sources import read_table
from patronage.streaming import jobs
from tests.compare import norm_rows, same_row
from tests.conftest import tables_dir


def same(df_a, df_b) -> bool:
    a = norm_rows(tuple(r) for r in df_a.collect())
    b = norm_rows(tuple(r) for r in df_b.collect())
    return len(a) == len(b) and all(same_row(x, y) for x, y in zip(a, b))


@pytest.mark.parametrize(
    ("job", "batch", "inputs"),
    [
        (jobs.streaming_customer_spend, loy.customer_spend, ["purchases", "menu"]),
        (jobs.streaming_hourly_order_volume, o.volume_by_hour, ["customer_orders"]),
        (jobs.streaming_runner_success, dlv.delivery_success_rate, ["runner_orders"]),
        (jobs.streaming_trial_starts_by_month, sub.monthly_trial_starts, ["subscriptions"]),
    ],
)
def test_stream_result_equals_batch(spark, job, batch, inputs):
    folder = tables_dir("odd")
    expected = batch(*[read_table(spark, folder, n) for n in inputs])
    got = job(spark, folder, tempfile.mkdtemp(prefix="run-"))
    assert got.columns == expected.columns
    assert same(got, expected)


def test_daily_orders_and_plan_state_equal_batch(spark):
    folder = tables_dir("odd")
    lines = read_table(spark, folder, "customer_orders")
    expected = lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders")
    )
    assert same(jobs.streaming_daily_orders(spark, folder, tempfile.mkdtemp(prefix="run-")), expected)
    subs = read_table(spark, folder, "subscriptions")
    plans = read_table(spark, folder, "plans")
    latest = sub.plan_snapshot_as_of(subs, plans, "9999-12-31")
    assert same(jobs.streaming_plan_state(spark, folder, tempfile.mkdtemp(prefix="run-")), latest)


def _split_table(spark, source_dir: str, name: str, parts: int, target_dir: str) -> list[str]:
    """Copy a table into ``parts`` separate Parquet files, kept aside for later arrival."""
    df = read_table(spark, source_dir, name).withColumn("_part", F.monotonically_increasing_id() % parts)
    staged = []
    for i in range(parts):
        out = os.path.join(target_dir, f"_stage_{name}_{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        staged.append(glob.glob(os.path.join(out, "part-*.parquet"))[0])
    return staged


def _arrive(staged_file: str, table_dir: str, index: int) -> None:
    os.makedirs(table_dir, exist_ok=True)
    shutil.copy(staged_file, os.path.join(table_dir, f"part-{index:05d}.parquet"))


def test_restart_picks_up_new_files_without_repeating_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables = os.path.join(root, "tables")
    os.makedirs(tables)
    read_table(spark, tables_dir("odd"), "menu").write.parquet(os.path.join(tables, "menu.parquet"))
    staged = _split_table(spark, tables_dir("odd"), "purchases", 3, root)
    target = os.path.join(tables, "purchases.parquet")
    work = os.path.join(root, "work")
    menu = read_table(spark, tables, "menu")

    _arrive(staged[0], target, 0)
    first = jobs.streaming_customer_spend(spark, tables, work)
    assert same(first, loy.customer_spend(spark.read.parquet(target), menu))

    # A second run with nothing new changes nothing.
    assert same(jobs.streaming_customer_spend(spark, tables, work), first)

    _arrive(staged[1], target, 1)
    _arrive(staged[2], target, 2)
    final = jobs.streaming_customer_spend(spark, tables, work)
    expected = loy.customer_spend(read_table(spark, tables_dir("odd"), "purchases"), menu)
    assert same(final, expected)


def test_copies_and_late_rows_arriving_later(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables = os.path.join(root, "tables")
    work = os.path.join(root, "work")
    runs = read_table(spark, tables_dir("odd"), "runner_orders")
    subs = read_table(spark, tables_dir("odd"), "subscriptions")
    plans = read_table(spark, tables_dir("odd"), "plans")
    plans.write.parquet(os.path.join(tables, "plans.parquet"))
    # Everything first, then a file of copies of the same rows, arriving later.
    for name, df in (("runner_orders", runs), ("subscriptions", subs)):
        df.coalesce(1).write.parquet(os.path.join(root, f"_all_{name}"))
        staged = glob.glob(os.path.join(root, f"_all_{name}", "part-*.parquet"))[0]
        _arrive(staged, os.path.join(tables, f"{name}.parquet"), 0)

    success_work = os.path.join(work, "success")
    trials_work = os.path.join(work, "trials")
    state_work = os.path.join(work, "state")
    before = jobs.streaming_runner_success(spark, tables, success_work)
    trials_before = jobs.streaming_trial_starts_by_month(spark, tables, trials_work)
    state_before = jobs.streaming_plan_state(spark, tables, state_work)
    for name in ("runner_orders", "subscriptions"):
        staged = glob.glob(os.path.join(root, f"_all_{name}", "part-*.parquet"))[0]
        _arrive(staged, os.path.join(tables, f"{name}.parquet"), 1)
    assert same(jobs.streaming_runner_success(spark, tables, success_work), before)
    assert same(jobs.streaming_trial_starts_by_month(spark, tables, trials_work), trials_before)
    assert same(jobs.streaming_plan_state(spark, tables, state_work), state_before)
    assert same(before, dlv.delivery_success_rate(runs))


def test_replaced_single_file_input_is_read_afresh(spark):
    root = tempfile.mkdtemp(prefix="run-")
    tables = os.path.join(root, "tables")
    os.makedirs(tables)
    subs = read_table(spark, tables_dir("odd"), "subscriptions")
    subs.where(F.col("plan_id") == 0).limit(50).coalesce(1).write.parquet(os.path.join(root, "_v1"))
    staged_v1 = glob.glob(os.path.join(root, "_v1", "part-*.parquet"))[0]
    target = os.path.join(tables, "subscriptions.parquet")
    shutil.copy(staged_v1, target)
    before = jobs.streaming_trial_starts_by_month(spark, tables)
    assert same(before, sub.monthly_trial_starts(spark.read.parquet(target)))
    subs.coalesce(1).write.parquet(os.path.join(root, "_v2"))
    staged_v2 = glob.glob(os.path.join(root, "_v2", "part-*.parquet"))[0]
    shutil.copy(staged_v2, target)
    after = jobs.streaming_trial_starts_by_month(spark, tables)
    assert same(after, sub.monthly_trial_starts(subs))


def test_rewritten_folder_input_is_read_afresh(spark):
    tables = tempfile.mkdtemp(prefix="run-")
    target = os.path.join(tables, "customer_orders.parquet")
    lines = read_table(spark, tables_dir("odd"), "customer_orders")
    for some in (lines, lines, lines.limit(30)):
        some.write.mode("overwrite").parquet(target)
        assert same(jobs.streaming_hourly_order_volume(spark, tables), o.volume_by_hour(spark.read.parquet(target)))


def test_stop_between_writing_and_committing_a_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    target = os.path.join(root, "tables", "customer_orders.parquet")
    work = os.path.join(root, "work")
    staged = _split_table(spark, tables_dir("odd"), "customer_orders", 2, root)
    for i, file in enumerate(staged):
        _arrive(file, target, i)
        jobs.streaming_hourly_order_volume(spark, os.path.dirname(target), work)
        commits = os.path.join(work, "checkpoint", "commits")
        last = max(os.path.basename(f) for f in glob.glob(os.path.join(commits, "[0-9]*")))
        for name in (last, f".{last}.crc"):  # as if the job had stopped just before
            os.remove(os.path.join(commits, name))
        again = jobs.streaming_hourly_order_volume(spark, os.path.dirname(target), work)
        assert same(again, o.volume_by_hour(spark.read.parquet(target)))
