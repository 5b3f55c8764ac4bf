"""End-to-end jobs: declared schemas are enforced, outputs written, reruns replace them."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.plans.delivery import analyses as dlv
from patronage.plans.delivery import jobs as delivery_jobs
from patronage.plans.loyalty import analyses as loy
from patronage.plans.loyalty import jobs as loyalty_jobs
from patronage.plans.orders import jobs as orders_jobs
from patronage.plans.subscriptions import analyses as sub
from patronage.plans.subscriptions import jobs as subscription_jobs
from patronage.sources import SchemaMismatch, read_table, write_results
from tests.conftest import tables_dir

SF = "sf0.01"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_missing_or_mistyped_column_stops_the_read(spark):
    folder = fresh_dir()
    spark.createDataFrame([(1, "x")], "order_id long, runner_id string").write.parquet(
        os.path.join(folder, "runner_orders.parquet")
    )
    with pytest.raises(SchemaMismatch, match="runner_id is string"):
        read_table(spark, folder, "runner_orders")
    with pytest.raises(SchemaMismatch, match="missing column pickup_time"):
        read_table(spark, folder, "runner_orders")
    for name in ("runners", "customer_orders"):
        read_table(spark, tables_dir(SF), name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="table runner_orders"):
        delivery_jobs.delivery_report(spark, folder, fresh_dir())


@pytest.mark.parametrize(
    "job",
    [loyalty_jobs.loyalty_report, orders_jobs.orders_report, delivery_jobs.delivery_report,
     subscription_jobs.subscription_report],
)
def test_report_rows_match_written_tables_and_rerun_replaces(spark, job):
    out = fresh_dir()
    first = {r.analysis: r.rows for r in job(spark, tables_dir(SF), out).collect()}
    for name, count in first.items():
        assert spark.read.parquet(os.path.join(out, name)).count() == count
    second = {r.analysis: r.rows for r in job(spark, tables_dir(SF), out).collect()}
    assert second == first


def test_loyalty_report_counts_equal_the_analyses(spark):
    purchases = read_table(spark, tables_dir(SF), "purchases")
    menu = read_table(spark, tables_dir(SF), "menu")
    members = read_table(spark, tables_dir(SF), "members")
    counts = {r.analysis: r.rows for r in loyalty_jobs.loyalty_report(spark, tables_dir(SF), fresh_dir()).collect()}
    assert len(counts) == 12
    assert counts["purchases_with_membership"] == purchases.count()
    assert counts["first_item"] == loy.first_item(purchases, menu).count()
    assert counts["promo_points"] == loy.promo_points(purchases, menu, members).count()


def test_ordered_report_tables_are_written_in_order(spark):
    out = fresh_dir()
    subscription_jobs.subscription_report(spark, tables_dir(SF), out)
    months = [r.month_start for r in spark.read.parquet(os.path.join(out, "monthly_trial_starts")).collect()]
    assert months == sorted(months)


def test_purchase_intake_splits_every_row(spark):
    out = fresh_dir()
    counts = {r.reason: r.rows for r in loyalty_jobs.purchase_intake(spark, tables_dir("odd"), out).collect()}
    total = read_table(spark, tables_dir("odd"), "purchases").count()
    assert sum(counts.values()) == total
    assert set(counts) == {"ok", "null_date", "null_product", "unknown_product"}
    clean = spark.read.parquet(os.path.join(out, "clean"))
    held = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean.columns == ["customer_id", "order_date", "product_id"]
    assert clean.count() == counts["ok"] and held.count() == total - counts["ok"]
    again = {r.reason: r.rows for r in loyalty_jobs.purchase_intake(spark, tables_dir("odd"), out).collect()}
    assert again == counts


def test_delivery_facts_job_writes_side_table(spark):
    out = fresh_dir()
    facts = delivery_jobs.write_delivery_facts(spark, tables_dir("odd"), out)
    runs = read_table(spark, tables_dir("odd"), "runner_orders")
    assert facts.count() == runs.select("order_id").distinct().count()
    side = spark.read.parquet(os.path.join(out, "unparsed_delivery_text"))
    assert side.count() == dlv.unparsed_delivery_text(runs).count() > 0
    statuses = {r.status for r in facts.select("status").distinct().collect()}
    assert statuses == {"delivered", "cancelled", "pending"}


def test_table_writing_jobs_return_what_they_stored(spark):
    lines = read_table(spark, tables_dir(SF), "customer_orders")
    subs = read_table(spark, tables_dir(SF), "subscriptions")
    plans = read_table(spark, tables_dir(SF), "plans")
    assert orders_jobs.write_order_lines_clean(spark, tables_dir(SF), fresh_dir()).count() == lines.count()
    assert orders_jobs.write_orphan_orders(spark, tables_dir(SF), fresh_dir()).count() > 0
    periods = subscription_jobs.write_plan_periods(spark, tables_dir(SF), fresh_dir())
    assert periods.count() == subs.distinct().count()
    checks = subscription_jobs.write_subscription_history_checks(spark, tables_dir(SF), fresh_dir())
    assert checks.count() == sub.subscription_history_checks(subs, plans).count()


def test_invariants_between_order_analyses(spark):
    from patronage.plans.orders import analyses as o

    lines = read_table(spark, tables_dir("odd"), "customer_orders")
    runs = read_table(spark, tables_dir("odd"), "runner_orders")
    total = o.items_ordered(lines).first()[0]
    assert o.volume_by_hour(lines).agg(F.sum("number_of_pizzas_ordered")).first()[0] == total
    assert o.volume_by_weekday(lines).agg(F.sum("number_of_pizzas_ordered")).first()[0] == total
    both = o.items_with_both_changes(lines, runs).first()[0]
    per_customer = o.item_changes_by_customer(lines, runs)
    assert per_customer.agg(F.sum("changes")).first()[0] == both
    delivered = o.delivered_lines(lines, runs).count()
    assert per_customer.agg(F.sum(F.col("changes") + F.col("no_changes"))).first()[0] == delivered


def test_repartitioned_input_gives_the_same_result(spark):
    purchases = read_table(spark, tables_dir(SF), "purchases")
    menu = read_table(spark, tables_dir(SF), "menu")
    members = read_table(spark, tables_dir(SF), "members")
    def key(r):
        return tuple(str(x) for x in r)

    base = sorted(loy.member_purchase_ranking(purchases, menu, members).collect(), key=key)
    shuffled = sorted(
        loy.member_purchase_ranking(purchases.repartition(13), menu, members).collect(), key=key
    )
    assert base == shuffled


def test_order_and_delivery_reports_equal_the_analyses(spark):
    from patronage.plans.orders import analyses as o

    lines = read_table(spark, tables_dir("odd"), "customer_orders")
    runs = read_table(spark, tables_dir("odd"), "runner_orders")
    names = read_table(spark, tables_dir("odd"), "pizza_names")
    out = fresh_dir()
    counts = {r.analysis: r.rows for r in orders_jobs.orders_report(spark, tables_dir("odd"), out).collect()}
    assert counts["item_changes_by_customer"] == o.item_changes_by_customer(lines, runs).count()
    written = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "delivered_items_by_type")).collect())
    assert written == sorted(tuple(r) for r in o.delivered_items_by_type(lines, runs, names).collect())
    out2 = fresh_dir()
    delivery_jobs.delivery_report(spark, tables_dir("odd"), out2)
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out2, "prep_time_by_order_size")).collect())
    assert got == sorted(tuple(r) for r in dlv.prep_time_by_order_size(lines, runs).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_loyalty_report_tables_equal_the_analyses(spark, folder):
    out = fresh_dir()
    written = [r.analysis for r in loyalty_jobs.loyalty_report(spark, tables_dir(folder), out).collect()]
    assert len(written) == 12
    for name in written:
        found = spark.read.parquet(os.path.join(out, name))
        direct = getattr(loy, f"run_{name}")(spark, tables_dir(folder))
        assert found.columns == direct.columns
        assert Counter(found.collect()) == Counter(direct.collect()), name



def test_order_holds_across_several_files(spark):
    import glob

    import pyarrow.parquet as pq

    out = fresh_dir()
    purchases, menu, members = (
        read_table(spark, tables_dir("sf0.001"), n) for n in ("purchases", "menu", "members")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_results(spark, [("flagged", loy.purchases_with_membership(purchases, menu, members))], out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(os.path.join(out, "flagged", "part-*")))
    assert len(files) > 1
    found = [r for f in files for r in pq.read_table(f).to_pylist()]
    assert len(found) == purchases.count()
    keys = [(r["customer_id"], r["order_date"] is None, str(r["order_date"]), -(r["price"] or -1)) for r in found]
    assert keys == sorted(keys)
