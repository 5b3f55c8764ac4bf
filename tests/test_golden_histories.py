"""Worked-out answers on small hand-made tables: revenue, charges, funnels, risk, shifts, repairs, buyers."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from patronage.operators import funnel, running_total
from patronage.plans.delivery import analyses as dlv
from patronage.plans.delivery.workload import deliveries_under_way_per_order, runner_shifts
from patronage.plans.loyalty.member_ids import member_id_repair, misspelled_ids, with_member_ids
from patronage.plans.loyalty.totals import buyers_between, daily_buyer_summaries, rolling_distinct_buyers
from patronage.plans.subscriptions.behaviour import churn_risk
from patronage.plans.subscriptions.jobs import write_billing_ledger
from patronage.plans.subscriptions.revenue import billing_ledger, recurring_revenue_bridge
from patronage.sources import read_table
from tests.conftest import tables_dir


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def plans_table(spark):
    prices = [(0, "trial", "0"), (1, "basic monthly", "9.90"), (2, "pro monthly", "19.90"), (3, "pro annual", "199.00"), (4, "churn", None)]
    return spark.createDataFrame(
        [(i, name, Decimal(p) if p else None) for i, name, p in prices], "plan_id int, plan_name string, price decimal(12,2)"
    )


def histories(spark, changes: list[tuple]):
    return spark.createDataFrame([(c, p, day(d)) for c, p, d in changes], "customer_id long, plan_id int, start_date date")


def test_revenue_moves_between_month_ends(spark):
    changes = [
        (1, 0, "2020-01-05"), (1, 1, "2020-01-12"), (1, 2, "2020-02-12"), (1, 4, "2020-03-01"), (1, 1, "2020-05-31"),
        (2, 1, "2020-02-10"), (2, 4, "2020-02-20"),  # never paying at a month end
        (3, 2, "2020-01-31"), (3, 3, "2020-02-29"), (3, 3, "2020-02-29"), (3, 9, "2020-04-30"),
    ]
    d = Decimal
    found = rows(recurring_revenue_bridge(histories(spark, changes), plans_table(spark)))
    assert found == [
        (day("2020-01-31"), d("0.00"), d("29.80"), d(0), d(0), d(0), d(0), d("29.80")),
        (day("2020-02-29"), d("29.80"), d(0), d(0), d("10.00"), d("-3.32"), d(0), d("36.48")),
        (day("2020-03-31"), d("36.48"), d(0), d(0), d(0), d(0), d("-19.90"), d("16.58")),
        (day("2020-04-30"), d("16.58"), d(0), d(0), d(0), d(0), d("-16.58"), d(0)),
        (day("2020-05-31"), d(0), d(0), d("9.90"), d(0), d(0), d(0), d("9.90")),
    ]


def test_charges_fall_on_the_start_day_or_the_last_of_the_month(spark):
    changes = [
        (1, 0, "2019-12-24"), (1, 1, "2019-12-31"), (1, 1, "2019-12-31"), (1, 3, "2020-03-31"), (1, 2, "2020-03-31"),
        (2, 3, "2020-02-29"), (3, 7, "2020-01-01"),
    ]
    found = rows(billing_ledger(histories(spark, changes), plans_table(spark), "2021-03-31"))
    basic, annual = Decimal("9.90"), Decimal("199.00")
    assert found == [
        (1, day("2019-12-31"), 1, 1, basic),
        (1, day("2020-01-31"), 2, 1, basic),
        (1, day("2020-02-29"), 3, 1, basic),
        (1, day("2020-03-31"), 4, 3, annual),
        (1, day("2021-03-31"), 5, 3, annual),
        (2, day("2020-02-29"), 1, 3, annual),
        (2, day("2021-02-28"), 2, 3, annual),
    ]


def test_charges_add_up_to_lifetime_value_and_unknown_plans_are_set_aside(spark):
    from patronage.plans.subscriptions.analyses import subscriber_lifetime_value

    folder, out = tables_dir("odd"), tempfile.mkdtemp(prefix="ledger-")
    for _ in range(2):
        ledger = write_billing_ledger(spark, folder, out)
    subs, plans = read_table(spark, folder, "subscriptions"), read_table(spark, folder, "plans")
    value = subscriber_lifetime_value(subs, plans).where("lifetime_value > 0")
    assert rows(ledger.groupBy("customer_id").agg(F.sum("amount").cast("decimal(38,2)"))) == rows(value)
    unknown = spark.read.parquet(os.path.join(out, "unknown_plans"))
    known = [r["plan_id"] for r in plans.collect()]
    assert rows(unknown) == rows(subs.where(~F.col("plan_id").isin(known)))


def test_funnel_equals_a_search_of_every_chain(spark):
    rng = random.Random(3)
    changes = [(c, rng.randrange(4), rng.randrange(60)) for c in range(60) for _ in range(rng.randrange(12))]
    steps, limit = (0, 1, 2, 1), 25

    def depth(events: list[tuple[int, int]]) -> int:
        best = 0
        chains = [(d, d) for p, d in events if p == steps[0]]
        for number in range(1, len(steps) + 1):
            if not chains:
                break
            best = number
            if number < len(steps):
                chains = [(a, d) for a, b in chains for p, d in events if p == steps[number] and b < d <= a + limit]
        return best

    reached = [depth([(p, d) for x, p, d in changes if x == c]) for c in range(60)]
    table = spark.createDataFrame([(c, p, day("2020-01-01") + dt.timedelta(d)) for c, p, d in changes], "k int, p int, d date")
    expected = [(i + 1, step, sum(r > i for r in reached)) for i, step in enumerate(steps)]
    assert rows(funnel(table, "k", "d", "p", steps, limit)) == expected
    assert rows(funnel(table.limit(0), "k", "d", "p", steps, limit)) == [(i + 1, s, 0) for i, s in enumerate(steps)]


def test_later_changes_do_not_move_the_risk(spark):
    subs = read_table(spark, tables_dir("odd"), "subscriptions")
    whole = {r["customer_id"]: r for r in churn_risk(subs).collect()}
    known = {r["customer_id"]: r for r in churn_risk(subs.where("start_date <= '2020-12-31'")).collect()}
    assert whole.keys() == known.keys() and len(whole) > 1000
    assert all(abs(whole[c]["churn_probability"] - known[c]["churn_probability"]) < 1e-9 for c in whole)
    share = sum(r["churned"] for r in whole.values()) / len(whole)
    error = sum((r["churn_probability"] - r["churned"]) ** 2 for r in whole.values()) / len(whole)
    assert error < 0.95 * share * (1 - share)


def test_risk_of_hand_made_histories(spark):
    changes = [(1, 1, "2020-12-31"), (1, 4, "2021-03-31"), (2, 2, "2020-01-01"), (2, 4, "2021-04-01"), (3, 4, "2020-12-31"),
               (4, 1, "2020-05-01"), (4, 3, "2020-05-01"), (4, 4, "2020-05-02"), (4, 3, "2020-05-03"), (5, 1, "2021-01-01")]
    found = {r["customer_id"]: (r["plan_id"], r["churned"]) for r in churn_risk(histories(spark, changes)).collect()}
    assert found == {1: (1, True), 2: (2, False), 4: (3, False)}
    assert churn_risk(histories(spark, changes).limit(0)).count() == 0


def test_shifts_end_after_a_gap_of_four_hours(spark):
    runs = [
        (1, 7, "2021-03-01 20:00:00"), (1, 7, "2021-03-01 20:00:00"), (2, 7, "2021-03-01 23:59:59"), (3, 7, "2021-03-02 03:00:00"),
        (4, 7, "2021-03-02 07:00:00"), (5, 7, "2021-03-02 07:00:00"), (6, 8, "2021-03-02 07:00:00"), (7, 8, "null"), (8, 9, None),
    ]
    table = spark.createDataFrame(runs, "order_id long, runner_id long, pickup_time string")
    assert rows(runner_shifts(table)) == [
        (7, time("2021-03-01 20:00:00"), time("2021-03-02 03:00:00"), 3),
        (7, time("2021-03-02 07:00:00"), time("2021-03-02 07:00:00"), 2),
        (8, time("2021-03-02 07:00:00"), time("2021-03-02 07:00:00"), 1),
    ]


def test_road_load_with_deliveries_of_any_length(spark):
    runs = [
        (1, "2021-03-01 10:00:00", "30"), (2, "2021-03-01 10:30:00", "1441 minutes"), (3, "2021-03-04 00:00:00", "0"),
        (4, "2021-03-04 12:00:00", "9000000000000000000 minutes"),
    ]
    table = spark.createDataFrame(runs, "order_id long, pickup_time string, duration string")
    orders = [(i, time(t)) for i, t in enumerate(
        ["2021-03-01 09:59:59", "2021-03-01 10:00:00", "2021-03-01 10:30:00", "2021-03-02 10:30:59", "2021-03-02 10:31:00", "2022-01-01 00:00:00"]
    )] + [(1, time("2021-03-05 00:00:00"))]
    lines = spark.createDataFrame(orders, "order_id long, order_time timestamp_ntz")
    found = deliveries_under_way_per_order(lines, table)
    assert [(r[0], r[2]) for r in rows(found)] == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 0), (5, 1)]
    peaks = dlv.peak_deliveries_under_way(table).where("delivery_date < '2021-03-07'")
    assert rows(peaks) == [
        (day("2021-03-01"), 1, time("2021-03-01 10:00:00")),
        (day("2021-03-02"), 1, time("2021-03-02 00:00:00")),
        (day("2021-03-04"), 1, time("2021-03-04 12:00:00")),
        (day("2021-03-05"), 1, time("2021-03-05 00:00:00")),
        (day("2021-03-06"), 1, time("2021-03-06 00:00:00")),
    ]
    long = spark.createDataFrame([(1, "2021-03-01 10:00:00", "3000000000 minutes")], table.schema)
    assert dlv.peak_deliveries_under_way(long).where("peak = 1").count() > 2_000_000


def test_peaks_at_midnight_and_on_quiet_dates(spark):
    runs = [
        (1, "2021-03-01 22:00:00", "180"), (2, "2021-03-01 23:00:00", "60 minutes"),  # one ends at midnight sharp
        (3, "2021-03-02 12:00:00", "30"),  # no more at once than at midnight
        (4, "2021-03-03 09:00:00", "4320"), (5, "2021-03-03 09:00:00", "4320"), (6, "2021-03-06 10:00:00", "5"),
        (7, None, None), (8, "null", "null"), (9, "2021-03-05 10:00:00", None), (10, None, "10"), (11, "soon", "x"),
    ]
    table = spark.createDataFrame(runs + runs[:4], "order_id long, pickup_time string, duration string")
    assert rows(dlv.peak_deliveries_under_way(table)) == [
        (day("2021-03-01"), 2, time("2021-03-01 23:00:00")),
        (day("2021-03-02"), 1, time("2021-03-02 00:00:00")),
        (day("2021-03-03"), 2, time("2021-03-03 09:00:00")),
        (day("2021-03-04"), 2, time("2021-03-04 00:00:00")),
        (day("2021-03-05"), 2, time("2021-03-05 00:00:00")),
        (day("2021-03-06"), 2, time("2021-03-06 00:00:00")),
    ]
    assert rows(dlv.peak_deliveries_under_way(table.limit(0))) == []


def test_running_total_over_days(spark):
    rng = random.Random(2)
    changes = [(time("2021-01-01") + dt.timedelta(hours=rng.randrange(400)), rng.randrange(-3, 4)) for _ in range(300)]
    table = spark.createDataFrame([*changes, (None, 5)], "moment timestamp_ntz, change int")
    expected = sorted({(m, sum(c for n, c in changes if n <= m)) for m, _ in changes})
    assert rows(running_total(table).select("moment", "total")) == expected


def test_ids_that_resemble_one_member(spark):
    ids = ["C1", "c1", " C1", "c2", "c2 ", "C3", "c3", "É", "é", "\tC1", "x", "c1"]
    purchases = spark.createDataFrame([(i, day("2020-01-01"), 1) for i in ids], "customer_id string, order_date date, product_id long")
    members = spark.createDataFrame([(i,) for i in ["C1", "C2", "c2", "C3 ", "C3", "é"]], "customer_id string")
    found = misspelled_ids(purchases, members)
    assert rows(found) == [(" C1", "C1", 1), ("c1", "C1", 2)]
    repaired = with_member_ids(purchases, found)
    assert sorted(r["customer_id"] for r in repaired.collect()) == sorted("C1" if i in ("c1", " C1") else i for i in ids)
    assert misspelled_ids(repaired, members).count() == 0


def test_repaired_purchases_are_a_whole_copy(spark):
    out = tempfile.mkdtemp(prefix="repair-")
    for _ in range(2):
        found = member_id_repair(spark, tables_dir("odd"), out)
    repaired = spark.read.parquet(os.path.join(out, "purchases"))
    purchases = read_table(spark, tables_dir("odd"), "purchases")
    assert found.count() > 0 and repaired.count() == purchases.count() and repaired.columns == purchases.columns
    other = purchases.join(found, "customer_id", "left_anti").select(purchases.columns)
    assert other.exceptAll(repaired).isEmpty()
    assert misspelled_ids(repaired, read_table(spark, tables_dir("odd"), "members")).isEmpty()


def test_buyers_of_any_range_are_within_two_percent(spark):
    purchases = read_table(spark, tables_dir("sf0.01"), "purchases").where("order_date is not null")
    summaries = daily_buyer_summaries(purchases)
    exact: dict[dt.date, set] = {}
    for r in purchases.select("customer_id", "order_date").distinct().collect():
        exact.setdefault(r["order_date"], set()).add(r["customer_id"])

    def buyers(first: dt.date, last: dt.date) -> int:
        return len(set().union(*(ids for d, ids in exact.items() if first <= d <= last)))

    ranges = [(day("2019-01-01"), day("2022-12-31")), (day("2020-05-01"), day("2020-05-01")), (day("2020-01-01"), day("2020-12-31")),
              (day("1999-01-01"), day("1999-01-02"))]
    found = buyers_between(summaries, spark.createDataFrame([*ranges, ranges[0]], "first_day date, last_day date")).collect()
    assert len(found) == 4
    rolling = rolling_distinct_buyers(spark, tables_dir("sf0.01"), output_dir=tempfile.mkdtemp(prefix="buyers-")).collect()
    assert {r["order_date"] for r in rolling} == exact.keys()
    checks = [(r[0], r[1], r[2]) for r in found] + [(r[0] - dt.timedelta(27), r[0], r[1]) for r in rolling]
    assert all(abs(n - buyers(a, b)) <= 0.02 * buyers(a, b) for a, b, n in checks)
