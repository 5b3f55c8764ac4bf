"""Order and delivery analyses on a small hand-made table with worked-out answers.

Runner rows include a delivery, a cancellation ('null' text), a pending order
(SQL null) and dirty distance and duration text; one order crosses midnight
and one line carries a pickup 50 seconds into its first minute.
"""

from __future__ import annotations

import datetime as dt

import pytest

from patronage.plans.delivery import analyses as dlv
from patronage.plans.orders import analyses as o
from patronage.sources.schemas import CUSTOMER_ORDERS, PIZZA_NAMES, RUNNER_ORDERS, RUNNERS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


LINES = [
    (1, 10, 1, "", None, ts("2021-03-01 10:00:50")),
    (1, 10, 2, "4", "1, 5", ts("2021-03-01 10:00:50")),
    (2, 10, 1, "4", "null", ts("2021-03-02 23:55:00")),
    (3, 11, 2, "null", "1", ts("2021-03-03 12:00:00")),
    (4, 11, 1, None, None, ts("2021-03-03 12:30:00")),
    (5, 12, 1, "", "", ts("2021-03-04 10:15:00")),
]
RUNS = [
    (1, 1, "2021-03-01 10:10:10", "12km", "30 minutes"),
    (2, 1, "2021-03-03 00:14:00", "4.5 km", "15mins"),
    (3, 1, "null", "null", "null"),
    (4, 2, "null", "null", "null"),
    (5, 1, None, None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame(LINES, CUSTOMER_ORDERS)
    runs = spark.createDataFrame(RUNS, RUNNER_ORDERS)
    names = spark.createDataFrame([(1, "plain"), (2, "spicy")], PIZZA_NAMES)
    runners = spark.createDataFrame(
        [(1, dt.date(2021, 1, 3)), (2, dt.date(2021, 1, 4)), (3, dt.date(2021, 1, 8))], RUNNERS
    )
    return lines, runs, names, runners


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts(tables):
    lines, runs, names, _ = tables
    assert rows(o.items_ordered(lines)) == [(6,)]
    assert rows(o.unique_orders(lines)) == [(5,)]
    assert rows(o.deliveries_by_runner(runs)) == [(1, 2)]
    assert rows(o.delivered_items_by_type(lines, runs, names)) == [("plain", 2), ("spicy", 1)]
    assert rows(o.items_by_customer_and_type(lines, names)) == [
        (10, "plain", 2), (10, "spicy", 1), (11, "plain", 1), (11, "spicy", 1), (12, "plain", 1)
    ]
    assert rows(o.largest_delivered_order(lines, runs)) == [(1, 2)]


def test_changes_need_both_kinds_unless_any(tables):
    lines, runs, _, _ = tables
    assert rows(o.item_changes_by_customer(lines, runs)) == [(10, 1, 2)]
    assert rows(o.item_changes_by_customer(lines, runs, require="any")) == [(10, 2, 1)]
    assert rows(o.items_with_both_changes(lines, runs)) == [(1,)]


def test_volumes(tables):
    lines, _, _, _ = tables
    assert rows(o.volume_by_hour(lines)) == [(10, 3), (12, 2), (23, 1)]
    assert rows(o.volume_by_weekday(lines)) == [("Mon", 2), ("Thu", 1), ("Tue", 1), ("Wed", 2)]
    assert rows(o.hour_weekday_volume(lines)) == [("Mon", 10, 2), ("Thu", 10, 1), ("Tue", 23, 1), ("Wed", 12, 2)]


def test_weekly_signups_label_and_anchor(tables):
    runners = tables[3]
    assert rows(dlv.weekly_signups(runners)) == [(dt.date(2021, 1, 1), 1), (dt.date(2021, 1, 8), 2)]
    assert rows(dlv.weekly_signups_anchored(runners, "2021-01-01")) == [
        (dt.date(2021, 1, 1), 2),
        (dt.date(2021, 1, 8), 1),
    ]


def test_pickup_minutes_count_minute_boundaries(tables):
    lines, runs, _, _ = tables
    assert rows(dlv.pickup_time_by_runner(lines, runs)) == [(1, 13.0)]
    assert rows(dlv.pickup_time_by_runner(lines, runs, grain="order")) == [(1, 14.5)]
    assert rows(dlv.prep_time_by_order_size(lines, runs)) == [(1, 19.0), (2, 10.0)]


def test_distances_durations_and_speed(tables):
    lines, runs, _, _ = tables
    assert rows(dlv.distance_by_customer(lines, runs)) == [(10, 9.5)]
    assert rows(dlv.distance_by_customer(lines, runs, grain="order")) == [(10, 8.25)]
    assert rows(dlv.delivery_time_range(runs)) == [(15,)]
    assert rows(dlv.delivery_speed(runs)) == [(1, 1, 12.0, 30, 0.4), (1, 2, 4.5, 15, 0.3)]


def test_success_rate_with_and_without_zero(tables):
    _, runs, _, _ = tables
    (only,) = rows(dlv.delivery_success_rate(runs))
    assert only[0] == 1 and abs(only[1] - 200 / 3) < 1e-9
    with_zero = dict(rows(dlv.delivery_success_rate(runs, include_zero=True)))
    assert with_zero[2] == 0.0 and abs(with_zero[1] - 200 / 3) < 1e-9


def test_copies_of_runner_rows_count_once(spark, tables):
    lines, runs, names, _ = tables
    doubled = runs.unionByName(runs)
    assert rows(o.deliveries_by_runner(doubled)) == [(1, 2)]
    assert rows(o.delivered_items_by_type(lines, doubled, names)) == [("plain", 2), ("spicy", 1)]
    assert rows(dlv.delivery_speed(doubled)) == rows(dlv.delivery_speed(runs))
    assert rows(dlv.delivery_success_rate(doubled)) == rows(dlv.delivery_success_rate(runs))


def test_scorecard_has_every_registered_runner(tables):
    _, runs, _, runners = tables
    out = {r.runner_id: r for r in dlv.runner_scorecard(runners, runs).collect()}
    assert (out[1].orders, out[1].delivered, out[1].cancelled, out[1].pending) == (4, 2, 1, 1)
    assert (out[2].orders, out[2].delivered, out[2].success_pct) == (1, 0, 0.0)
    assert (out[3].orders, out[3].success_pct, out[3].avg_distance_km) == (0, None, None)


def test_dirty_text_parsing_and_side_table(spark):
    # Made-up runner text, including forms that must not parse.
    runs = spark.createDataFrame(
        [
            (1, 1, "2021-03-01 10:10:10", "3km ", "45 Minutes"),
            (2, 1, "2021-3-1 10:10", "7 KM", "20 minute"),
            (3, 1, "", "12.5", "17.5"),
            (4, 1, "2021-02-30 10:00:00", "km", "0"),
        ],
        RUNNER_ORDERS,
    )
    facts = {r.order_id: r for r in dlv.delivery_facts(runs).collect()}
    assert facts[1].distance_km == 3.0 and facts[1].duration_mins is None
    assert facts[2].pickup_at is None and facts[2].distance_km is None and facts[2].duration_mins == 20
    assert facts[3].distance_km == 12.5 and facts[3].duration_mins is None
    assert facts[4].pickup_at is None and facts[4].duration_mins == 0
    assert facts[1].pickup_at == ts("2021-03-01 10:10:10") and facts[1].status == "delivered"
    listed = rows(dlv.unparsed_delivery_text(runs))
    assert listed == [
        (1, "duration", "45 Minutes"),
        (2, "distance", "7 KM"),
        (2, "pickup_time", "2021-3-1 10:10"),
        (3, "duration", "17.5"),
        (3, "pickup_time", ""),
        (4, "distance", "km"),
        (4, "pickup_time", "2021-02-30 10:00:00"),
    ]
    speed = {r.order_id: r.avg_speed_km_per_min for r in dlv.delivery_speed(runs).collect()}
    assert speed[4] is None


def test_daily_summary_and_orphans(spark, tables):
    lines, runs, _, _ = tables
    extra_run = spark.createDataFrame([(99, 3, "null", "null", "null")], RUNNER_ORDERS)
    extra_line = spark.createDataFrame([(77, 13, 1, None, None, ts("2021-03-04 11:00:00"))], CUSTOMER_ORDERS)
    summary = {r.order_date: tuple(r)[1:] for r in o.daily_order_summary(lines, runs).collect()}
    assert summary[dt.date(2021, 3, 1)] == (2, 1, 1, 1, 0)
    assert summary[dt.date(2021, 3, 3)] == (2, 2, 1, 0, 2)
    assert summary[dt.date(2021, 3, 4)] == (1, 1, 1, 0, 0)
    orphans = rows(o.orphan_orders(lines.unionByName(extra_line), runs.unionByName(extra_run)))
    assert orphans == [(77, "no_runner_row"), (99, "no_lines")]


def test_clean_lines_keep_every_row_and_flag_presence(spark, tables):
    lines, _, names, _ = tables
    # A made-up line with an unknown pizza and a padded topping list.
    odd = spark.createDataFrame([(6, 12, 9, " 7 ", "null", ts("2021-03-05 09:00:00"))], CUSTOMER_ORDERS)
    out = o.order_lines_clean(lines.unionByName(odd), names).collect()
    assert len(out) == 7
    flags = {(r.order_id, r.pizza_id): (r.has_exclusions, r.has_extras, r.pizza_name) for r in out}
    assert flags[(6, 9)] == (True, False, None)
    assert flags[(1, 2)] == (True, True, "spicy")
    assert flags[(4, 1)] == (False, False, "plain")


def test_deliveries_by_month_band_and_week(tables):
    """Two deliveries: 12 km in 30 minutes, and 4.5 km in 15; the week starts on a Friday."""
    lines, runs, _, _ = tables
    assert rows(dlv.runner_monthly_deliveries(runs)) == [(1, dt.date(2021, 3, 1), 2, 16.5, 22.5)]
    assert rows(dlv.speed_by_duration_band(runs)) == [("10-19", 10, 1, 0.3), ("30-39", 30, 1, 0.4)]
    week = dt.date(2021, 2, 26)
    first, second = rows(dlv.runner_weekly_scorecard(lines, runs))
    assert first[:5] == (1, week, 4, 2, 1) and first[6] == 14.5
    assert float(first[5]) == pytest.approx(66.7, abs=0.05)
    assert second[:5] == (2, week, 1, 0, 1) and float(second[5]) == 0 and second[6] is None
