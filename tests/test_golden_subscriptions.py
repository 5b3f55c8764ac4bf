"""Subscription analyses on small hand-made histories with worked-out answers.

Five subscribers: one churns straight after the trial, one has a 30-day
trial-to-annual lag and a non-adjacent downgrade on the cut-off date, one a
31-day lag, one a 361-day lag, and one starts after the cut-off.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.plans.subscriptions import analyses as s
from patronage.sources.schemas import PLANS, SUBSCRIPTIONS


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


HISTORIES = [
    (1, 0, d("2020-01-01")), (1, 4, d("2020-01-08")),
    (2, 0, d("2020-01-01")), (2, 2, d("2020-01-08")), (2, 3, d("2020-01-31")), (2, 1, d("2020-12-31")),
    (3, 0, d("2020-01-01")), (3, 3, d("2020-02-01")),
    (4, 0, d("2020-01-01")), (4, 3, d("2020-12-27")),
    (5, 0, d("2021-01-02")),
]


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(
        [
            (0, "trial", Decimal("0")),
            (1, "basic monthly", Decimal("8.5")),
            (2, "pro monthly", Decimal("17.5")),
            (3, "annual", Decimal("175")),
            (4, "churn", None),
        ],
        PLANS,
    )


@pytest.fixture(scope="module")
def subs(spark):
    return spark.createDataFrame(HISTORIES, SUBSCRIPTIONS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_counts_and_trials(subs, plans):
    assert rows(s.total_customers(subs)) == [(5,)]
    assert rows(s.monthly_trial_starts(subs)) == [(d("2020-01-01"), 4), (d("2021-01-01"), 1)]
    assert rows(s.plan_events_after_year(subs, plans, 2020)) == [("trial", 1)]
    assert rows(s.annual_upgrades(subs, 2020)) == [(3,)]


def test_customer_journeys(subs, plans):
    out = [tuple(r) for r in s.customer_journeys(subs, plans, customer_ids=[1, 2]).collect()]
    assert [(r[0], r[1]) for r in out] == [
        (1, "trial"), (1, "churn"), (2, "trial"), (2, "pro monthly"), (2, "annual"), (2, "basic monthly")
    ]
    assert out[1][2] is None and out[3][2] == Decimal("17.50")


def test_churn_shares(spark, subs):
    assert rows(s.churn_rate(subs)) == [(5, Decimal("20.0"))]
    assert rows(s.churn_after_trial(subs)) == [(1, Decimal("20"))]
    without_churner = subs.where("customer_id <> 1")
    assert rows(s.churn_rate(without_churner)) == []
    assert rows(s.churn_after_trial(without_churner)) == [(0, None)]


def test_plan_after_trial(subs, plans):
    assert rows(s.plan_after_trial(subs, plans)) == [
        ("annual", 2, Decimal("40.0")),
        ("churn", 1, Decimal("20.0")),
        ("pro monthly", 1, Decimal("20.0")),
    ]


def test_plan_mix_on_a_date_for_both_populations(subs, plans):
    assert rows(s.plan_mix_as_of(subs, plans, "2020-12-31")) == [
        ("annual", 2, Decimal("40.0")),
        ("basic monthly", 1, Decimal("20.0")),
        ("churn", 1, Decimal("20.0")),
    ]
    assert rows(s.plan_mix_as_of(subs, plans, "2020-12-31", population="as_of")) == [
        ("annual", 2, Decimal("50.0")),
        ("basic monthly", 1, Decimal("25.0")),
        ("churn", 1, Decimal("25.0")),
    ]


def test_trial_to_annual_lags(subs):
    assert rows(s.trial_annual_lags(subs)) == [
        (2, d("2020-01-01"), d("2020-01-31"), 30),
        (3, d("2020-01-01"), d("2020-02-01"), 31),
        (4, d("2020-01-01"), d("2020-12-27"), 361),
    ]
    assert rows(s.days_to_annual(subs)) == [(141,)]
    assert rows(s.days_to_annual_buckets(subs)) == [("0-30", 1, 30), ("31-60", 1, 31), (None, 1, 361)]


def test_downgrades_need_not_be_adjacent(subs):
    assert rows(s.downgrades(subs, 2020)) == [(1,)]
    assert rows(s.pro_to_basic_customers(subs, 2020)) == [(2, d("2020-12-31"))]


def test_same_day_pro_and_basic_is_not_a_downgrade(spark):
    same_day = spark.createDataFrame([(7, 2, d("2020-05-01")), (7, 1, d("2020-05-01"))], SUBSCRIPTIONS)
    assert rows(s.downgrades(same_day, 2020)) == [(0,)]


def test_snapshot_tie_goes_to_larger_plan_and_periods_are_empty(spark, plans):
    hist = spark.createDataFrame(
        [(8, 0, d("2020-03-01")), (8, 2, d("2020-03-08")), (8, 1, d("2020-03-08")),
         (8, 1, d("2020-03-08")), (8, 7, d("2020-04-01"))],
        SUBSCRIPTIONS,
    )
    assert rows(s.plan_snapshot_as_of(hist, plans, "2020-03-31")) == [(8, 2, "pro monthly", d("2020-03-08"))]
    periods = rows(s.plan_periods(hist, plans))
    assert periods == [
        (8, 0, "trial", d("2020-03-01"), d("2020-03-08"), 7),
        (8, 1, "basic monthly", d("2020-03-08"), d("2020-03-08"), 0),
        (8, 2, "pro monthly", d("2020-03-08"), d("2020-04-01"), 24),
        (8, 7, None, d("2020-04-01"), None, None),
    ]
    mix = rows(s.monthly_plan_mix(hist, plans))
    assert mix == [(d("2020-03-31"), "pro monthly", 1)]
    moves = rows(s.plan_transition_counts(hist))
    assert moves == [(0, 1, 1, 1), (1, 2, 1, 1), (2, 7, 1, 1)]


def test_history_checks_flag_each_problem(spark, plans):
    hist = spark.createDataFrame(
        [
            (1, 0, d("2020-01-01")), (1, 4, d("2020-01-08")),
            (21, 1, d("2020-01-01")),
            (22, 0, d("2020-01-01")), (22, 2, d("2020-01-08")), (22, 1, d("2020-01-08")),
            (23, 0, d("2020-01-01")), (23, 7, d("2020-02-01")),
            (24, 0, d("2020-01-01")), (24, 0, d("2020-01-01")),
            (25, 0, d("2020-01-01")), (25, 4, d("2020-01-08")), (25, 0, d("2020-06-01")),
        ],
        SUBSCRIPTIONS,
    )
    out = {r[0]: tuple(r)[1:] for r in s.subscription_history_checks(hist, plans).collect()}
    assert 1 not in out
    assert out[21] == (True, False, False, False, False)
    assert out[22] == (False, True, False, False, False)
    assert out[23] == (False, False, True, False, False)
    assert out[24] == (False, False, False, True, False)
    assert out[25] == (False, False, False, False, True)


def test_cohorts_and_monthly_starts(subs, plans):
    cohorts = rows(s.trial_cohort_outcomes(subs, plans))
    assert cohorts == [
        (d("2020-01-01"), "annual", 4, 2, Decimal("50.0")),
        (d("2020-01-01"), "churn", 4, 1, Decimal("25.0")),
        (d("2020-01-01"), "pro monthly", 4, 1, Decimal("25.0")),
    ]
    starts = {(r.month_start, r.plan_id): (r.starts, r.customers) for r in s.monthly_plan_starts(subs, plans).collect()}
    assert starts[(d("2020-01-01"), 0)] == (4, 4)
    assert starts[(d("2020-12-01"), 3)] == (1, 1)


def test_journey_descriptions_cover_whole_history(subs, plans):
    out = {r.customer_id: r for r in s.journey_descriptions(subs, plans, customer_ids=[2, 99]).collect()}
    assert set(out) == {2}
    text = out[2].description
    assert out[2].steps == 4
    assert text.startswith("Customer 2 started a free trial on 1 January 2020")
    assert text.index("pro monthly") < text.index("annual") < text.index("basic monthly")
    assert text.endswith("on 31 December 2020.")


def test_journey_descriptions_match_a_python_rebuild(spark):
    from patronage.sources import read_table
    from tests.conftest import tables_dir

    subs_all = read_table(spark, tables_dir("odd"), "subscriptions")
    plans_all = read_table(spark, tables_dir("odd"), "plans")
    chosen = [r[0] for r in subs_all.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(5).collect()]
    got = {r.customer_id: (r.steps, r.description) for r in s.journey_descriptions(subs_all, plans_all, chosen).collect()}
    names = {r.plan_id: (r.plan_name, r.price) for r in plans_all.collect()}
    rows = sorted({(r.customer_id, r.start_date, r.plan_id) for r in subs_all.where(F.col("customer_id").isin(chosen)).collect()})
    expected = {}
    for cust in chosen:
        phrases = []
        for c, day, plan in rows:
            if c != cust:
                continue
            when = f"{day.day} {day.strftime('%B')} {day.year}"
            if plan == 0:
                phrases.append(f"started a free trial on {when}")
            elif plan == 4:
                phrases.append(f"cancelled on {when}")
            elif plan not in names:
                phrases.append(f"moved to an unknown plan ({plan}) on {when}")
            else:
                name, price = names[plan]
                phrases.append(f"moved to {name} at {price:,.2f} on {when}")
        expected[cust] = (len(phrases), f"Customer {cust} " + ", then ".join(phrases) + ".")
    assert got == expected
