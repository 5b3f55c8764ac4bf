"""Subscription analyses over ``subscriptions`` and ``plans``.

A subscriber's history is their distinct rows ordered by ``start_date`` and
then ``plan_id``; a plan holds from its start until the subscriber's next row.
Identical rows count once.  Unknown plan ids are data: they take part in
histories unless an analysis keeps only plans found in ``plans``.

Scale notes.  De-duplicating first (combined map-side, shuffled on the whole
row) bounds every history by the calendar -- at most one row per day and plan
-- before any window partitions by subscriber, so one very long-lived account
cannot fill a task.  Snapshots, churn flags and downgrades are aggregations,
never windows.  Trial-to-annual lags are aggregated without forming the
(trial, annual) pairs, and month-end plan mixes count periods with a running
sum of starts and ends instead of expanding every subscriber into every month.
Shares divide by a population computed once as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions import (
    money,
    as_date,
    month_start,
    percent_half_up,
    ratio_round_half_away,
    year_range,
)
from patronage.operators import (
    approx_distinct,
    distinct_count,
    distinct_events,
    followed_by,
    in_force_at_month_ends,
    mean_pair_lag,
    month_index,
    nth_per_key,
    pair_lag_bands,
    snapshot_as_of,
    with_next,
    with_share,
)
from patronage.sources import read_tables
from patronage.sources.schemas import BASIC_MONTHLY, CHURN, PRO_ANNUAL, PRO_MONTHLY, TRIAL

# Subscribers whose journeys are shown by default.
JOURNEY_CUSTOMERS = (
    9000000000001,
    9100000000001,
    9100000000002,
    9100000000003,
    9100000000005,
    9100000000008,
    9100000000013,
    9100000000021,
)
REPORT_YEAR = 2020
AS_OF = "2020-12-31"
LAG_BAND_DAYS = 30
LAG_BANDS = 12

HISTORY_ORDER = ("start_date", "plan_id")


def histories(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscription rows."""
    return distinct_events(subscriptions.select("customer_id", "plan_id", "start_date"))


def _named(df: DataFrame, plans: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(plans.select("plan_id", "plan_name"), "plan_id", how)


def customer_journeys(
    subscriptions: DataFrame, plans: DataFrame, customer_ids: Sequence[int] = JOURNEY_CUSTOMERS
) -> DataFrame:
    """Plan history of chosen subscribers with plan names and prices; unknown plans drop out."""
    chosen = histories(subscriptions.where(F.col("customer_id").isin(list(customer_ids))))
    return (
        chosen.join(plans.select("plan_id", "plan_name", "price"), "plan_id")
        .orderBy("customer_id", *HISTORY_ORDER)
        .select("customer_id", "plan_name", "price", "start_date")
    )


def total_customers(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscribers ever; 0 on empty input."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("no_of_customers"))


def monthly_trial_starts(subscriptions: DataFrame) -> DataFrame:
    """Distinct trial rows per calendar month."""
    trials = histories(subscriptions.where(F.col("plan_id") == TRIAL))
    return (
        trials.groupBy(month_start("start_date").alias("month_start"))
        .agg(F.count("*").alias("plan_count"))
        .orderBy("month_start")
    )


def plan_events_after_year(
    subscriptions: DataFrame, plans: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Distinct rows starting after ``year``, counted per known plan name."""
    _, after = year_range(year)
    rows = histories(subscriptions.where(F.col("start_date") >= F.lit(after)))
    return _named(rows, plans).groupBy("plan_name").agg(F.count("*").alias("events"))


def churn_rate(subscriptions: DataFrame) -> DataFrame:
    """All subscribers and the percentage who ever churned (1 decimal, half up).

    No row when nobody churned.
    """
    per_customer = subscriptions.groupBy("customer_id").agg(
        F.bool_or(F.col("plan_id") == CHURN).alias("churned")
    )
    totals = per_customer.agg(
        F.count("*").alias("customer_count"), F.count_if("churned").alias("churned")
    )
    return totals.where(F.col("churned") > 0).select(
        "customer_count",
        percent_half_up(F.col("churned"), F.col("customer_count"), 1, 4).alias(
            "proportion_churned"
        ),
    )


def second_plan_per_customer(subscriptions: DataFrame) -> DataFrame:
    """Each subscriber's second distinct row (unknown plans included)."""
    return nth_per_key(histories(subscriptions), ["customer_id"], list(HISTORY_ORDER), 2).select(
        "customer_id", "plan_id", "start_date"
    )


def churn_after_trial(subscriptions: DataFrame) -> DataFrame:
    """Subscribers whose second row is a churn, and their whole-number share of all.

    Always one row; ``(0, null)`` when there is none.
    """
    n = second_plan_per_customer(subscriptions).agg(
        F.count_if(F.col("plan_id") == CHURN).alias("n")
    )
    population = distinct_count(subscriptions, "customer_id")
    return n.select(
        F.col("n").alias("churn_after_trial_customers"),
        F.when(F.col("n") > 0, percent_half_up(F.col("n"), population, 0, 3)).alias(
            "percentage_churned"
        ),
    )


def plan_after_trial(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscribers per plan of their second known-plan row, with shares of all subscribers."""
    known = _named(histories(subscriptions), plans)
    second = nth_per_key(known, ["customer_id"], list(HISTORY_ORDER), 2)
    counts = second.groupBy("plan_name").agg(F.count("*").alias("customer_plans"))
    return with_share(
        counts,
        "customer_plans",
        distinct_count(subscriptions, "customer_id"),
        "percentage_customer_plans",
    )


def plan_snapshot_as_of(
    subscriptions: DataFrame, plans: DataFrame, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Each subscriber's row in force on ``as_of``; the larger plan id wins a tie."""
    snap = snapshot_as_of(subscriptions, "customer_id", "start_date", "plan_id", as_date(as_of))
    return _named(snap, plans, "left").select("customer_id", "plan_id", "plan_name", "start_date")


def plan_mix_as_of(
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: str | dt.date = AS_OF,
    population: str = "all",
) -> DataFrame:
    """Subscribers per known plan in force on ``as_of``, as shares of a population.

    ``population='all'`` divides by every subscriber ever, so shares may total
    under 100; ``'as_of'`` divides by subscribers with a row by that date.
    """
    snap = snapshot_as_of(subscriptions, "customer_id", "start_date", "plan_id", as_date(as_of))
    counts = _named(snap, plans).groupBy("plan_name").agg(F.count("*").alias("customer_plans"))
    if population == "all":
        whole = distinct_count(subscriptions, "customer_id")
    elif population == "as_of":
        whole = snap.agg(F.count("*")).scalar()
    else:
        raise ValueError(f"population must be 'all' or 'as_of', not {population!r}")
    return with_share(counts, "customer_plans", whole, "percentage_customer_plans")


def annual_upgrades(subscriptions: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Distinct subscribers starting an annual plan within ``year``."""
    lo, hi = year_range(year)
    return subscriptions.where(
        (F.col("plan_id") == PRO_ANNUAL)
        & (F.col("start_date") >= F.lit(lo))
        & (F.col("start_date") < F.lit(hi))
    ).agg(F.count_distinct("customer_id").alias("annual_upgrade_customers"))


def _trials_and_annuals(subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = histories(subscriptions.where(F.col("plan_id").isin(TRIAL, PRO_ANNUAL)))
    trials = rows.where(F.col("plan_id") == TRIAL).select("customer_id", "start_date")
    annuals = rows.where(F.col("plan_id") == PRO_ANNUAL).select("customer_id", "start_date")
    return trials, annuals


def trial_annual_lags(subscriptions: DataFrame) -> DataFrame:
    """Every (trial, annual) pair of a subscriber, in either order, with the days between.

    The pairs are the requested output, so this one joins trials to annuals.
    """
    trials, annuals = _trials_and_annuals(subscriptions)
    return (
        trials.withColumnRenamed("start_date", "trial_start")
        .join(annuals.withColumnRenamed("start_date", "annual_start"), "customer_id")
        .withColumn("days", F.datediff("annual_start", "trial_start"))
    )


def days_to_annual(subscriptions: DataFrame) -> DataFrame:
    """Mean days from trial start to annual start over all pairs (whole number)."""
    trials, annuals = _trials_and_annuals(subscriptions)
    return mean_pair_lag(
        trials, annuals, "customer_id", "start_date", "avg_days_to_upgrade_to_annual"
    )


def days_to_annual_buckets(
    subscriptions: DataFrame, width: int = LAG_BAND_DAYS, buckets: int = LAG_BANDS
) -> DataFrame:
    """Trial-to-annual lags in day bands: subscribers and mean days per band."""
    trials, annuals = _trials_and_annuals(subscriptions)
    per_customer = pair_lag_bands(trials, annuals, "customer_id", "start_date", width, buckets)
    return (
        per_customer.groupBy(F.col("band").alias("days_after_trial"))
        .agg(
            F.count("*").alias("number_of_customers"),
            ratio_round_half_away(F.sum("lag_days"), F.sum("pairs")).alias(
                "avg_days_to_upgrade_to_annual"
            ),
        )
        .orderBy(F.asc_nulls_last("avg_days_to_upgrade_to_annual"))
    )


def pro_to_basic_customers(subscriptions: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Subscribers starting basic monthly in ``year`` after any earlier pro monthly row."""
    lo, hi = year_range(year)
    basic_in_year = (
        (F.col("plan_id") == BASIC_MONTHLY)
        & (F.col("start_date") >= F.lit(lo))
        & (F.col("start_date") < F.lit(hi))
    )
    return followed_by(
        subscriptions, "customer_id", "start_date", F.col("plan_id") == PRO_MONTHLY, basic_in_year
    ).withColumnRenamed("then_time", "basic_start")


def downgrades(subscriptions: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Number of subscribers counted by :func:`pro_to_basic_customers`."""
    return pro_to_basic_customers(subscriptions, year).agg(
        F.count("*").alias("number_of_downgrades")
    )


def periods(subscriptions: DataFrame) -> DataFrame:
    """Histories with ``end_date``, when the subscriber's next row starts (null for the last)."""
    return with_next(
        histories(subscriptions), "customer_id", list(HISTORY_ORDER), {"end_date": "start_date"}
    )


def plan_periods(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Each distinct row as a period: start, next row's start as end, and its length."""
    with_days = periods(subscriptions).withColumn("days", F.datediff("end_date", "start_date"))
    return _named(with_days, plans, "left").select(
        "customer_id", "plan_id", "plan_name", "start_date", "end_date", "days"
    )


def billing_step() -> Column:
    """Months between two charges of a plan."""
    return F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)


def times_billed(day: Column) -> Column:
    """Charges of a plan period up to and including ``day``: on its start date and every step after it."""
    last = F.least(day, F.date_sub("end_date", 1))  # least() passes over a missing end
    months = month_index(last) - month_index(F.col("start_date"))
    months -= F.when(F.add_months("start_date", months) > last, 1).otherwise(0)
    return F.when(last >= F.col("start_date"), F.floor(months / billing_step()) + 1).otherwise(0)


def subscriber_lifetime_value(
    subscriptions: DataFrame, plans: DataFrame, as_of: str = AS_OF
) -> DataFrame:
    """Revenue of every subscriber known by ``as_of``: plan prices earned while plans were in force.

    A price is earned on the start date and again every month after it, or every
    year on the annual plan.  The number of times follows from the dates.
    """
    day = F.to_date(F.lit(as_of))
    times = times_billed(day)
    earned = F.coalesce(F.col("price") * times, F.lit(0))
    return (
        periods(subscriptions)
        .where(F.col("start_date") <= day)
        .join(plans.select("plan_id", "price"), "plan_id", "left")
        .groupBy("customer_id")
        .agg(money(F.sum(earned)).alias("lifetime_value"))
    )


def monthly_plan_mix(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscribers per known plan in force at every month end of the data's span."""
    # One scalar subquery yields both month bounds, so the bounds scan runs once.
    bounds = subscriptions.agg(
        F.struct(
            month_index(F.min("start_date")).alias("first"),
            month_index(F.max("start_date")).alias("last"),
        )
    ).scalar()
    first_month = bounds.getField("first")
    last_month = bounds.getField("last")
    in_force = in_force_at_month_ends(
        periods(subscriptions), "plan_id", "start_date", "end_date", first_month, last_month
    )
    return (
        _named(in_force, plans)
        .groupBy("month_end", "plan_name")
        .agg(F.sum("in_force").alias("customers"))
    )


def plan_transition_counts(subscriptions: DataFrame) -> DataFrame:
    """Moves between consecutive rows of a history, per (from plan, to plan)."""
    moves = with_next(
        histories(subscriptions), "customer_id", list(HISTORY_ORDER), {"to_plan_id": "plan_id"}
    ).where(F.col("to_plan_id").isNotNull())
    return moves.groupBy(F.col("plan_id").alias("from_plan_id"), "to_plan_id").agg(
        F.count("*").alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


def trial_cohort_outcomes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month of first known plan: the share of the cohort taking each second plan."""
    known = _named(histories(subscriptions), plans)
    w = Window.partitionBy("customer_id").orderBy(*HISTORY_ORDER)
    firsts = (
        known.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 2)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("_rn") == 1, month_start("start_date"))).alias("cohort_month"),
            F.max(F.when(F.col("_rn") == 2, F.col("plan_name"))).alias("second_plan"),
        )
    )
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    moved = (
        firsts.where(F.col("second_plan").isNotNull())
        .groupBy("cohort_month", F.col("second_plan").alias("plan_name"))
        .agg(F.count("*").alias("customers"))
    )
    return moved.join(sizes, "cohort_month").select(
        "cohort_month",
        "plan_name",
        "cohort_size",
        "customers",
        percent_half_up(F.col("customers"), F.col("cohort_size"), 1, 4).alias("share_pct"),
    )


def monthly_plan_starts(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct rows and distinct subscribers per start month and plan id."""
    starts = (
        histories(subscriptions)
        .groupBy(month_start("start_date").alias("month_start"), "plan_id")
        .agg(F.count("*").alias("starts"), F.count_distinct("customer_id").alias("customers"))
    )
    return _named(starts, plans, "left").select(
        "month_start", "plan_id", "plan_name", "starts", "customers"
    )


def subscription_history_checks(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscribers whose history breaks an expected pattern, one flag per kind of problem.

    Three aggregations, each on a coarser key (row, day, subscriber), so copies
    and busy subscribers are combined map-side at every step.
    """
    rows = (
        subscriptions.groupBy("customer_id", "start_date", "plan_id")
        .agg(F.count("*").alias("copies"))
        .join(plans.select("plan_id", F.lit(True).alias("_known")), "plan_id", "left")
    )
    days = rows.groupBy("customer_id", "start_date").agg(
        F.count("*").alias("plans_that_day"),
        F.min("plan_id").alias("first_plan"),
        F.bool_or(F.col("copies") > 1).alias("repeated"),
        F.bool_or(F.col("_known").isNull()).alias("unknown"),
        F.bool_or(F.col("plan_id") == CHURN).alias("churn"),
    )
    flags = days.groupBy("customer_id").agg(
        # One row per day here, so the earliest day's first plan has no ties.
        F.min_by("first_plan", "start_date").alias("_first_plan"),
        F.bool_or(F.col("plans_that_day") > 1).alias("same_day_change"),
        F.bool_or("unknown").alias("unknown_plan"),
        F.bool_or("repeated").alias("repeated_row"),
        F.min(F.when(F.col("churn"), F.col("start_date"))).alias("_first_churn"),
        F.max("start_date").alias("_last_start"),
    )
    checked = flags.select(
        "customer_id",
        (F.col("_first_plan") != TRIAL).alias("starts_without_trial"),
        "same_day_change",
        "unknown_plan",
        "repeated_row",
        F.coalesce(F.col("_last_start") > F.col("_first_churn"), F.lit(False)).alias(
            "returns_after_churn"
        ),
    )
    problem_cols = [c for c in checked.columns if c != "customer_id"]
    any_problem = F.col(problem_cols[0])
    for c in problem_cols[1:]:
        any_problem = any_problem | F.col(c)
    return checked.where(any_problem)


def journey_descriptions(
    subscriptions: DataFrame, plans: DataFrame, customer_ids: Sequence[int] = JOURNEY_CUSTOMERS
) -> DataFrame:
    """A short written account of each chosen subscriber's journey through the plans."""
    chosen = histories(subscriptions.where(F.col("customer_id").isin(list(customer_ids))))
    rows = chosen.join(plans.select("plan_id", "plan_name", "price"), "plan_id", "left")
    day = F.date_format("start_date", "d MMMM yyyy")
    price = F.format_number(F.col("price"), 2)
    phrase = (
        F.when(F.col("plan_id") == TRIAL, F.concat(F.lit("started a free trial on "), day))
        .when(F.col("plan_id") == CHURN, F.concat(F.lit("cancelled on "), day))
        .when(
            F.col("plan_name").isNull(),
            F.concat(F.lit("moved to an unknown plan ("), F.col("plan_id").cast("string"),
                     F.lit(") on "), day),
        )
        .otherwise(
            F.concat(F.lit("moved to "), F.col("plan_name"), F.lit(" at "), price,
                     F.lit(" on "), day)
        )
    )
    steps = rows.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("start_date", "plan_id", phrase.alias("p")))).alias(
            "_steps"
        )
    )
    return steps.select(
        "customer_id",
        F.size("_steps").cast("bigint").alias("steps"),
        F.concat(
            F.lit("Customer "),
            F.col("customer_id").cast("string"),
            F.lit(" "),
            F.array_join(F.transform("_steps", lambda s: s["p"]), ", then "),
            F.lit("."),
        ).alias("description"),
    )


def approx_total_customers(subscriptions: DataFrame) -> DataFrame:
    """Estimated distinct subscribers, 0 for an empty table."""
    return subscriptions.agg(approx_distinct("customer_id").alias("no_of_customers"))


# Runners: read the inputs from a tables folder and run one analysis.


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, names)


def run_customer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_journeys(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_customers(*_read(spark, tables_dir, "subscriptions"))


def run_monthly_trial_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_trial_starts(*_read(spark, tables_dir, "subscriptions"))


def run_plan_events_after_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_events_after_year(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_rate(*_read(spark, tables_dir, "subscriptions"))


def run_churn_after_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_after_trial(*_read(spark, tables_dir, "subscriptions"))


def run_plan_after_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_after_trial(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_plan_mix_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_mix_as_of(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_plan_mix_as_of_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_mix_as_of(
        *_read(spark, tables_dir, "subscriptions", "plans"), population="as_of"
    )


def run_annual_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_upgrades(*_read(spark, tables_dir, "subscriptions"))


def run_days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual(*_read(spark, tables_dir, "subscriptions"))


def run_days_to_annual_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual_buckets(*_read(spark, tables_dir, "subscriptions"))


def run_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return downgrades(*_read(spark, tables_dir, "subscriptions"))


def run_second_plan_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return second_plan_per_customer(*_read(spark, tables_dir, "subscriptions"))


def run_plan_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_snapshot_as_of(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_trial_annual_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_annual_lags(*_read(spark, tables_dir, "subscriptions"))


def run_pro_to_basic_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pro_to_basic_customers(*_read(spark, tables_dir, "subscriptions"))


def run_plan_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_periods(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_monthly_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_plan_mix(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_plan_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_transition_counts(*_read(spark, tables_dir, "subscriptions"))


def run_trial_cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_cohort_outcomes(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_monthly_plan_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_plan_starts(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_subscription_history_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_history_checks(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_journey_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_descriptions(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_subscriber_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_lifetime_value(*_read(spark, tables_dir, "subscriptions", "plans"))


def run_approx_total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_total_customers(*_read(spark, tables_dir, "subscriptions"))
