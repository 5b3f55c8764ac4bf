"""Runner and delivery analyses over ``runners``, ``runner_orders`` and ``customer_orders``.

Pickup time, distance and duration arrive as typed text; they are parsed by
the column functions in :mod:`patronage.functions.text`, where unreadable text
becomes null instead of failing the job.  Minutes from order to pickup count
minute boundaries crossed on the wall clock.

Scale notes.  Runner rows are reduced to one per order by a shuffle on
``order_id``, which the join to order lines then reuses.  Per-runner results
are aggregations combined map-side; a busy runner never gathers its rows in
one task.  Quantiles use Spark's mergeable approximate percentile sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions import (
    anchored_week_start,
    delivery_status,
    is_cancelled,
    is_delivered,
    is_pending,
    minutes_between,
    month_start,
    parse_km,
    parse_minutes,
    parse_pickup,
    present,
    share_percent,
    week_friday_label,
)
from patronage.operators import running_total
from patronage.plans.orders.analyses import runner_rows_once
from patronage.sources import read_tables
from patronage.sources.schemas import MISSING_TEXT

WEEK_ANCHOR = "2021-01-01"
QUANTILE_ACCURACY = 10000
#: About 7,600 years; longer deliveries do not end within the calendar.
LONGEST_MINUTES = 4_000_000_000


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Runner sign-ups per Monday-to-Sunday week, labelled by the week's Friday."""
    return (
        runners.groupBy(week_friday_label("registration_date").alias("week_label"))
        .agg(F.count("*").alias("signups"))
        .orderBy("week_label")
    )


def weekly_signups_anchored(runners: DataFrame, anchor: str | dt.date = WEEK_ANCHOR) -> DataFrame:
    """Runner sign-ups per seven-day week aligned to ``anchor``, labelled by its first day."""
    return (
        runners.groupBy(anchored_week_start("registration_date", anchor).alias("week_label"))
        .agg(F.count("*").alias("signups"))
        .orderBy("week_label")
    )


def delivered_runs(runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order: ``order_id, runner_id, pickup_at`` (null if unreadable)."""
    return (
        runner_rows_once(runner_orders.where(is_delivered("pickup_time")))
        .select("order_id", "runner_id", parse_pickup("pickup_time").alias("pickup_at"))
    )


def delivered_line_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered order lines with the minutes from order to pickup."""
    return (
        customer_orders.select("order_id", "customer_id", "order_time")
        .join(delivered_runs(runner_orders), "order_id")
        .withColumn("minutes", minutes_between("order_time", "pickup_at"))
    )


def _line_minutes(customer_orders, runner_orders, line_minutes):
    if line_minutes is not None:
        return line_minutes
    return delivered_line_minutes(customer_orders, runner_orders)


def order_prep_times(
    customer_orders: DataFrame, runner_orders: DataFrame, line_minutes: DataFrame | None = None
) -> DataFrame:
    """Per delivered order with lines: runner, line count and the smallest minutes to pickup.

    ``line_minutes`` may pass precomputed ``delivered_line_minutes``.
    """
    return _line_minutes(customer_orders, runner_orders, line_minutes).groupBy(
        "order_id", "runner_id"
    ).agg(F.count("*").alias("number_of_pizzas"), F.min("minutes").alias("time_taken"))


def pickup_time_by_runner(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    grain: str = "line",
    line_minutes: DataFrame | None = None,
) -> DataFrame:
    """Mean minutes from order to pickup per runner.

    ``grain='line'`` weighs each order by its number of lines; ``'order'``
    takes each order's smallest minutes once.
    """
    if grain == "line":
        source = _line_minutes(customer_orders, runner_orders, line_minutes)
        value = "minutes"
    elif grain == "order":
        source = order_prep_times(customer_orders, runner_orders, line_minutes)
        value = "time_taken"
    else:
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    return (
        source.groupBy("runner_id")
        .agg(F.avg(value).alias("avg_time_taken_to_pickup"))
        .orderBy(F.asc_nulls_last("avg_time_taken_to_pickup"))
    )


def prep_time_by_order_size(
    customer_orders: DataFrame, runner_orders: DataFrame, line_minutes: DataFrame | None = None
) -> DataFrame:
    """Mean minutes to pickup per number of pizzas in the order, largest orders first."""
    return (
        order_prep_times(customer_orders, runner_orders, line_minutes)
        .groupBy("number_of_pizzas")
        .agg(F.avg("time_taken").alias("prep_time_mins"))
        .orderBy(F.desc("number_of_pizzas"))
    )


def _distance_orders(runner_orders: DataFrame) -> DataFrame:
    """One row per order whose distance text is present: ``order_id, distance_km``."""
    return runner_rows_once(runner_orders.where(present("distance", (MISSING_TEXT,)))).select(
        "order_id", parse_km("distance").alias("distance_km")
    )


def distance_by_customer(
    customer_orders: DataFrame, runner_orders: DataFrame, grain: str = "line"
) -> DataFrame:
    """Mean delivery distance per customer, by line (default) or once per order."""
    if grain == "line":
        lines = customer_orders.select("order_id", "customer_id")
    elif grain == "order":
        lines = customer_orders.select("order_id", "customer_id").distinct()
    else:
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    out = (
        lines.join(_distance_orders(runner_orders), "order_id")
        .groupBy("customer_id")
        .agg(F.avg("distance_km").alias("avg_distance_travelled_km"))
    )
    return out.orderBy(F.desc("avg_distance_travelled_km")) if grain == "line" else out


def delivery_time_range(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest parsed duration over rows with duration text present."""
    mins = parse_minutes("duration")
    return runner_orders.where(present("duration", (MISSING_TEXT,))).agg(
        (F.max(mins) - F.min(mins)).alias("diff_between_longest_and_shortest_delivery_mins")
    )


def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Distance, duration and kilometres per minute for each delivered order, slowest first."""
    rows = runner_rows_once(runner_orders.where(is_delivered("pickup_time"))).select(
        "runner_id",
        "order_id",
        parse_km("distance").alias("distance_km"),
        parse_minutes("duration").alias("duration_mins"),
    )
    speed = F.when(F.col("duration_mins") != 0, F.col("distance_km") / F.col("duration_mins"))
    return rows.withColumn("avg_speed_km_per_min", speed).orderBy(
        F.asc_nulls_last("avg_speed_km_per_min")
    )


def _runner_outcomes(runner_orders: DataFrame) -> DataFrame:
    """Per runner: orders, delivered, cancelled and pending counts (each order once)."""
    return (
        runner_rows_once(runner_orders)
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_delivered("pickup_time")).alias("delivered"),
            F.count_if(is_cancelled("pickup_time")).alias("cancelled"),
            F.count_if(is_pending("pickup_time")).alias("pending"),
            F.avg(F.when(is_delivered("pickup_time"), parse_km("distance"))).alias(
                "avg_distance_km"
            ),
        )
    )


def delivery_success_rate(runner_orders: DataFrame, include_zero: bool = False) -> DataFrame:
    """``100 * delivered / (delivered + cancelled)`` per runner, unrounded.

    Pending orders count in neither.  By default runners without a delivery
    are absent; with ``include_zero`` every runner appears (0.0 with only
    cancellations, null with only pending orders).
    """
    outcomes = _runner_outcomes(runner_orders)
    if not include_zero:
        outcomes = outcomes.where(F.col("delivered") > 0)
    return outcomes.select(
        "runner_id",
        share_percent(F.col("delivered"), F.col("delivered") + F.col("cancelled")).alias(
            "successful_delivery_percentage"
        ),
    )


def runner_scorecard(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per registered runner: outcomes, success percentage, mean delivered distance."""
    outcomes = _runner_outcomes(runner_orders)
    zero = F.lit(0).cast("bigint")
    return runners.join(outcomes, "runner_id", "left").select(
        "runner_id",
        "registration_date",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("delivered", zero).alias("delivered"),
        F.coalesce("cancelled", zero).alias("cancelled"),
        F.coalesce("pending", zero).alias("pending"),
        share_percent(F.col("delivered"), F.col("delivered") + F.col("cancelled")).alias(
            "success_pct"
        ),
        "avg_distance_km",
    )


def runner_monthly_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Per runner and pickup month: deliveries, kilometres and mean minutes."""
    rows = runner_rows_once(runner_orders.where(is_delivered("pickup_time"))).select(
        "runner_id",
        parse_pickup("pickup_time").alias("pickup_at"),
        parse_km("distance").alias("km"),
        parse_minutes("duration").alias("mins"),
    )
    return (
        rows.where(F.col("pickup_at").isNotNull())
        .groupBy("runner_id", month_start("pickup_at").alias("month_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("km").alias("total_km"),
            F.avg("mins").alias("avg_duration_mins"),
        )
    )


def delivery_facts(runner_orders: DataFrame) -> DataFrame:
    """One typed row per order: status, pickup time, kilometres and minutes."""
    return runner_rows_once(runner_orders).select(
        "order_id",
        "runner_id",
        delivery_status("pickup_time").alias("status"),
        parse_pickup("pickup_time").alias("pickup_at"),
        parse_km("distance").alias("distance_km"),
        parse_minutes("duration").alias("duration_mins"),
    )


def road_changes(runner_orders: DataFrame) -> DataFrame:
    """Deliveries that set out (1) or are over (-1): ``moment, change``.

    A delivery is over when its minutes have passed; where that takes longer than the
    calendar goes, it is never over.
    """
    mins = F.col("mins")
    whole_days = F.make_dt_interval((mins / 1440).cast("int"), F.lit(0), (mins % 1440).cast("int"))
    # Read as numbers first, so that no text is shuffled or sorted to find the copies.
    typed = runner_orders.select(
        "order_id", parse_pickup("pickup_time").alias("began"), parse_minutes("duration").alias("mins")
    )
    return (
        runner_rows_once(typed)
        .where("began is not null and mins > 0")
        .withColumn("ended", F.when(mins <= LONGEST_MINUTES, F.col("began") + whole_days))
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("began").alias("moment"), F.lit(1).alias("change")),
                    F.struct(F.col("ended").alias("moment"), F.lit(-1).alias("change")),
                )
            )
        )
        .where("moment is not null")
    )


def peak_deliveries_under_way(runner_orders: DataFrame) -> DataFrame:
    """Per date, the most deliveries on the road at one moment, and the first such moment.

    Dates on which nothing changes have the deliveries of the date before all day long.  They
    are filled in once per gap, not per delivery, up to the end of the year 9999.
    """
    by_day = Window.orderBy("day")
    dates = (
        running_total(road_changes(runner_orders))
        .groupBy("day")
        .agg(
            F.max("total").alias("peak"),
            F.min_by("moment", F.struct(-F.col("total"), "moment")).alias("peak_at"),
            F.max_by("total", "moment").alias("left"),
            F.min("moment").alias("first"),
        )
        .withColumn("before", F.lag("left").over(by_day))
        .withColumn("next", F.coalesce(F.lead("day").over(by_day), F.lit(dt.date.max)))
    )
    # Until the first change of a date, the deliveries of the date before are still on the road.
    midnight = F.col("day").cast("timestamp_ntz")
    from_midnight = (F.col("first") > midnight) & (F.col("before") >= F.col("peak"))
    last = F.when(F.col("left") > 0, F.greatest("day", F.date_sub("next", 1))).otherwise(F.col("day"))
    quiet = F.col("delivery_date") > F.col("day")
    return (
        dates.withColumn("peak_at", F.when(from_midnight, midnight).otherwise(F.col("peak_at")))
        .withColumn("peak", F.when(from_midnight, F.col("before")).otherwise(F.col("peak")))
        .withColumn("delivery_date", F.explode(F.sequence("day", last)))
        .select(
            "delivery_date",
            F.when(quiet, F.col("left")).otherwise(F.col("peak")).alias("peak"),
            F.when(quiet, F.col("delivery_date").cast("timestamp_ntz")).otherwise(F.col("peak_at")).alias("peak_at"),
        )
        .where("peak > 0")
    )


def unparsed_delivery_text(runner_orders: DataFrame) -> DataFrame:
    """Runner text that is present (not null, not 'null') yet reads as null."""
    parsers = {
        "pickup_time": parse_pickup,
        "distance": parse_km,
        "duration": parse_minutes,
    }
    unread = [
        F.when(
            present(name, (MISSING_TEXT,)) & parse(name).isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, parse in parsers.items()
    ]
    # Copies of a row repeat its text; only the few rows left here are shuffled.
    return runner_orders.select("order_id", F.inline(F.array_compact(F.array(*unread)))).distinct()


def approx_pickup_minutes_quantiles(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate median and 90th percentile of order-to-pickup minutes per runner."""
    q = F.percentile_approx("time_taken", [0.5, 0.9], accuracy)
    return (
        order_prep_times(customer_orders, runner_orders)
        .where(F.col("time_taken").isNotNull())
        .groupBy("runner_id")
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "runner_id",
            "orders",
            F.col("_q")[0].cast("bigint").alias("p50_minutes"),
            F.col("_q")[1].cast("bigint").alias("p90_minutes"),
        )
    )


def speed_by_duration_band(runner_orders: DataFrame, width: int = 10) -> DataFrame:
    """Deliveries and mean speed per band of delivery duration (``width`` minutes wide).

    Tests whether longer deliveries are slower: one row per band with at least
    one delivered order whose distance and a positive duration both parse.
    """
    rows = runner_rows_once(runner_orders.where(is_delivered("pickup_time"))).select(
        parse_km("distance").alias("km"), parse_minutes("duration").alias("mins")
    )
    start = (F.floor(F.col("mins") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        rows.where(F.col("km").isNotNull() & (F.col("mins") > 0))
        .groupBy(start.alias("band_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(F.col("km") / F.col("mins")).alias("avg_speed_km_per_min"),
        )
        .select(
            F.concat(
                F.col("band_start").cast("string"),
                F.lit("-"),
                (F.col("band_start") + F.lit(width - 1)).cast("string"),
            ).alias("duration_band"),
            "band_start",
            "deliveries",
            "avg_speed_km_per_min",
        )
        .orderBy("band_start")
    )


def runner_weekly_scorecard(
    customer_orders: DataFrame, runner_orders: DataFrame, anchor: str | dt.date = WEEK_ANCHOR
) -> DataFrame:
    """Per runner and order week (seven days aligned to ``anchor``): outcomes and pickup time.

    An order's week is that of its latest line's order day; orders without
    lines are left out.  ``avg_pickup_minutes`` averages, over delivered
    orders with a readable pickup, the minutes from the latest line to pickup
    (the order's ``time_taken``).  Lines are reduced to one row per order
    before they meet the runner rows.
    """
    latest_line = customer_orders.groupBy("order_id").agg(F.max("order_time").alias("ordered_at"))
    orders = runner_rows_once(runner_orders).join(latest_line, "order_id").select(
        "runner_id",
        anchored_week_start("ordered_at", anchor).alias("week_start"),
        is_delivered("pickup_time").alias("_delivered"),
        is_cancelled("pickup_time").alias("_cancelled"),
        F.when(
            is_delivered("pickup_time"),
            minutes_between("ordered_at", parse_pickup("pickup_time")),
        ).alias("_minutes"),
    )
    return (
        orders.groupBy("runner_id", "week_start")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("_delivered").alias("delivered"),
            F.count_if("_cancelled").alias("cancelled"),
            F.avg("_minutes").alias("avg_pickup_minutes"),
        )
        .select(
            "runner_id",
            "week_start",
            "orders",
            "delivered",
            "cancelled",
            share_percent(F.col("delivered"), F.col("delivered") + F.col("cancelled")).alias(
                "success_pct"
            ),
            "avg_pickup_minutes",
        )
    )


# Runners: read the inputs from a tables folder and run one analysis.


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, names)


def run_weekly_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_signups(*_read(spark, tables_dir, "runners"))


def run_weekly_signups_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_signups_anchored(*_read(spark, tables_dir, "runners"))


def run_pickup_time_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_time_by_runner(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_pickup_time_by_runner_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_time_by_runner(
        *_read(spark, tables_dir, "customer_orders", "runner_orders"), grain="order"
    )


def run_prep_time_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep_time_by_order_size(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_order_prep_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_prep_times(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_distance_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_by_customer(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_distance_by_customer_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_by_customer(
        *_read(spark, tables_dir, "customer_orders", "runner_orders"), grain="order"
    )


def run_delivery_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_time_range(*_read(spark, tables_dir, "runner_orders"))


def run_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_speed(*_read(spark, tables_dir, "runner_orders"))


def run_delivery_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_success_rate(*_read(spark, tables_dir, "runner_orders"))


def run_delivery_success_rate_with_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_success_rate(*_read(spark, tables_dir, "runner_orders"), include_zero=True)


def run_runner_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_scorecard(*_read(spark, tables_dir, "runners", "runner_orders"))


def run_runner_monthly_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_monthly_deliveries(*_read(spark, tables_dir, "runner_orders"))


def run_delivery_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_facts(*_read(spark, tables_dir, "runner_orders"))


def run_unparsed_delivery_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unparsed_delivery_text(*_read(spark, tables_dir, "runner_orders"))


def run_approx_pickup_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_pickup_minutes_quantiles(
        *_read(spark, tables_dir, "customer_orders", "runner_orders")
    )


def run_peak_deliveries_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_deliveries_under_way(*_read(spark, tables_dir, "runner_orders"))


def run_speed_by_duration_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speed_by_duration_band(*_read(spark, tables_dir, "runner_orders"))


def run_runner_weekly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_weekly_scorecard(*_read(spark, tables_dir, "customer_orders", "runner_orders"))
