"""Pizza order analyses over ``customer_orders``, ``runner_orders`` and ``pizza_names``.

``customer_orders`` holds one row per pizza: identical rows are two equal
pizzas and both count.  ``runner_orders`` may repeat an order's row; copies are
identical, so each order counts once.  An order is *delivered* when its pickup
text is neither SQL null nor the text ``null``.

Scale notes.  Order lines meet runner rows through a join on ``order_id``; an
order has a bounded number of lines, so that key never concentrates work.
Delivered-only analyses use a left semi join, which needs only the delivered
order ids.  ``pizza_names`` is a small fixed dimension that Spark broadcasts.
Counts and distinct counts are aggregations that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import is_cancelled, is_delivered, present, time_bucket
from patronage.functions.text import WHOLE_PATTERN
from patronage.operators import top_k
from patronage.sources import read_tables


def runner_rows_once(runner_orders: DataFrame) -> DataFrame:
    """One runner row per order (copies of an order's row are identical)."""
    return runner_orders.dropDuplicates(["order_id"])


def delivered_order_ids(runner_orders: DataFrame) -> DataFrame:
    """Ids of delivered orders (may repeat; use in semi joins)."""
    return runner_orders.where(is_delivered("pickup_time")).select("order_id")


def delivered_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Order lines of delivered orders; identical lines are kept."""
    return customer_orders.join(delivered_order_ids(runner_orders), "order_id", "left_semi")


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Number of order lines (pizzas); 0 on empty input."""
    return customer_orders.agg(F.count("*").alias("total_pizzas_ordered"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders; 0 on empty input."""
    return customer_orders.agg(F.count_distinct("order_id").alias("unique_orders"))


def deliveries_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per runner, most first."""
    return (
        runner_orders.where(is_delivered("pickup_time"))
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("successful_orders_delivered"))
        .orderBy(F.desc("successful_orders_delivered"))
    )


def _delivered(customer_orders, runner_orders, delivered):
    return delivered if delivered is not None else delivered_lines(customer_orders, runner_orders)


def delivered_items_by_type(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Delivered pizzas per pizza name; ids sharing a name merge.

    ``delivered`` may pass precomputed delivered lines (see ``delivered_lines``).
    """
    return (
        _delivered(customer_orders, runner_orders, delivered)
        .join(pizza_names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.count("*").alias("number_of_pizzas_delivered"))
    )


def items_by_customer_and_type(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and pizza name, delivered or not."""
    return (
        customer_orders.join(pizza_names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count("*").alias("number_of_pizzas_delivered"))
        .orderBy(F.asc("customer_id"), F.desc("number_of_pizzas_delivered"))
    )


def largest_delivered_order(
    customer_orders: DataFrame, runner_orders: DataFrame, delivered: DataFrame | None = None
) -> DataFrame:
    """The delivered order with the most lines; ties to the smallest order id."""
    sizes = (
        _delivered(customer_orders, runner_orders, delivered)
        .groupBy("order_id")
        .agg(F.count("*").alias("delivered_pizzas"))
    )
    return top_k(sizes, [F.desc("delivered_pizzas"), F.asc("order_id")], 1)


def _changed(require: str):
    ex, extra = present("exclusions"), present("extras")
    if require == "both":
        return ex & extra
    if require == "any":
        return ex | extra
    raise ValueError(f"require must be 'both' or 'any', not {require!r}")


def item_changes_by_customer(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    require: str = "both",
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Per customer, delivered lines with changes against those without.

    With ``require='both'`` a line counts as changed only when it has both
    exclusions and extras; with ``'any'``, when it has either.
    """
    changed = _changed(require)
    out = (
        _delivered(customer_orders, runner_orders, delivered)
        .groupBy("customer_id")
        .agg(F.count_if(changed).alias("changes"), F.count_if(~changed).alias("no_changes"))
    )
    return out.orderBy("customer_id") if require == "both" else out


def items_with_both_changes(
    customer_orders: DataFrame, runner_orders: DataFrame, delivered: DataFrame | None = None
) -> DataFrame:
    """Delivered lines having both exclusions and extras; 0 on empty input."""
    return _delivered(customer_orders, runner_orders, delivered).agg(
        F.count_if(_changed("both")).alias("pizzas_delivered_with_extras_and_exclusions")
    )


def volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Lines per hour of day (0-23); hours without lines are absent."""
    return (
        customer_orders.groupBy(time_bucket("order_time", "hour").alias("hour_of_the_day"))
        .agg(F.count("*").alias("number_of_pizzas_ordered"))
        .orderBy("hour_of_the_day")
    )


def volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Lines per weekday name ('Mon' .. 'Sun')."""
    return customer_orders.groupBy(time_bucket("order_time", "weekday").alias("day_of_the_week")).agg(
        F.count("*").alias("number_of_pizzas_ordered")
    )


def hour_weekday_volume(customer_orders: DataFrame) -> DataFrame:
    """Lines per weekday name and hour of day."""
    return customer_orders.groupBy(
        time_bucket("order_time", "weekday").alias("day_of_the_week"),
        time_bucket("order_time", "hour").alias("hour_of_the_day"),
    ).agg(F.count("*").alias("number_of_pizzas_ordered"))


def topping_change_counts(customer_orders: DataFrame) -> DataFrame:
    """How often each topping id is left off or added, over all lines.

    The lists are typed by hand: an entry counts when it is a whole number apart
    from spaces around it, and other entries of a list are passed over.
    """
    lists = F.inline(
        F.array(
            F.struct(F.lit(True).alias("excluded"), F.col("exclusions").alias("toppings")),
            F.struct(F.lit(False).alias("excluded"), F.col("extras").alias("toppings")),
        )
    )
    entries = customer_orders.select(lists).select(
        "excluded", F.explode(F.split("toppings", ",")).alias("entry")
    ).withColumn("entry", F.trim("entry"))
    return (
        entries.where(F.col("entry").rlike(WHOLE_PATTERN))
        .groupBy(F.col("entry").try_cast("bigint").alias("topping_id"))
        .agg(
            F.count_if("excluded").alias("times_excluded"),
            F.count_if(~F.col("excluded")).alias("times_added"),
        )
        .where("topping_id is not null")
    )


def daily_order_summary(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per order day: lines, orders, customers, delivered and cancelled orders.

    Lines are first collapsed to one row per (day, order) and only then joined
    to the order's delivery status, so the join carries orders, not lines.
    An order whose lines fall on two days counts on both.
    """
    lines = customer_orders.withColumn("order_date", F.to_date("order_time"))
    per_order = lines.groupBy("order_date", "order_id").agg(F.count("*").alias("lines"))
    status = runner_rows_once(runner_orders).select(
        "order_id",
        is_delivered("pickup_time").alias("_delivered"),
        is_cancelled("pickup_time").alias("_cancelled"),
    )
    by_day = (
        per_order.join(status, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("orders"),
            F.count_if(F.coalesce("_delivered", F.lit(False))).alias("delivered_orders"),
            F.count_if(F.coalesce("_cancelled", F.lit(False))).alias("cancelled_orders"),
        )
    )
    customers = lines.groupBy("order_date").agg(F.count_distinct("customer_id").alias("customers"))
    return by_day.join(customers, "order_date").select(
        "order_date", "lines", "orders", "customers", "delivered_orders", "cancelled_orders"
    )


def order_lines_clean(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One tidy row per order line: pizza name and real presence of changes."""
    return customer_orders.join(pizza_names, "pizza_id", "left").select(
        "order_id",
        "customer_id",
        "pizza_id",
        "pizza_name",
        present("exclusions").alias("has_exclusions"),
        present("extras").alias("has_extras"),
        "order_time",
    )


def orphan_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders found in only one of the two tables, with the side that lacks them.

    Both id sets are de-duplicated by hash on ``order_id``, and the outer join
    reuses that partitioning.
    """
    lines = customer_orders.select("order_id").distinct().withColumn("_in_lines", F.lit(True))
    runs = runner_orders.select("order_id").distinct().withColumn("_in_runs", F.lit(True))
    return (
        lines.join(runs, "order_id", "full_outer")
        .where(F.col("_in_lines").isNull() | F.col("_in_runs").isNull())
        .select(
            "order_id",
            F.when(F.col("_in_lines").isNull(), F.lit("no_lines"))
            .otherwise(F.lit("no_runner_row"))
            .alias("problem"),
        )
    )


# Runners: read the inputs from a tables folder and run one analysis.


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, names)


def run_items_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_ordered(*_read(spark, tables_dir, "customer_orders"))


def run_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_orders(*_read(spark, tables_dir, "customer_orders"))


def run_deliveries_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries_by_runner(*_read(spark, tables_dir, "runner_orders"))


def run_delivered_items_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_items_by_type(
        *_read(spark, tables_dir, "customer_orders", "runner_orders", "pizza_names")
    )


def run_items_by_customer_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_by_customer_and_type(*_read(spark, tables_dir, "customer_orders", "pizza_names"))


def run_largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_delivered_order(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_item_changes_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_changes_by_customer(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_item_changes_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_changes_by_customer(
        *_read(spark, tables_dir, "customer_orders", "runner_orders"), require="any"
    )


def run_items_with_both_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_with_both_changes(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_topping_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topping_change_counts(*_read(spark, tables_dir, "customer_orders"))


def run_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_hour(*_read(spark, tables_dir, "customer_orders"))


def run_volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_weekday(*_read(spark, tables_dir, "customer_orders"))


def run_hour_weekday_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_weekday_volume(*_read(spark, tables_dir, "customer_orders"))


def run_daily_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_order_summary(*_read(spark, tables_dir, "customer_orders", "runner_orders"))


def run_order_lines_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines_clean(*_read(spark, tables_dir, "customer_orders", "pizza_names"))


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_orders(*_read(spark, tables_dir, "customer_orders", "runner_orders"))
