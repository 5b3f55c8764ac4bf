"""Restaurant loyalty analyses over ``purchases``, ``menu`` and ``members``.

``purchases`` has bag semantics: identical rows are repeat purchases and are
all counted.  Customer ids are compared exactly as stored.  A *priced* row is
a purchase whose ``product_id`` is on the menu; rows with null or unknown
products drop out of the priced analyses.

Scale notes.  One customer id (anonymous walk-in sales) can hold a large
share of all rows, so per-customer work is written as aggregations that
combine map-side, and rows are collapsed to one per customer and day before
they are joined to ``members`` or ranked.  A customer's day count is bounded
by the calendar, not by the data volume.  The menu is a small dimension that
Spark broadcasts on its measured size; ``members`` grows with customers and
is left to Spark's size-based and adaptive join selection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions import money, month_range, month_start
from patronage.operators import (
    approx_distinct,
    events_relative_to,
    first_per_key,
    top_k,
)
from patronage.sources import read_tables

BONUS_ITEM = "Crème brûlée tart"
POINTS_RATE = 10
POINTS_MULTIPLIER = 2
PROMO_MONTH = "2021-01-01"
PROMO_DAYS = 7
TOP_PRODUCTS = 10
WALK_IN = "WALK-IN"  # the customer id of anonymous sales


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id")


def _menu_places(menu: DataFrame) -> DataFrame:
    """The menu with the ``place`` of each name in the alphabet (null: no name).

    Places sort and group purchases like the names do, but Spark hashes and shuffles numbers
    where it would sort and shuffle text.
    """
    place = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("product_name")))
    return menu.select(
        "product_id", "product_name", "price", F.when(F.col("product_name").isNotNull(), place).alias("place")
    )


def _with_names(rows: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """``rows`` with the name that stands for their ``place``, instead of it."""
    names = places.groupBy("place").agg(F.min("product_name").alias(name))
    return rows.join(names, "place", "left").drop("place")


def _points_factor(bonus_item: str, rate: int, multiplier: int):
    return F.when(F.col("product_name") == F.lit(bonus_item), F.lit(rate * multiplier)).otherwise(
        F.lit(rate)
    )


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spent per customer on priced rows, largest first."""
    return (
        priced(purchases, menu)
        .groupBy("customer_id")
        .agg(money(F.sum("price")).alias("total_spent"))
        .orderBy(F.desc("total_spent"))
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-null purchase days per customer, most first."""
    return (
        purchases.groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("total_visits"))
        .orderBy(F.desc("total_visits"))
    )


def first_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's first item by date; ties to the smallest name, null dates last."""
    rows = priced(purchases, menu)
    return first_per_key(
        rows,
        ["customer_id"],
        [F.col("order_date").isNull(), F.col("order_date"), F.col("product_name")],
        {"product_name": "product_name", "first_order_date": "order_date"},
    )


def top_item_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Finds the overall best seller, then counts its purchases per customer."""
    counts = priced(purchases, menu).groupBy("product_id", "product_name").agg(
        F.count("*").alias("times")
    )
    best = top_k(counts, [F.desc("times"), F.asc("product_id")], 1).select(
        "product_id", "product_name"
    )
    # `best` holds one row, so broadcasting it is bounded whatever the data size.
    return (
        purchases.join(F.broadcast(best), "product_id")
        .groupBy("customer_id", "product_name")
        .agg(F.count("*").alias("times_bought"))
        .orderBy(F.desc("times_bought"))
    )


def favorite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item name; ties to the smallest name."""
    places = _menu_places(menu)
    # Places stand in for the names until each customer has one row left.
    rows = priced(purchases, places.withColumn("product_name", F.col("place")))
    counts = rows.groupBy("customer_id", "product_name").agg(F.count("*").alias("n"))
    favorites = first_per_key(
        counts,
        ["customer_id"],
        [-F.col("n"), F.col("product_name")],
        {"place": "product_name", "times_purchased": "n"},
    )
    return _with_names(favorites, places, "product_name").select("customer_id", "product_name", "times_purchased")


def customer_days(purchases: DataFrame, menu: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    """One row per customer and purchase day, which most analyses here can be computed from.

    ``items``, ``spent``, ``bonus_spent`` and ``first_name`` (the smallest item name)
    cover products on the menu; a day with none has 0 items.  ``purchases`` counts all.
    Rows without a date form a day of their own.
    """
    places = _menu_places(menu)
    is_bonus = F.col("product_name") == F.lit(bonus_item)
    bonus_price = F.when(is_bonus, F.col("price")).alias("bonus_price")
    days = (
        purchases.join(places.select("*", bonus_price), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("product_name").alias("items"),
            F.sum("price").alias("spent"),
            F.sum("bonus_price").alias("bonus_spent"),
            F.min("place").alias("place"),
            F.count("*").alias("purchases"),
        )
    )
    return _with_names(days, places, "first_name")


def member_days(days: DataFrame, members: DataFrame) -> DataFrame:
    """Days of customers with the customer's ``join_date`` and, from then on, the day's ``ranking``.

    ``days`` has one row per customer and day with its number of ``purchases``.  The rank
    of a day is one plus the member's purchases on earlier days.  All days of a customer end up
    in one partition, so once written they are summed per customer where they lie.
    """
    joined = F.col("order_date") >= F.col("join_date")
    ranking = _rank_of_day(F.when(joined, F.col("purchases")))
    return (
        days.repartition("customer_id")
        .join(members.select("customer_id", "join_date"), "customer_id", "left")
        .withColumn("ranking", F.when(joined, ranking))
    )


def _rank_of_day(purchases: Column) -> Column:
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (F.coalesce(F.sum(purchases).over(earlier), F.lit(0)) + 1).cast("int")


def spend_of_days(days: DataFrame) -> DataFrame:
    """:func:`customer_spend` from :func:`customer_days`."""
    totals = days.where("items > 0").groupBy("customer_id").agg(money(F.sum("spent")).alias("total_spent"))
    return totals.orderBy(F.desc("total_spent"))


def visits_of_days(days: DataFrame) -> DataFrame:
    """:func:`customer_visit_days` from :func:`customer_days`."""
    visits = days.groupBy("customer_id").agg(F.count("order_date").alias("total_visits"))
    return visits.orderBy(F.desc("total_visits"))


def first_item_of_days(days: DataFrame) -> DataFrame:
    """:func:`first_item` from :func:`customer_days`."""
    return first_per_key(
        days.where("items > 0"),
        ["customer_id"],
        [F.col("order_date").isNull(), F.col("order_date")],
        {"product_name": "first_name", "first_order_date": "order_date"},
    )


def points_of_days(days: DataFrame, rate: int = POINTS_RATE, multiplier: int = POINTS_MULTIPLIER) -> DataFrame:
    """:func:`loyalty_points` from :func:`customer_days`."""
    extra = F.coalesce("bonus_spent", F.lit(0)) * (multiplier - 1)
    return (
        days.where("items > 0")
        .groupBy("customer_id")
        .agg(money(F.sum((F.col("spent") + extra) * rate)).alias("points"))
    )


def first_item_after_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Each member's earliest item on or after the join day; ties to the smallest name."""
    return first_after_joining_of_days(customer_days(purchases, menu), members, inclusive)


def first_after_joining_of_days(
    days: DataFrame, members: DataFrame | None = None, inclusive: bool = True
) -> DataFrame:
    """:func:`first_item_after_joining` from :func:`customer_days`, or :func:`member_days` alone."""
    days = events_relative_to(
        days.where("items > 0"),
        members,
        "customer_id",
        "order_date",
        "join_date",
        "after",
        inclusive,
    )
    return first_per_key(
        days,
        ["customer_id"],
        [F.col("order_date"), F.col("first_name")],
        {"product_name": "first_name", "purchase_date": "order_date"},
    )


def last_item_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Each member's latest item up to the join day (inclusive by default)."""
    return last_before_joining_of_days(customer_days(purchases, menu), members, inclusive)


def last_before_joining_of_days(
    days: DataFrame, members: DataFrame | None = None, inclusive: bool = True
) -> DataFrame:
    """:func:`last_item_before_joining` from :func:`customer_days`, or :func:`member_days` alone."""
    days = events_relative_to(
        days.where("items > 0"),
        members,
        "customer_id",
        "order_date",
        "join_date",
        "before",
        inclusive,
    )
    return first_per_key(
        days,
        ["customer_id"],
        [-F.unix_date(F.col("order_date")), F.col("first_name")],
        {"product_name": "first_name", "purchase_date": "order_date"},
    )


def spend_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, inclusive: bool = True
) -> DataFrame:
    """Items bought and amount spent per member up to the join day."""
    return spend_before_joining_of_days(customer_days(purchases, menu), members, inclusive)


def spend_before_joining_of_days(
    days: DataFrame, members: DataFrame | None = None, inclusive: bool = True
) -> DataFrame:
    """:func:`spend_before_joining` from :func:`customer_days`, or :func:`member_days` alone."""
    before = events_relative_to(
        days.where("items > 0"), members, "customer_id", "order_date", "join_date", "before", inclusive
    )
    return before.groupBy("customer_id").agg(
        F.sum("items").alias("items_bought"), money(F.sum("spent")).alias("total_spent")
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_item: str = BONUS_ITEM,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """Points per customer: ``rate`` per unit of price, times ``multiplier`` on the bonus item."""
    return (
        priced(purchases, menu)
        .groupBy("customer_id")
        .agg(
            money(F.sum(F.col("price") * _points_factor(bonus_item, rate, multiplier))).alias(
                "points"
            )
        )
    )


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    month: str | dt.date = PROMO_MONTH,
    promo_days: int = PROMO_DAYS,
    bonus_item: str = BONUS_ITEM,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """Members' points in one month; every item earns double in the first days after joining.

    Pre-join purchases in the month count at the normal rates; the bonus item
    and the promotion never stack.
    """
    days = customer_days(purchases, menu, bonus_item)
    return promo_points_of_days(days, members, month, promo_days, rate, multiplier)


def promo_points_of_days(
    days: DataFrame,
    members: DataFrame | None = None,
    month: str | dt.date = PROMO_MONTH,
    promo_days: int = PROMO_DAYS,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """:func:`promo_points` from :func:`customer_days`, or :func:`member_days` alone."""
    lo, hi = month_range(month)
    in_promo = (F.col("order_date") >= F.col("join_date")) & (
        F.col("order_date") <= F.date_add(F.col("join_date"), promo_days - 1)
    )
    doubled = F.when(in_promo, F.col("spent")).otherwise(F.coalesce("bonus_spent", F.lit(0)))
    days = days.where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)) & (F.col("items") > 0))
    if members is not None:
        days = days.join(members.select("customer_id", "join_date"), "customer_id")
    return (
        days.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(money(F.sum((F.col("spent") + doubled * (multiplier - 1)) * rate)).alias("points"))
        .orderBy(F.desc("points"))
    )


def _flag_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    # Walk-in sales share one customer id; adaptive execution splits its partition.
    with_members = purchases.join(members.select("customer_id", "join_date"), "customer_id", "left")
    flagged = with_members.join(
        menu.select("product_id", "product_name", "price"), "product_id", "left"
    )
    return flagged.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("member"),
    )


def purchases_with_membership(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with its menu name and price, flagged 'Y' from the join day on."""
    return _by_customer(_flag_membership(purchases, menu, members))


def membership_of_ranking(ranked: DataFrame) -> DataFrame:
    """:func:`purchases_with_membership` from :func:`member_purchase_ranking`."""
    return _by_customer(ranked.drop("ranking"))


def _by_customer(flagged: DataFrame) -> DataFrame:
    return flagged.orderBy(
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("order_date"),
        F.desc_nulls_last("price"),
    )


def member_purchase_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase flagged by membership; member purchases ranked by date (1, 1, 3).

    The rank of a date is one plus the member purchases on earlier days, summed
    over one row per member and day.  Only days from the join day on have a rank,
    so a purchase counts as a member's exactly when its day has one.
    """
    days = (
        purchases.groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("n"))
        .join(members.select("customer_id", "join_date"), "customer_id")
        .where(F.col("order_date") >= F.col("join_date"))
    )
    days = days.select("customer_id", "order_date", _rank_of_day(F.col("n")).alias("ranking"))
    return ranking_of_days(days, purchases, menu)


def ranking_of_days(days: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """:func:`member_purchase_ranking` from :func:`member_days`."""
    ranks = days.where(F.col("ranking").isNotNull()).select("customer_id", "order_date", "ranking")
    return (
        purchases.join(ranks, ["customer_id", "order_date"], "left")
        .join(menu.select("product_id", "product_name", "price"), "product_id", "left")
        .select(
            "customer_id",
            "order_date",
            "product_name",
            "price",
            F.when(F.col("ranking").isNotNull(), "Y").otherwise("N").alias("member"),
            "ranking",
        )
    )


def customer_loyalty_profile(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_item: str = BONUS_ITEM,
    rate: int = POINTS_RATE,
    multiplier: int = POINTS_MULTIPLIER,
) -> DataFrame:
    """One row per purchasing customer: spend, visit days, points and membership."""
    lines = purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    stats = lines.groupBy("customer_id").agg(
        money(F.sum("price")).alias("total_spent"),
        F.count_distinct("order_date").alias("visit_days"),
        money(F.sum(F.col("price") * _points_factor(bonus_item, rate, multiplier))).alias("points"),
    )
    marked = members.select("customer_id", "join_date", F.lit(True).alias("_member"))
    return stats.join(marked, "customer_id", "left").select(
        "customer_id",
        "total_spent",
        "visit_days",
        "points",
        F.coalesce(F.col("_member"), F.lit(False)).alias("is_member"),
        "join_date",
    )


def monthly_customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend per customer and calendar month (priced, dated rows)."""
    return (
        priced(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("items"), money(F.sum("price")).alias("spend"))
    )


def product_sales_by_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per menu product and month; same-name products stay apart.

    Units are counted per product id and month before the menu is joined, so
    the join sees one row per product and month.
    """
    units = (
        purchases.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("units"))
    )
    return units.join(menu.select("product_id", "product_name", "price"), "product_id").select(
        "product_id",
        "month_start",
        "product_name",
        "units",
        money(F.col("units") * F.col("price")).alias("revenue"),
    )


def top_products(purchases: DataFrame, menu: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products bought most often; ties to the smaller product id."""
    counts = (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("times_bought"))
        .join(menu.select("product_id", "product_name"), "product_id")
    )
    ranked = top_k(counts, [F.desc("times_bought"), F.asc("product_id")], k, rank_col="rank_no")
    return ranked.select(
        F.col("rank_no").cast("int").alias("rank_no"), "product_id", "product_name", "times_bought"
    )


def member_spend_by_month(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly purchases and spend, split by whether the buyer was a member that day."""
    daily = (
        priced(purchases, menu)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("n"), F.sum("price").alias("spent"))
    )
    flagged = daily.join(members.select("customer_id", "join_date"), "customer_id", "left").select(
        "order_date",
        "n",
        "spent",
        F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("member"),
    )
    return flagged.groupBy(month_start("order_date").alias("month_start"), "member").agg(
        F.sum("n").alias("purchases"), money(F.sum("spent")).alias("spend")
    )


def member_join_lag(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members who bought before joining: first purchase, days until joining, spend before.

    Purchases are collapsed to one row per customer and day before the join to
    ``members``; ``spend_before_join`` counts priced rows strictly before the
    join day (null when all their prices are null).
    """
    lines = purchases.join(menu.select("product_id", "price"), "product_id", "left")
    daily = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("n"), F.sum("price").alias("spent"))
    )
    before = events_relative_to(
        daily, members, "customer_id", "order_date", "join_date", "before", inclusive=False
    )
    return before.groupBy("customer_id", "join_date").agg(
        F.min("order_date").alias("first_purchase"),
        F.sum("n").alias("purchases_before_join"),
        money(F.sum("spent")).alias("spend_before_join"),
    ).select(
        "customer_id",
        "first_purchase",
        "join_date",
        F.datediff("join_date", "first_purchase").alias("days_to_join"),
        "purchases_before_join",
        "spend_before_join",
    )


def label_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with one intake ``reason``: the first problem found, else 'ok'.

    Reasons in order: 'null_date', 'null_product', 'unknown_product', 'ok'.
    """
    known = menu.select("product_id", F.lit(True).alias("_known")).distinct()
    return purchases.join(known, "product_id", "left").select(
        "customer_id",
        "order_date",
        "product_id",
        F.when(F.col("order_date").isNull(), F.lit("null_date"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .otherwise(F.lit("ok"))
        .alias("reason"),
    )


def intake_counts(labeled: DataFrame) -> DataFrame:
    """Rows per intake reason."""
    return labeled.groupBy("reason").agg(F.count("*").alias("rows"))


# Runners: read the inputs from a tables folder and run one analysis.


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, names)


def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend(*_read(spark, tables_dir, "purchases", "menu"))


def run_customer_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_visit_days(*_read(spark, tables_dir, "purchases"))


def run_first_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_item(*_read(spark, tables_dir, "purchases", "menu"))


def run_top_item_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_item_by_customer(*_read(spark, tables_dir, "purchases", "menu"))


def run_favorite_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return favorite_item(*_read(spark, tables_dir, "purchases", "menu"))


def run_first_item_after_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_item_after_joining(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_last_item_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_item_before_joining(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_last_item_before_joining_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_item_before_joining(
        *_read(spark, tables_dir, "purchases", "menu", "members"), inclusive=False
    )


def run_spend_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_before_joining(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_spend_before_joining_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_before_joining(
        *_read(spark, tables_dir, "purchases", "menu", "members"), inclusive=False
    )


def run_loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_points(*_read(spark, tables_dir, "purchases", "menu"))


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_points(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_purchases_with_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_with_membership(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_member_purchase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_purchase_ranking(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_customer_loyalty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_loyalty_profile(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_monthly_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_customer_spend(*_read(spark, tables_dir, "purchases", "menu"))


def run_product_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_sales_by_month(*_read(spark, tables_dir, "purchases", "menu"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(*_read(spark, tables_dir, "purchases", "menu"))


def run_member_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_spend_by_month(*_read(spark, tables_dir, "purchases", "menu", "members"))


def run_purchase_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per intake reason, without writing the clean and quarantine tables."""
    return intake_counts(label_purchases(*_read(spark, tables_dir, "purchases", "menu")))


def buyer_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and the share buying again in each month since.

    Purchases shrink to one row per customer and month before anything else.
    """
    months = (
        purchases.where(F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    buyers = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("buyers"))
    # Everybody bought in their first month.
    size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    tenths = F.expr("(2000 * buyers + cohort_size) div (2 * cohort_size)")  # half up
    return buyers.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        (tenths / F.lit(10).cast("decimal(2,0)")).cast("decimal(4,1)").alias("retention_pct"),
    )


def items_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of products in the same basket, and how much more often than chance (lift).

    A basket is what one customer bought on one day.  It holds every product at
    most once, so its pairs are bounded by the menu however much was bought.
    """
    baskets = (
        purchases.where((F.col("customer_id") != WALK_IN) & F.col("order_date").isNotNull())
        .join(menu.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "order_date")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    later = F.expr("slice(products, at + 2, size(products))")
    pairs = (
        baskets.select("products", F.posexplode("products").alias("at", "product_id_a"))
        .select("product_id_a", F.explode(later).alias("product_id_b"))
        .groupBy("product_id_a", "product_id_b")
        .agg(F.count("*").alias("baskets"))
    )
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    a = single.select(F.col("product").alias("product_id_a"), F.col("n").alias("baskets_a"))
    b = single.select(F.col("product").alias("product_id_b"), F.col("n").alias("baskets_b"))
    total = baskets.agg(F.count("*")).scalar()
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        pairs.join(a, "product_id_a")
        .join(b, "product_id_b")
        .select("product_id_a", "product_id_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
    )


def approx_daily_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buyers per dated purchase day."""
    dated = purchases.where(F.col("order_date").isNotNull())
    return dated.groupBy("order_date").agg(approx_distinct("customer_id").alias("buyers"))


def run_approx_daily_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_buyers(*_read(spark, tables_dir, "purchases"))


def run_buyer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_retention_cohorts(*_read(spark, tables_dir, "purchases"))


def run_items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_bought_together(*_read(spark, tables_dir, "purchases", "menu"))


def run_member_join_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_join_lag(*_read(spark, tables_dir, "purchases", "menu", "members"))
