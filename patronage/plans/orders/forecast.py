"""Expected orders per day, learned from the days before."""

from __future__ import annotations

import datetime as dt
from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import as_date
from patronage.sources import read_tables, shared_dir

FORECAST_AS_OF = "2020-12-31"
FORECAST_DAYS = 90
#: Waves per year that the seasons are made of.
WAVES = (1, 2)


def _day_features(day: str, since: dt.date) -> dict[str, Column]:
    """Trend, seasons and weekday of a date."""
    years = F.datediff(day, F.lit(since)) / 365.25
    waves = {f"{name}{k}": wave(years * (2 * pi * k)) for k in WAVES for name, wave in (("sin", F.sin), ("cos", F.cos))}
    weekdays = {f"weekday{k}": (F.dayofweek(day) == k).cast("double") for k in range(1, 7)}
    return {"years": years, **waves, **weekdays}


def order_demand_forecast(
    customer_orders: DataFrame, as_of: str | dt.date = FORECAST_AS_OF, days: int = FORECAST_DAYS
) -> DataFrame:
    """Orders on each of the ``days`` after ``as_of``, and the number expected from what came before.

    A linear model of trend, seasons and weekdays is fitted to the number of orders per day up to
    ``as_of``, days without orders included.  The table of days is small however many orders there are.
    """
    day = as_date(as_of)
    spark = customer_orders.sparkSession
    counted = (
        customer_orders.groupBy("order_id")
        .agg(F.to_date(F.min("order_time")).alias("order_date"))
        .where(F.col("order_date") <= F.lit(day + dt.timedelta(days)))
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"))
        .checkpoint()
    )
    first = counted.agg(F.min("order_date")).first()[0] or day
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(min(first, day)), F.lit(day + dt.timedelta(days)))).alias("order_date")
    )
    table = (
        calendar.join(counted, "order_date", "left")
        .select("order_date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
        .withColumns(_day_features("order_date", day))
    )
    features = [c for c in table.columns if c not in ("order_date", "orders")]
    table = VectorAssembler(inputCols=features, outputCol="features").transform(table)
    # A little regularisation keeps short histories from being taken for strong seasons.
    model = LinearRegression(labelCol="orders", solver="normal", regParam=0.01).fit(table.where(F.col("order_date") <= F.lit(day)))
    return (
        model.transform(table.where(F.col("order_date") > F.lit(day)))
        .select("order_date", "orders", F.greatest(F.lit(0.0), "prediction").alias("forecast"))
    )


def run_order_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)  # a local session gets a folder for checkpoints
    return order_demand_forecast(*read_tables(spark, tables_dir, ["customer_orders"]))
