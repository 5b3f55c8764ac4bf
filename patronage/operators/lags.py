"""Day lags between every start event and every end event of an entity.

The number of (start, end) pairs of one entity is the product of its start
and end counts, so a busy entity would make a self-join quadratic.  These
operators aggregate over the pairs without producing them:

* the mean lag needs only per-entity counts and day sums, because
  ``sum over pairs (e - s) = n_s * sum(e) - n_e * sum(s)``;
* lags per day band need, for each end day ``e`` and band edge, the number
  and day sum of starts on or before ``e - edge``.  Those prefix counts come
  from one sorted pass (a running sum) over the entity's starts merged with
  its band edges, which is linear in the entity's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.bands import bucket_label
from patronage.functions.numeric import ratio_round_half_away


def _days(df: DataFrame, key: str, date: str) -> DataFrame:
    return df.select(key, F.unix_date(F.col(date)).cast("bigint").alias("_d"))


def pair_lag_totals(starts: DataFrame, ends: DataFrame, key: str, date: str) -> DataFrame:
    """Per entity: ``pairs`` (start-end combinations) and ``lag_days`` (their day sum).

    ``starts`` and ``ends`` hold one row per distinct (key, date).
    """
    s = _days(starts, key, date).groupBy(key).agg(
        F.count("*").alias("n_s"), F.sum("_d").alias("sum_s")
    )
    e = _days(ends, key, date).groupBy(key).agg(
        F.count("*").alias("n_e"), F.sum("_d").alias("sum_e")
    )
    return s.join(e, key).select(
        key,
        (F.col("n_s") * F.col("n_e")).alias("pairs"),
        (F.col("n_s") * F.col("sum_e") - F.col("n_e") * F.col("sum_s")).alias("lag_days"),
    )


def mean_pair_lag(starts: DataFrame, ends: DataFrame, key: str, date: str, alias: str) -> DataFrame:
    """One row: the mean lag over all pairs, rounded half away from zero (null if none)."""
    totals = pair_lag_totals(starts, ends, key, date)
    return totals.agg(
        ratio_round_half_away(F.sum("lag_days"), F.sum("pairs")).alias(alias)
    )


def pair_lag_bands(
    starts: DataFrame,
    ends: DataFrame,
    key: str,
    date: str,
    width: int = 30,
    buckets: int = 12,
) -> DataFrame:
    """Per (band, entity): ``pairs`` and ``lag_days`` of the pairs whose lag falls in the band.

    Bands are upper-inclusive steps of ``width`` days: the first holds every
    lag up to ``width`` (negatives too), and lags above ``width * buckets``
    form a band labelled null.  Only bands with at least one pair appear.
    """
    s = _days(starts, key, date)
    e = _days(ends, key, date)

    # Band edge k (1..buckets) of an end day e is the day e - k*width - 1:
    # a start s lies at or before it exactly when the lag e - s exceeds k*width.
    edges = e.select(
        key,
        F.col("_d").alias("_end"),
        F.explode(F.sequence(F.lit(1), F.lit(buckets))).alias("_k"),
    ).withColumn("_pos", F.col("_end") - F.col("_k") * F.lit(width) - F.lit(1))

    events = s.select(
        key,
        F.col("_d").alias("_pos"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("_end"),
        F.lit(None).cast("int").alias("_k"),
        F.lit(1).cast("bigint").alias("_w"),
        F.col("_d").alias("_sv"),
    ).unionByName(
        edges.select(
            key,
            "_pos",
            F.lit(1).alias("_kind"),
            "_end",
            "_k",
            F.lit(0).cast("bigint").alias("_w"),
            F.lit(0).cast("bigint").alias("_sv"),
        )
    )
    # Starts sort before an edge on the same day, so the running sums at an
    # edge count the starts on or before it.
    running = Window.partitionBy(key).orderBy("_pos", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(key)
    prefixed = (
        events.withColumn("_c", F.sum("_w").over(running))
        .withColumn("_cs", F.sum("_sv").over(running))
        .withColumn("_n", F.sum("_w").over(whole))
        .withColumn("_ns", F.sum("_sv").over(whole))
        .where(F.col("_kind") == 1)
    )
    # Within one end day, band k (1..buckets-1) holds the starts between edge
    # k+1 (exclusive) and edge k; the null band holds those at or before the
    # last edge; band 0 holds those after edge 1.
    per_end = Window.partitionBy(key, "_end").orderBy("_k")
    banded = prefixed.withColumn("_c_next", F.lead("_c").over(per_end)).withColumn(
        "_cs_next", F.lead("_cs").over(per_end)
    )
    inner = F.struct(
        bucket_label(F.col("_k") * width + 1, width, buckets).alias("band"),
        F.when(F.col("_k") < buckets, F.col("_c") - F.col("_c_next"))
        .otherwise(F.col("_c"))
        .alias("_cnt"),
        F.when(F.col("_k") < buckets, F.col("_cs") - F.col("_cs_next"))
        .otherwise(F.col("_cs"))
        .alias("_sum_s"),
    )
    first = F.struct(
        bucket_label(F.lit(0), width, buckets).alias("band"),
        (F.col("_n") - F.col("_c")).alias("_cnt"),
        (F.col("_ns") - F.col("_cs")).alias("_sum_s"),
    )
    # Each edge row yields its own band; edge 1 also yields band 0.  One pass,
    # no union, so the windows above run once.
    rows = banded.select(
        key,
        "_end",
        F.explode(
            F.when(F.col("_k") == 1, F.array(inner, first)).otherwise(F.array(inner))
        ).alias("_b"),
    ).select(key, "_end", "_b.band", "_b._cnt", "_b._sum_s")
    return (
        rows.where(F.col("_cnt") > 0)
        .groupBy("band", key)
        .agg(
            F.sum("_cnt").alias("pairs"),
            F.sum(F.col("_cnt") * F.col("_end") - F.col("_sum_s")).alias("lag_days"),
        )
    )
