"""Deliveries that take too long, found while messages from the runners' phones arrive.

What is remembered about an order goes as soon as nothing that may still arrive can change the
outcome, so the state holds the deliveries of the last two hours however long the stream runs.
Time moves on with the messages' arrival: it is the watermark.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from patronage.sources import read_stream
from patronage.streaming.jobs import work_dir_for

LIMIT_MINUTES = 60
ALLOWANCE_MINUTES = 60

#: Orders are watched in this many lanes, each with one state.  A running stream has to keep the number.
LANES = 1024

_MINUTE = 60_000_000  # microseconds
_REPORT = "order_id bigint, runner_id bigint, picked_up_at timestamp_ntz"


def _micros(wall_clock: str) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same clock, whatever the session's time zone."""
    t = F.col(wall_clock)
    minutes = F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * _MINUTE + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def _wall_clock(micros: Column) -> Column:
    day = 1440 * _MINUTE
    seconds = (micros % day).cast("decimal(18,0)") / 1_000_000
    since = F.make_dt_interval((micros / day).cast("int"), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def _watch(limit: int, allowance: int):
    """Pickups that were not ended in time, once that is certain, among the orders of one lane (microseconds)."""

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = {order: (pickups, ends) for order, pickups, ends in json.loads(state.get[0])} if state.exists else {}
        for frame in frames:
            for order, picked, runner, at in zip(*(frame[c].tolist() for c in ("order_id", "picked", "runner_id", "at"))):
                pickups, ends = orders.setdefault(order, ([], []))
                if not picked:
                    ends.append(at)
                elif [runner, at] not in pickups:
                    pickups.append([runner, at])
        now = state.getCurrentWatermarkMs() * 1000
        overdue, held, wake = [], [], []
        for order, (pickups, ends) in orders.items():
            open_pickups = [p for p in pickups if p[1] + limit + allowance >= now]
            for runner, at in pickups:
                if at + limit + allowance < now and not any(at <= end <= at + limit for end in ends):
                    overdue.append((order, runner, at))
            # The pickup that an end belongs to may arrive after it, by the allowance at most.
            ends = [e for e in {*ends} if e + allowance >= now or any(at <= e <= at + limit for _, at in open_pickups)]
            if open_pickups or ends:
                held.append((order, open_pickups, ends))
                wake += [at + limit + allowance for _, at in open_pickups] + [e + allowance for e in ends]
        if held:
            state.update((json.dumps(held),))
            state.setTimeoutTimestamp(max(min(wake), now) // 1000 + 1)
        elif state.exists:
            state.remove()
        if overdue:
            yield pd.DataFrame(overdue, columns=["order_id", "runner_id", "at"])

    return watch


def _append(rows: DataFrame, work: str, name: str, interval: str | None):
    writer = rows.writeStream.format("parquet").option("path", os.path.join(work, name))
    writer = writer.option("checkpointLocation", os.path.join(work, f"checkpoint_{name}"))
    return writer.trigger(**({"processingTime": interval} if interval else {"availableNow": True})).start()


def streaming_overdue_deliveries(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
    limit_minutes: int = LIMIT_MINUTES,
    allowance_minutes: int = ALLOWANCE_MINUTES,
) -> DataFrame:
    """Deliveries not reported as delivered or cancelled within ``limit_minutes`` of their pickup.

    Messages count if they arrive at most ``allowance_minutes`` after what they tell of, and not before
    it; all others go to the side table ``set_aside`` in the work folder.  Both outputs are Spark's own file
    sink, which shows a batch as a whole and writes it once, also after a restart.
    """
    work = work_dir_for(spark, "streaming_overdue_deliveries", tables_dir, work_dir, "delivery_updates")
    limit, allowance = limit_minutes * _MINUTE, allowance_minutes * _MINUTE
    messages = read_stream(spark, tables_dir, "delivery_updates")
    delay = _micros("received_at") - _micros("event_time")
    timely = F.coalesce(delay.between(0, allowance), F.lit(False))
    aside = _append(messages.where(~timely), work, "set_aside", interval)
    # One undivided condition on the time of arrival stays behind the watermark, which all messages move.
    arrived = F.timestamp_micros(_micros("received_at"))
    known = F.col("status").isin("picked_up", "delivered", "cancelled")
    counts = F.when(F.col("arrived").isNotNull(), F.col("timely") & known).otherwise(False)
    overdue = (
        messages.select("*", arrived.alias("arrived"), timely.alias("timely"), _micros("event_time").alias("at"))
        .withWatermark("arrived", "1 millisecond")
        .where(counts)
        .select("order_id", "runner_id", (F.col("status") == "picked_up").alias("picked"), "at", "arrived")
        .withColumn("lane", F.pmod(F.xxhash64("order_id"), F.lit(LANES)))
        .groupBy("lane")
        .applyInPandasWithState(
            _watch(limit, allowance),
            "order_id bigint, runner_id bigint, at bigint",
            "held string",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select("order_id", "runner_id", _wall_clock(F.col("at")).alias("picked_up_at"))
    )
    for query in (_append(overdue, work, "overdue", interval), aside):
        query.awaitTermination()
    try:
        return spark.read.schema(_REPORT).parquet(os.path.join(work, "overdue"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _REPORT)
