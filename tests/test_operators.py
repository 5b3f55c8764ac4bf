"""Column helpers and operators against exact arithmetic and brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from patronage.functions import (
    bucket_label,
    minutes_between,
    parse_km,
    parse_minutes,
    parse_pickup,
    percent_half_up,
    present,
    ratio_round_half_away,
)
from patronage.operators import first_per_key, in_force_at_month_ends, month_index, pair_lag_bands


def test_percent_half_up_is_exact(spark):
    cases = [(23, 80), (1, 3), (2, 3), (1, 8), (0, 5), (5, 5), (1, 0), (123456789, 987654321),
             (28749999, 100000000), (2875, 10000)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select(
        percent_half_up(F.col("n"), F.col("d"), 1, 4).alias("p1"),
        percent_half_up(F.col("n"), F.col("d"), 0, 3).alias("p0"),
    ).collect()
    for (n, d), row in zip(cases, got):
        if d == 0:
            assert row.p1 is None and row.p0 is None
            continue
        exact = Decimal(100 * n) / Decimal(d)
        assert row.p1 == exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert row.p0 == exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP)


def test_ratio_round_half_away_from_zero(spark):
    cases = [(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 2), (-1, 2), (0, 4), (4, 0), (10**15 + 1, 2)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(ratio_round_half_away(F.col("n"), F.col("d"))).collect()]
    expected = []
    for n, d in cases:
        if d == 0:
            expected.append(None)
        else:
            q = (Decimal(n) / Decimal(d)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
            expected.append(int(q))
    assert got == expected


def test_bucket_label_edges(spark):
    days = [-5, 0, 30, 31, 60, 61, 330, 331, 360, 361, 1000]
    df = spark.createDataFrame([(x,) for x in days], "days int")
    got = [r[0] for r in df.select(bucket_label(F.col("days"))).collect()]
    assert got == ["0-30", "0-30", "0-30", "31-60", "31-60", "61-90", "301-330", "331-360",
                   "331-360", None, None]


def test_presence_and_parsers(spark):
    # Made-up raw text in the spellings the tables use, plus malformed forms.
    rows = [(None,), ("null",), ("",), (" 7 ",), ("4",), ("NULL",)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(present("t")).collect()] == [False, False, False, True, True, True]
    km = spark.createDataFrame([(x,) for x in ["12", "12km", "4.5 km", "3km ", "7 KM", "null", ".5", "1.", "1e3"]], "t string")
    assert [r[0] for r in km.select(parse_km("t")).collect()] == [12.0, 12.0, 4.5, 3.0, None, None, None, None, None]
    mins = spark.createDataFrame([(x,) for x in ["30", "30 minutes", "15mins", "20 minute", "9min", "45 Minutes", "null", "99999999999999999999"]], "t string")
    assert [r[0] for r in mins.select(parse_minutes("t")).collect()] == [30, 30, 15, 20, 9, None, None, None]
    pick = spark.createDataFrame([(x,) for x in ["2021-01-01 18:15:34", "2021-1-1 18:15:34", "2021-01-01T18:15:34", "2021-13-01 00:00:00", "null"]], "t string")
    assert [r[0] for r in pick.select(parse_pickup("t")).collect()] == [
        dt.datetime(2021, 1, 1, 18, 15, 34), None, None, None, None
    ]


def test_minutes_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 10, 0, 50), dt.datetime(2021, 1, 1, 10, 2, 10)),
         (dt.datetime(2021, 1, 1, 23, 59, 59), dt.datetime(2021, 1, 2, 0, 0, 0)),
         (dt.datetime(2021, 1, 1, 10, 5, 0), dt.datetime(2021, 1, 1, 10, 1, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [2, 1, -4]


def test_first_per_key_matches_sorting(spark):
    rng = random.Random(7)
    data = [(rng.choice("abc"), rng.choice([None, 1, 2, 3]), rng.choice(["x", "y", "X", " x"])) for _ in range(300)]
    df = spark.createDataFrame(data, "k string, v int, name string")
    got = {r.k: (r.v, r.name) for r in first_per_key(
        df, ["k"], [F.col("v").isNull(), F.col("v"), F.col("name")], {"v": "v", "name": "name"}
    ).collect()}
    for k in "abc":
        group = [(v, n) for kk, v, n in data if kk == k]
        best = min(group, key=lambda t: (t[0] is None, t[0] or 0, t[1].encode()))
        assert got[k] == best


def _brute_bands(pairs_by_customer, width=30, buckets=12):
    out = {}
    for cust, lags in pairs_by_customer.items():
        for lag in lags:
            if lag <= width:
                band = f"0-{width}"
            elif lag <= width * buckets:
                k = (lag - 1) // width
                band = f"{k * width + 1}-{(k + 1) * width}"
            else:
                band = None
            entry = out.setdefault((band, cust), [0, 0])
            entry[0] += 1
            entry[1] += lag
    return out


def test_pair_lag_bands_match_all_pairs(spark):
    rng = random.Random(11)
    base = dt.date(2020, 1, 1)
    trials, annuals = set(), set()
    for cust in range(40):
        for _ in range(rng.randint(0, 6)):
            trials.add((cust, base + dt.timedelta(days=rng.randint(0, 900))))
        for _ in range(rng.randint(0, 6)):
            annuals.add((cust, base + dt.timedelta(days=rng.randint(0, 900))))
    t_df = spark.createDataFrame(sorted(trials), "customer_id long, start_date date")
    a_df = spark.createDataFrame(sorted(annuals), "customer_id long, start_date date")
    got = {(r.band, r.customer_id): [r.pairs, r.lag_days]
           for r in pair_lag_bands(t_df, a_df, "customer_id", "start_date").collect()}
    pairs = {}
    for c, t in trials:
        for c2, a in annuals:
            if c == c2:
                pairs.setdefault(c, []).append((a - t).days)
    assert got == _brute_bands(pairs)


def test_in_force_at_month_ends_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.date(2020, 1, 1)
    periods = []
    for _ in range(200):
        s = base + dt.timedelta(days=rng.randint(0, 500))
        e = None if rng.random() < 0.3 else s + dt.timedelta(days=rng.randint(0, 120))
        periods.append((rng.randint(0, 3), s, e))
    df = spark.createDataFrame(periods, "g int, s date, e date")
    lo, hi = dt.date(2020, 1, 1), dt.date(2021, 5, 31)
    first = F.lit(lo.year * 12 + lo.month - 1)
    last = F.lit(hi.year * 12 + hi.month - 1)
    got = {(r.month_end, r.g): r.in_force for r in in_force_at_month_ends(df, "g", "s", "e", first, last).collect()}
    expected = {}
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        nxt = dt.date(y + m // 12, m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        for g, s, e in periods:
            if s <= end and (e is None or end < e):
                expected[(end, g)] = expected.get((end, g), 0) + 1
        y, m = nxt.year, nxt.month
    assert got == expected
    assert month_index(F.lit(dt.date(2020, 3, 4))) is not None


def test_walk_in_sales_are_split_over_tasks(spark):
    """A third of the purchases share one customer id; adaptive execution splits their partition."""
    from patronage.plans.loyalty.analyses import purchases_with_membership

    rng = random.Random(1)
    rows = [("WALK-IN" if i % 3 == 0 else f"c{i}", dt.date(2021, 1, 1), rng.getrandbits(60)) for i in range(30_000)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "a", None)], "product_id long, product_name string, price decimal(12,2)")
    members = spark.createDataFrame([(f"c{i}", dt.date(2020, 1, 1)) for i in range(9000)], "customer_id string, join_date date")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        found = purchases_with_membership(purchases.repartition(16), menu, members)
        assert len(found.collect()) == len(rows)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
