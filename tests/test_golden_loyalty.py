"""Loyalty analyses on a small hand-made table with worked-out answers.

The rows cover ties on the first day, a join-day purchase, a meaningful
duplicate, the last and first days around the promotion, a member with no
earlier purchase, a non-member and an unknown product.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from patronage.plans.loyalty import analyses as a
from patronage.sources.schemas import MEMBERS, MENU, PURCHASES


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


SALES = [
    ("u1", d("2021-01-05"), 2),
    ("u1", d("2021-01-05"), 3),
    ("u1", d("2021-01-10"), 1),
    ("u1", d("2021-01-10"), 1),
    ("u1", d("2021-01-16"), 2),
    ("u1", d("2021-01-17"), 3),
    ("u2", d("2021-01-29"), 2),
    ("u2", d("2021-02-01"), 3),
    ("u3", d("2021-01-07"), 1),
    ("u3", d("2021-01-08"), 9),
]


@pytest.fixture(scope="module")
def tables(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal("10")), (2, "soup", Decimal("4")), (3, "rice", Decimal("6"))], MENU
    )
    members = spark.createDataFrame([("u1", d("2021-01-10")), ("u2", d("2021-01-28"))], MEMBERS)
    sales = spark.createDataFrame(SALES, PURCHASES)
    return sales, menu, members


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_spend(tables):
    sales, menu, _ = tables
    assert rows(a.customer_spend(sales, menu)) == [
        ("u1", Decimal("40.00")),
        ("u2", Decimal("10.00")),
        ("u3", Decimal("10.00")),
    ]


def test_customer_visit_days(tables):
    sales, _, _ = tables
    assert rows(a.customer_visit_days(sales)) == [("u1", 4), ("u2", 2), ("u3", 2)]


def test_first_item_breaks_ties_by_smallest_name(tables):
    sales, menu, _ = tables
    assert rows(a.first_item(sales, menu)) == [
        ("u1", "rice", d("2021-01-05")),
        ("u2", "soup", d("2021-01-29")),
        ("u3", "sushi", d("2021-01-07")),
    ]


def test_top_item_three_way_tie_goes_to_smallest_id(tables):
    sales, menu, _ = tables
    assert rows(a.top_item_by_customer(sales, menu)) == [("u1", "sushi", 2), ("u3", "sushi", 1)]


def test_favorite_item(tables):
    sales, menu, _ = tables
    assert rows(a.favorite_item(sales, menu)) == [
        ("u1", "rice", 2),
        ("u2", "rice", 1),
        ("u3", "sushi", 1),
    ]


def test_first_item_after_joining_counts_the_join_day(tables):
    sales, menu, members = tables
    assert rows(a.first_item_after_joining(sales, menu, members)) == [
        ("u1", "sushi", d("2021-01-10")),
        ("u2", "soup", d("2021-01-29")),
    ]


def test_last_item_before_joining_inclusive_and_strict(tables):
    sales, menu, members = tables
    assert rows(a.last_item_before_joining(sales, menu, members)) == [
        ("u1", "sushi", d("2021-01-10"))
    ]
    assert rows(a.last_item_before_joining(sales, menu, members, inclusive=False)) == [
        ("u1", "rice", d("2021-01-05"))
    ]


def test_spend_before_joining_inclusive_and_strict(tables):
    sales, menu, members = tables
    assert rows(a.spend_before_joining(sales, menu, members)) == [("u1", 4, Decimal("30.00"))]
    assert rows(a.spend_before_joining(sales, menu, members, inclusive=False)) == [
        ("u1", 2, Decimal("10.00"))
    ]


def test_loyalty_points(tables):
    sales, menu, _ = tables
    assert rows(a.loyalty_points(sales, menu, bonus_item="sushi")) == [
        ("u1", Decimal("600.00")),
        ("u2", Decimal("100.00")),
        ("u3", Decimal("200.00")),
    ]


def test_promo_points_month_and_first_week(tables):
    sales, menu, members = tables
    out = a.promo_points(sales, menu, members, month="2021-01-01", bonus_item="sushi")
    assert rows(out) == [("u1", Decimal("640.00")), ("u2", Decimal("80.00"))]


def test_purchases_with_membership_keeps_every_row(tables):
    sales, menu, members = tables
    out = a.purchases_with_membership(sales, menu, members).collect()
    assert len(out) == len(SALES)
    flags = sorted((r.customer_id, r.order_date, r.product_name or "", r.member) for r in out)
    expected = sorted(
        (c, o, {1: "sushi", 2: "soup", 3: "rice"}.get(p, ""), m)
        for (c, o, p), m in zip(SALES, "NNYYYYYYNN")
    )
    assert flags == expected
    unknown = [r for r in out if r.customer_id == "u3" and r.order_date == d("2021-01-08")][0]
    assert unknown.product_name is None and unknown.price is None


def test_purchases_with_membership_is_sorted(tables):
    sales, menu, members = tables
    out = [(r.customer_id, r.order_date) for r in a.purchases_with_membership(sales, menu, members).collect()]
    assert out == sorted(out)


def test_item_names_may_be_missing_or_shared(spark):
    """Products without a name count as none, and products of one name count together."""
    menu = spark.createDataFrame(
        [(1, "tea", Decimal("2")), (2, "tea", Decimal("3")), (3, None, Decimal("5")), (4, "Tea", None), (5, "été", Decimal("1"))], MENU
    )
    bought = [("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 3), ("b", 5), ("c", 5), ("c", 4), ("d", 9), (None, 5), ("e", 3), ("e", 1)]
    first = d("2021-01-05")
    sales = spark.createDataFrame([(c, first, p) for c, p in bought] + [("a", None, 5)], PURCHASES)
    favorites = {r[0]: (r[1], r[2]) for r in a.favorite_item(sales, menu).collect()}
    assert favorites == {"a": ("tea", 2), "b": (None, 2), "c": ("Tea", 1), None: ("été", 1), "e": (None, 1)}
    days = {(r["customer_id"], r["order_date"]): r for r in a.customer_days(sales, menu, "tea").collect()}
    found = {k: (r["items"], r["spent"], r["bonus_spent"], r["first_name"], r["purchases"]) for k, r in days.items()}
    assert found == {
        ("a", first): (2, Decimal(10), Decimal(5), "tea", 3),
        ("a", None): (1, Decimal(1), None, "été", 1),
        ("b", first): (1, Decimal(11), None, "été", 3),
        ("c", first): (2, Decimal(1), None, "Tea", 2),
        ("d", first): (0, None, None, None, 1),
        ("e", first): (1, Decimal(7), Decimal(2), "tea", 2),
        (None, first): (1, Decimal(1), None, "été", 1),
    }


def test_member_purchase_ranking_has_gaps_after_ties(tables):
    sales, menu, members = tables
    out = a.member_purchase_ranking(sales, menu, members).collect()
    got = sorted((r.customer_id, r.order_date, r.product_name or "", r.ranking or 0) for r in out)
    expected = sorted(
        (c, o, {1: "sushi", 2: "soup", 3: "rice"}.get(p, ""), rank)
        for (c, o, p), rank in zip(SALES, [0, 0, 1, 1, 3, 4, 1, 2, 0, 0])
    )
    assert got == expected


def test_profile_marks_members_and_unpriced_customers(spark, tables):
    sales, menu, members = tables
    extra = spark.createDataFrame([("u4", None, 9), ("u4", None, None)], PURCHASES)
    out = {r.customer_id: r for r in a.customer_loyalty_profile(sales.unionByName(extra), menu, members, bonus_item="sushi").collect()}
    assert out["u1"].is_member and out["u1"].join_date == d("2021-01-10")
    assert out["u1"].points == Decimal("600.00") and out["u1"].visit_days == 4
    assert not out["u3"].is_member and out["u3"].join_date is None
    assert out["u4"].total_spent is None and out["u4"].points is None and out["u4"].visit_days == 0


def test_null_prices_add_nothing_and_only_null_gives_null(spark):
    menu = spark.createDataFrame([(1, "a", None), (2, "b", Decimal("2"))], MENU)
    sales = spark.createDataFrame(
        [("x", d("2021-01-01"), 1), ("y", d("2021-01-01"), 1), ("y", d("2021-01-02"), 2)], PURCHASES
    )
    assert rows(a.customer_spend(sales, menu)) == [("x", None), ("y", Decimal("2.00"))]


def test_customer_ids_compare_exactly(spark, tables):
    _, menu, members = tables
    # Made-up variants of a member id: other case and a trailing space.
    sales = spark.createDataFrame(
        [("U1", d("2021-01-12"), 1), ("u1 ", d("2021-01-12"), 1), ("u1", d("2021-01-12"), 1)],
        PURCHASES,
    )
    assert [r.customer_id for r in a.first_item_after_joining(sales, menu, members).collect()] == ["u1"]
    assert len(a.customer_spend(sales, menu).collect()) == 3


def test_label_purchases_first_problem_wins(spark, tables):
    _, menu, _ = tables
    sales = spark.createDataFrame(
        [("a", None, None), ("b", d("2021-01-01"), None), ("c", d("2021-01-01"), 9),
         ("d", d("2021-01-01"), 1), ("d", d("2021-01-01"), 1)],
        PURCHASES,
    )
    counts = dict(tuple(r) for r in a.intake_counts(a.label_purchases(sales, menu)).collect())
    assert counts == {"null_date": 1, "null_product": 1, "unknown_product": 1, "ok": 2}


def test_top_products_ranks_and_limits(spark):
    menu = spark.createDataFrame([(i, f"p{i}", Decimal("1")) for i in range(1, 15)], MENU)
    sales = spark.createDataFrame(
        [("c", d("2021-01-01"), i) for i in range(1, 15) for _ in range(i % 4 + 1)], PURCHASES
    )
    out = [tuple(r) for r in a.top_products(sales, menu, k=5).orderBy("rank_no").collect()]
    assert [r[0] for r in out] == [1, 2, 3, 4, 5]
    assert [r[1] for r in out] == [3, 7, 11, 2, 6]


def test_months_products_and_membership(tables):
    """Sums by hand: u1 spends 10 before joining and 30 after, u3's product 9 is not on the menu."""
    sales, menu, members = tables
    jan, feb, money = d("2021-01-01"), d("2021-02-01"), Decimal

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(a.monthly_customer_spend(sales, menu)) == [
        ("u1", jan, 6, money(40)), ("u2", jan, 1, money(4)), ("u2", feb, 1, money(6)), ("u3", jan, 1, money(10))
    ]
    assert rows(a.product_sales_by_month(sales, menu)) == [
        (1, jan, "sushi", 3, money(30)), (2, jan, "soup", 3, money(12)),
        (3, jan, "rice", 2, money(12)), (3, feb, "rice", 1, money(6)),
    ]
    assert rows(a.member_spend_by_month(sales, menu, members)) == [
        (jan, "N", 3, money(20)), (jan, "Y", 5, money(34)), (feb, "Y", 1, money(6))
    ]
    assert rows(a.member_join_lag(sales, menu, members)) == [
        ("u1", d("2021-01-05"), d("2021-01-10"), 5, 2, money(10))
    ]
