"""Customer behaviour on small made-up rows, where the results are known by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemart.plans.behaviour import cohort_retention, cube_of_sales, pairs_in_orders, rfm_scores


def test_pairs_by_hand(spark):
    items = [("o1", "b"), ("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o2", "c"), ("o3", "a"), ("no order", "a"), ("no order", "c")]
    orders = spark.createDataFrame([("o1",), ("o2",), ("o3",), ("o4",)], "order_id string")
    found = pairs_in_orders(spark.createDataFrame(items, "order_id string, product_id string"), orders)
    assert sorted(map(tuple, found.collect())) == [
        ("a", "b", 2, 3, 2, 2 / 3, 1.0, 1.0), ("a", "c", 1, 3, 1, 1 / 3, 1.0, 1.0), ("b", "c", 1, 2, 1, 0.5, 1.0, 1.5)
    ]


def test_a_return_counts_up_to_day_ninety(spark):
    first = dt.datetime(2024, 1, 1, 23, 0)
    rows = []
    for person, days in (("in time", 90), ("late", 91), ("once", None)):
        rows.append((person, f"{person} 1", first, "toys"))
        if days:
            rows.append((person, f"{person} 2", first.replace(hour=1) + dt.timedelta(days=days), None))
    sales = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, product_category_name string")
    found = {r.product_category: tuple(r)[2:5] for r in cohort_retention(sales).where("cohort_month = '2024-01-01'").collect()}
    assert found == {"toys": (3, 1, 0)}


def test_equal_values_share_a_score(spark):
    rows = [(f"p{k}", orders, Decimal(orders), dt.datetime(2024, 1, 1)) for k, orders in enumerate((1, 1, 1, 2))]
    found = rfm_scores(spark.createDataFrame(rows, "customer_unique_id string, order_count long, total_spent decimal(29,2), last_purchase timestamp_ntz")).collect()
    assert sorted((r.order_count, r.frequency_score, r.monetary_score, r.recency_score) for r in found) == [(1, 1, 1, 1)] * 3 + [(2, 4, 4, 1)]


def test_cube_counts_orders_and_customers_once_without_multiplying_ids(spark):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    rows = [
        ("o1", "c1", jan, "toys", "SP", "RJ"), ("o1", "c1", jan, "toys", "SP", "RJ"), ("o1", "c1", jan, None, "SP", "RJ"),
        ("o2", "c1", jan, "toys", "SP", "SP"), ("o3", "c1", feb, "toys", "SP", "RJ"), ("o4", "c2", feb, "toys", "SP", "RJ"),
    ]
    columns = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, product_category_name string, customer_state string, seller_state string"
    cube = cube_of_sales(spark.createDataFrame(rows, columns).selectExpr("*", "cast(2 as decimal(18,2)) as total_price"))
    found = {tuple(str(v) if v else v for v in r[:4]): tuple(r[4:]) for r in cube.collect()}
    assert found[None, None, None, None] == (4, 2, 6, Decimal(12))
    assert found[None, "toys", None, None] == (4, 2, 5, Decimal(10))
    assert found["2024-01-01", None, None, None] == (2, 1, 4, Decimal(8))
    assert found["2024-01-01", None, "SP", "RJ"] == (1, 1, 3, Decimal(6))
    assert found[None, None, None, "RJ"] == (3, 2, 5, Decimal(10))
    assert found[None, "Unknown", "SP", None] == (1, 1, 1, Decimal(2))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("order_id" in line or "customer_id" in line for line in expanded)
