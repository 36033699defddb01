"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemart.plans import analytics, cleaning, reports, warehouse


def _within(approx: int, exact: int, rel: float = 0.05) -> bool:
    return abs(approx - exact) <= rel * exact


def test_distinct_count_sketches_within_five_percent(spark, data_root):
    src = f"{data_root}/sf0.01"
    sales = warehouse.sales_rows(cleaning.clean_tables(spark, src))
    exact_cat = {r[0]: r[1] for r in reports.category_sales(sales).select("product_category", "order_count").collect()}
    for r in reports.approx_category_orders(sales).collect():
        assert _within(r["approx_order_count"], exact_cat[r["product_category"]])
    exact_state = {
        r[0]: (r[1], r[2])
        for r in sales.groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id"), F.count_distinct("order_id"))
        .collect()
    }
    for r in reports.approx_state_customers(sales).collect():
        persons, orders = exact_state[r["customer_state"]]
        assert _within(r["approx_persons"], persons) and _within(r["approx_orders"], orders)
    exact_seller = {r[0]: r[1] for r in sales.groupBy("seller_id").agg(F.count_distinct("customer_unique_id")).collect()}
    for r in reports.approx_seller_persons(sales).collect():
        assert _within(r["approx_persons"], exact_seller[r["seller_id"]])


def test_quantile_sketch_rank_error_within_one_percent(spark, data_root):
    src = f"{data_root}/sf0.01"
    rows = analytics.delivered_category_rows(cleaning.clean_tables(spark, src), unknown_category=True)
    days: dict[str, list[int]] = {}
    for r in rows.select("product_category_name", "delivery_time_days").collect():
        days.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_percentiles(rows).collect():
        values = days[r["product_category_name"]]
        n = len(values)
        assert r["delivered_items"] == n
        for q, got in ((0.5, r["approx_median_days"]), (0.9, r["approx_p90_days"])):
            at_most = sum(1 for v in values if v <= got) / n
            below = sum(1 for v in values if v < got) / n
            assert at_most >= q - 0.01 and below <= q + 0.01
