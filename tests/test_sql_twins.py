"""Every job with a SQL statement of its result must return exactly that statement's rows.

Runs on the smallest delivery and on the odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import normalise, sql_engine
from tidemart.plans import analytics, behaviour, cleaning, history, measures, pipeline, quality, reports, warehouse

JOBS = [
    ("clean_orders", cleaning.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    ("clean_customers", cleaning.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    ("clean_products", cleaning.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    ("clean_sellers", cleaning.clean_sellers, cleaning.CLEAN_SELLERS_SQL),
    ("clean_order_items", cleaning.clean_order_items, cleaning.CLEAN_ORDER_ITEMS_SQL),
    ("clean_order_payments", cleaning.clean_order_payments, cleaning.CLEAN_ORDER_PAYMENTS_SQL),
    ("stage_order_reviews", cleaning.stage_order_reviews, cleaning.STAGE_ORDER_REVIEWS_SQL),
    ("clean_order_reviews", cleaning.clean_order_reviews, cleaning.CLEAN_ORDER_REVIEWS_FROM_RAW_SQL),
    ("window_views_publish", pipeline.window_views_publish, pipeline.WINDOW_VIEWS_PUBLISH_SQL),
]
for module in (quality, measures, warehouse, reports, analytics, behaviour, history):
    for attr in sorted(dir(module)):
        job = getattr(module, attr[:-4].lower(), None)
        if attr.endswith("_SQL") and job is not None and list(inspect.signature(job).parameters)[:1] == ["spark"]:
            JOBS.append((attr[:-4].lower(), getattr(module, attr[:-4].lower()), getattr(module, attr)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    src = f"{data_root}/{folder}"
    df = job(spark, src)
    got = normalise(tuple(r) for r in df.collect())
    res = sql_engine(src).execute(sql)
    want = normalise(res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want


def test_reports_sum_to_the_fact_total(spark, data_root):
    src = f"{data_root}/sf0.001"
    fact_total = warehouse.fact_order_items(spark, src).agg({"total_price": "sum"}).collect()[0][0]
    category = reports.report_category_sales(spark, src)
    assert category.agg({"total_sales": "sum"}).collect()[0][0] == fact_total
    for r in category.collect():
        assert r["product_sales"] + r["shipping_revenue"] == r["total_sales"]
    assert reports.report_state_orders(spark, src).agg({"total_sales": "sum"}).collect()[0][0] == fact_total
    assert reports.monthly_category_sales(spark, src).agg({"total_sales": "sum"}).collect()[0][0] == fact_total


def test_report_order(spark, data_root):
    rows = reports.report_category_sales(spark, f"{data_root}/sf0.001").collect()
    totals = [r["total_sales"] for r in rows]
    assert totals == sorted(totals, reverse=True)
    days = [r["avg_delivery_days"] for r in reports.report_seller_delivery(spark, f"{data_root}/sf0.001").collect()]
    assert days == sorted(days)


def test_running_total_ends_at_customer_total(spark, data_root):
    df = analytics.customer_sales_analysis(spark, f"{data_root}/sf0.001")
    last = df.groupBy("customer_id").agg({"purchase_sequence": "max"}).withColumnRenamed("max(purchase_sequence)", "purchase_sequence")
    rows = df.join(last, ["customer_id", "purchase_sequence"]).collect()
    assert rows and all(r["running_total_sales"] == r["customer_total_sales"] for r in rows)


def test_drop_counts_balance(spark, data_root):
    for r in quality.cleaning_drop_counts(spark, f"{data_root}/odd").collect():
        assert r["raw_rows"] == r["dropped_required"] + r["removed_repeats"] + r["clean_rows"]


def test_checks_report_nothing_for_clean_input(spark, data_root):
    src = f"{data_root}/odd"
    assert quality.check_unique_keys(spark, src).count() == 0
    assert all(r["null_count"] == 0 for r in quality.check_not_null(spark, src).collect())
    assert all(r["too_long"] == 0 for r in quality.check_max_length(spark, src).collect())
