"""The command line runs any (spark, folder) job by name."""

from __future__ import annotations

from tidemart.__main__ import available_queries, main


def test_every_job_is_available_by_name():
    names = available_queries()
    for name in ("clean_orders", "report_category_sales", "customer_sales_analysis", "warehouse_build", "orphan_rows_report"):
        assert name in names


def test_query_writes_parquet(spark, data_root, scratch):
    main(["query", "order_status_funnel", f"{data_root}/sf0.001", "--out", f"{scratch}/funnel"])
    rows = spark.read.parquet(f"{scratch}/funnel").collect()
    assert sum(r["order_count"] for r in rows) == spark.read.parquet(f"{data_root}/sf0.001/shop_orders.parquet").dropna(
        subset=["order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"]
    ).dropDuplicates().count()
