"""Publishing stages: reruns end in the same tables; a failed stage publishes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemart.plans import deliveries, pipeline, reports, warehouse
from tidemart.sources.lake import Lake
from tidemart.sources.tables import RawTables, read_all


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stages_publish_and_rerun_to_the_same_tables(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    lake = Lake(spark, f"{scratch}/lake")
    raw = read_all(spark, src)
    first = _rows(pipeline.refresh_from_staging(lake, raw))
    fact = _rows(lake.table("mart", "fact_order_items"))
    report = _rows(lake.table("reports", "report_category_sales"))
    second = _rows(pipeline.refresh_from_staging(lake, raw))
    assert first == second
    assert _rows(lake.table("mart", "fact_order_items")) == fact
    assert _rows(lake.table("reports", "report_category_sales")) == report
    assert report == _rows(reports.report_category_sales(spark, src))
    views = {r["view_name"]: r["row_count"] for r in pipeline.publish_window_views(lake).collect()}
    assert views["customer_sales_analysis"] == spark.table("customer_sales_analysis").count()


def test_warehouse_keys_resolve(spark, data_root, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    pipeline.build_clean_layer(lake, read_all(spark, f"{data_root}/sf0.001"))
    pipeline.build_warehouse_layer(lake)
    wh = pipeline.published_warehouse(lake)
    assert all(r["missing_rows"] == 0 for r in warehouse.foreign_key_report(wh).collect())
    keys = [r[0] for r in wh.fact_order_items.select("order_item_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_failed_clean_stage_keeps_previous_tables(spark, data_root, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    raw = read_all(spark, f"{data_root}/sf0.001")
    pipeline.build_clean_layer(lake, raw)
    before = lake.current_paths("core")
    # A made-up second version of an existing order makes the orders table impossible to publish.
    one = raw.orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                           & F.col("order_purchase_timestamp").isNotNull()
                           & F.col("order_estimated_delivery_date").isNotNull()).limit(1)
    conflicting = one.withColumn("order_status", F.lit("made_up_status"))
    broken = RawTables(**{**{k: getattr(raw, k) for k in raw.__dataclass_fields__}, "orders": raw.orders.unionByName(conflicting)})
    with pytest.raises(pipeline.PublishError, match="orders: not published"):
        pipeline.build_clean_layer(lake, broken)
    assert lake.current_paths("core") == before


def test_incremental_merge_keeps_existing_keys(spark, data_root, scratch):
    raw = read_all(spark, f"{data_root}/sf0.001")
    early = F.coalesce(F.col("order_purchase_timestamp") < F.lit("2018-01-01").cast("timestamp_ntz"), F.lit(False))
    first_ids = raw.orders.where(early).select("order_id")
    batch1 = RawTables(**{**{k: getattr(raw, k) for k in raw.__dataclass_fields__},
                          "orders": raw.orders.where(early),
                          "order_items": raw.order_items.join(first_ids, "order_id", "left_semi")})
    lake = Lake(spark, f"{scratch}/lake")
    pipeline.build_clean_layer(lake, batch1)
    pipeline.build_warehouse_layer(lake)
    before = {(r["order_id"], r["order_item_id"]): r["order_item_key"] for r in lake.table("mart", "fact_order_items").collect()}
    merged = deliveries.merge_batch(lake, raw.orders.where(~early), raw.order_items.join(first_ids, "order_id", "left_anti"))
    after = {(r["order_id"], r["order_item_id"]): r["order_item_key"] for r in merged.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)
    full = warehouse.fact_order_items(spark, f"{data_root}/sf0.001").drop("order_item_key")
    assert _rows(merged.drop("order_item_key").select(*full.columns)) == _rows(full)
    again = deliveries.merge_batch(lake, raw.orders.where(~early), raw.order_items.join(first_ids, "order_id", "left_anti"))
    assert _rows(again) == _rows(merged)
