"""Streaming upserts: late versions win, batching and restarts do not change the result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemart import schemas
from tidemart.plans import cleaning
from tidemart.streaming import upserts


def _items(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS.schema)


def _drain(query):
    query.awaitTermination()


def test_late_version_replaces_earlier_one_across_a_restart(spark, scratch):
    t1, t2 = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 5)
    first = [
        ("o1", 1, "p1", "s1", t1, Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "p2", "s1", t1, None, Decimal("2.00")),
        ("o2", 1, "p1", None, t1, Decimal("3.00"), Decimal("1.00")),  # missing seller: dropped
    ]
    later = [
        ("o1", 1, "p1", "s1", t2, Decimal("12.00"), Decimal("1.00")),  # later shipping limit wins
        ("o1", 2, "p2", "s1", t1, Decimal("-1.00"), Decimal("2.00")),  # tie: NULL price sorts first, stays
        ("o3", 1, "p3", "s3", t1, Decimal("5.00"), None),
    ]
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _items(spark, first).coalesce(1).write.mode("append").parquet(source)
    _drain(upserts.start_items_upsert(spark, source, out, ckpt, files_per_batch=1))
    _items(spark, later).coalesce(1).write.mode("append").parquet(source)
    _drain(upserts.start_items_upsert(spark, source, out, ckpt, files_per_batch=1))  # restart from checkpoint
    got = sorted(tuple(r) for r in upserts.current_items(spark, out).collect())
    batch = cleaning.clean_order_items_table(_items(spark, first + later))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert ("o1", 1, "p1", "s1", t2, Decimal("12.00"), Decimal("1.00")) in got
    assert ("o1", 2, "p2", "s1", t1, Decimal("0.00"), Decimal("2.00")) in got


def test_rerun_without_new_files_changes_nothing(spark, scratch):
    rows = [("o1", 1, "p1", "s1", dt.datetime(2018, 1, 1), Decimal("1.00"), Decimal("1.00"))]
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _items(spark, rows).write.mode("append").parquet(source)
    _drain(upserts.start_items_upsert(spark, source, out, ckpt))
    before = sorted(tuple(r) for r in upserts.current_items(spark, out).collect())
    _drain(upserts.start_items_upsert(spark, source, out, ckpt))
    assert sorted(tuple(r) for r in upserts.current_items(spark, out).collect()) == before


def test_review_stream_types_keeps_latest_and_quarantines(spark, scratch):
    # Made-up review rows landed as text.
    text = [
        ("r1", "o1", " 4", "t", "m", "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("r1", "o1", "5", None, "  ", "2018-01-03 00:00:00", None),
        ("r2", "o2", "x", None, None, "n/a", None),
    ]
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    spark.createDataFrame(text, schemas.ORDER_REVIEWS.schema).write.mode("append").parquet(source)
    for q in upserts.start_review_ingest(spark, source, out, ckpt):
        _drain(q)
    got = [tuple(r) for r in upserts.current_reviews(spark, out).collect()]
    assert got == [("r1", "o1", 5, None, None, dt.datetime(2018, 1, 3), None)]
    rejects = sorted(tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == [("r2", "review_creation_date", "n/a"), ("r2", "review_score", "x")]


def test_snapshots_do_not_change_the_table(spark, scratch):
    t0 = dt.datetime(2018, 3, 1)
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    all_rows = []
    for i in range(5):
        rows = [(f"o{j}", 1, "p", "s", t0 + dt.timedelta(days=i * (j % 2)), Decimal(f"{i}.00"), Decimal("1.00")) for j in range(4)]
        all_rows += rows
        _items(spark, rows).coalesce(1).write.mode("append").parquet(source)
    _drain(upserts.start_items_upsert(spark, source, out, ckpt, files_per_batch=1, compact_every=2))
    got = sorted(tuple(r) for r in upserts.current_items(spark, out).collect())
    assert got == sorted(tuple(r) for r in cleaning.clean_order_items_table(_items(spark, all_rows)).collect())
    assert spark.read.parquet(f"{out}/snapshots").select("upto").distinct().count() == 2


def test_incremental_reports_follow_late_versions(spark, scratch):
    from tidemart.plans import reports, warehouse
    from tidemart.streaming import incremental

    t0, t1 = dt.datetime(2018, 2, 1), dt.datetime(2018, 2, 9)
    orders = [("o1", "c1", "delivered", t0, None, None, None, t1), ("o2", "c1", "delivered", t0, None, None, None, t1)]
    static_raw = {
        "orders": spark.createDataFrame(orders, schemas.ORDERS.schema),
        "customers": spark.createDataFrame([("c1", "u1", "01001", "x", "SP")], schemas.CUSTOMERS.schema),
        "products": spark.createDataFrame([("p1", "toys", 1, 1, 1, 1, 1, 1, 1), ("p2", None, 1, 1, 1, 1, 1, 1, 1)], schemas.PRODUCTS.schema),
        "sellers": spark.createDataFrame([("s1", "01001", "x", "SP")], schemas.SELLERS.schema),
    }
    static = cleaning.CleanTables(
        orders=cleaning.clean_orders_table(static_raw["orders"]),
        customers=cleaning.clean_customers_table(static_raw["customers"]),
        products=cleaning.clean_products_table(static_raw["products"]),
        sellers=cleaning.clean_sellers_table(static_raw["sellers"]),
        order_items=None,
        order_payments=None,
        order_reviews=None,
    )
    batches = [
        [("o1", 1, "p1", "s1", t0, Decimal("10.00"), Decimal("1.00")), ("o2", 1, "p1", "s1", t0, Decimal("5.00"), None)],
        # A later version moves o1's item to the unnamed category; an orphan order's item is ignored.
        [("o1", 1, "p2", "s1", t1, Decimal("12.00"), Decimal("2.00")), ("zz", 1, "p1", "s1", t0, Decimal("1.00"), Decimal("1.00"))],
        [("o1", 1, "p1", "s1", t0, Decimal("99.00"), Decimal("9.00"))],  # an older version arriving late loses
    ]
    source, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for rows in batches:
        _items(spark, rows).coalesce(1).write.mode("append").parquet(source)
        query = incremental.start_sales_reports(spark, source, static, out, ckpt, files_per_batch=1)
        _drain(query)
        assert "Pandas" not in query._jsq.explainInternal(False)  # no Python call for each order
    all_items = cleaning.clean_order_items_table(_items(spark, [r for b in batches for r in b]))
    clean = cleaning.CleanTables(**{**static.__dict__, "order_items": all_items})
    want = sorted(tuple(r) for r in reports.category_sales(warehouse.sales_rows(clean)).collect())
    got = sorted(tuple(r) for r in incremental.current_category_sales(spark, out).collect())
    assert got == want
    assert dict((r[0], r[1]) for r in got) == {"Unknown": 1, "toys": 1}
    days = [tuple(r) for r in incremental.current_daily_item_sales(spark, out).collect()]
    assert days == [(dt.date(2018, 2, 1), 2, Decimal("19.00"))]
