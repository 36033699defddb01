"""Operators checked on small rows the tests build, against brute-force expectations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemart.operators.checks import has_repeated_keys
from tidemart.operators.dedup import distinct_unique, keep_first_per_key
from tidemart.operators.guards import guard_max_lengths
from tidemart.operators.keys import with_dense_key
from tidemart.operators.update import update_from, update_stored
from tidemart.plans import analytics, measures, warehouse
from tidemart.sources.lake import Lake


def test_distinct_unique_collapses_copies_and_keeps_nulls(spark):
    rows = [("a", None, 1), ("a", None, 1), ("b", "x", 2), ("b", "x", 2), ("b", "x", 2), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, v string, n int")
    got = sorted(tuple(r) for r in distinct_unique(df, ["k"], "t").collect())
    assert got == [("a", None, 1), ("b", "x", 2), ("c", None, None)]
    assert distinct_unique(df, ["k"], "t").columns == ["k", "v", "n"]


def test_distinct_unique_fails_on_conflicting_versions(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None)], "k string, v string")
    with pytest.raises(Exception, match="conflicting rows for key a"):
        distinct_unique(df, ["k"], "t").collect()
    # A count alone must still run the rule.
    with pytest.raises(Exception, match="conflicting"):
        distinct_unique(df, ["k"], "t").count()


def test_length_guard_counts_code_points(spark):
    df = spark.createDataFrame([("ab",), ("\U0001F600\U0001F600",)], "s string")
    assert guard_max_lengths(df, {"s": 2}, "t").count() == 2
    with pytest.raises(Exception, match="longer than"):
        guard_max_lengths(df, {"s": 1}, "t").count()


def test_keep_first_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "z"), ("a", 2, "y"), ("b", 5, None), ("b", 5, "q")], "k string, v int, t string"
    )
    got = sorted(tuple(r) for r in keep_first_per_key(df, ["k"], [F.col("v").desc(), F.col("t").asc_nulls_first()]).collect())
    assert got == [("a", 2, "y"), ("b", 5, None)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_keys_are_one_to_n_in_key_order(spark, parts):
    ids = [f"id{i:04d}" for i in range(0, 500, 3)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "k string").repartition(parts)
    keyed = with_dense_key(df, ["k"], "key")
    rows = keyed.orderBy("k").collect()
    assert [r["key"] for r in rows] == list(range(1, len(ids) + 1))
    assert keyed.columns == ["key", "k"]


def test_dense_keys_on_empty_input(spark):
    assert with_dense_key(spark.createDataFrame([], "k string"), ["k"], "key").count() == 0


def test_update_from_overwrites_matched_rows_even_with_null(spark):
    target = spark.createDataFrame([("o1", 1, -1), ("o2", 1, -1), ("o3", 1, -1)], "order_id string, n int, c int")
    source = spark.createDataFrame([("o1", 7), ("o2", None)], "order_id string, v int")
    got = sorted(tuple(r) for r in update_from(target, source, ["order_id"], {"c": "v"}).collect())
    assert got == [("o1", 1, 7), ("o2", 1, None), ("o3", 1, -1)]


def test_merge_fact_keeps_keys_and_is_idempotent(spark):
    cols = warehouse.FACT_COLUMNS
    def fact_row(key, oid, item, price):
        return (key, oid, item, 1, 1, 1, "p", "s", dt.datetime(2018, 1, 1), Decimal(price), Decimal("1.00"),
                Decimal(price) + 1, 3, Decimal(price) - 1)
    schema = ("order_item_key bigint, order_id string, order_item_id int, customer_key int, product_key int, seller_key int, "
              "product_id string, seller_id string, shipping_limit_date timestamp_ntz, product_price decimal(18,2), "
              "freight_value decimal(18,2), total_price decimal(18,2), delivery_time_days int, profit_margin decimal(18,2)")
    existing = spark.createDataFrame([fact_row(1, "a", 1, "10.00"), fact_row(2, "b", 1, "20.00")], schema)
    incoming = spark.createDataFrame([fact_row(0, "b", 1, "25.00"), fact_row(0, "c", 1, "30.00"), fact_row(0, "c", 2, "5.00")], schema).drop("order_item_key")
    merged = warehouse.merge_fact(existing, incoming)
    got = {(r["order_id"], r["order_item_id"]): (r["order_item_key"], r["product_price"]) for r in merged.collect()}
    assert got == {("a", 1): (1, Decimal("10.00")), ("b", 1): (2, Decimal("25.00")), ("c", 1): (3, Decimal("30.00")), ("c", 2): (4, Decimal("5.00"))}
    again = warehouse.merge_fact(merged, incoming)
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, merged.select(*cols).collect()))


def test_running_positions_and_moving_mean_match_a_window(spark):
    # Made-up delivery rows: two categories, several purchases per hour and equal timestamps.
    base = dt.datetime(2017, 5, 1)
    rows = []
    for i in range(60):
        cat = "a" if i % 3 else "b"
        ts = base + dt.timedelta(minutes=17 * (i // 2))
        rows.append((cat, f"o{i:03d}", 1 + i % 2, ts, (i * 7) % 11 - 3))
    df = spark.createDataFrame(rows, "product_category_name string, order_id string, order_item_id int, order_purchase_timestamp timestamp_ntz, delivery_time_days int")
    df = df.withColumn("order_delivered_customer_date", F.col("order_purchase_timestamp"))
    got = {(r["order_id"], r["product_category_name"]): r for r in analytics.delivery_analysis(df).collect()}
    # brute force in Python
    by_cat: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        by_cat.setdefault(r[0], []).append(r)

    def trunc_div(a, b):
        q = abs(a) // b
        return q if a >= 0 else -q

    for cat, items in by_cat.items():
        days = [r[4] for r in items]
        n = len(days)
        for i, r in enumerate(items):
            out = got[(r[1], cat)]
            last10 = days[max(0, i - 9): i + 1]
            assert out["rolling_avg_10_deliveries"] == trunc_div(sum(last10), len(last10))
            assert out["rolling_avg_all_previous"] == trunc_div(sum(days[: i + 1]), i + 1)
            assert out["category_avg_delivery_days"] == trunc_div(sum(days), n)
            smaller = sum(1 for d in days if d < r[4])
            assert out["delivery_time_percentile"] == pytest.approx(smaller / (n - 1) if n > 1 else 0.0)


def test_merge_fact_removes_rows_whose_new_version_leaves_the_fact(spark):
    schema = ("order_item_key bigint, order_id string, order_item_id int, customer_key int, product_key int, seller_key int, "
              "product_id string, seller_id string, shipping_limit_date timestamp_ntz, product_price decimal(18,2), "
              "freight_value decimal(18,2), total_price decimal(18,2), delivery_time_days int, profit_margin decimal(18,2)")
    row = (1, "a", 1, 1, 1, 1, "p", "s", dt.datetime(2018, 1, 1), Decimal("1.00"), Decimal("1.00"), Decimal("2.00"), 1, Decimal("0.00"))
    existing = spark.createDataFrame([row, (2, "b", *row[2:])], schema)
    incoming = spark.createDataFrame([], schema).drop("order_item_key")
    batch_keys = spark.createDataFrame([("a", 1)], "order_id string, order_item_id int")
    merged = warehouse.merge_fact(existing, incoming, batch_keys)
    assert [(r["order_id"], r["order_item_key"]) for r in merged.collect()] == [("b", 2)]


def test_stored_update_writes_only_parts_that_change(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    rows = spark.createDataFrame([(1, -1, "a"), (2, -1, "a"), (3, -1, "b"), (4, 7, "c")], "id int, days int, part string")
    lake.commit("core", {"items": lake.write_parts("core", "items", rows, "first", "part"), "whole": lake.write("core", "whole", rows, "first")}, "first")
    before = lake.current_paths("core")["items"]
    source = spark.createDataFrame([(1, 5), (4, 7), (9, 9)], "id int, d int")
    for name in ("items", "whole"):
        updated = update_stored(lake, "core", name, source, ["id"], {"days": "d"})
        assert sorted(tuple(r)[:2] for r in updated.collect()) == [(1, 5), (2, -1), (3, -1), (4, 7)]
    after = lake.current_paths("core")["items"]
    assert {label for label in after if after[label] != before[label]} == {"a"}  # in c the value was right already
    update_stored(lake, "core", "items", source, ["id"], {"days": "d"})
    assert lake.current_paths("core")["items"] == after


def test_stored_ids_take_about_half_their_length(spark, scratch):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id"))  # made up for the test
    path = Lake(spark, scratch).write("core", "orders", ids.coalesce(1), "1")
    assert spark.read.parquet(path).distinct().count() == 20_000
    assert sum(f.stat().st_size for f in Path(path).glob("*.parquet")) < 24 * 20_000


def test_repeated_keys_are_found_by_their_hashes(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "order_id string, order_item_id int")
    assert not has_repeated_keys(rows, ["order_id", "order_item_id"])
    assert has_repeated_keys(rows, ["order_id"])
    assert not has_repeated_keys(rows.limit(0), ["order_id"])


def test_widened_items_give_the_measures_view(spark):
    day = "timestamp_ntz'2018-01-0%d 10:00:00'"
    items = spark.sql(f"select o as order_id, 1 as order_item_id, 'p' as product_id, 's' as seller_id, {day % 1} as shipping_limit_date, 5.00BD as price, 1.50BD as freight_value from values ('a'), ('b') as t(o)")
    orders = spark.sql(f"select 'a' as order_id, {day % 1} as order_purchase_timestamp, {day % 4} as order_delivered_customer_date")
    payments = spark.createDataFrame([("a", 2), ("a", 1)], "order_id string, payment_installments int")
    view = measures.measures_view(items, orders, payments)
    widened = measures.view_of_widened(measures.measures_in_place(items, orders, payments))
    assert widened.columns == view.columns and sorted(widened.collect()) == sorted(view.collect())
    assert {(r.order_id, r.delivery_time_days, r.payment_count) for r in widened.collect()} == {("a", 3, 3), ("b", None, None)}
