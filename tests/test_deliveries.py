"""Deliveries: any batching gives the same tables, repeats add nothing, and keys stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalise, sql_engine
from tidemart import schemas
from tidemart.plans import deliveries
from tidemart.plans.deliveries import APPEND_LANDED_DELIVERIES_SQL, MERGED_FACT_SQL, append_deliveries, append_landed_deliveries, in_batches, landed_tables
from tidemart.plans.deliveries import merge_deliveries, merge_landed_deliveries
from tidemart.sources.lake import Lake

WAREHOUSE = (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SELLERS)
KEYS = ("order_item_key", "customer_key", "product_key", "seller_key")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_appended_tables_equal_what_landed(spark, data_root, scratch, folder):
    src, root = f"{data_root}/{folder}", f"{scratch}/lake"
    log = append_landed_deliveries(spark, src, root, size=25)
    assert normalise(map(tuple, log.collect())) == normalise(sql_engine(src).execute(APPEND_LANDED_DELIVERIES_SQL).fetchall())
    lake = Lake(spark, root)
    for name, landed in landed_tables(spark, src, *schemas.ALL_TABLES).items():
        assert rows(lake.table("staging", name)) == rows(landed)
    before = lake.current("staging")
    assert rows(append_landed_deliveries(spark, src, root, size=60)) == rows(log)  # once more, in one batch
    assert lake.current("staging") == before


def test_failed_append_leaves_the_tables(spark, data_root, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    landed = landed_tables(spark, f"{data_root}/sf0.001", schemas.ORDERS, schemas.SELLERS)
    first, *_, last = in_batches(landed, 30)
    append_deliveries(lake, first)
    before = lake.current("staging")
    broken = last | {schemas.SELLERS.raw_name: last[schemas.SELLERS.raw_name].withColumn("seller_city", F.raise_error(F.lit("made-up fault")).cast("string"))}
    with pytest.raises(Exception, match="made-up fault"):
        append_deliveries(lake, broken)
    assert lake.current("staging") == before
    append_deliveries(lake, last)
    assert all(rows(lake.table("staging", name)) == rows(landed[name]) for name in landed)


@pytest.mark.parametrize("folder,size", [("sf0.001", 13), ("odd", 40)])
def test_merged_fact_equals_a_full_build(spark, data_root, scratch, folder, size):
    src, lake = f"{data_root}/{folder}", Lake(spark, f"{scratch}/lake")
    landed, keys, members = landed_tables(spark, src, *WAREHOUSE), {}, {}
    for batch in in_batches(landed, size):
        for r in merge_deliveries(lake, batch).collect():
            assert keys.setdefault((r.order_id, r.order_item_id), r.order_item_key) == r.order_item_key
            for member, key in ((r.product_id, r.product_key), (r.seller_id, r.seller_key)):
                assert members.setdefault(member, key) == key
    fact = lake.table("mart", "fact_order_items")
    assert fact.columns == deliveries.warehouse.FACT_COLUMNS
    assert normalise(map(tuple, fact.drop(*KEYS).collect())) == normalise(sql_engine(src).execute(MERGED_FACT_SQL).fetchall())
    assert fact.select("order_item_key").distinct().count() == fact.count()
    customers = lake.table("mart", "dim_customers")
    assert customers.select("customer_key").distinct().count() == customers.select("customer_id").distinct().count() == customers.count()
    orders = lake.table("core", "orders").select("order_id", "customer_id").join(customers, "customer_id")
    assert fact.join(orders, ["order_id", "customer_key"]).count() == fact.count()
    projection = lake.table("core", "item_measures_materialized")
    assert rows(projection) == rows(deliveries.measures.measures_materialized(lake.table("core", "order_items")))

    *_, last = in_batches(landed, 5)
    assert rows(merge_deliveries(lake, last)) == rows(fact)  # once more: nothing changes


def test_a_late_member_admits_its_items(spark, scratch):
    """Made-up rows: the seller arrives after the item, the order changes later, then an old item version comes."""
    lake = Lake(spark, f"{scratch}/lake")
    day = lambda d: F.lit(f"2024-0{d}-01 00:00:00").cast("timestamp_ntz")

    def sent(spec, when, **values):
        columns = {f.name: F.lit(values.get(f.name)).cast(f.dataType) for f in spec.schema.fields}
        return {spec.raw_name: spark.range(1).select(day(when).alias("loaded_at"), *[c.alias(n) for n, c in columns.items()])}

    order = {"order_id": "o", "customer_id": "c", "order_purchase_timestamp": "2024-01-01 10:00:00", "order_estimated_delivery_date": "2024-02-01 00:00:00"}
    item = {"order_id": "o", "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": "5.00"}
    first = sent(schemas.ORDERS, 1, **order) | sent(schemas.ORDER_ITEMS, 1, **item, shipping_limit_date="2024-01-09 00:00:00")
    first |= sent(schemas.CUSTOMERS, 1, customer_id="c", customer_unique_id="u", customer_zip_code_prefix="1", customer_state="X") | sent(schemas.PRODUCTS, 1, product_id="p")
    assert merge_deliveries(lake, first).count() == 0
    second = sent(schemas.SELLERS, 2, seller_id="s", seller_zip_code_prefix="1", seller_state="X")
    assert [(r.product_price, r.delivery_time_days) for r in merge_deliveries(lake, second).collect()] == [(5, None)]
    third = sent(schemas.ORDERS, 3, **order | {"order_delivered_customer_date": "2024-01-05 09:00:00"})
    assert [r.delivery_time_days for r in merge_deliveries(lake, third).collect()] == [4]
    old = sent(schemas.ORDER_ITEMS, 4, **item | {"price": "9.00"}, shipping_limit_date="2024-01-02 00:00:00")
    older = sent(schemas.ORDERS, 1, **order)
    assert [(r.product_price, r.delivery_time_days) for r in merge_deliveries(lake, old | older).collect()] == [(5, 4)]


def test_jobs_over_a_folder(spark, data_root):
    fact = merge_landed_deliveries(spark, f"{data_root}/sf0.001", size=30)
    assert normalise(map(tuple, fact.drop(*KEYS).collect())) == normalise(sql_engine(f"{data_root}/sf0.001").execute(MERGED_FACT_SQL).fetchall())
