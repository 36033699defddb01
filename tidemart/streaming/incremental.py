"""Reports kept current from item arrivals, changing only what a batch's orders contribute.

Each raw item row is first enriched with fixed reference data by stream-static joins: its order's
purchase date, whether the order, its customer, the product and the seller exist, and the
product's category. ``foreachBatch`` then adds the batch to a log of item versions and compares,
for the orders of the batch, the best version of every item (the one cleaning keeps) before and
after it. The order's old contribution gets a minus sign and its new one a plus sign, per category
(items, money, and whether the order counts for the category) and per purchase day. The summed
changes are added to the previous version of each report, so a late version replaces an earlier
one exactly. Log and reports are written by batch id: a batch replayed after a restart
overwrites its own rows and recomputes the same version.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart import schemas
from tidemart.plans import cleaning
from tidemart.plans.cleaning import CleanTables
from tidemart.session import shared_dir
from tidemart.sources.tables import read_if_written
from tidemart.streaming.upserts import BATCH, ITEM_ORDER, read_stream, start_query

UNKNOWN = "Unknown"

def item_changes(versions: DataFrame, batch_id: int) -> DataFrame:
    """The items of the orders in a batch: as they were before it (``sign`` -1) and as they are after it (1)."""
    orders = versions.where(F.col(BATCH) == batch_id).select("order_id").distinct()
    known = ("purchase_date", "has_order", "in_fact", "category")  # the same for equal versions
    version = F.struct(*[make().alias(name) for name, make in ITEM_ORDER], *known)
    items = versions.join(orders, "order_id", "left_semi").groupBy("order_id", "order_item_id").agg(
        F.min(F.when(F.col(BATCH) < batch_id, version)).alias("before"), F.min(version).alias("after")
    )
    both = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(name).alias("item")) for sign, name in ((-1, "before"), (1, "after"))])
    money = [(F.coalesce(f"change.item.{c}", F.lit(0)) * F.col("change.sign")).cast("decimal(28,2)").alias(c) for c in ("price", "freight_value")]
    return (
        items.select("order_id", F.explode(both).alias("change"))
        .where("change.item IS NOT NULL")
        .select("order_id", "change.sign", *[f"change.item.{c}" for c in known], *money)
    )


class Lookups(NamedTuple):
    """The fixed reference data that item rows are joined to."""

    orders: DataFrame
    products: DataFrame
    sellers: DataFrame


def reference_lookups(static: CleanTables) -> Lookups:
    """The fixed reference data the stream is joined to, prepared once and checkpointed.

    Orders come with their purchase date and whether their customer exists; products with their
    category. Checkpointing to the shared folder means a micro-batch reads these small lookup
    tables instead of cleaning the reference tables again, and survives the loss of executors.
    """
    shared_dir(static.orders.sparkSession)
    customers = static.customers.select("customer_id", F.lit(True).alias("_has_customer"))
    orders = (
        static.orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "purchase_date",
            F.lit(True).alias("has_order"),
            F.coalesce(F.col("_has_customer"), F.lit(False)).alias("_has_customer"),
        )
        .checkpoint(eager=True)
    )
    products = static.products.select(
        "product_id", F.coalesce("product_category_name", F.lit(UNKNOWN)).alias("category"), F.lit(True).alias("_has_product")
    ).checkpoint(eager=True)
    sellers = static.sellers.select("seller_id", F.lit(True).alias("_has_seller")).checkpoint(eager=True)
    return Lookups(orders, products, sellers)


def enriched_items(stream: DataFrame, static: CleanTables | Lookups) -> DataFrame:
    """Raw item rows passing cleaning's required filter, with their order's purchase date, fact
    membership of this version and category (stream-static joins to the prepared lookups)."""
    orders, products, sellers = static if isinstance(static, Lookups) else reference_lookups(static)
    rows = stream.where(cleaning.required_filter(schemas.ORDER_ITEMS))
    joined = rows.join(orders, "order_id", "left").join(products, "product_id", "left").join(sellers, "seller_id", "left")
    in_fact = (
        F.coalesce(F.col("has_order"), F.lit(False))
        & F.coalesce(F.col("_has_customer"), F.lit(False))
        & F.coalesce(F.col("_has_product"), F.lit(False))
        & F.coalesce(F.col("_has_seller"), F.lit(False))
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "purchase_date",
        F.coalesce(F.col("has_order"), F.lit(False)).alias("has_order"),
        in_fact.alias("in_fact"),
        F.coalesce(F.col("category"), F.lit(UNKNOWN)).alias("category"),
    )


REPORT_SCHEMA = "product_category string, order_count bigint, product_count bigint, product_sales decimal(28,2), " \
    "shipping_revenue decimal(28,2), total_sales decimal(28,2)"
DAILY_SCHEMA = "purchase_date date, items_sold bigint, sales decimal(29,2)"


def _versions(log: DataFrame) -> list[int]:
    """The batches that wrote a version, by their files: a version without rows counts too."""
    return [int(v) for file in log.inputFiles() for v in re.findall(f"/{BATCH}=([0-9]+)/", file)]


def _previous(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The report version written by the latest batch before ``batch_id`` (empty if none)."""
    log = read_if_written(spark.read, folder)
    earlier = [v for v in _versions(log) if v < batch_id] if log is not None else []
    if not earlier:
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    return log.where(F.col(BATCH) == max(earlier)).drop(BATCH)


def _apply(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{out_dir}/versions/{BATCH}={batch_id}")
    changes = item_changes(spark.read.parquet(f"{out_dir}/versions"), batch_id).persist()
    by_order = changes.where("in_fact").groupBy("order_id", F.col("category").alias("product_category")).agg(
        (F.max(F.when(F.col("sign") > 0, 1).otherwise(0)) - F.max(F.when(F.col("sign") < 0, 1).otherwise(0))).alias("d_orders"),
        F.sum("sign").alias("d_items"),
        F.sum("price").alias("d_ps"),
        F.sum("freight_value").alias("d_sh"),
    )
    cat = by_order.groupBy("product_category").agg(*[F.sum(c).alias(c) for c in ("d_orders", "d_items", "d_ps", "d_sh")])
    prev = _previous(spark, f"{out_dir}/report", batch_id, REPORT_SCHEMA)
    zero = F.lit(0)
    merged = prev.join(cat, "product_category", "full_outer").select(
        "product_category",
        (F.coalesce("order_count", zero) + F.coalesce("d_orders", zero)).cast("bigint").alias("order_count"),
        (F.coalesce("product_count", zero) + F.coalesce("d_items", zero)).cast("bigint").alias("product_count"),
        (F.coalesce("product_sales", zero) + F.coalesce("d_ps", zero)).cast("decimal(28,2)").alias("product_sales"),
        (F.coalesce("shipping_revenue", zero) + F.coalesce("d_sh", zero)).cast("decimal(28,2)").alias("shipping_revenue"),
    )
    report = merged.where(F.col("product_count") > 0).withColumn(
        "total_sales", (F.col("product_sales") + F.col("shipping_revenue")).cast("decimal(28,2)")
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report/{BATCH}={batch_id}")
    day = changes.where("has_order").groupBy("purchase_date").agg(
        F.sum("sign").alias("d_items"), F.sum(F.col("price") + F.col("freight_value")).alias("d_sales")
    )
    prev_day = _previous(spark, f"{out_dir}/daily", batch_id, DAILY_SCHEMA)
    days = prev_day.join(day, "purchase_date", "full_outer").select(
        "purchase_date",
        (F.coalesce("items_sold", zero) + F.coalesce("d_items", zero)).cast("bigint").alias("items_sold"),
        (F.coalesce("sales", zero) + F.coalesce("d_sales", zero)).cast("decimal(29,2)").alias("sales"),
    )
    days.where(F.col("items_sold") > 0).write.mode("overwrite").parquet(f"{out_dir}/daily/{BATCH}={batch_id}")
    changes.unpersist()


def start_sales_reports(
    spark: SparkSession,
    source_dir: str,
    static: CleanTables | Lookups,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keeps the category sales report and daily item sales current as item rows arrive.

    An application that stops and restarts the stream can pass the ``reference_lookups`` that it made before, so
    orders, customers, products and sellers aren't cleaned again."""
    items = enriched_items(read_stream(spark, source_dir, schemas.ORDER_ITEMS, files_per_batch), static)
    writer = (
        items.writeStream.queryName("sales_reports")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _apply(df, batch_id, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_query(writer, spark, state_partitions)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    log = spark.read.parquet(folder)
    return log.where(F.col(BATCH) == max(_versions(log))).drop(BATCH)


def current_category_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/report").select(
        "product_category", "order_count", "product_count", "product_sales", "shipping_revenue", "total_sales"
    )


def current_daily_item_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, f"{out_dir}/daily").select("purchase_date", "items_sold", "sales")
