"""Stage two: per-item measures, in the four forms the rest of the system reads.

The measures of a clean item:

- ``total_price``  = price + freight_value
- ``profit_margin`` = price - freight_value (an amount that may be negative, not a ratio)
- ``delivery_time_days`` = calendar days from purchase to customer delivery; NULL if undelivered
  or if the item's order is missing
- ``payment_count`` = the sum of installments over the order's payments (repeated on each item);
  NULL for an order without payments

Forms: a named view over the clean tables, a keyed snapshot table with two-decimal money and
audit timestamps, the clean items table widened with ``calc_*`` columns, and a stored single-
table projection. All are one plan each: items left-joined to orders and to payments aggregated
per order (one row per order, so the join cannot multiply items).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.columns import day_diff
from tidemart.functions.money import profit_margin, to_money, total_price
from tidemart.operators.checks import union_all
from tidemart.operators.update import update_from
from tidemart.plans import cleaning
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.sqltext import with_ctes
from tidemart.session import scratch_path
from tidemart.sources.lake import CODEC

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def installments_per_order(payments: DataFrame) -> DataFrame:
    """(order_id, payment_count): sum of installments per order, one row per order with payments."""
    return payments.groupBy("order_id").agg(F.sum("payment_installments").cast("int").alias("payment_count"))


def delivery_days_per_order(orders: DataFrame) -> DataFrame:
    """(order_id, delivery_time_days) for every clean order; NULL where it has no delivery date."""
    return orders.select(
        "order_id", day_diff("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_time_days")
    )


def _with_order_measures(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    return (
        items.select(*ITEM_COLUMNS)
        .join(delivery_days_per_order(orders), "order_id", "left")
        .join(installments_per_order(payments), "order_id", "left")
    )


def measures_view(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every clean item, orphans included, with ``product_price`` and the four measures."""
    return _as_view(_with_order_measures(items, orders, payments))


def view_of_widened(items_table: DataFrame) -> DataFrame:
    """The rows of ``measures_view``, from an items table that ``measures_in_place`` has widened. Orders and
    payments needn't be joined again."""
    order_measures = [F.col("calc_delivery_time_days").alias("delivery_time_days"), F.col("calc_payment_count").alias("payment_count")]
    return _as_view(items_table.select(*ITEM_COLUMNS, *order_measures))


def _as_view(measured: DataFrame) -> DataFrame:
    return measured.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").alias("product_price"),
        "freight_value",
        total_price().alias("total_price"),
        profit_margin().alias("profit_margin"),
        "delivery_time_days",
        "payment_count",
    )


def measures_table(view: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The snapshot form: money stored as decimal(18,2) (failing if it does not fit), audit columns."""
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    return view.select(
        *[c for c in view.columns if c not in ("total_price", "profit_margin", "delivery_time_days", "payment_count")],
        to_money("total_price", "total_price").alias("total_price"),
        to_money("profit_margin", "profit_margin").alias("profit_margin"),
        "delivery_time_days",
        "payment_count",
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def measures_in_place(items_table: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The stored items table widened with ``calc_*`` columns.

    The calculated columns are always derived from the seven item columns, so running this on an
    already widened table gives the same table again.
    """
    return _with_order_measures(items_table, orders, payments).select(
        *ITEM_COLUMNS,
        total_price().alias("calc_total_price"),
        profit_margin().alias("calc_profit_margin"),
        F.col("delivery_time_days").alias("calc_delivery_time_days"),
        F.col("payment_count").alias("calc_payment_count"),
    )


def measures_materialized(items: DataFrame, *keep: str) -> DataFrame:
    """The single-table projection of items with total price and margin; reads nothing else."""
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("price").alias("product_price"),
        "freight_value",
        total_price().alias("calculated_total_price"),
        profit_margin().alias("calculated_profit_margin"),
        *keep,
    )


def set_delivery_days(target: DataFrame, orders: DataFrame) -> DataFrame:
    """Sets ``calc_delivery_time_days`` of items whose order was delivered; others keep their value."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull())
    return update_from(target, delivery_days_per_order(delivered), ["order_id"], {"calc_delivery_time_days": "delivery_time_days"})


def set_payment_counts(target: DataFrame, payments: DataFrame) -> DataFrame:
    """Sets ``calc_payment_count`` from per-order installment sums; orders without payments keep theirs."""
    return update_from(target, installments_per_order(payments), ["order_id"], {"calc_payment_count": "payment_count"})


MEASURE_FORMS = (
    ("View Approach", "item_measures_view"),
    ("New Table Approach", "item_measures_table"),
    ("Existing Table with Calc Columns", "item_measures_in_place"),
    ("Indexed View Approach", "item_measures_materialized"),
)


def measure_counts(forms: dict[str, DataFrame]) -> DataFrame:
    """(Method, RecordCount) for the four forms, which must all equal the clean item count."""
    return union_all(
        [
            forms[name].agg(F.count(F.lit(1)).alias("RecordCount")).select(F.lit(label).alias("Method"), "RecordCount")
            for label, name in MEASURE_FORMS
        ]
    )


def order_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order in either table: item count and total, payments total, and their difference.

    Both sides are aggregated to one row per order before a full outer join on order_id.
    """
    item_side = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(total_price()).alias("items_total")
    )
    pay_side = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    joined = item_side.join(pay_side, "order_id", "full_outer")
    return joined.select(
        "order_id",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        "items_total",
        "payments_total",
        (F.col("payments_total") - F.col("items_total")).alias("difference"),
    )


def payment_types(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("total_value"),
        F.sum("payment_installments").cast("bigint").alias("total_installments"),
    )


LOOKUP_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "product_price",
    "freight_value",
    "total_price",
    "profit_margin",
    "delivery_time_days",
    "payment_count",
]


def write_lookup_layout(table: DataFrame, path: str, files: int | None = None) -> None:
    """Writes the snapshot for key lookups.

    Each file holds a range of sellers and, within a large seller, of its products and orders, so a lookup by
    seller skips the other files by their min/max statistics. A product has few sellers; its bloom filters, and
    those of order_id, skip files that lack it. Rows are sorted by (order_id, order_item_id) within each file.
    """
    keys = ["seller_id", "product_id", "order_id"]
    ranged = table.repartitionByRange(files, *keys) if files else table.repartitionByRange(*keys)
    (
        ranged.sortWithinPartitions("order_id", "order_item_id")
        .write.mode("overwrite")
        .option("compression", CODEC)
        .option("parquet.bloom.filter.enabled#order_id", "true")
        .option("parquet.bloom.filter.enabled#product_id", "true")
        .parquet(path)
    )


# --- jobs -------------------------------------------------------------------------------------------------


def _view(clean: CleanTables) -> DataFrame:
    return measures_view(clean.order_items, clean.orders, clean.order_payments)


def item_measures_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean item with total price, margin, delivery days and the order's installment sum."""
    return _view(cleaning.clean_tables(spark, source_dir))


def item_measures_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed snapshot of the item measures, stamped with this run's start time."""
    return measures_table(_view(cleaning.clean_tables(spark, source_dir)), dt.datetime.now())


def item_measures_in_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean items table widened with four calculated columns."""
    clean = cleaning.clean_tables(spark, source_dir)
    return measures_in_place(clean.order_items, clean.orders, clean.order_payments)


def item_measures_materialized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored projection of items with total price and margin."""
    return measures_materialized(cleaning.clean_order_items(spark, source_dir))


def audit_measure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four measure forms."""
    clean = cleaning.clean_tables(spark, source_dir)
    view = _view(clean)
    return measure_counts(
        {
            "item_measures_view": view,
            "item_measures_table": measures_table(view, dt.datetime.now()),
            "item_measures_in_place": measures_in_place(clean.order_items, clean.orders, clean.order_payments),
            "item_measures_materialized": measures_materialized(clean.order_items),
        }
    )


def order_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: what its items cost against what its payments paid."""
    clean = cleaning.clean_tables(spark, source_dir)
    return order_reconciliation(clean.order_items, clean.order_payments)


def payment_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments per payment type: rows, orders, money and installments."""
    return payment_types(cleaning.clean_order_payments(spark, source_dir))


def item_lookup_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the snapshot in lookup layout to a fresh folder under the shared folder; reads it back."""
    table = measures_table(_view(cleaning.clean_tables(spark, source_dir)), dt.datetime.now())
    path = scratch_path(spark, "item_lookup_layout")
    write_lookup_layout(table.select(*LOOKUP_COLUMNS), path)
    return spark.read.parquet(path)


# --- the same results in SQL ----------------------------------------------------------------------------------

_C = cleaning.ctes("clean_orders", "clean_order_items", "clean_order_payments")

ITEM_MEASURES_VIEW_SQL = with_ctes(
    _C,
    """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
  i.price AS product_price, i.freight_value,
  CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS total_price,
  CAST(i.price - i.freight_value AS DECIMAL(19,2)) AS profit_margin,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
    AS delivery_time_days,
  CAST(p.payment_count AS INTEGER) AS payment_count
FROM clean_order_items i
LEFT JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(payment_installments) AS payment_count FROM clean_order_payments GROUP BY order_id) p
  ON i.order_id = p.order_id
""",
)

ITEM_MEASURES_IN_PLACE_SQL = with_ctes(
    _C,
    """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
  CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS calc_total_price,
  CAST(i.price - i.freight_value AS DECIMAL(19,2)) AS calc_profit_margin,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
    AS calc_delivery_time_days,
  CAST(p.payment_count AS INTEGER) AS calc_payment_count
FROM clean_order_items i
LEFT JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(payment_installments) AS payment_count FROM clean_order_payments GROUP BY order_id) p
  ON i.order_id = p.order_id
""",
)

ITEM_MEASURES_MATERIALIZED_SQL = with_ctes(
    cleaning.ctes("clean_order_items"),
    """
SELECT order_id, order_item_id, product_id, seller_id, price AS product_price, freight_value,
  CAST(price + freight_value AS DECIMAL(19,2)) AS calculated_total_price,
  CAST(price - freight_value AS DECIMAL(19,2)) AS calculated_profit_margin
FROM clean_order_items
""",
)

ITEM_LOOKUP_LAYOUT_SQL = with_ctes(
    _C,
    """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date,
  i.price AS product_price, i.freight_value,
  CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_price,
  CAST(i.price - i.freight_value AS DECIMAL(18,2)) AS profit_margin,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
    AS delivery_time_days,
  CAST(p.payment_count AS INTEGER) AS payment_count
FROM clean_order_items i
LEFT JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(payment_installments) AS payment_count FROM clean_order_payments GROUP BY order_id) p
  ON i.order_id = p.order_id
""",
)

AUDIT_MEASURE_COUNTS_SQL = with_ctes(
    cleaning.ctes("clean_order_items"),
    """
SELECT m.Method, (SELECT count(*) FROM clean_order_items) AS RecordCount
FROM (VALUES ('View Approach'), ('New Table Approach'), ('Existing Table with Calc Columns'), ('Indexed View Approach')) AS m(Method)
""",
)

ORDER_VALUE_RECONCILIATION_SQL = with_ctes(
    _C,
    """
SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.item_count, 0) AS item_count,
  CAST(i.items_total AS DECIMAL(29,2)) AS items_total, CAST(p.payments_total AS DECIMAL(28,2)) AS payments_total,
  CAST(p.payments_total - i.items_total AS DECIMAL(30,2)) AS difference
FROM (SELECT order_id, count(*) AS item_count, sum(price + freight_value) AS items_total FROM clean_order_items GROUP BY order_id) i
FULL OUTER JOIN (SELECT order_id, sum(payment_value) AS payments_total FROM clean_order_payments GROUP BY order_id) p
  ON i.order_id = p.order_id
""",
)

PAYMENT_TYPE_SUMMARY_SQL = with_ctes(
    cleaning.ctes("clean_order_payments"),
    """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS order_count,
  CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value, CAST(sum(payment_installments) AS BIGINT) AS total_installments
FROM clean_order_payments GROUP BY payment_type
""",
)
