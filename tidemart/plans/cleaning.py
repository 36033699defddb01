"""Stage one: raw tables to clean keyed tables.

Each table goes through the same three steps: drop rows lacking a required field, choose one row
per key (exact repeats removed, or the best version kept), then apply defaults. The clean table
keeps the raw columns and types. Rules that the clean table must satisfy (unique key, required
columns, declared text lengths) are enforced as guards: reading a table that breaks one fails.

Every function is a lazy DataFrame plan; the job functions at the bottom read a folder of raw
tables and return one clean table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.functions.columns import (
    blank_text_to_null,
    blank_timestamp_to_null,
    lenient_int,
    lenient_timestamp,
    strip_control_chars,
)
from tidemart.operators.dedup import distinct_unique, keep_first_per_key
from tidemart.operators.guards import guard_max_lengths, guard_not_null
from tidemart.plans.sqltext import with_ctes
from tidemart.sources.tables import RawTables, read_all, read_raw

def zero_money():
    return F.lit(0).cast("decimal(18,2)")


def required_filter(spec: schemas.TableSpec):
    """The predicate a row must meet to enter cleaning: all required columns non-NULL."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


# --- orders, customers, products, sellers: defaults, then exact repeats count once ------------
# Each candidates function also passes on the columns named in ``keep``.


def orders_candidates(raw: DataFrame, *keep: str) -> DataFrame:
    """Orders with required fields, default status and blank dates nulled; repeats still present."""
    return raw.where(required_filter(schemas.ORDERS)).select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("order_status"), F.lit("unknown")).alias("order_status"),
        "order_purchase_timestamp",
        blank_timestamp_to_null("order_approved_at").alias("order_approved_at"),
        blank_timestamp_to_null("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        blank_timestamp_to_null("order_delivered_customer_date").alias("order_delivered_customer_date"),
        "order_estimated_delivery_date",
        *keep,
    )


def customers_candidates(raw: DataFrame, *keep: str) -> DataFrame:
    """Customers with required fields and the default city 'Unknown'; repeats still present."""
    return raw.where(required_filter(schemas.CUSTOMERS)).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        F.coalesce(F.col("customer_city"), F.lit("Unknown")).alias("customer_city"),
        "customer_state",
        *keep,
    )


_PRODUCT_NUMBERS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def products_candidates(raw: DataFrame, *keep: str) -> DataFrame:
    """Products with an id, missing measurements as 0, category kept as stored; repeats present."""
    return raw.where(required_filter(schemas.PRODUCTS)).select(
        "product_id",
        "product_category_name",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _PRODUCT_NUMBERS],
        *keep,
    )


def sellers_candidates(raw: DataFrame, *keep: str) -> DataFrame:
    """Sellers with required fields and the default city 'Unknown'; repeats still present."""
    return raw.where(required_filter(schemas.SELLERS)).select(
        "seller_id",
        "seller_zip_code_prefix",
        F.coalesce(F.col("seller_city"), F.lit("Unknown")).alias("seller_city"),
        "seller_state",
        *keep,
    )


def guarded(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Reading fails on a NULL in a required column or text over its declared length."""
    return guard_max_lengths(guard_not_null(df, spec.not_null, spec.clean_name), spec.max_lengths, spec.clean_name)


def _publishable(candidates: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    return guarded(distinct_unique(candidates, spec.key, spec.clean_name), spec)


def clean_orders_table(raw: DataFrame) -> DataFrame:
    return _publishable(orders_candidates(raw), schemas.ORDERS)


def clean_customers_table(raw: DataFrame) -> DataFrame:
    return _publishable(customers_candidates(raw), schemas.CUSTOMERS)


def clean_products_table(raw: DataFrame) -> DataFrame:
    return _publishable(products_candidates(raw), schemas.PRODUCTS)


def clean_sellers_table(raw: DataFrame) -> DataFrame:
    return _publishable(sellers_candidates(raw), schemas.SELLERS)


# --- items, payments, reviews: the best version per key, then defaults -----------------------


def items_best_versions(raw: DataFrame) -> DataFrame:
    """One item per (order_id, order_item_id): latest shipping limit, then a full tie-break."""
    filtered = raw.where(required_filter(schemas.ORDER_ITEMS))
    return keep_first_per_key(
        filtered,
        schemas.ORDER_ITEMS.key,
        [
            F.col("shipping_limit_date").desc_nulls_last(),
            F.col("product_id").asc_nulls_first(),
            F.col("seller_id").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
            F.col("freight_value").asc_nulls_first(),
        ],
    )


def items_with_defaults(best: DataFrame, *keep: str) -> DataFrame:
    return best.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.coalesce(F.col("price"), zero_money()).alias("price"),
        F.coalesce(F.col("freight_value"), zero_money()).alias("freight_value"),
        *keep,
    )


def clean_order_items_table(raw: DataFrame) -> DataFrame:
    spec = schemas.ORDER_ITEMS
    return guarded(items_with_defaults(items_best_versions(raw)), spec)


def payments_best_versions(raw: DataFrame) -> DataFrame:
    """One payment per (order_id, payment_sequential): largest value (NULL smallest), tie-broken."""
    filtered = raw.where(required_filter(schemas.ORDER_PAYMENTS))
    return keep_first_per_key(
        filtered,
        schemas.ORDER_PAYMENTS.key,
        [
            F.col("payment_value").desc_nulls_last(),
            F.col("payment_type").asc_nulls_first(),
            F.col("payment_installments").asc_nulls_first(),
        ],
    )


def payments_with_defaults(best: DataFrame) -> DataFrame:
    return best.select(
        "order_id",
        "payment_sequential",
        F.coalesce(F.col("payment_type"), F.lit("unknown")).alias("payment_type"),
        F.coalesce(F.col("payment_installments"), F.lit(1)).alias("payment_installments"),
        F.coalesce(F.col("payment_value"), zero_money()).alias("payment_value"),
    )


def clean_order_payments_table(raw: DataFrame) -> DataFrame:
    spec = schemas.ORDER_PAYMENTS
    return guarded(payments_with_defaults(payments_best_versions(raw)), spec)


def stage_reviews(raw_text: DataFrame) -> DataFrame:
    """Types landed review text: lenient score and dates, U+0000/U+0001 removed from comments.

    One output row per input row; nothing is dropped here.
    """
    return raw_text.select(
        "review_id",
        "order_id",
        lenient_int("review_score").alias("review_score"),
        strip_control_chars("review_comment_title").alias("review_comment_title"),
        strip_control_chars("review_comment_message").alias("review_comment_message"),
        lenient_timestamp("review_creation_date").alias("review_creation_date"),
        lenient_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def reviews_best_versions(staged: DataFrame) -> DataFrame:
    """One review per review_id: latest creation date, then a full tie-break."""
    filtered = staged.where(required_filter(schemas.ORDER_REVIEWS))
    return keep_first_per_key(
        filtered,
        schemas.ORDER_REVIEWS.key,
        [
            F.col("review_creation_date").desc_nulls_last(),
            F.col("order_id").asc_nulls_first(),
            F.col("review_score").asc_nulls_first(),
            F.col("review_comment_title").asc_nulls_first(),
            F.col("review_comment_message").asc_nulls_first(),
            F.col("review_answer_timestamp").asc_nulls_first(),
        ],
    )


def reviews_with_defaults(best: DataFrame) -> DataFrame:
    return best.select(
        "review_id",
        "order_id",
        F.coalesce(F.col("review_score"), F.lit(0)).alias("review_score"),
        blank_text_to_null("review_comment_title").alias("review_comment_title"),
        blank_text_to_null("review_comment_message").alias("review_comment_message"),
        "review_creation_date",
        "review_answer_timestamp",
    )


def clean_order_reviews_table(staged: DataFrame) -> DataFrame:
    spec = schemas.ORDER_REVIEWS
    return guarded(reviews_with_defaults(reviews_best_versions(staged)), spec)


@dataclass(frozen=True)
class CleanTables:
    """The seven clean tables, as lazy plans or as published tables read back."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "orders": self.orders,
            "customers": self.customers,
            "products": self.products,
            "sellers": self.sellers,
            "order_items": self.order_items,
            "order_payments": self.order_payments,
            "order_reviews": self.order_reviews,
        }


def clean_all(raw: RawTables, staged_reviews: DataFrame | None = None) -> CleanTables:
    """Lazy plans of all seven clean tables from the raw tables."""
    staged = staged_reviews if staged_reviews is not None else stage_reviews(raw.order_reviews)
    return CleanTables(
        orders=clean_orders_table(raw.orders),
        customers=clean_customers_table(raw.customers),
        products=clean_products_table(raw.products),
        sellers=clean_sellers_table(raw.sellers),
        order_items=clean_order_items_table(raw.order_items),
        order_payments=clean_order_payments_table(raw.order_payments),
        order_reviews=clean_order_reviews_table(staged),
    )


# --- jobs: (spark, folder of raw tables) -> DataFrame ------------------------------------------


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean orders table: one row per order_id."""
    return clean_orders_table(read_raw(spark, source_dir, schemas.ORDERS))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean customers table: one row per customer_id."""
    return clean_customers_table(read_raw(spark, source_dir, schemas.CUSTOMERS))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean products table: one row per product_id."""
    return clean_products_table(read_raw(spark, source_dir, schemas.PRODUCTS))


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean sellers table: one row per seller_id."""
    return clean_sellers_table(read_raw(spark, source_dir, schemas.SELLERS))


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean items table: the latest version of each (order_id, order_item_id)."""
    return clean_order_items_table(read_raw(spark, source_dir, schemas.ORDER_ITEMS))


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean payments table: the largest value of each (order_id, payment_sequential)."""
    return clean_order_payments_table(read_raw(spark, source_dir, schemas.ORDER_PAYMENTS))


def stage_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed staging reviews: one row per landed review row."""
    return stage_reviews(read_raw(spark, source_dir, schemas.ORDER_REVIEWS))


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean reviews table: the latest version of each review_id."""
    return clean_order_reviews_table(stage_order_reviews(spark, source_dir))


def clean_tables(spark: SparkSession, source_dir: str) -> CleanTables:
    return clean_all(read_all(spark, source_dir))


# --- the same results stated in SQL over the raw tables ---------------------------------------

CLEAN_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, coalesce(order_status, 'unknown') AS order_status,
  order_purchase_timestamp,
  nullif(order_approved_at, TIMESTAMP '1900-01-01 00:00:00') AS order_approved_at,
  nullif(order_delivered_carrier_date, TIMESTAMP '1900-01-01 00:00:00') AS order_delivered_carrier_date,
  nullif(order_delivered_customer_date, TIMESTAMP '1900-01-01 00:00:00') AS order_delivered_customer_date,
  order_estimated_delivery_date
FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""

CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix,
  coalesce(customer_city, 'Unknown') AS customer_city, customer_state
FROM shop_customers
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_category_name,
  coalesce(product_name_length, 0)::INTEGER AS product_name_length,
  coalesce(product_description_length, 0)::INTEGER AS product_description_length,
  coalesce(product_photos_qty, 0)::INTEGER AS product_photos_qty,
  coalesce(product_weight_g, 0)::INTEGER AS product_weight_g,
  coalesce(product_length_cm, 0)::INTEGER AS product_length_cm,
  coalesce(product_height_cm, 0)::INTEGER AS product_height_cm,
  coalesce(product_width_cm, 0)::INTEGER AS product_width_cm
FROM shop_products
WHERE product_id IS NOT NULL
"""

CLEAN_SELLERS_SQL = """
SELECT DISTINCT seller_id, seller_zip_code_prefix, coalesce(seller_city, 'Unknown') AS seller_city, seller_state
FROM shop_sellers
WHERE seller_id IS NOT NULL AND seller_state IS NOT NULL
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
  coalesce(price, 0)::DECIMAL(18,2) AS price, coalesce(freight_value, 0)::DECIMAL(18,2) AS freight_value
FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY shipping_limit_date DESC,
  product_id ASC NULLS FIRST, seller_id ASC NULLS FIRST, price ASC NULLS FIRST, freight_value ASC NULLS FIRST) = 1
"""

CLEAN_ORDER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, coalesce(payment_type, 'unknown') AS payment_type,
  coalesce(payment_installments, 1)::INTEGER AS payment_installments,
  coalesce(payment_value, 0)::DECIMAL(18,2) AS payment_value
FROM order_payments
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY payment_value DESC NULLS LAST,
  payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST) = 1
"""

# Lenient typing of one text column, in SQL: {c} is the column name.
LENIENT_INT_SQL = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END"""
LENIENT_TIMESTAMP_SQL = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?)?')
       THEN TRY_CAST(regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS TIMESTAMP) END"""

STAGE_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id,
  {LENIENT_INT_SQL.format(c="review_score")} AS review_score,
  replace(replace(review_comment_title, chr(0), ''), chr(1), '') AS review_comment_title,
  replace(replace(review_comment_message, chr(0), ''), chr(1), '') AS review_comment_message,
  {LENIENT_TIMESTAMP_SQL.format(c="review_creation_date")} AS review_creation_date,
  {LENIENT_TIMESTAMP_SQL.format(c="review_answer_timestamp")} AS review_answer_timestamp
FROM order_reviews
"""

CLEAN_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, coalesce(review_score, 0)::INTEGER AS review_score,
  CASE WHEN rtrim(review_comment_title, ' ') = '' THEN NULL ELSE review_comment_title END AS review_comment_title,
  CASE WHEN rtrim(review_comment_message, ' ') = '' THEN NULL ELSE review_comment_message END AS review_comment_message,
  review_creation_date, review_answer_timestamp
FROM staged_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_creation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date DESC,
  order_id ASC NULLS FIRST, review_score ASC NULLS FIRST, review_comment_title ASC NULLS FIRST,
  review_comment_message ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST) = 1
"""

# Named intermediate tables, in dependency order, for composing larger statements.
CLEAN_CTES: dict[str, list[tuple[str, str]]] = {
    "clean_orders": [("clean_orders", CLEAN_ORDERS_SQL)],
    "clean_customers": [("clean_customers", CLEAN_CUSTOMERS_SQL)],
    "clean_products": [("clean_products", CLEAN_PRODUCTS_SQL)],
    "clean_sellers": [("clean_sellers", CLEAN_SELLERS_SQL)],
    "clean_order_items": [("clean_order_items", CLEAN_ORDER_ITEMS_SQL)],
    "clean_order_payments": [("clean_order_payments", CLEAN_ORDER_PAYMENTS_SQL)],
    "clean_order_reviews": [("staged_reviews", STAGE_ORDER_REVIEWS_SQL), ("clean_order_reviews", CLEAN_ORDER_REVIEWS_SQL)],
}


def ctes(*names: str) -> list[tuple[str, str]]:
    """The CTE definitions needed for the named clean tables."""
    out: list[tuple[str, str]] = []
    for n in names:
        out.extend(CLEAN_CTES[n])
    return out

CLEAN_ORDER_REVIEWS_FROM_RAW_SQL = with_ctes(ctes("clean_order_reviews"), "SELECT * FROM clean_order_reviews")
