"""Stage four: the star schema — calendar, customer, product and seller dimensions, item fact.

Dimensions carry dense integer surrogate keys (1..N in natural-key order, see
``operators.keys``). The fact joins clean items to their order, customer, product and seller;
items lacking any of them are dropped, with no status filter.

Reports need the fact's rows with a few dimension attributes. ``sales_rows`` gives exactly those
rows straight from the clean tables by natural keys, so a report run on its own pays for no
surrogate-key numbering; ``star_sales_rows`` gives the same rows from a built warehouse.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.functions.columns import date_key, day_diff, day_name, month_name, week_of_year
from tidemart.functions.money import profit_margin, to_money, total_price
from tidemart.operators.checks import missing_references, union_all
from tidemart.operators.keys import with_dense_key
from tidemart.plans import cleaning
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.sqltext import with_ctes

# --- calendar ----------------------------------------------------------------------------------


def date_dimension(orders: DataFrame) -> DataFrame:
    """One row per day from the first purchase date to the last delivery (or estimated) date.

    The bounds come from one global aggregate (a single row); the days are generated from it, so
    the calendar's size depends on the date span only, not on the number of orders.
    """
    bounds = orders.agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("lo"),
        F.max(F.to_date(F.coalesce("order_delivered_customer_date", "order_estimated_delivery_date"))).alias("hi"),
    )
    days = bounds.where(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    weekday = F.dayofweek(d)
    return days.select(
        date_key(d).alias("date_key"),
        d,
        weekday.cast("tinyint").alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        week_of_year(d).cast("tinyint").alias("week_of_year"),
        F.month(d).cast("tinyint").alias("month_number"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        weekday.isin(1, 7).alias("is_weekend"),
    )


# --- entity dimensions ----------------------------------------------------------------------------


def customer_dimension(customers: DataFrame) -> DataFrame:
    return with_dense_key(customers, ["customer_id"], "customer_key")


PRODUCT_ATTRIBUTES = ["product_id", "product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def product_dimension(products: DataFrame) -> DataFrame:
    return with_dense_key(products.select(*PRODUCT_ATTRIBUTES), ["product_id"], "product_key")


def seller_dimension(sellers: DataFrame) -> DataFrame:
    return with_dense_key(sellers, ["seller_id"], "seller_key")


def largest_key(table: DataFrame, key_name: str) -> int:
    return table.agg(F.max(key_name)).first()[0] or 0


def extend_dimension(existing: DataFrame, members: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """The dimension with the current values of ``members``, which hold all members that ``existing`` does.

    Members keep their keys; new ones are numbered after the largest key in use.
    """
    known = members.join(existing.select(natural_key, key_name), natural_key, "left")
    fresh = with_dense_key(known.where(F.col(key_name).isNull()).drop(key_name), [natural_key], "_local")
    numbered = fresh.withColumn(key_name, (F.col("_local") + largest_key(existing, key_name)).cast("int"))
    columns = [key_name, *members.columns]
    return known.where(F.col(key_name).isNotNull()).select(*columns).unionByName(numbered.select(*columns))


# --- fact -----------------------------------------------------------------------------------------

#: Members of a dimension whose keys are broadcast at most; with more, the items are shuffled to them.
BROADCAST_MEMBERS = 1_000_000


def small_lookup(keys: DataFrame) -> DataFrame:
    """Marks the keys of a stored dimension for broadcasting if there are few enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_MEMBERS else keys


def with_measures(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("product_price", F.col("price"))
        .withColumn("total_price", to_money(total_price(), "total_price"))
        .withColumn("profit_margin", to_money(profit_margin(), "profit_margin"))
        .withColumn("delivery_time_days", day_diff("order_purchase_timestamp", "order_delivered_customer_date"))
    )


FACT_SCHEMA = schemas.struct(
    ("order_item_key", T.LongType()),
    ("order_id", schemas.STR),
    ("order_item_id", schemas.INT),
    ("customer_key", schemas.INT),
    ("product_key", schemas.INT),
    ("seller_key", schemas.INT),
    ("product_id", schemas.STR),
    ("seller_id", schemas.STR),
    ("shipping_limit_date", schemas.TS),
    ("product_price", schemas.MONEY),
    ("freight_value", schemas.MONEY),
    ("total_price", schemas.MONEY),
    ("delivery_time_days", schemas.INT),
    ("profit_margin", schemas.MONEY),
)
FACT_COLUMNS = FACT_SCHEMA.names


def fact_rows(clean: CleanTables, dim_customers: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Fact rows without their own surrogate key: items joined to order and the three dimensions.

    Orders take their customer's key before they meet the items, whose rows are wider and more.
    """
    orders = clean.orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
    placed = orders.join(dim_customers.select("customer_id", "customer_key"), "customer_id", "inner").drop("customer_id")
    joined = (
        clean.order_items.join(small_lookup(dim_products.select("product_id", "product_key")), "product_id", "inner")
        .join(small_lookup(dim_sellers.select("seller_id", "seller_key")), "seller_id", "inner")
        .join(placed, "order_id", "inner")
    )
    return with_measures(joined).select(*FACT_COLUMNS[1:])


def fact_table(clean: CleanTables, dim_customers: DataFrame, dim_products: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """The item fact with ``order_item_key`` = 1..N in (order_id, order_item_id) order."""
    rows = fact_rows(clean, dim_customers, dim_products, dim_sellers)
    return with_dense_key(rows, ["order_id", "order_item_id"], "order_item_key", "bigint").select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Warehouse:
    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    fact_order_items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_sellers": self.dim_sellers,
            "fact_order_items": self.fact_order_items,
        }


def build_warehouse(clean: CleanTables) -> Warehouse:
    """Dimensions and fact from the clean tables. Key numbering runs eagerly (checkpointed); the
    three dimensions are numbered concurrently, then the fact."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        fc = pool.submit(customer_dimension, clean.customers)
        fp = pool.submit(product_dimension, clean.products)
        fs = pool.submit(seller_dimension, clean.sellers)
        dc, dp, ds = fc.result(), fp.result(), fs.result()
    return Warehouse(
        dim_date=date_dimension(clean.orders),
        dim_customers=dc,
        dim_products=dp,
        dim_sellers=ds,
        fact_order_items=fact_table(clean, dc, dp, ds),
    )


def with_fact_keys(incoming: DataFrame, existing: DataFrame, last_key: int) -> DataFrame:
    """Adds ``order_item_key`` to fact rows: that of the existing row with the same natural key, or else a new one after
    ``last_key``, in natural-key order."""
    natural = ["order_id", "order_item_id"]
    old_keys = existing.select(*natural, "order_item_key")
    matched = incoming.join(old_keys, natural, "inner")
    fresh = incoming.join(old_keys.select(*natural), natural, "left_anti")
    numbered = with_dense_key(fresh, natural, "_local", "bigint")
    numbered = numbered.withColumn("order_item_key", F.col("_local") + F.lit(last_key)).drop("_local")
    return matched.unionByName(numbered)


def merge_fact(existing: DataFrame, incoming: DataFrame, batch_keys: DataFrame | None = None, last_key: int | None = None) -> DataFrame:
    """Upserts fact rows (without ``order_item_key``) into a keyed fact, keeping existing keys.

    ``batch_keys`` are the (order_id, order_item_id) of every item the batch carries (default: the
    incoming rows' keys); existing rows with such a key are replaced by the incoming row, or
    removed if the new version no longer joins into the fact. Other rows stay as they are. An
    incoming row takes the key of the existing row it replaces; rows new to the fact are numbered
    after the largest existing key, in natural-key order. Merging the same rows again changes
    nothing. If ``existing`` is only a part of the fact, ``last_key`` is the largest key of the whole.
    """
    natural = ["order_id", "order_item_id"]
    touched = (batch_keys if batch_keys is not None else incoming).select(*natural)
    kept = existing.join(touched, natural, "left_anti")
    top = largest_key(existing, "order_item_key") if last_key is None else last_key
    return kept.select(*FACT_COLUMNS).unionByName(with_fact_keys(incoming, existing, top).select(*FACT_COLUMNS))


def foreign_key_report(wh: Warehouse) -> DataFrame:
    """(dimension, missing_rows) for the fact's customer, product and seller keys."""
    f = wh.fact_order_items
    return union_all(
        [
            missing_references(f, "customer_key", wh.dim_customers, "customer_key", "dim_customers"),
            missing_references(f, "product_key", wh.dim_products, "product_key", "dim_products"),
            missing_references(f, "seller_key", wh.dim_sellers, "seller_key", "dim_sellers"),
        ]
    )


def warehouse_counts(wh: Warehouse) -> DataFrame:
    """(table_name, row_count) of the four dimensions and the fact, in one plan."""
    names = ["dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_order_items"]
    tables = wh.by_name()
    return union_all(
        [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    )


# --- report input: fact rows with the dimension attributes reports group by ------------------------

SALES_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "product_id",
    "product_category_name",
    "seller_id",
    "seller_state",
    "seller_city",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "shipping_limit_date",
    "product_price",
    "freight_value",
    "total_price",
    "profit_margin",
    "delivery_time_days",
]


def sales_rows(clean: CleanTables) -> DataFrame:
    """The fact's rows, by natural keys, with customer, product and seller attributes.

    Same rows as the fact (inner joins to order, customer, product and seller); column pruning
    keeps only what a report reads. Orders come last: rows are then spread by order, so those of a
    seller with a large share of all items don't meet before a report has summed them in part.
    """
    customers = clean.customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    products = clean.products.select("product_id", "product_category_name")
    sellers = clean.sellers.select("seller_id", "seller_state", "seller_city")
    items = clean.order_items.join(products, "product_id", "inner").join(sellers, "seller_id", "inner")
    joined = items.join(clean.orders.join(customers, "customer_id", "inner"), "order_id", "inner")
    return with_measures(joined).select(*SALES_COLUMNS)


def star_sales_rows(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """The same rows as ``sales_rows``, read from a built warehouse and the clean orders."""
    f = wh.fact_order_items
    dc = wh.dim_customers.select("customer_key", "customer_id", "customer_unique_id", "customer_state", "customer_city")
    dp = wh.dim_products.select("product_key", "product_category_name")
    ds = wh.dim_sellers.select("seller_key", "seller_state", "seller_city")
    o = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    joined = f.join(dc, "customer_key").join(dp, "product_key").join(ds, "seller_key").join(o, "order_id")
    return joined.select(*SALES_COLUMNS)


# --- jobs ---------------------------------------------------------------------------------------------


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension."""
    return date_dimension(cleaning.clean_orders(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with customer_key 1..N."""
    return customer_dimension(cleaning.clean_customers(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with product_key 1..N."""
    return product_dimension(cleaning.clean_products(spark, source_dir))


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seller dimension with seller_key 1..N."""
    return seller_dimension(cleaning.clean_sellers(spark, source_dir))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-item fact with its surrogate and dimension keys."""
    return build_warehouse(cleaning.clean_tables(spark, source_dir)).fact_order_items


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension key is missing, per dimension (0 for a correct build)."""
    return foreign_key_report(build_warehouse(cleaning.clean_tables(spark, source_dir)))


def audit_warehouse_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four dimensions and the fact."""
    return warehouse_counts(build_warehouse(cleaning.clean_tables(spark, source_dir)))


# --- the same results in SQL ------------------------------------------------------------------------

DIM_DATE_SQL = with_ctes(
    cleaning.ctes("clean_orders"),
    """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
  CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week, dayname(d) AS day_name,
  CAST(day(d) AS TINYINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
  CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS TINYINT) AS week_of_year,
  CAST(month(d) AS TINYINT) AS month_number, monthname(d) AS month_name,
  CAST(quarter(d) AS TINYINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d
  FROM (SELECT min(CAST(order_purchase_timestamp AS DATE))::TIMESTAMP AS lo,
               max(CAST(coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS DATE))::TIMESTAMP AS hi
        FROM clean_orders)
)
""",
)

DIM_CUSTOMERS_SQL = with_ctes(
    cleaning.ctes("clean_customers"),
    """
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key, *
FROM clean_customers
""",
)

DIM_PRODUCTS_SQL = with_ctes(
    cleaning.ctes("clean_products"),
    """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key, product_id, product_category_name,
  product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM clean_products
""",
)

DIM_SELLERS_SQL = with_ctes(
    cleaning.ctes("clean_sellers"),
    """
SELECT CAST(row_number() OVER (ORDER BY seller_id) AS INTEGER) AS seller_key, *
FROM clean_sellers
""",
)

# Fact rows by natural keys, plus dimension attributes: the SQL twin of ``sales_rows``.
SALES_ROWS_SQL = """
SELECT i.order_id, i.order_item_id, o.customer_id, c.customer_unique_id, c.customer_state, c.customer_city,
  i.product_id, p.product_category_name, i.seller_id, s.seller_state, s.seller_city,
  o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  i.shipping_limit_date, i.price AS product_price, i.freight_value,
  CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_price,
  CAST(i.price - i.freight_value AS DECIMAL(18,2)) AS profit_margin,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
    AS delivery_time_days
FROM clean_order_items i
JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_products p ON i.product_id = p.product_id
JOIN clean_sellers s ON i.seller_id = s.seller_id
"""

SALES_CTES = cleaning.ctes(
    "clean_orders", "clean_customers", "clean_products", "clean_sellers", "clean_order_items"
) + [("sales_rows", SALES_ROWS_SQL)]

FACT_ORDER_ITEMS_SQL = with_ctes(
    SALES_CTES,
    """
SELECT CAST(row_number() OVER (ORDER BY s.order_id, s.order_item_id) AS BIGINT) AS order_item_key,
  s.order_id, s.order_item_id, dc.customer_key, dp.product_key, ds.seller_key, s.product_id, s.seller_id,
  s.shipping_limit_date, s.product_price, s.freight_value, s.total_price, s.delivery_time_days, s.profit_margin
FROM sales_rows s
JOIN (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_key FROM clean_customers) dc
  ON s.customer_id = dc.customer_id
JOIN (SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS product_key FROM clean_products) dp
  ON s.product_id = dp.product_id
JOIN (SELECT seller_id, CAST(row_number() OVER (ORDER BY seller_id) AS INTEGER) AS seller_key FROM clean_sellers) ds
  ON s.seller_id = ds.seller_id
""",
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT * FROM (VALUES ('dim_customers', CAST(0 AS BIGINT)), ('dim_products', CAST(0 AS BIGINT)),
  ('dim_sellers', CAST(0 AS BIGINT))) AS t(dimension, missing_rows)
"""

AUDIT_WAREHOUSE_COUNTS_SQL = with_ctes(
    SALES_CTES,
    """
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'dim_products', count(*) FROM clean_products
UNION ALL SELECT 'dim_sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'dim_date', CAST(max(CAST(coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS DATE))
  - min(CAST(order_purchase_timestamp AS DATE)) + 1 AS BIGINT) FROM clean_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM sales_rows
""",
)
