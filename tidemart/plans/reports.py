"""Stage five and the business reports built on the fact's rows.

Every report here is a grouped aggregation over ``warehouse.sales_rows`` (the fact's rows with
the dimension attributes they are grouped by). Spark aggregates partially on the map side before
the shuffle, so a hot group (a seller with a tenth of all items, a state with 40% of customers)
is reduced per task instead of landing whole on one reducer. Distinct counts aggregate on
(group, value) first, which spreads even one huge group across reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemart.functions.columns import int_mean, share, truncated_ratio
from tidemart.operators.sequences import rank_by_histogram
from tidemart.plans import cleaning, warehouse
from tidemart.plans.sqltext import with_ctes

UNKNOWN = "Unknown"


def _category(df: DataFrame) -> DataFrame:
    return df.withColumn("product_category", F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN)))


def category_sales(sales: DataFrame) -> DataFrame:
    """Per category (NULL as 'Unknown'): distinct orders, items, product, shipping and total sales."""
    return (
        _category(sales)
        .groupBy("product_category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("product_count"),
            F.sum("product_price").alias("product_sales"),
            F.sum("freight_value").alias("shipping_revenue"),
            F.sum("total_price").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), "product_category")
    )


def seller_delivery(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Per seller with at least ``min_orders`` delivered orders: integer mean, min, max delivery days."""
    delivered = sales.where(F.col("delivery_time_days").isNotNull())
    return (
        delivered.groupBy("seller_id", "seller_state", "seller_city")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("delivery_time_days").alias("_days"),
            F.count("delivery_time_days").alias("_n"),
            F.min("delivery_time_days").alias("min_delivery_days"),
            F.max("delivery_time_days").alias("max_delivery_days"),
        )
        .where(F.col("order_count") >= min_orders)
        .select(
            "seller_id",
            "seller_state",
            "seller_city",
            "order_count",
            int_mean("_days", "_n").alias("avg_delivery_days"),
            "min_delivery_days",
            "max_delivery_days",
        )
        .orderBy("avg_delivery_days", "seller_id")
    )


def state_orders(sales: DataFrame) -> DataFrame:
    """Per customer state: distinct orders and customers, orders per customer (truncated), sales."""
    return (
        sales.groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("total_price").alias("total_sales"),
        )
        .select(
            "customer_state",
            "order_count",
            "customer_count",
            truncated_ratio("order_count", "customer_count").alias("orders_per_customer"),
            "total_sales",
        )
        .orderBy(F.col("order_count").desc(), "customer_state")
    )


def category_totals(sales: DataFrame) -> DataFrame:
    """Total sales per category name; NULL is its own group, apart from a category named 'Unknown'."""
    return (
        sales.groupBy("product_category_name")
        .agg(F.sum("total_price").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("product_category_name").asc_nulls_first())
    )


def _late(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_late",
        F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"),
    )


def late_share_by(sales: DataFrame, group: str) -> DataFrame:
    """Per ``group``: delivered orders, orders delivered after their estimated date, and the share."""
    delivered = _late(sales.where(F.col("delivery_time_days").isNotNull()))
    return (
        delivered.groupBy(group)
        .agg(
            F.count_distinct("order_id").alias("delivered_orders"),
            F.count_distinct(F.when(F.col("_late"), F.col("order_id"))).alias("late_orders"),
        )
        .withColumn("late_share", share("late_orders", "delivered_orders"))
    )


def product_rank_in_category(sales: DataFrame) -> DataFrame:
    """Every sold product ranked by sales within its category; ties share a rank and leave gaps.

    Ranks come from a per-(category, sales) histogram spread over sales-magnitude buckets
    (``operators.sequences.rank_by_histogram``), so a category holding most products is still
    ranked by many tasks.
    """
    per_product = (
        _category(sales)
        .groupBy("product_category", "product_id")
        .agg(F.count(F.lit(1)).alias("items_sold"), F.sum("total_price").alias("product_sales"))
    )
    ranks = rank_by_histogram(per_product, "product_category", "product_sales", descending=True)
    return per_product.join(ranks, ["product_category", "product_sales"]).withColumn(
        "category_rank", F.col("_rank").cast("int")
    ).drop("_rank")


def freight_share_per_state(sales: DataFrame) -> DataFrame:
    """Per customer state: items, product sales, shipping revenue and shipping's share of the sum."""
    agg = sales.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("product_price").alias("product_sales"),
        F.sum("freight_value").alias("shipping_revenue"),
    )
    return agg.withColumn(
        "freight_share", share("shipping_revenue", F.col("product_sales") + F.col("shipping_revenue"))
    )


def state_flows(sales: DataFrame) -> DataFrame:
    return sales.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_price").alias("total_sales"),
    )


def top_sellers_per_category(sales: DataFrame, top: int = 3) -> DataFrame:
    """Sellers ranked by sales within each category; ranks up to ``top`` kept, ties included."""
    per_seller = _category(sales).groupBy("product_category", "seller_id").agg(F.sum("total_price").alias("seller_sales"))
    w = Window.partitionBy("product_category").orderBy(F.col("seller_sales").desc())
    ranked = per_seller.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("sales_rank") <= top)


def top_persons_per_state(sales: DataFrame, top: int = 10) -> DataFrame:
    """Persons (customer_unique_id) ranked by spend within each customer state; ties included."""
    per_person = sales.groupBy("customer_state", "customer_unique_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("total_price").alias("total_sales")
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("total_sales").desc())
    ranked = per_person.withColumn("sales_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("sales_rank") <= top)


def _purchase_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_purchase_date", F.to_date("order_purchase_timestamp"))


def weekday_profile(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, items and sales by weekday of purchase, looked up in the calendar."""
    cal = dim_date.select(F.col("full_date").alias("_purchase_date"), "day_of_week", "day_name")
    return (
        _purchase_date(sales)
        .join(cal, "_purchase_date")
        .groupBy("day_of_week", "day_name")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("item_count"),
            F.sum("total_price").alias("total_sales"),
        )
    )


def monthly_category(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = dim_date.select(F.col("full_date").alias("_purchase_date"), "year", "month_number")
    return (
        _category(_purchase_date(sales))
        .join(cal, "_purchase_date")
        .groupBy("year", "month_number", "product_category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("item_count"),
            F.sum("total_price").alias("total_sales"),
        )
    )


def daily_calendar(sales: DataFrame, orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders placed, items sold and sales for every calendar day, zero-filled.

    Both measures are aggregated per day first (one row per day), then joined to the calendar.
    """
    placed = orders.groupBy(F.to_date("order_purchase_timestamp").alias("full_date")).agg(
        F.count(F.lit(1)).alias("orders_placed")
    )
    sold = _purchase_date(sales).groupBy(F.col("_purchase_date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("total_price").alias("sales")
    )
    return (
        dim_date.select("date_key", "full_date")
        .join(placed, "full_date", "left")
        .join(sold, "full_date", "left")
        .select(
            "date_key",
            "full_date",
            F.coalesce("orders_placed", F.lit(0)).cast("bigint").alias("orders_placed"),
            F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
            F.coalesce("sales", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("sales"),
        )
    )


# --- approximate variants: sketches instead of exact distinct sets ------------------------------

# Distinct counts come from HyperLogLog sketches with 2^14 buckets (relative standard error about
# 0.8%, so the 5% bound per row is several standard errors away). Small groups stay in the
# sketch's exact list mode, so they are counted exactly. Sketches are mergeable: per-day
# sketches can be stored and unioned for a fast refresh of any coarser grouping.
SKETCH_LG_K = 14


def approx_distinct(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


def approx_category_orders(sales: DataFrame) -> DataFrame:
    return (
        _category(sales)
        .groupBy("product_category")
        .agg(
            approx_distinct("order_id").alias("approx_order_count"),
            F.count(F.lit(1)).alias("product_count"),
            F.sum("total_price").alias("total_sales"),
        )
    )


def approx_state_customers(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_state").agg(
        approx_distinct("customer_unique_id").alias("approx_persons"),
        approx_distinct("order_id").alias("approx_orders"),
        F.sum("total_price").alias("total_sales"),
    )


def approx_seller_persons(sales: DataFrame) -> DataFrame:
    return sales.groupBy("seller_id").agg(
        approx_distinct("customer_unique_id").alias("approx_persons"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("total_price").alias("total_sales"),
    )


# --- jobs ----------------------------------------------------------------------------------------------


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.sales_rows(cleaning.clean_tables(spark, source_dir))


def report_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product category, largest total first."""
    return category_sales(_sales(spark, source_dir))


def report_seller_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days per seller with at least five delivered orders, fastest first."""
    return seller_delivery(_sales(spark, source_dir))


def report_state_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and sales per customer state, most orders first."""
    return state_orders(_sales(spark, source_dir))


def report_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per category name, NULL as its own group."""
    return category_totals(_sales(spark, source_dir))


def seller_late_delivery_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered orders, late orders and the late share."""
    return late_share_by(_sales(spark, source_dir), "seller_id")


def late_delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: delivered orders, late orders and the late share."""
    return late_share_by(_sales(spark, source_dir), "customer_state")


def product_sales_rank_in_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold product with its items, sales and rank within its category."""
    return product_rank_in_category(_sales(spark, source_dir)).select(
        "product_category", "product_id", "items_sold", "product_sales", "category_rank"
    )


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: product sales, shipping revenue and shipping's share of what was paid."""
    return freight_share_per_state(_sales(spark, source_dir))


def seller_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales from each seller state to each customer state."""
    return state_flows(_sales(spark, source_dir))


def category_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling sellers of each category, ties kept."""
    return top_sellers_per_category(_sales(spark, source_dir))


def top_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten biggest-spending persons of each customer state, ties kept."""
    return top_persons_per_state(_sales(spark, source_dir)).select(
        "customer_state", "customer_unique_id", "order_count", "total_sales", "sales_rank"
    )


def weekday_purchase_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items and sales by weekday of purchase."""
    clean = cleaning.clean_tables(spark, source_dir)
    return weekday_profile(warehouse.sales_rows(clean), warehouse.date_dimension(clean.orders))


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category and calendar month of purchase."""
    clean = cleaning.clean_tables(spark, source_dir)
    return monthly_category(warehouse.sales_rows(clean), warehouse.date_dimension(clean.orders))


def daily_orders_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items and sales for every calendar day."""
    clean = cleaning.clean_tables(spark, source_dir)
    return daily_calendar(warehouse.sales_rows(clean), clean.orders, warehouse.date_dimension(clean.orders))


def approx_category_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales with sketched distinct order counts."""
    return approx_category_orders(_sales(spark, source_dir))


def approx_state_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct persons and orders per customer state, exact sales."""
    return approx_state_customers(_sales(spark, source_dir))


def approx_seller_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct persons per seller, exact items and sales."""
    return approx_seller_persons(_sales(spark, source_dir))


# --- the same results in SQL ---------------------------------------------------------------------------

_S = warehouse.SALES_CTES

REPORT_CATEGORY_SALES_SQL = with_ctes(
    _S,
    """
SELECT coalesce(product_category_name, 'Unknown') AS product_category,
  count(DISTINCT order_id) AS order_count, count(*) AS product_count,
  CAST(sum(product_price) AS DECIMAL(28,2)) AS product_sales,
  CAST(sum(freight_value) AS DECIMAL(28,2)) AS shipping_revenue,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY 1 ORDER BY total_sales DESC, product_category
""",
)

REPORT_SELLER_DELIVERY_SQL = with_ctes(
    _S,
    """
SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS order_count,
  CAST(CAST(sum(delivery_time_days) AS BIGINT) // count(delivery_time_days) AS INTEGER) AS avg_delivery_days,
  min(delivery_time_days) AS min_delivery_days, max(delivery_time_days) AS max_delivery_days
FROM sales_rows WHERE delivery_time_days IS NOT NULL
GROUP BY seller_id, seller_state, seller_city HAVING count(DISTINCT order_id) >= 5
ORDER BY avg_delivery_days, seller_id
""",
)

REPORT_STATE_ORDERS_SQL = with_ctes(
    _S,
    """
SELECT customer_state, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
  CAST(CAST((CAST(count(DISTINCT order_id) AS HUGEINT) * 1000000000000) // count(DISTINCT customer_id) AS DECIMAL(38,0))
       * 0.000000000001 AS DECIMAL(24,12)) AS orders_per_customer,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY customer_state ORDER BY order_count DESC, customer_state
""",
)

REPORT_CATEGORY_TOTALS_SQL = with_ctes(
    _S,
    """
SELECT product_category_name, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY product_category_name ORDER BY total_sales DESC, product_category_name NULLS FIRST
""",
)

_LATE_BODY = """
SELECT {group}, count(DISTINCT order_id) AS delivered_orders,
  count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                      THEN order_id END) AS late_orders,
  CAST(count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                      THEN order_id END) AS DOUBLE) / count(DISTINCT order_id) AS late_share
FROM sales_rows WHERE delivery_time_days IS NOT NULL GROUP BY {group}
"""

SELLER_LATE_DELIVERY_SHARE_SQL = with_ctes(_S, _LATE_BODY.format(group="seller_id"))
LATE_DELIVERY_BY_STATE_SQL = with_ctes(_S, _LATE_BODY.format(group="customer_state"))

PRODUCT_SALES_RANK_IN_CATEGORY_SQL = with_ctes(
    _S,
    """
SELECT product_category, product_id, items_sold, product_sales,
  CAST(rank() OVER (PARTITION BY product_category ORDER BY product_sales DESC) AS INTEGER) AS category_rank
FROM (SELECT coalesce(product_category_name, 'Unknown') AS product_category, product_id,
        count(*) AS items_sold, CAST(sum(total_price) AS DECIMAL(28,2)) AS product_sales
      FROM sales_rows GROUP BY 1, 2)
""",
)

FREIGHT_SHARE_BY_STATE_SQL = with_ctes(
    _S,
    """
SELECT customer_state, count(*) AS item_count, CAST(sum(product_price) AS DECIMAL(28,2)) AS product_sales,
  CAST(sum(freight_value) AS DECIMAL(28,2)) AS shipping_revenue,
  CASE WHEN sum(product_price) + sum(freight_value) <> 0
       THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(product_price) + sum(freight_value) AS DOUBLE) END AS freight_share
FROM sales_rows GROUP BY customer_state
""",
)

SELLER_STATE_FLOWS_SQL = with_ctes(
    _S,
    """
SELECT seller_state, customer_state, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY seller_state, customer_state
""",
)

CATEGORY_TOP_SELLERS_SQL = with_ctes(
    _S,
    """
SELECT * FROM (
  SELECT product_category, seller_id, seller_sales,
    CAST(rank() OVER (PARTITION BY product_category ORDER BY seller_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT coalesce(product_category_name, 'Unknown') AS product_category, seller_id,
          CAST(sum(total_price) AS DECIMAL(28,2)) AS seller_sales FROM sales_rows GROUP BY 1, 2))
WHERE sales_rank <= 3
""",
)

TOP_CUSTOMERS_BY_STATE_SQL = with_ctes(
    _S,
    """
SELECT * FROM (
  SELECT customer_state, customer_unique_id, order_count, total_sales,
    CAST(rank() OVER (PARTITION BY customer_state ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT customer_state, customer_unique_id, count(DISTINCT order_id) AS order_count,
          CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales FROM sales_rows GROUP BY 1, 2))
WHERE sales_rank <= 10
""",
)

WEEKDAY_PURCHASE_PROFILE_SQL = with_ctes(
    _S,
    """
SELECT CAST(dayofweek(order_purchase_timestamp) + 1 AS TINYINT) AS day_of_week, dayname(order_purchase_timestamp) AS day_name,
  count(DISTINCT order_id) AS order_count, count(*) AS item_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY 1, 2
""",
)

MONTHLY_CATEGORY_SALES_SQL = with_ctes(
    _S,
    """
SELECT CAST(year(order_purchase_timestamp) AS SMALLINT) AS year, CAST(month(order_purchase_timestamp) AS TINYINT) AS month_number,
  coalesce(product_category_name, 'Unknown') AS product_category,
  count(DISTINCT order_id) AS order_count, count(*) AS item_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY 1, 2, 3
""",
)

DAILY_ORDERS_CALENDAR_SQL = with_ctes(
    _S,
    """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
  coalesce(p.orders_placed, 0) AS orders_placed, coalesce(s.items_sold, 0) AS items_sold,
  CAST(coalesce(s.sales, 0) AS DECIMAL(28,2)) AS sales
FROM (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT min(CAST(order_purchase_timestamp AS DATE))::TIMESTAMP AS lo,
               max(CAST(coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS DATE))::TIMESTAMP AS hi
        FROM clean_orders)
) cal
LEFT JOIN (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS orders_placed FROM clean_orders GROUP BY 1) p
  ON p.day = cal.d
LEFT JOIN (SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS items_sold, sum(total_price) AS sales
           FROM sales_rows GROUP BY 1) s ON s.day = cal.d
""",
)
