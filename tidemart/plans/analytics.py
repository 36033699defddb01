"""Stage three and related analyses: ordered measures over customers, persons and categories.

The measures are those of SQL window functions (running sums, row positions, ranks, moving and
whole-partition means, percent ranks), but no plan holds a whole customer, person or category
in one task, since one of them may hold a large share of all rows (see
``operators.sequences``):

- running sums and positions come from per-(group, hour) totals, which give each hour's offset,
  and a window over one (group, hour);
- a moving sum over the last n rows is the running sum minus the running sum n positions
  earlier (an equi-join on (group, position)); the previous row is a join on position - 1;
- ranks and percent ranks come from per-(group, value) histograms;
- whole-group values (mean, count, extremes) are grouped aggregates.

The "first n rows" reports take their rows with a top-k (per-task top n, then a merge) before
computing anything, since the first rows of a group depend only on rows before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemart.functions.columns import day_diff, hours_between, int_mean, share
from tidemart.operators.sequences import rank_by_histogram, running_positions, with_previous, with_trailing_sum
from tidemart.plans import cleaning
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.sqltext import with_ctes

UNKNOWN = "Unknown"

# --- customers -----------------------------------------------------------------------------------------


def customer_item_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean orders joined to clean items: one row per purchased item with its customer and time."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    return o.join(items.select("order_id", "order_item_id", "product_id", "price"), "order_id", "inner")


_CUSTOMER_ORDER = ["order_purchase_timestamp", "order_id", "order_item_id"]


def with_customer_windows(rows: DataFrame) -> DataFrame:
    """Purchase sequence, running spend, total spend and price rank per customer.

    Sequence and running spend come from per-(customer, hour) prefix sums; the price rank from a
    per-(customer, price) histogram. A customer with a huge share of all rows is spread over many
    tasks instead of one.
    """
    hourly = rows.withColumn("_hour", F.date_trunc("hour", F.col("order_purchase_timestamp")))
    positioned = running_positions(hourly, "customer_id", "price", _CUSTOMER_ORDER, "_hour")
    ranks = rank_by_histogram(rows, "customer_id", "price", descending=True)
    return positioned.join(ranks, ["customer_id", "price"]).select(
        *rows.columns,
        F.col("_run").cast("decimal(28,2)").alias("running_total_sales"),
        F.col("_pos").cast("int").alias("purchase_sequence"),
        F.col("_group_sum").cast("decimal(28,2)").alias("customer_total_sales"),
        F.col("_rank").cast("int").alias("price_rank"),
    )


def first_customers_running_sales(rows: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows by (customer_id, purchase_sequence) with the customer measures.

    Only customers among the first ``limit`` rows in id order can appear: their ids come from a
    top-k over the id column (each task keeps its ``limit`` smallest, then they are merged), and
    the measures run over those customers' rows only.
    """
    first_ids = rows.select("customer_id").orderBy("customer_id").limit(limit).distinct()
    chosen = rows.join(F.broadcast(first_ids), "customer_id", "left_semi")
    return (
        with_customer_windows(chosen)
        .orderBy("customer_id", "purchase_sequence")
        .limit(limit)
        .select(
            "customer_id",
            "order_id",
            "product_id",
            F.col("price").alias("product_price"),
            "running_total_sales",
            "price_rank",
            "purchase_sequence",
        )
    )


def sales_analysis(clean: CleanTables) -> DataFrame:
    """Every purchased item with location, category, running and total spend, rank and sequence."""
    rows = customer_item_rows(clean.orders, clean.order_items)
    rows = rows.join(clean.customers.select("customer_id", "customer_state", "customer_city"), "customer_id", "inner")
    rows = rows.join(clean.products.select("product_id", "product_category_name"), "product_id", "left")
    return with_customer_windows(rows).select(
        "customer_id",
        "customer_state",
        "customer_city",
        "order_id",
        "order_purchase_timestamp",
        "product_id",
        "product_category_name",
        F.col("price").alias("product_price"),
        "running_total_sales",
        "customer_total_sales",
        "price_rank",
        "purchase_sequence",
    )


def running_total_time_ties(rows: DataFrame) -> DataFrame:
    """Running spend per customer where items bought at one moment share one running total.

    Spend is summed per (customer, timestamp) first; the running sum over those moments is then
    joined back, so every item of a moment gets the total up to and including that moment.
    """
    moments = rows.groupBy("customer_id", "order_purchase_timestamp").agg(F.sum("price").alias("_moment"))
    hourly = moments.withColumn("_hour", F.date_trunc("hour", F.col("order_purchase_timestamp")))
    running = running_positions(hourly, "customer_id", "_moment", ["order_purchase_timestamp"], "_hour")
    return rows.join(
        running.select("customer_id", "order_purchase_timestamp", F.col("_run").cast("decimal(28,2)").alias("running_total")),
        ["customer_id", "order_purchase_timestamp"],
    ).select(
        "customer_id",
        "order_id",
        "order_item_id",
        "order_purchase_timestamp",
        F.col("price").alias("product_price"),
        "running_total",
    )


def purchase_gaps(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's orders in time order with the days since that person's previous order."""
    rows = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    )
    hourly = rows.withColumn("_one", F.lit(1)).withColumn("_hour", F.date_trunc("hour", F.col("order_purchase_timestamp")))
    positioned = running_positions(hourly, "customer_unique_id", "_one", ["order_purchase_timestamp", "order_id"], "_hour")
    with_prev = with_previous(positioned, "customer_unique_id", ["order_purchase_timestamp"])
    return with_prev.select(
        "customer_unique_id",
        "order_id",
        "order_purchase_timestamp",
        F.col("_pos").cast("int").alias("order_number"),
        day_diff("_prev_order_purchase_timestamp", "order_purchase_timestamp").alias("days_since_previous"),
    )


def order_history(clean: CleanTables) -> DataFrame:
    """Per person: customer ids, orders, items, spend, first and last purchase."""
    rows = (
        clean.orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(clean.customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .join(clean.order_items.select("order_id", "price", "freight_value"), "order_id", "inner")
    )
    return rows.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("price") + F.col("freight_value")).alias("total_spent"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def repeat_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per state: persons who ordered and those with two or more distinct orders there."""
    rows = customers.select("customer_id", "customer_unique_id", "customer_state").join(
        orders.select("order_id", "customer_id"), "customer_id", "inner"
    )
    per_person = rows.groupBy("customer_state", "customer_unique_id").agg(F.count_distinct("order_id").alias("_orders"))
    return (
        per_person.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_orders") >= 2).alias("repeat_persons"))
        .withColumn("repeat_share", share("repeat_persons", "persons"))
    )


def basket_sizes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders per basket size (items per order) with item count and sales."""
    rows = items.select("order_id", "price", "freight_value").join(orders.select("order_id"), "order_id", "inner")
    per_order = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_size"), F.sum(F.col("price") + F.col("freight_value")).alias("_sales")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("order_count"),
        (F.count(F.lit(1)) * F.col("basket_size")).alias("item_count"),
        F.sum("_sales").cast("decimal(29,2)").alias("sales"),
    )


# --- orders, sellers, reviews ---------------------------------------------------------------------------


def stage_durations(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Mean hours purchase->approval, approval->carrier, carrier->customer per seller state."""
    complete = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_approved_at").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("_approval"),
        hours_between("order_approved_at", "order_delivered_carrier_date").alias("_carrier"),
        hours_between("order_delivered_carrier_date", "order_delivered_customer_date").alias("_delivery"),
    )
    order_states = (
        items.select("order_id", "seller_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    pairs = complete.join(order_states, "order_id", "inner")
    return pairs.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_approval").alias("approval_hours"),
        F.avg("_carrier").alias("carrier_hours"),
        F.avg("_delivery").alias("delivery_hours"),
    )


def status_funnel(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"),
    )


def review_scores_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews paired with each distinct category of their order's items; counts and mean score."""
    order_categories = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .select("order_id", F.coalesce("product_category_name", F.lit(UNKNOWN)).alias("product_category"))
        .distinct()
    )
    pairs = reviews.select("order_id", "review_score").join(order_categories, "order_id", "inner")
    return (
        pairs.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("review_score").cast("bigint").alias("score_sum"))
        .withColumn("mean_score", share("score_sum", "review_count"))
    )


def seller_review_scores_of(reviews: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: reviews of its delivered orders, their mean score and the share of one-star scores.

    Each review is paired with each distinct seller among its order's items; only orders with a
    customer delivery date count, so the scores rate completed deliveries.
    """
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select("order_id")
    order_sellers = items.select("order_id", "seller_id").distinct().join(delivered, "order_id", "left_semi")
    pairs = reviews.select("order_id", "review_score").join(order_sellers, "order_id", "inner")
    return (
        pairs.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("review_score").cast("bigint").alias("score_sum"),
            F.count_if(F.col("review_score") == 1).alias("one_star_reviews"),
        )
        .withColumn("mean_score", share("score_sum", "review_count"))
        .withColumn("one_star_share", share("one_star_reviews", "review_count"))
    )


def response_times(reviews: DataFrame) -> DataFrame:
    answered = reviews.where(F.col("review_answer_timestamp").isNotNull()).withColumn(
        "_hours", hours_between("review_creation_date", "review_answer_timestamp")
    )
    return answered.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("answered_reviews"),
        F.avg("_hours").alias("mean_response_hours"),
        F.max("_hours").alias("max_response_hours"),
    )


# --- categories ----------------------------------------------------------------------------------------


def delivered_category_rows(clean: CleanTables, unknown_category: bool) -> DataFrame:
    """Delivered items with their product's category and delivery days.

    ``unknown_category``: NULL categories become 'Unknown' (else rows without a category are dropped).
    Products are inner-joined, so items of unknown products are left out.
    """
    products = clean.products.select("product_id", "product_category_name")
    if not unknown_category:
        products = products.where(F.col("product_category_name").isNotNull())
    orders = clean.orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    rows = (
        clean.order_items.select("order_id", "order_item_id", "product_id")
        .join(products, "product_id", "inner")
        .join(orders, "order_id", "inner")
    )
    if unknown_category:
        rows = rows.withColumn("product_category_name", F.coalesce("product_category_name", F.lit(UNKNOWN)))
    return rows.withColumn("delivery_time_days", day_diff("order_purchase_timestamp", "order_delivered_customer_date"))


_CATEGORY_ORDER = ["order_purchase_timestamp", "order_id", "order_item_id"]


def _category_extremes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_category_name").agg(
        int_mean(F.sum("delivery_time_days"), F.count("delivery_time_days")).alias("category_avg_delivery_days"),
        F.count(F.lit(1)).alias("category_order_count"),
        F.min("delivery_time_days").alias("min_delivery_days"),
        F.max("delivery_time_days").alias("max_delivery_days"),
    )


def rolling_first_rows(rows: DataFrame, limit: int = 500) -> DataFrame:
    """First ``limit`` rows by (category, time) with sequence, 3/7-row, running and category means.

    A top-k picks the rows; each picked row's predecessors in its category are picked too, so the
    windows over the picked rows are exact. Category-wide values come from a grouped aggregate.
    """
    first = rows.orderBy("product_category_name", *_CATEGORY_ORDER).limit(limit)
    w = Window.partitionBy("product_category_name").orderBy(*_CATEGORY_ORDER)

    def mean_of_last(n: int | None):
        frame = w.rowsBetween(Window.unboundedPreceding if n is None else -(n - 1), Window.currentRow)
        return int_mean(F.sum("delivery_time_days").over(frame), F.count("delivery_time_days").over(frame))

    windowed = first.select(
        "product_category_name",
        "order_id",
        "order_item_id",
        "order_purchase_timestamp",
        "delivery_time_days",
        F.row_number().over(w).cast("int").alias("category_order_sequence"),
        mean_of_last(3).alias("rolling_avg_3_deliveries"),
        mean_of_last(7).alias("rolling_avg_7_deliveries"),
        mean_of_last(None).alias("rolling_avg_all_previous"),
    )
    # Extremes of the categories that appear (at most ``limit``), joined to at most ``limit`` rows.
    picked = windowed.select("product_category_name").distinct()
    extremes = _category_extremes(rows.join(F.broadcast(picked), "product_category_name", "left_semi"))
    return windowed.join(F.broadcast(extremes), "product_category_name").select(
        "product_category_name",
        "order_id",
        "order_purchase_timestamp",
        "delivery_time_days",
        "category_order_sequence",
        "category_avg_delivery_days",
        "rolling_avg_3_deliveries",
        "rolling_avg_7_deliveries",
        "rolling_avg_all_previous",
        F.col("min_delivery_days").cast("int").alias("min_delivery_days"),
        F.col("max_delivery_days").cast("int").alias("max_delivery_days"),
    )


def delivery_analysis(rows: DataFrame) -> DataFrame:
    """Every delivered item with its category's mean, 10-row and running means, count, percent rank.

    No window spans a whole category: running sums and positions come from per-(category, hour)
    prefix sums, the 10-row sum from the running sum ten positions earlier, and the percent rank
    from a per-(category, days) histogram.
    """
    hourly = rows.withColumn("_hour", F.date_trunc("hour", F.col("order_purchase_timestamp")))
    positioned = running_positions(hourly, "product_category_name", "delivery_time_days", _CATEGORY_ORDER, "_hour")
    moving = with_trailing_sum(positioned, "product_category_name", 10, "_sum10")
    ranks = rank_by_histogram(rows, "product_category_name", "delivery_time_days")
    n = F.col("_group_rows")
    percentile = F.when(n > 1, (F.col("_rank") - 1).cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))
    return moving.join(ranks, ["product_category_name", "delivery_time_days"]).select(
        "product_category_name",
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivery_time_days",
        int_mean("_group_sum", "_group_rows").alias("category_avg_delivery_days"),
        int_mean("_sum10", F.least(F.col("_pos"), F.lit(10))).alias("rolling_avg_10_deliveries"),
        int_mean("_run", "_pos").alias("rolling_avg_all_previous"),
        n.cast("bigint").alias("category_order_count"),
        percentile.alias("delivery_time_percentile"),
    )


def exact_percentiles(rows: DataFrame) -> DataFrame:
    """Per category: items, min, median, 90th percentile and max of delivery days, exact.

    The q-quantile is the smallest d with at least q of the rows at most d, read off a per-(category,
    days) histogram with running counts: no sort of the item rows.
    """
    hist = rows.groupBy("product_category_name", "delivery_time_days").agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy("product_category_name").orderBy("delivery_time_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("product_category_name")
    cum = hist.select(
        "product_category_name",
        "delivery_time_days",
        F.sum("_k").over(upto).alias("_cum"),
        F.sum("_k").over(whole).alias("_n"),
    )
    return cum.groupBy("product_category_name").agg(
        F.max("_n").alias("delivered_items"),
        F.min("delivery_time_days").alias("min_days"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), F.col("delivery_time_days"))).alias("median_days"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_n") * 9, F.col("delivery_time_days"))).alias("p90_days"),
        F.max("delivery_time_days").alias("max_days"),
    )


# Rank accuracy of the approximate quantiles: 1/accuracy of the rows, well inside the 1% bound.
QUANTILE_ACCURACY = 10000


def approx_percentiles(rows: DataFrame) -> DataFrame:
    q = F.percentile_approx("delivery_time_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("delivered_items"), q.alias("_q"))
        .select(
            "product_category_name",
            "delivered_items",
            F.col("_q")[0].cast("int").alias("approx_median_days"),
            F.col("_q")[1].cast("int").alias("approx_p90_days"),
        )
    )


def monthly_delivery_trend(rows: DataFrame) -> DataFrame:
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return rows.groupBy(
        "product_category_name", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    ).agg(
        F.count(F.lit(1)).alias("delivered_items"),
        int_mean(F.sum("delivery_time_days"), F.count("delivery_time_days")).alias("avg_delivery_days"),
        F.count_if(late).alias("late_items"),
    )


# --- jobs --------------------------------------------------------------------------------------------------


def customer_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 100 purchased items by customer id and sequence, with running spend and rank."""
    clean = cleaning.clean_tables(spark, source_dir)
    return first_customers_running_sales(customer_item_rows(clean.orders, clean.order_items))


def customer_sales_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchased item with customer location, category, running and total spend."""
    return sales_analysis(cleaning.clean_tables(spark, source_dir))


def customer_running_total_time_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running customer spend where items bought at the same moment share one total."""
    clean = cleaning.clean_tables(spark, source_dir)
    return running_total_time_ties(customer_item_rows(clean.orders, clean.order_items))


def category_delivery_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 500 delivered items by named category and time with rolling and category means."""
    return rolling_first_rows(delivered_category_rows(cleaning.clean_tables(spark, source_dir), unknown_category=False))


def category_delivery_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered item with its category's mean, 10-row and running means, count, percent rank."""
    return delivery_analysis(delivered_category_rows(cleaning.clean_tables(spark, source_dir), unknown_category=True))


def delivery_percentiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of delivery days per category."""
    rows = delivered_category_rows(cleaning.clean_tables(spark, source_dir), unknown_category=True)
    return exact_percentiles(rows).select(
        "product_category_name", "delivered_items", "min_days", "median_days", "p90_days", "max_days"
    )


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per category."""
    return approx_percentiles(delivered_category_rows(cleaning.clean_tables(spark, source_dir), unknown_category=True))


def category_monthly_delivery_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered items, integer mean days and late items per category and purchase month."""
    return monthly_delivery_trend(delivered_category_rows(cleaning.clean_tables(spark, source_dir), unknown_category=True))


def customer_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's orders with their number and the days since the previous one."""
    clean = cleaning.clean_tables(spark, source_dir)
    return purchase_gaps(clean.orders, clean.customers)


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: ids, orders, items, spend, first and last purchase."""
    return order_history(cleaning.clean_tables(spark, source_dir))


def repeat_customer_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: persons, repeat persons and their share."""
    clean = cleaning.clean_tables(spark, source_dir)
    return repeat_rate(clean.customers, clean.orders)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items and sales per basket size."""
    clean = cleaning.clean_tables(spark, source_dir)
    return basket_sizes(clean.orders, clean.order_items)


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours of the three delivery stages per seller state."""
    clean = cleaning.clean_tables(spark, source_dir)
    return stage_durations(clean.orders, clean.order_items, clean.sellers)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status and how many reached approval, carrier and delivery."""
    return status_funnel(cleaning.clean_orders(spark, source_dir))


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review counts and mean score per category of the reviewed orders."""
    clean = cleaning.clean_tables(spark, source_dir)
    return review_scores_by_category(clean.order_reviews, clean.order_items, clean.products)


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: review count, mean score and one-star share over its delivered orders."""
    clean = cleaning.clean_tables(spark, source_dir)
    return seller_review_scores_of(clean.order_reviews, clean.order_items, clean.orders)


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answered reviews, mean and longest response hours per score."""
    return response_times(cleaning.clean_order_reviews(spark, source_dir))


# --- the same results in SQL ----------------------------------------------------------------------------------

_OI = cleaning.ctes("clean_orders", "clean_order_items") + [
    (
        "customer_rows",
        """
SELECT o.customer_id, o.order_id, i.order_item_id, i.product_id, i.price, o.order_purchase_timestamp
FROM clean_orders o JOIN clean_order_items i ON o.order_id = i.order_id
""",
    )
]

CUSTOMER_RUNNING_SALES_SQL = with_ctes(
    _OI,
    """
SELECT customer_id, order_id, product_id, product_price, running_total_sales, price_rank, purchase_sequence FROM (
  SELECT customer_id, order_id, product_id, price AS product_price,
    CAST(sum(price) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id, order_item_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total_sales,
    CAST(rank() OVER (PARTITION BY customer_id ORDER BY price DESC) AS INTEGER) AS price_rank,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id, order_item_id) AS INTEGER)
      AS purchase_sequence
  FROM customer_rows)
ORDER BY customer_id, purchase_sequence LIMIT 100
""",
)

CUSTOMER_SALES_ANALYSIS_SQL = with_ctes(
    _OI + cleaning.ctes("clean_customers", "clean_products"),
    """
SELECT r.customer_id, c.customer_state, c.customer_city, r.order_id, r.order_purchase_timestamp, r.product_id,
  p.product_category_name, r.price AS product_price,
  CAST(sum(r.price) OVER (PARTITION BY r.customer_id ORDER BY r.order_purchase_timestamp, r.order_id, r.order_item_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total_sales,
  CAST(sum(r.price) OVER (PARTITION BY r.customer_id) AS DECIMAL(28,2)) AS customer_total_sales,
  CAST(rank() OVER (PARTITION BY r.customer_id ORDER BY r.price DESC) AS INTEGER) AS price_rank,
  CAST(row_number() OVER (PARTITION BY r.customer_id ORDER BY r.order_purchase_timestamp, r.order_id, r.order_item_id)
       AS INTEGER) AS purchase_sequence
FROM customer_rows r JOIN clean_customers c ON r.customer_id = c.customer_id
LEFT JOIN clean_products p ON r.product_id = p.product_id
""",
)

CUSTOMER_RUNNING_TOTAL_TIME_TIES_SQL = with_ctes(
    _OI,
    """
SELECT customer_id, order_id, order_item_id, order_purchase_timestamp, price AS product_price,
  CAST(sum(price) OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM customer_rows
""",
)

_DELIVERED = cleaning.ctes("clean_orders", "clean_order_items", "clean_products") + [
    (
        "delivered_rows",
        """
SELECT coalesce(p.product_category_name, 'Unknown') AS category, p.product_category_name AS raw_category,
  i.order_id, i.order_item_id, o.order_purchase_timestamp, o.order_delivered_customer_date,
  o.order_estimated_delivery_date,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)
    AS delivery_time_days
FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
JOIN clean_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
""",
    )
]

CATEGORY_DELIVERY_ROLLING_SQL = with_ctes(
    _DELIVERED,
    """
SELECT product_category_name, order_id, order_purchase_timestamp, delivery_time_days, category_order_sequence,
  category_avg_delivery_days, rolling_avg_3_deliveries, rolling_avg_7_deliveries, rolling_avg_all_previous,
  min_delivery_days, max_delivery_days
FROM (
  SELECT raw_category AS product_category_name, order_id, order_item_id, order_purchase_timestamp, delivery_time_days,
    CAST(row_number() OVER w AS INTEGER) AS category_order_sequence,
    CAST(CAST(sum(delivery_time_days) OVER (PARTITION BY raw_category) AS BIGINT)
         // count(delivery_time_days) OVER (PARTITION BY raw_category) AS INTEGER) AS category_avg_delivery_days,
    CAST(CAST(sum(delivery_time_days) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT)
         // count(delivery_time_days) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) AS rolling_avg_3_deliveries,
    CAST(CAST(sum(delivery_time_days) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
         // count(delivery_time_days) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS rolling_avg_7_deliveries,
    CAST(CAST(sum(delivery_time_days) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         // count(delivery_time_days) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
      AS rolling_avg_all_previous,
    min(delivery_time_days) OVER (PARTITION BY raw_category) AS min_delivery_days,
    max(delivery_time_days) OVER (PARTITION BY raw_category) AS max_delivery_days
  FROM delivered_rows WHERE raw_category IS NOT NULL
  WINDOW w AS (PARTITION BY raw_category ORDER BY order_purchase_timestamp, order_id, order_item_id)
)
ORDER BY product_category_name, order_purchase_timestamp, order_id, order_item_id LIMIT 500
""",
)

CATEGORY_DELIVERY_ANALYSIS_SQL = with_ctes(
    _DELIVERED,
    """
SELECT category AS product_category_name, order_id, order_purchase_timestamp, order_delivered_customer_date,
  delivery_time_days,
  CAST(CAST(sum(delivery_time_days) OVER (PARTITION BY category) AS BIGINT)
       // count(delivery_time_days) OVER (PARTITION BY category) AS INTEGER) AS category_avg_delivery_days,
  CAST(CAST(sum(delivery_time_days) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT)
       // count(delivery_time_days) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS INTEGER) AS rolling_avg_10_deliveries,
  CAST(CAST(sum(delivery_time_days) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       // count(delivery_time_days) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
    AS rolling_avg_all_previous,
  count(*) OVER (PARTITION BY category) AS category_order_count,
  CAST(percent_rank() OVER (PARTITION BY category ORDER BY delivery_time_days) AS DOUBLE) AS delivery_time_percentile
FROM delivered_rows
WINDOW w AS (PARTITION BY category ORDER BY order_purchase_timestamp, order_id, order_item_id)
""",
)

DELIVERY_PERCENTILES_BY_CATEGORY_SQL = with_ctes(
    _DELIVERED,
    """
SELECT category AS product_category_name, count(*) AS delivered_items, min(delivery_time_days) AS min_days,
  min(delivery_time_days) FILTER (WHERE cum * 2 >= n) AS median_days,
  min(delivery_time_days) FILTER (WHERE cum * 10 >= n * 9) AS p90_days, max(delivery_time_days) AS max_days
FROM (SELECT category, delivery_time_days,
        count(*) OVER (PARTITION BY category ORDER BY delivery_time_days
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        count(*) OVER (PARTITION BY category) AS n
      FROM delivered_rows)
GROUP BY category
""",
)

CATEGORY_MONTHLY_DELIVERY_TREND_SQL = with_ctes(
    _DELIVERED,
    """
SELECT category AS product_category_name, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
  count(*) AS delivered_items,
  CAST(CAST(sum(delivery_time_days) AS BIGINT) // count(delivery_time_days) AS INTEGER) AS avg_delivery_days,
  count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late_items
FROM delivered_rows GROUP BY 1, 2
""",
)

CUSTOMER_PURCHASE_GAPS_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_customers"),
    """
SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
  CAST(row_number() OVER w AS INTEGER) AS order_number,
  CAST(date_diff('day', CAST(lag(o.order_purchase_timestamp) OVER w AS DATE), CAST(o.order_purchase_timestamp AS DATE))
       AS INTEGER) AS days_since_previous
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)
""",
)

CUSTOMER_ORDER_HISTORY_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_customers", "clean_order_items"),
    """
SELECT c.customer_unique_id, count(DISTINCT o.customer_id) AS customer_ids, count(DISTINCT o.order_id) AS order_count,
  count(*) AS item_count, CAST(sum(i.price + i.freight_value) AS DECIMAL(29,2)) AS total_spent,
  min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
JOIN clean_order_items i ON o.order_id = i.order_id
GROUP BY c.customer_unique_id
""",
)

REPEAT_CUSTOMER_RATE_BY_STATE_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_customers"),
    """
SELECT customer_state, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
  CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS n
      FROM clean_customers c JOIN clean_orders o ON c.customer_id = o.customer_id GROUP BY 1, 2)
GROUP BY customer_state
""",
)

BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_order_items"),
    """
SELECT basket_size, count(*) AS order_count, count(*) * basket_size AS item_count,
  CAST(sum(sales) AS DECIMAL(29,2)) AS sales
FROM (SELECT i.order_id, count(*) AS basket_size, sum(i.price + i.freight_value) AS sales
      FROM clean_order_items i JOIN clean_orders o ON i.order_id = o.order_id GROUP BY i.order_id)
GROUP BY basket_size
""",
)

ORDER_STAGE_DURATIONS_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_order_items", "clean_sellers"),
    """
SELECT s.seller_state, count(*) AS orders,
  avg(epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0 AS approval_hours,
  avg(epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at)) / 3600000000.0 AS carrier_hours,
  avg(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_delivered_carrier_date)) / 3600000000.0 AS delivery_hours
FROM clean_orders o
JOIN (SELECT DISTINCT i.order_id, se.seller_state FROM clean_order_items i JOIN clean_sellers se ON i.seller_id = se.seller_id) s
  ON o.order_id = s.order_id
WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL
GROUP BY s.seller_state
""",
)

ORDER_STATUS_FUNNEL_SQL = with_ctes(
    cleaning.ctes("clean_orders"),
    """
SELECT order_status, count(*) AS order_count, count(order_approved_at) AS approved,
  count(order_delivered_carrier_date) AS handed_to_carrier, count(order_delivered_customer_date) AS delivered
FROM clean_orders GROUP BY order_status
""",
)

REVIEW_SCORE_BY_CATEGORY_SQL = with_ctes(
    cleaning.ctes("clean_order_reviews", "clean_order_items", "clean_products"),
    """
SELECT oc.product_category, count(*) AS review_count, CAST(sum(r.review_score) AS BIGINT) AS score_sum,
  CAST(sum(r.review_score) AS DOUBLE) / count(*) AS mean_score
FROM clean_order_reviews r
JOIN (SELECT DISTINCT i.order_id, coalesce(p.product_category_name, 'Unknown') AS product_category
      FROM clean_order_items i LEFT JOIN clean_products p ON i.product_id = p.product_id) oc
  ON r.order_id = oc.order_id
GROUP BY oc.product_category
""",
)

REVIEW_RESPONSE_TIMES_SQL = with_ctes(
    cleaning.ctes("clean_order_reviews"),
    """
SELECT review_score, count(*) AS answered_reviews,
  avg(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS mean_response_hours,
  max(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS max_response_hours
FROM clean_order_reviews WHERE review_answer_timestamp IS NOT NULL GROUP BY review_score
""",
)

SELLER_REVIEW_SCORES_SQL = with_ctes(
    cleaning.ctes("clean_order_reviews", "clean_order_items", "clean_orders"),
    """
SELECT os.seller_id, count(*) AS review_count, CAST(sum(r.review_score) AS BIGINT) AS score_sum,
  count(*) FILTER (WHERE r.review_score = 1) AS one_star_reviews,
  CAST(sum(r.review_score) AS DOUBLE) / count(*) AS mean_score,
  CAST(count(*) FILTER (WHERE r.review_score = 1) AS DOUBLE) / count(*) AS one_star_share
FROM clean_order_reviews r
JOIN (SELECT DISTINCT i.order_id, i.seller_id FROM clean_order_items i
      WHERE i.order_id IN (SELECT order_id FROM clean_orders WHERE order_delivered_customer_date IS NOT NULL)) os
  ON r.order_id = os.order_id
GROUP BY os.seller_id
""",
)
