"""How customers buy: products bought together, buyers who return, scores of persons, and a cube of all sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.operators.sequences import rank_by_histogram
from tidemart.plans import analytics, cleaning, warehouse
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.pipeline import lake_for
from tidemart.plans.sqltext import with_ctes
from tidemart.session import checkpointed

RETURN_DAYS = 90
CUBE = ["purchase_month", "product_category", "customer_state", "seller_state"]


def pairs_in_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of products that an order holds, with support, confidence both ways and lift.

    Pairs are listed inside each order, from its set of products, and then counted: the items are never
    joined to themselves.
    """
    baskets = items.join(orders.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = checkpointed(baskets.select("products"))
    total = baskets.count()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    for side in ("a", "b"):
        counted = counted.join(held.withColumnsRenamed({"product": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    n, a, b = (F.col(c).cast("double") for c in ("pair_orders", "orders_a", "orders_b"))
    return counted.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", (n / a).alias("confidence_ab"), (n / b).alias("confidence_ba"), (n * total / (a * b)).alias("lift"))


def cohort_retention(sales: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per category and month of a person's first order in it: buyers, and those who bought again within ``days``.

    ``sales`` are rows as of ``warehouse.sales_rows``. Only a person's next order matters, with any category or
    with the same one: if it comes too late, so do all others.
    """
    person, bought = "customer_unique_id", "order_purchase_timestamp"
    category = F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category")
    lines = sales.select(person, "order_id", bought, category).distinct()
    in_order = Window.partitionBy(person).orderBy(bought, "order_id")
    following = lines.select(person, "order_id", bought).distinct().select("order_id", F.lead(bought).over(in_order).alias("next_any"))
    within = Window.partitionBy(person, "product_category").orderBy(bought, "order_id")
    first = lines.withColumns({"place": F.row_number().over(within), "next_same": F.lead(bought).over(within)}).where("place = 1").join(following, "order_id")
    soon = lambda c: F.count_if(F.date_diff(F.col(c), F.col(bought)) <= days)
    month = F.trunc(F.to_date(bought), "month").alias("cohort_month")
    cohorts = first.groupBy("product_category", month).agg(F.count(F.lit(1)).alias("buyers"), soon("next_any").alias("returned_any"), soon("next_same").alias("returned_category"))
    return cohorts.withColumns({f"share_{c}": F.col(f"returned_{c}").cast("double") / F.col("buyers") for c in ("any", "category")})


def rfm_scores(history: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spend of every person in ``analytics.order_history``.

    A score grows with the share of persons who do strictly worse; persons are counted per distinct value.
    """
    history = checkpointed(history)
    last = F.to_date("last_purchase")
    latest, persons = history.agg(F.max(last), F.count(F.lit(1))).first()
    scored = history.select("customer_unique_id", F.date_diff(F.lit(latest), last).alias("recency_days"), "order_count", "total_spent", F.lit(0).alias("all"))
    values = {"recency_score": ("recency_days", True), "frequency_score": ("order_count", False), "monetary_score": ("total_spent", False)}
    for score, (value, descending) in values.items():
        worse = rank_by_histogram(scored, "all", value, descending).select(value, F.expr(f"int(1 + (5 * (_rank - 1)) div {max(persons, 1)})").alias(score))
        scored = scored.join(worse, value)
    return scored.select("customer_unique_id", "recency_days", "order_count", "total_spent", *values)


def _with_marks(rows: DataFrame, key: str, columns: list[str], prefix: str) -> DataFrame:
    """Adds a column ``<prefix><k>`` for every choice of ``columns``, where bit k stands for a column left out. It is 1
    on one row for each key and combination of the chosen values, else 0, so its sum is a distinct count of keys.
    Rows must differ in key or columns."""
    marks = {f"{prefix}0": F.lit(1)}
    for k in range(1, 1 << len(columns)):
        chosen = [c for bit, c in enumerate(columns) if not k >> bit & 1]
        place = F.row_number().over(Window.partitionBy(key, *chosen).orderBy(*[c for c in columns if c not in chosen]))
        marks[f"{prefix}{k}"] = (place == 1).cast("int")
    return rows.withColumns(marks)


def cube_of_sales(sales: DataFrame) -> DataFrame:
    """Sales for every combination of month, category, customer state and seller state, and all subtotals, where
    a column that isn't told apart is NULL.

    An order has one month and customer, and a customer one state. Orders and customers are marked once for each
    combination of their other values, so distinct counts become sums: rows are added up per cell before they are
    multiplied, and no id is."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias(CUBE[0])
    cells = [month, F.coalesce("product_category_name", F.lit("Unknown")).alias(CUBE[1]), *CUBE[2:]]
    in_order, of_customer = [CUBE[1], CUBE[3]], [CUBE[0], CUBE[1], CUBE[3]]
    lines = sales.groupBy("order_id", "customer_id", *cells).agg(F.count(F.lit(1)).alias("items"), F.sum("total_price").alias("sales"))
    lines = _with_marks(lines, "order_id", in_order, "_order")
    added = ["items", "sales", *[f"_order{k}" for k in range(4)]]
    bought = lines.groupBy("customer_id", *CUBE).agg(*[F.sum(c).alias(c) for c in added])
    added += [f"_customer{k}" for k in range(8)]
    totals = _with_marks(bought, "customer_id", of_customer, "_customer").groupBy(*CUBE).agg(*[F.sum(c).alias(c) for c in added])

    def distinct(columns: list[str], prefix: str) -> Column:
        left_out = sum((F.grouping(c).cast("int") * (1 << bit) for bit, c in enumerate(columns)), F.lit(0))
        sums = F.array(*[F.sum(f"{prefix}{k}") for k in range(1 << len(columns))])
        return F.get(sums, left_out)

    return totals.cube(*CUBE).agg(
        distinct(in_order, "_order").alias("order_count"),
        distinct(of_customer, "_customer").alias("customer_count"),
        F.sum("items").alias("item_count"),
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
    )


# --- jobs: (spark, folder of raw tables) --------------------------------------------------------------------


def _clean(spark: SparkSession, source_dir: str) -> CleanTables:
    return cleaning.clean_tables(spark, source_dir)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that customers buy in the same order."""
    clean = _clean(spark, source_dir)
    return pairs_in_orders(clean.order_items, clean.orders)


def category_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of first-time buyers of each category and month who buy again within 90 days."""
    return cohort_retention(warehouse.sales_rows(_clean(spark, source_dir)))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every person."""
    return rfm_scores(analytics.order_history(_clean(spark, source_dir)))


def sales_cube(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Writes the sales cube as a stored table and returns it."""
    lake = lake_for(spark, f"{source_dir}/cube", lake_root)
    run = lake.new_run()
    lake.commit("reports", {"sales_cube": lake.write("reports", "sales_cube", cube_of_sales(warehouse.sales_rows(_clean(spark, source_dir))), run)}, run)
    return lake.table("reports", "sales_cube")


# --- the same results in SQL --------------------------------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(
    cleaning.ctes("clean_orders", "clean_order_items")
    + [
        ("held", "SELECT DISTINCT order_id, product_id FROM clean_order_items WHERE order_id IN (SELECT order_id FROM clean_orders)"),
        ("sold", "SELECT product_id, count(*) AS n FROM held GROUP BY 1"),
        ("pairs", "SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"),
    ],
    """
SELECT product_a, product_b, p.n AS pair_orders, a.n AS orders_a, b.n AS orders_b, p.n / a.n AS confidence_ab, p.n / b.n AS confidence_ba,
  p.n * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON product_a = a.product_id JOIN sold b ON product_b = b.product_id
""",
)

CATEGORY_COHORT_RETENTION_SQL = with_ctes(
    warehouse.SALES_CTES
    + [
        ("lines", "SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS t, coalesce(product_category_name, 'Unknown') AS category FROM sales_rows"),
        ("firsts", "SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY person, category ORDER BY t, order_id) = 1"),
        (
            "returns",
            """SELECT f.person, f.category, f.t, count(l.order_id) > 0 AS again, count(l.order_id) FILTER (WHERE l.category = f.category) > 0 AS same
FROM firsts f LEFT JOIN lines l ON l.person = f.person AND (l.t, l.order_id) > (f.t, f.order_id) AND CAST(l.t AS DATE) - CAST(f.t AS DATE) <= 90
GROUP BY ALL""",
        ),
    ],
    """
SELECT category AS product_category, CAST(date_trunc('month', t) AS DATE) AS cohort_month, count(*) AS buyers,
  count(*) FILTER (WHERE again) AS returned_any, count(*) FILTER (WHERE same) AS returned_category,
  count(*) FILTER (WHERE again) / count(*) AS share_any, count(*) FILTER (WHERE same) / count(*) AS share_category
FROM returns GROUP BY 1, 2
""",
)

CUSTOMER_RFM_SCORES_SQL = f"""
WITH persons AS (
  SELECT customer_unique_id, CAST(max(CAST(last_purchase AS DATE)) OVER () - CAST(last_purchase AS DATE) AS INTEGER) AS recency_days,
    order_count, total_spent
  FROM ({analytics.CUSTOMER_ORDER_HISTORY_SQL})
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM persons
"""

SALES_CUBE_SQL = with_ctes(
    warehouse.SALES_CTES,
    """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, coalesce(product_category_name, 'Unknown') AS product_category,
  customer_state, seller_state, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count, count(*) AS item_count,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sales
FROM sales_rows GROUP BY CUBE (1, 2, 3, 4)
""",
)
