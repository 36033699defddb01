"""What changed between deliveries: versions of customers, sales by where they lived, and source quality by date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.operators.checks import union_all
from tidemart.plans import cleaning, deliveries, quality, warehouse
from tidemart.plans.deliveries import LOADED_AT, landed_name, landed_tables
from tidemart.plans.pipeline import lake_for
from tidemart.plans.sqltext import with_ctes
from tidemart.sources.lake import Lake

HISTORY_TABLE = "dim_customers_history"
PROFILE_TABLE = "null_profiles"

# --- customers ----------------------------------------------------------------------------------------------


def customer_versions(landed: DataFrame) -> DataFrame:
    """Every version of a customer's details with its validity period, from rows with ``loaded_at``.

    A version starts with a row that differs from the customer's row before it, also when it returns to
    earlier values, and is valid until the next one starts. Rows without their required columns are passed
    over and end no version.
    """
    columns = schemas.CUSTOMERS.columns
    rows = cleaning.customers_candidates(landed, LOADED_AT).dropDuplicates(["customer_id", LOADED_AT])
    in_time = Window.partitionBy("customer_id").orderBy(LOADED_AT)
    details = F.struct(*columns)
    starts = rows.withColumn("_before", F.lag(details).over(in_time)).where(~F.col("_before").eqNullSafe(details))
    until = F.lead(LOADED_AT).over(in_time)
    return starts.select(*columns, F.col(LOADED_AT).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def sales_by_state(fact: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders and sales per customer state, by the state at purchase and by the current one.

    ``fact`` holds order_id and total_price, ``orders`` each order's customer and purchase time. A purchase before
    a customer's first version counts for that version.
    """
    state = F.struct("valid_from", "valid_to", "customer_state", "is_current")
    lived = versions.groupBy("customer_id").agg(F.sort_array(F.collect_list(state)).alias("versions"))  # few for each customer
    bought = F.col("order_purchase_timestamp")
    then = F.filter("versions", lambda v: (v["valid_from"] <= bought) & (v["valid_to"].isNull() | (bought < v["valid_to"])))
    places = orders.join(lived, "customer_id").select(
        "order_id",
        F.coalesce(F.get(then, F.lit(0)), F.get("versions", F.lit(0)))["customer_state"].alias("then"),
        F.element_at("versions", -1)["customer_state"].alias("now"),
    )
    sales = fact.groupBy("order_id").agg(F.sum("total_price").alias("sales")).join(places, "order_id")
    both = F.array(*[F.struct(F.col(c).alias("customer_state"), F.lit(c == "then").alias("at_purchase")) for c in ("then", "now")])
    rows = sales.select("sales", F.inline(both))
    zero = F.lit(0).cast("decimal(28,2)")
    measures = []
    for name, chosen in (("then", F.col("at_purchase")), ("now", ~F.col("at_purchase"))):
        measures += [F.count_if(chosen).alias(f"orders_{name}"), F.coalesce(F.sum(F.when(chosen, F.col("sales"))), zero).cast("decimal(28,2)").alias(f"sales_{name}")]
    return rows.groupBy("customer_state").agg(*measures)


# --- source quality -----------------------------------------------------------------------------------------


def profiles_by_date(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and blanks of every column of the given tables for each date on which rows arrived."""
    profiles = []
    for name, rows in landed.items():
        fields = [f for f in rows.schema.fields if f.name != LOADED_AT]
        counts = [F.struct(F.count_if(F.col(f.name).isNull()).alias("nulls"), F.count_if(quality.is_blank(f)).alias("blanks")).alias(f.name) for f in fields]
        by_date = rows.groupBy(F.to_date(LOADED_AT).alias("load_date")).agg(F.count(F.lit(1)).alias("row_count"), *counts)
        column = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name)["nulls"].alias("null_count"), F.col(f.name)["blanks"].alias("blank_count")) for f in fields])
        profiles.append(by_date.select("load_date", F.lit(name).alias("table_name"), "row_count", F.inline(column)))
    return union_all(profiles).select("load_date", "table_name", "column_name", "row_count", "null_count", "blank_count")


def keep_profiles(lake: Lake, landed: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles all dates in ``landed`` and stores them in place of earlier profiles of these dates. Returns the trend:
    all stored profiles with the share of missing values, and that of the column's previous date."""
    run = lake.new_run()
    profiles = profiles_by_date(landed).withColumn("day", F.col("load_date").cast("string"))
    new = lake.write_parts("quality", PROFILE_TABLE, profiles, run, "day")
    before = lake.current("quality").get(PROFILE_TABLE)
    lake.commit("quality", {PROFILE_TABLE: (before.parts if before else {}) | new}, run)
    share = (F.col("null_count") + F.col("blank_count")) / F.col("row_count")
    earlier = Window.partitionBy("table_name", "column_name").orderBy("load_date")
    trend = lake.table("quality", PROFILE_TABLE).withColumn("missing_share", share.cast("double"))
    return trend.withColumn("previous_missing_share", F.lag("missing_share").over(earlier))


# --- jobs: (spark, folder of landed tables) -----------------------------------------------------------------


def dim_customers_history(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Writes the customer history as a dimension table and returns it."""
    lake = lake_for(spark, f"{source_dir}/history", lake_root)
    run = lake.new_run()
    versions = customer_versions(landed_tables(spark, source_dir, schemas.CUSTOMERS)[schemas.CUSTOMERS.raw_name])
    lake.commit("mart", {HISTORY_TABLE: lake.write("mart", HISTORY_TABLE, versions, run)}, run)
    return lake.table("mart", HISTORY_TABLE)


def sales_by_state_at_purchase(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Merges all landed deliveries, then compares sales by where customers lived with where they live now."""
    lake = lake_for(spark, f"{source_dir}/landed", lake_root)
    fact = deliveries.merge_landed_deliveries(spark, source_dir, lake.root)
    versions = customer_versions(landed_tables(spark, source_dir, schemas.CUSTOMERS)[schemas.CUSTOMERS.raw_name])
    return sales_by_state(fact, lake.table("core", "orders"), versions)


def staging_null_profile_trend(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stores the profile of every load date and returns the trend."""
    landed = landed_tables(spark, source_dir, *schemas.ALL_TABLES)
    return keep_profiles(lake_for(spark, f"{source_dir}/history", lake_root), {landed_name(s): landed[s.raw_name] for s in schemas.ALL_TABLES})


# --- the same results in SQL --------------------------------------------------------------------------------

DIM_CUSTOMERS_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, coalesce(customer_city, 'Unknown') AS customer_city,
    customer_state, loaded_at
  FROM landed_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
), starts AS (
  SELECT * FROM rows
  QUALIFY (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) IS DISTINCT FROM
    lag((customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at), loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
  lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS NULL AS is_current
FROM starts
"""

SALES_BY_STATE_AT_PURCHASE_SQL = with_ctes(
    deliveries.CURRENT_CTES + warehouse.SALES_CTES + [
        ("versions", DIM_CUSTOMERS_HISTORY_SQL),
        ("first_versions", "SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first FROM versions"),
        ("both_states", """
  SELECT s.order_id, s.total_price, v.customer_state, true AS at_purchase FROM sales_rows s JOIN first_versions v ON s.customer_id = v.customer_id
    AND (v.is_first OR v.valid_from <= s.order_purchase_timestamp) AND (v.valid_to IS NULL OR s.order_purchase_timestamp < v.valid_to)
  UNION ALL
  SELECT s.order_id, s.total_price, v.customer_state, false FROM sales_rows s JOIN versions v ON s.customer_id = v.customer_id AND v.is_current
"""),
    ],
    """
SELECT customer_state, count(DISTINCT order_id) FILTER (WHERE at_purchase) AS orders_then,
  CAST(coalesce(sum(total_price) FILTER (WHERE at_purchase), 0) AS DECIMAL(28,2)) AS sales_then,
  count(DISTINCT order_id) FILTER (WHERE NOT at_purchase) AS orders_now,
  CAST(coalesce(sum(total_price) FILTER (WHERE NOT at_purchase), 0) AS DECIMAL(28,2)) AS sales_now
FROM both_states GROUP BY customer_state
""",
)

_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(loaded_at AS DATE) AS load_date, '{landed_name(spec)}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {quality.blank_count_sql(f)} AS blank_count FROM {landed_name(spec)} GROUP BY 1"
    for spec in schemas.ALL_TABLES
    for f in spec.schema.fields
)
STAGING_NULL_PROFILE_TREND_SQL = f"""
SELECT *, (null_count + blank_count) / row_count AS missing_share,
  lag((null_count + blank_count) / row_count) OVER (PARTITION BY table_name, column_name ORDER BY load_date) AS previous_missing_share
FROM ({_PROFILES_SQL})
"""
