"""The five stages as publishing jobs, and the full refresh that runs them in order.

Stage outputs go to a ``Lake`` (see ``sources.lake``): every table of a stage is written to a new
folder, checked there, and only then committed, so a failed or interrupted stage leaves the
previously published tables in place and publishes nothing of its own. Every stage replaces its
outputs, so a rerun or a restart from the first stage ends in the same tables.

Layers: ``staging`` (typed raw files), ``core`` (clean tables and item measures), ``mart`` (star
schema) and ``reports``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.operators.checks import has_repeated_keys, null_counts, over_length_counts, repeated_keys, union_all
from tidemart.operators.update import update_stored
from tidemart.plans import analytics, cleaning, measures, quality, reports, views, warehouse
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.sqltext import with_ctes
from tidemart.plans.views import published_clean
from tidemart.session import scratch_path, shared_dir
from tidemart.sources import csv_ingest
from tidemart.sources.lake import Lake, PublishError
from tidemart.sources.tables import RawTables, read_all


CLEAN_TABLES = ("orders", "customers", "products", "sellers", "order_items", "order_payments", "order_reviews")
WAREHOUSE_TABLES = ("dim_date", "dim_customers", "dim_products", "dim_sellers", "fact_order_items")
SNAPSHOT_TABLE = "order_items_with_calculations"
PROJECTION = "item_measures_materialized"  # stored anew with every change of the clean items


def _violations(df: DataFrame, spec: schemas.TableSpec) -> list[str]:
    """Readable list of key, NULL and length violations of a table. All repeated keys are written to the
    shared folder; the message names that listing and its first keys."""
    problems: list[str] = []
    dup = repeated_keys(df, spec.key, spec.clean_name)
    listing = scratch_path(df.sparkSession, "repeated-keys")
    dup.write.parquet(listing)
    dup = df.sparkSession.read.parquet(listing)
    n_dup = dup.count()
    if n_dup:
        sample = [r["key_text"] for r in dup.orderBy("key_text").limit(20).collect()]
        problems.append(f"{n_dup} repeated keys, all listed in {listing}, e.g. {sample}")
    checks = union_all(
        [
            null_counts(df, spec.not_null, spec.clean_name).where(F.col("null_count") > 0).select(
                F.concat(F.lit("NULL in "), "column_name", F.lit(": "), F.col("null_count").cast("string")).alias("p")
            ),
            over_length_counts(df, spec.max_lengths, spec.clean_name).where(F.col("too_long") > 0).select(
                F.concat(F.lit("too long in "), "column_name", F.lit(": "), F.col("too_long").cast("string")).alias("p")
            ),
        ]
    )
    problems.extend(r["p"] for r in checks.collect())
    return problems


def run_concurrently(jobs: dict, workers: int = 8) -> dict:
    """Runs independent Spark jobs from several threads so small ones share the cluster.

    Returns each job's result under its name; the first failure is raised after all have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        wait(list(futures.values()))
    return {name: f.result() for name, f in futures.items()}


def lake_for(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> Lake:
    """The lake of one source: the given root, or a folder of the session's shared folder
    (``spark.checkpoint.dir``) named for the source and the Spark application, so stages run in
    one application build on each other and a new application starts from nothing."""
    if lake_root is None:
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        lake_root = f"{shared_dir(spark)}/tidemart-lake/{spark.sparkContext.applicationId}/{tag}"
    return Lake(spark, lake_root)


def published_warehouse(lake: Lake) -> warehouse.Warehouse:
    tables = lake.tables("mart")
    return warehouse.Warehouse(**{name: tables[name] for name in WAREHOUSE_TABLES})


# --- stage 1 ----------------------------------------------------------------------------------------------


def build_clean_layer(lake: Lake, raw: RawTables, staged_reviews: DataFrame | None = None) -> DataFrame:
    """Cleans the seven staging tables, writes them, then publishes all seven together.

    The key, required-column and length rules run inside each table's write (as guards), so a
    table that breaks one is never written in full; the stage then lists every violation of
    that table (from the candidate rows) in its error and publishes nothing. Returns the
    load-count audit of the published tables.
    """
    staged = staged_reviews if staged_reviews is not None else cleaning.stage_reviews(raw.order_reviews)
    clean = cleaning.clean_all(raw, staged)
    run = lake.new_run()
    # Quarantine listings for the data owners: keys arriving more than once, and review values
    # that were present as text but could not be typed.
    quarantine = {
        "key_conflicts": lambda: quality.key_conflicts(raw),
        "review_parse_rejects": lambda: quality.review_rejects(raw.order_reviews),
    }

    def publish_clean(name: str, df: DataFrame) -> str:
        try:
            return lake.write("core", name, df, run)
        except Exception as exc:  # a guard stopped the write: list what it found
            cands = quality.candidates(raw, staged)
            problems = _violations(cands[name], schemas.BY_CLEAN_NAME[name])
            raise PublishError(f"{name}: not published: {problems or exc}") from exc

    jobs = {("core", n): (lambda n=n, df=df: publish_clean(n, df)) for n, df in clean.by_name().items()}
    jobs.update({("quarantine", n): (lambda n=n, rows=rows: lake.write("quarantine", n, rows(), run)) for n, rows in quarantine.items()})
    written = run_concurrently(jobs)
    changes: dict = {"core": {}, "quarantine": {}}
    for (layer, name), path in written.items():
        changes[layer][name] = path
    items = lake.spark.read.parquet(written["core", "order_items"])
    changes["core"][PROJECTION] = lake.write("core", PROJECTION, measures.measures_materialized(items), run)  # derives from the items alone
    lake.publish(changes, run)
    return quality.load_counts(published_clean(lake))


# --- stage 2 ----------------------------------------------------------------------------------------------


def build_item_measures(lake: Lake, run_ts: dt.datetime | None = None) -> DataFrame:
    """Publishes the measures view, snapshot table, widened items and stored projection.

    Returns the row counts of the four forms.
    """
    clean = published_clean(lake)
    stamp = run_ts or dt.datetime.now()
    run = lake.new_run()
    widened = lake.write("core", "order_items", measures.measures_in_place(clean.order_items, clean.orders, clean.order_payments), run)
    snapshot = measures.measures_table(measures.view_of_widened(lake.spark.read.parquet(widened)), stamp)
    snap_path = f"{lake.root}/core/{SNAPSHOT_TABLE}/run={run}"
    measures.write_lookup_layout(snapshot, snap_path)
    projection = lake.write("core", PROJECTION, measures.measures_materialized(clean.order_items), run)
    key = schemas.ORDER_ITEMS.key
    for label, path in ((SNAPSHOT_TABLE, snap_path), (PROJECTION, projection)):
        if has_repeated_keys(lake.spark.read.parquet(path), key):
            raise PublishError(f"{label}: repeated (order_id, order_item_id): not published")
    lake.commit("core", {SNAPSHOT_TABLE: snap_path, "order_items": widened, PROJECTION: projection}, run)
    views.publish_views(lake, {"item_measures_view": None})
    views.open_views(lake)
    return measures.measure_counts(
        {
            "item_measures_view": lake.spark.table("item_measures_view"),
            "item_measures_table": lake.table("core", SNAPSHOT_TABLE),
            "item_measures_in_place": lake.table("core", "order_items"),
            "item_measures_materialized": lake.table("core", PROJECTION),
        }
    )


def update_delivery_days(lake: Lake, layer: str = "core", name: str = "order_items") -> DataFrame:
    """Sets ``calc_delivery_time_days`` of a stored items table where the order was delivered; the updated table."""
    delivered = lake.table("core", "orders").where(F.col("order_delivered_customer_date").isNotNull())
    days = measures.delivery_days_per_order(delivered)
    return update_stored(lake, layer, name, days, ["order_id"], {"calc_delivery_time_days": "delivery_time_days"})


def update_payment_counts(lake: Lake, layer: str = "core", name: str = "order_items") -> DataFrame:
    """Sets ``calc_payment_count`` of a stored items table where the order has payments; the updated table."""
    counts = measures.installments_per_order(lake.table("core", "order_payments"))
    return update_stored(lake, layer, name, counts, ["order_id"], {"calc_payment_count": "payment_count"})


# --- stage 3 ----------------------------------------------------------------------------------------------


def publish_window_views(lake: Lake) -> DataFrame:
    """Publishes the customer sales and category delivery analyses as named views; their sizes."""
    views.publish_views(lake, {"customer_sales_analysis": None, "category_delivery_analysis": None})
    views.open_views(lake)
    spark = lake.spark
    return union_all(
        [
            spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
            for v in ("customer_sales_analysis", "category_delivery_analysis")
        ]
    )


# --- stage 4 ----------------------------------------------------------------------------------------------


def build_warehouse_layer(lake: Lake) -> DataFrame:
    """Builds and writes the calendar, dimensions and fact; checks foreign keys; publishes all five."""
    built = warehouse.build_warehouse(published_clean(lake))
    run = lake.new_run()
    paths = run_concurrently({name: (lambda n=name, df=df: lake.write("mart", n, df, run)) for name, df in built.by_name().items()})
    written = warehouse.Warehouse(**{name: lake.spark.read.parquet(p) for name, p in paths.items()})
    report, key = warehouse.foreign_key_report(written), ["order_id", "order_item_id"]
    if has_repeated_keys(written.fact_order_items, key):
        repeated = repeated_keys(written.fact_order_items, key, "fact_order_items").agg(F.count(F.lit(1)).alias("missing_rows"))
        report = report.unionByName(repeated.select(F.lit("repeated (order_id, order_item_id)").alias("dimension"), "missing_rows"))
    problems = report.where(F.col("missing_rows") > 0).collect()
    if problems:
        raise PublishError(f"fact_order_items: not published: {[r.asDict() for r in problems]}")
    lake.commit("mart", paths, run)
    return warehouse.warehouse_counts(published_warehouse(lake))


# --- stage 5 ----------------------------------------------------------------------------------------------

REPORTS = ("report_category_sales", "report_seller_delivery", "report_state_orders", "report_category_totals")


def run_reports(lake: Lake) -> DataFrame:
    """Writes the category, seller delivery, customer state and category total reports.

    Returns (report_name, row_count) of the published reports.
    """
    sales = warehouse.star_sales_rows(published_warehouse(lake), lake.table("core", "orders"))
    built = {
        "report_category_sales": reports.category_sales(sales),
        "report_seller_delivery": reports.seller_delivery(sales),
        "report_state_orders": reports.state_orders(sales),
        "report_category_totals": reports.category_totals(sales),
    }
    run = lake.new_run()
    paths = {name: lake.write("reports", name, df, run) for name, df in built.items()}
    lake.commit("reports", paths, run)
    return union_all(
        [
            lake.table("reports", n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("report_name"), "row_count")
            for n in REPORTS
        ]
    )


# --- full refresh -------------------------------------------------------------------------------------------

PUBLISHED_TABLES = (
    ("orders", "core"),
    ("customers", "core"),
    ("products", "core"),
    ("sellers", "core"),
    ("order_items", "core"),
    ("order_payments", "core"),
    ("order_reviews", "core"),
    (SNAPSHOT_TABLE, "core"),
    ("dim_date", "mart"),
    ("dim_customers", "mart"),
    ("dim_products", "mart"),
    ("dim_sellers", "mart"),
    ("fact_order_items", "mart"),
)


def published_counts(lake: Lake) -> DataFrame:
    return union_all(
        [
            lake.table(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, layer in PUBLISHED_TABLES
        ]
    )


def refresh_from_staging(lake: Lake, raw: RawTables, staged_reviews: DataFrame | None = None) -> DataFrame:
    """Stages one to five over already loaded staging tables; row counts of the published tables."""
    build_clean_layer(lake, raw, staged_reviews)
    build_item_measures(lake)
    publish_window_views(lake)
    build_warehouse_layer(lake)
    run_reports(lake)
    return published_counts(lake)


def load_staging(
    lake: Lake,
    files: dict[str, str],
    reject_root: str | None = None,
    formats: dict[str, csv_ingest.CsvFormat] | None = None,
    budgets: dict[str, int] | None = None,
) -> DataFrame:
    """Loads the raw CSV files into the staging layer (typed reviews included); loaded/rejected counts.

    Tables without a file stay as they are. ``formats`` and ``budgets``: see ``csv_ingest.ingest_files``.
    """
    outcome = csv_ingest.ingest_files(lake.spark, files, reject_root or f"{lake.root}/_rejects/{lake.new_run()}", formats=formats, budgets=budgets)
    run = lake.new_run()
    paths = {name: lake.write("staging", name, df, run) for name, df in outcome.staging.items()}
    if schemas.ORDER_REVIEWS.raw_name in files:
        paths[STAGED_REVIEWS] = lake.write("staging", STAGED_REVIEWS, outcome.staged_reviews, run)
    outcome.release()
    lake.commit("staging", paths, run)
    return outcome.counts


STAGED_REVIEWS = "order_reviews_typed"


def staging_tables(lake: Lake) -> tuple[RawTables, DataFrame]:
    raw = RawTables(
        orders=lake.table("staging", schemas.ORDERS.raw_name),
        customers=lake.table("staging", schemas.CUSTOMERS.raw_name),
        products=lake.table("staging", schemas.PRODUCTS.raw_name),
        sellers=lake.table("staging", schemas.SELLERS.raw_name),
        order_items=lake.table("staging", schemas.ORDER_ITEMS.raw_name),
        order_payments=lake.table("staging", schemas.ORDER_PAYMENTS.raw_name),
        order_reviews=lake.table("staging", schemas.ORDER_REVIEWS.raw_name),
    )
    return raw, lake.table("staging", STAGED_REVIEWS)


def full_refresh(spark: SparkSession, files: dict[str, str], lake_root: str, formats: dict[str, csv_ingest.CsvFormat] | None = None) -> DataFrame:
    """Raw CSV files to reports: load, clean, measures, views, warehouse, reports, in that order.

    Each stage publishes atomically and replaces its outputs, so rerunning after a stop or a
    failure at any point ends with the same tables as one uninterrupted run. ``formats`` names the
    layout of files that differ from the usual one. Returns the row counts of the published clean,
    snapshot and warehouse tables.
    """
    lake = Lake(spark, lake_root)
    load_staging(lake, files, formats=formats)
    raw, staged = staging_tables(lake)
    return refresh_from_staging(lake, raw, staged)


# --- jobs: (spark, folder of raw tables); outputs go to the lake of that folder --------------------------


def _ensure_core(spark: SparkSession, source_dir: str, lake: Lake) -> None:
    if not lake.has("core", "orders"):
        build_clean_layer(lake, read_all(spark, source_dir))


def _ensure_mart(spark: SparkSession, source_dir: str, lake: Lake) -> None:
    _ensure_core(spark, source_dir, lake)
    if not lake.has("mart", "fact_order_items"):
        build_warehouse_layer(lake)


def clean_layer_build(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stage one: clean, check and publish the seven tables; their row counts."""
    return build_clean_layer(lake_for(spark, source_dir, lake_root), read_all(spark, source_dir))


def item_measures_build(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stage two: publish the four measure forms (building the clean layer first if absent)."""
    lake = lake_for(spark, source_dir, lake_root)
    _ensure_core(spark, source_dir, lake)
    return build_item_measures(lake)


def window_views_publish(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stage three: publish the two analysis views (building the clean layer first if absent)."""
    lake = lake_for(spark, source_dir, lake_root)
    _ensure_core(spark, source_dir, lake)
    return publish_window_views(lake)


def warehouse_build(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stage four: build and publish the star schema (building the clean layer first if absent)."""
    lake = lake_for(spark, source_dir, lake_root)
    _ensure_core(spark, source_dir, lake)
    return build_warehouse_layer(lake)


def reporting_run(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stage five: write the reports from the published warehouse (built first if absent)."""
    lake = lake_for(spark, source_dir, lake_root)
    _ensure_mart(spark, source_dir, lake)
    return run_reports(lake)


# --- the same results in SQL --------------------------------------------------------------------------------

CLEAN_LAYER_BUILD_SQL = quality.AUDIT_LOAD_COUNTS_SQL
ITEM_MEASURES_BUILD_SQL = measures.AUDIT_MEASURE_COUNTS_SQL
WAREHOUSE_BUILD_SQL = warehouse.AUDIT_WAREHOUSE_COUNTS_SQL

WINDOW_VIEWS_PUBLISH_SQL = with_ctes(
    warehouse.SALES_CTES + analytics._DELIVERED + cleaning.ctes("clean_customers"),
    """
SELECT 'customer_sales_analysis' AS view_name, count(*) AS row_count
FROM clean_orders o JOIN clean_order_items i ON o.order_id = i.order_id JOIN clean_customers c ON o.customer_id = c.customer_id
UNION ALL
SELECT 'category_delivery_analysis', count(*) FROM delivered_rows
""",
)

REPORTING_RUN_SQL = with_ctes(
    warehouse.SALES_CTES,
    """
SELECT 'report_category_sales' AS report_name, count(DISTINCT coalesce(product_category_name, 'Unknown')) AS row_count FROM sales_rows
UNION ALL SELECT 'report_seller_delivery', count(*) FROM (
  SELECT seller_id FROM sales_rows WHERE delivery_time_days IS NOT NULL GROUP BY seller_id HAVING count(DISTINCT order_id) >= 5)
UNION ALL SELECT 'report_state_orders', count(DISTINCT customer_state) FROM sales_rows
UNION ALL SELECT 'report_category_totals', count(*) FROM (SELECT DISTINCT product_category_name FROM sales_rows)
""",
)

FULL_REFRESH_RUN_SQL = with_ctes(
    warehouse.SALES_CTES + cleaning.ctes("clean_order_payments", "clean_order_reviews"),
    """
SELECT 'orders' AS table_name, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'customers', count(*) FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'order_payments', count(*) FROM clean_order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM clean_order_reviews
UNION ALL SELECT 'order_items_with_calculations', count(*) FROM clean_order_items
UNION ALL SELECT 'dim_date', CAST(max(CAST(coalesce(order_delivered_customer_date, order_estimated_delivery_date) AS DATE))
  - min(CAST(order_purchase_timestamp AS DATE)) + 1 AS BIGINT) FROM clean_orders
UNION ALL SELECT 'dim_customers', count(*) FROM clean_customers
UNION ALL SELECT 'dim_products', count(*) FROM clean_products
UNION ALL SELECT 'dim_sellers', count(*) FROM clean_sellers
UNION ALL SELECT 'fact_order_items', count(*) FROM sales_rows
""",
)
