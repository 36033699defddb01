"""Data-quality jobs: pre-publication checks, drop accounting, conflicts, profiles and rejects.

The checks run on the candidate rows of each clean table, i.e. what cleaning would publish
without its failure guards, and report violations as rows. A pipeline refuses to publish a
table with any reported violation. Every job is a union of per-table single-pass aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.functions.columns import is_blank_text, key_text, lenient_int, lenient_timestamp
from tidemart.operators.checks import null_counts, over_length_counts, repeated_keys, union_all
from tidemart.plans import cleaning, warehouse
from tidemart.plans.cleaning import CleanTables
from tidemart.plans.sqltext import with_ctes
from tidemart.session import checkpointed
from tidemart.sources.tables import RawTables, read_all


def candidates(raw: RawTables, staged_reviews: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per clean table name: the rows cleaning would publish, before its failure guards."""
    staged = staged_reviews if staged_reviews is not None else cleaning.stage_reviews(raw.order_reviews)
    return {
        "orders": cleaning.orders_candidates(raw.orders).dropDuplicates(),
        "customers": cleaning.customers_candidates(raw.customers).dropDuplicates(),
        "products": cleaning.products_candidates(raw.products).dropDuplicates(),
        "sellers": cleaning.sellers_candidates(raw.sellers).dropDuplicates(),
        "order_items": cleaning.items_with_defaults(cleaning.items_best_versions(raw.order_items)),
        "order_payments": cleaning.payments_with_defaults(cleaning.payments_best_versions(raw.order_payments)),
        "order_reviews": cleaning.reviews_with_defaults(cleaning.reviews_best_versions(staged)),
    }


def unique_key_violations(cands: dict[str, DataFrame]) -> DataFrame:
    return union_all([repeated_keys(df, schemas.BY_CLEAN_NAME[n].key, n) for n, df in cands.items()])


def not_null_counts(cands: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_counts(df, schemas.BY_CLEAN_NAME[n].not_null, n) for n, df in cands.items()])


def max_length_counts(cands: dict[str, DataFrame]) -> DataFrame:
    return union_all([over_length_counts(df, schemas.BY_CLEAN_NAME[n].max_lengths, n) for n, df in cands.items()])


def load_counts(clean: CleanTables) -> DataFrame:
    """(TableName, RowCount) of the seven clean tables, under their report labels."""
    tables = clean.by_name()
    return union_all(
        [
            tables[spec.clean_name].agg(F.count(F.lit(1)).alias("RowCount")).select(
                F.lit(spec.audit_label).alias("TableName"), "RowCount"
            )
            for spec in schemas.ALL_TABLES
        ]
    )


def _filtered(raw: RawTables, staged: DataFrame) -> dict[str, DataFrame]:
    """Per raw table name: rows passing the required filter, before any default."""
    tables = raw.by_raw_name()
    tables[schemas.ORDER_REVIEWS.raw_name] = staged
    return {name: df.where(cleaning.required_filter(schemas.BY_RAW_NAME[name])) for name, df in tables.items()}


def drop_counts(raw: RawTables) -> DataFrame:
    """Per raw table: raw rows = dropped for a missing required field + removed repeats + clean rows.

    Clean rows are counted without the publication guards, so this report works on any input.
    """
    staged = cleaning.stage_reviews(raw.order_reviews)
    cands = candidates(raw, staged)
    clean_name = {spec.raw_name: spec.clean_name for spec in schemas.ALL_TABLES}
    raw_tables = raw.by_raw_name()
    raw_tables[schemas.ORDER_REVIEWS.raw_name] = staged
    parts = []
    for name, df in raw_tables.items():
        spec = schemas.BY_RAW_NAME[name]
        counts = df.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~cleaning.required_filter(spec)).alias("dropped_required"),
        ).withColumn("table_name", F.lit(name))
        kept = cands[clean_name[name]].agg(F.count(F.lit(1)).alias("clean_rows")).withColumn("table_name", F.lit(name))
        parts.append(
            counts.join(kept, "table_name").select(
                "table_name",
                "raw_rows",
                "dropped_required",
                (F.col("raw_rows") - F.col("dropped_required") - F.col("clean_rows")).alias("removed_repeats"),
                "clean_rows",
            )
        )
    return union_all(parts)


#: Repeated keys of a table that are broadcast at most; beyond it the join shuffles.
BROADCAST_KEYS = 1_000_000


def key_conflicts(raw: RawTables) -> DataFrame:
    """Keys held by two or more rows passing the required filter: rows and distinct versions.

    Most keys occur once. So the keys are first counted by their hashes alone, and whole rows are compared
    only where a hash repeats. Keys that merely share a hash are told apart then.
    """
    tables = _filtered(raw, cleaning.stage_reviews(raw.order_reviews))
    hashed = {name: df.withColumn("_hash", F.xxhash64(*schemas.BY_RAW_NAME[name].key)) for name, df in tables.items()}
    repeated = checkpointed(
        union_all([df.groupBy("_hash").count().where("count > 1").select("_hash", F.lit(name).alias("table_name")) for name, df in hashed.items()])
    )
    sizes = {r["table_name"]: r["count"] for r in repeated.groupBy("table_name").count().collect()}
    parts = []
    for name, df in tables.items():
        key = schemas.BY_RAW_NAME[name].key
        version = F.struct(*[F.col(c) for c in df.columns])
        hashes = repeated.where(F.col("table_name") == name).select("_hash")
        if sizes.get(name, 0) <= BROADCAST_KEYS:
            hashes = F.broadcast(hashes)
        parts.append(
            hashed[name]
            .join(hashes, "_hash", "left_semi")
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(version).alias("version_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), key_text(*key).alias("key_text"), "row_count", "version_count")
        )
    return union_all(parts)


def is_blank(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(is_blank_text(c), F.lit(False))
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.coalesce(c == F.lit(schemas.BLANK_TIMESTAMP).cast("timestamp_ntz"), F.lit(False))
    return F.lit(False)


def null_profile(raw: RawTables) -> DataFrame:
    """Per raw table and column: rows, NULLs, blanks and exact distinct non-NULL values.

    One scan per table: every row yields one (column, value-as-text) pair per column (text is an
    exact, one-to-one form of every raw type), which are counted per distinct value with map-side
    partial aggregation, then rolled up per column. A value held by most rows is collapsed on
    the map side before the shuffle.
    """
    parts = []
    for name, df in raw.by_raw_name().items():
        pairs = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f.name).cast("string").alias("_v"),
                    is_blank(f).alias("_blank"),
                )
                for f in df.schema.fields
            ]
        )
        per_value = (
            df.select(F.inline(pairs))
            .groupBy("column_name", "_v")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_blank").alias("_blank"))
        )
        counts = per_value.groupBy("column_name").agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col("_v").isNull(), F.col("_n"))).alias("null_count"),
            F.sum(F.when(F.col("_blank"), F.col("_n"))).alias("blank_count"),
            F.count("_v").alias("distinct_count"),
        )
        # Every declared column gets a row, with zeros for an empty table.
        declared = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
        parts.append(
            declared.join(F.broadcast(counts), "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_count")],
            )
        )
    return union_all(parts)


def review_rejects(raw_reviews: DataFrame) -> DataFrame:
    """(review_id, column_name, raw_value) for every review value present as text but not typable.

    One scan: each row yields one candidate per typed column; repeated input rows repeat.
    """
    typed = {
        "review_score": lenient_int("review_score"),
        "review_creation_date": lenient_timestamp("review_creation_date"),
        "review_answer_timestamp": lenient_timestamp("review_answer_timestamp"),
    }
    pairs = raw_reviews.select(
        "review_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), expr.isNull().alias("_untyped"))
                    for c, expr in typed.items()
                ]
            )
        ),
    )
    return pairs.where(F.col("raw_value").isNotNull() & F.col("_untyped")).select("review_id", "column_name", "raw_value")


def orphan_counts(clean: CleanTables, fact_rows: DataFrame) -> DataFrame:
    """(check_name, row_count): clean rows whose references are missing, and items the fact drops.

    Each check is a left anti join on the reference key, counted; ids match as exact text.
    """

    def missing(rows: DataFrame, on: list[str], ref: DataFrame, label: str) -> DataFrame:
        return (
            rows.select(*on)
            .join(ref.select(*on).distinct(), on, "left_anti")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(label).alias("check_name"), "row_count")
        )

    items, orders = clean.order_items, clean.orders
    return union_all(
        [
            missing(items, ["order_id"], orders, "items_without_order"),
            missing(items, ["product_id"], clean.products, "items_without_product"),
            missing(items, ["seller_id"], clean.sellers, "items_without_seller"),
            missing(orders, ["customer_id"], clean.customers, "orders_without_customer"),
            missing(orders, ["order_id"], items, "orders_without_items"),
            missing(clean.order_payments, ["order_id"], orders, "payments_without_order"),
            missing(clean.order_reviews, ["order_id"], orders, "reviews_without_order"),
            missing(items, ["order_id", "order_item_id"], fact_rows, "items_not_in_fact"),
        ]
    )


# --- jobs -------------------------------------------------------------------------------------------------


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more candidate rows of a clean table (empty when keys hold)."""
    return unique_key_violations(candidates(read_all(spark, source_dir)))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column of every clean table."""
    return not_null_counts(candidates(read_all(spark, source_dir)))


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of text values over their declared length, per clean table and column."""
    return max_length_counts(candidates(read_all(spark, source_dir)))


def audit_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven clean tables."""
    return load_counts(cleaning.clean_tables(spark, source_dir))


def cleaning_drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: where every raw row went."""
    return drop_counts(read_all(spark, source_dir))


def key_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys arriving more than once, with their row and version counts."""
    return key_conflicts(read_all(spark, source_dir))


def staging_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw column."""
    return null_profile(read_all(spark, source_dir))


def orphan_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows with a missing reference, per check, including items the fact drops."""
    clean = cleaning.clean_tables(spark, source_dir)
    return orphan_counts(clean, warehouse.sales_rows(clean))


def review_parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review values that were present as text but could not be typed."""
    return review_rejects(read_all(spark, source_dir).order_reviews)


# --- the same results in SQL -------------------------------------------------------------------------------

_CLEAN_LABELS = [
    ("Orders", "clean_orders"),
    ("Customers", "clean_customers"),
    ("Products", "clean_products"),
    ("Sellers", "clean_sellers"),
    ("Order Items", "clean_order_items"),
    ("Order Payments", "clean_order_payments"),
    ("Order Reviews", "clean_order_reviews"),
]

AUDIT_LOAD_COUNTS_SQL = with_ctes(
    cleaning.ctes(*[t for _, t in _CLEAN_LABELS]),
    "\nUNION ALL\n".join(f"SELECT '{label}' AS TableName, count(*) AS RowCount FROM {t}" for label, t in _CLEAN_LABELS),
)

_REQUIRED_SQL = {
    "shop_orders": ("shop_orders", "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL "
                    "AND order_estimated_delivery_date IS NOT NULL", "clean_orders"),
    "shop_customers": ("shop_customers", "customer_id IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL",
                       "clean_customers"),
    "shop_products": ("shop_products", "product_id IS NOT NULL", "clean_products"),
    "shop_sellers": ("shop_sellers", "seller_id IS NOT NULL AND seller_state IS NOT NULL", "clean_sellers"),
    "order_items": ("order_items", "order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL "
                    "AND shipping_limit_date IS NOT NULL", "clean_order_items"),
    "order_payments": ("order_payments", "order_id IS NOT NULL", "clean_order_payments"),
    "order_reviews": ("staged_reviews", "review_id IS NOT NULL AND order_id IS NOT NULL AND review_creation_date IS NOT NULL",
                      "clean_order_reviews"),
}

CLEANING_DROP_COUNTS_SQL = with_ctes(
    cleaning.ctes(*[t for _, t in _CLEAN_LABELS]),
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ({cond})) AS dropped_required, "
        f"count(*) FILTER (WHERE {cond}) - (SELECT count(*) FROM {clean}) AS removed_repeats, "
        f"(SELECT count(*) FROM {clean}) AS clean_rows FROM {src}"
        for name, (src, cond, clean) in _REQUIRED_SQL.items()
    ),
)

_KEYS_SQL = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "shop_products": ["product_id"],
    "shop_sellers": ["seller_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
}

KEY_CONFLICT_REPORT_SQL = with_ctes(
    cleaning.ctes("clean_order_reviews"),
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in _KEYS_SQL[name])}) AS key_text, "
        f"count(*) AS row_count, count(DISTINCT t) AS version_count FROM {src} t WHERE {cond} "
        f"GROUP BY {', '.join(_KEYS_SQL[name])} HAVING count(*) > 1"
        for name, (src, cond, _) in _REQUIRED_SQL.items()
    ),
)

REVIEW_PARSE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT review_id, '{c}' AS column_name, {c} AS raw_value FROM order_reviews "
    f"WHERE {c} IS NOT NULL AND ({typed.format(c=c)}) IS NULL"
    for c, typed in [
        ("review_score", cleaning.LENIENT_INT_SQL),
        ("review_creation_date", cleaning.LENIENT_TIMESTAMP_SQL),
        ("review_answer_timestamp", cleaning.LENIENT_TIMESTAMP_SQL),
    ]
)

# Candidate rows of each clean table in SQL: distinct for the four entity tables, the cleaning
# result (without guards) for the keyed ones.
_CANDIDATE_SQL = {
    "orders": "SELECT * FROM clean_orders",
    "customers": "SELECT * FROM clean_customers",
    "products": "SELECT * FROM clean_products",
    "sellers": "SELECT * FROM clean_sellers",
    "order_items": "SELECT * FROM clean_order_items",
    "order_payments": "SELECT * FROM clean_order_payments",
    "order_reviews": "SELECT * FROM clean_order_reviews",
}
_ALL_CLEAN = cleaning.ctes(*[t for _, t in _CLEAN_LABELS])


def _keys_sql(name: str) -> str:
    return ", ".join(schemas.BY_CLEAN_NAME[name].key)


CHECK_UNIQUE_KEYS_SQL = with_ctes(
    _ALL_CLEAN,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in schemas.BY_CLEAN_NAME[n].key)}) "
        f"AS key_text, count(*) AS row_count FROM ({q}) GROUP BY {_keys_sql(n)} HAVING count(*) > 1"
        for n, q in _CANDIDATE_SQL.items()
    ),
)

CHECK_NOT_NULL_SQL = with_ctes(
    _ALL_CLEAN,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({q})"
        for n, q in _CANDIDATE_SQL.items()
        for c in schemas.BY_CLEAN_NAME[n].not_null
    ),
)

CHECK_MAX_LENGTH_SQL = with_ctes(
    _ALL_CLEAN,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, '{c}' AS column_name, CAST({m} AS INTEGER) AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {m}) AS too_long FROM ({q})"
        for n, q in _CANDIDATE_SQL.items()
        for c, m in schemas.BY_CLEAN_NAME[n].max_lengths.items()
    ),
)


def blank_count_sql(field) -> str:
    if isinstance(field.dataType, T.StringType):
        return f"count(*) FILTER (WHERE regexp_full_match({field.name}, '[ \\t\\n\\x0B\\f\\r]*'))"
    if isinstance(field.dataType, T.TimestampNTZType):
        return f"count(*) FILTER (WHERE {field.name} = TIMESTAMP '{schemas.BLANK_TIMESTAMP}')"
    return "CAST(0 AS BIGINT)"


STAGING_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.raw_name}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank_count_sql(f)} AS blank_count, "
    f"count(DISTINCT {f.name}) AS distinct_count FROM {spec.raw_name}"
    for spec in schemas.ALL_TABLES
    for f in spec.schema.fields
)

_ORPHAN_CHECKS = [
    ("items_without_order", "clean_order_items", "order_id", "clean_orders"),
    ("items_without_product", "clean_order_items", "product_id", "clean_products"),
    ("items_without_seller", "clean_order_items", "seller_id", "clean_sellers"),
    ("orders_without_customer", "clean_orders", "customer_id", "clean_customers"),
    ("orders_without_items", "clean_orders", "order_id", "clean_order_items"),
    ("payments_without_order", "clean_order_payments", "order_id", "clean_orders"),
    ("reviews_without_order", "clean_order_reviews", "order_id", "clean_orders"),
]


def _orphan_sql() -> str:
    parts = [
        f"SELECT '{label}' AS check_name, count(*) AS row_count FROM {rows} r "
        f"WHERE NOT EXISTS (SELECT 1 FROM {ref} x WHERE x.{key} = r.{key})"
        for label, rows, key, ref in _ORPHAN_CHECKS
    ]
    parts.append(
        "SELECT 'items_not_in_fact' AS check_name, count(*) AS row_count FROM clean_order_items r "
        "WHERE NOT EXISTS (SELECT 1 FROM sales_rows x WHERE x.order_id = r.order_id AND x.order_item_id = r.order_item_id)"
    )
    return with_ctes(warehouse.SALES_CTES + _ALL_CLEAN, "\nUNION ALL\n".join(parts))


ORPHAN_ROWS_REPORT_SQL = _orphan_sql()
