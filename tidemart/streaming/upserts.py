"""Structured Streaming jobs that keep clean tables and reports current as raw rows arrive.

Keyed tables are maintained by a streaming aggregation: ``groupBy(key).agg(min(struct(...)))``
keeps, per key, the best version under the cleaning order (the struct starts with the ordering
fields, so its minimum is the version cleaning would keep). The aggregation state lives in
Spark's checkpointed state store, so any batching and any restart from the checkpoint give the
same state; a version arriving late still wins if cleaning prefers it.

Each micro-batch emits only the keys whose best version changed (update mode). ``foreachBatch``
writes them to a changelog folder named by the batch id, overwriting it, so a batch replayed
after a restart is applied exactly once. The current table is the latest change per key, with
cleaning's defaults applied on read (the stored versions stay raw, since defaults would change
the ordering of later arrivals).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart import schemas
from tidemart.operators.dedup import keep_first_per_key
from tidemart.plans import cleaning, quality

BATCH = "batch_id"


def _ntz_desc_key(c: str) -> Column:
    # Descending order on a timestamp_ntz as an ascending long, independent of the session zone.
    return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


ITEM_ORDER = [("_o0", lambda: _ntz_desc_key("shipping_limit_date"))] + [
    (c, (lambda c=c: F.col(c))) for c in ("product_id", "seller_id", "price", "freight_value", "shipping_limit_date")
]
REVIEW_ORDER = [("_o0", lambda: _ntz_desc_key("review_creation_date"))] + [
    (c, (lambda c=c: F.col(c)))
    for c in ("order_id", "review_score", "review_comment_title", "review_comment_message", "review_answer_timestamp",
              "review_creation_date")
]


def best_versions(rows: DataFrame, key: list[str], order: list[tuple[str, Callable[[], Column]]], columns: list[str]) -> DataFrame:
    """Per key, the first version under ``order`` (ascending, NULLs first), as one aggregation."""
    best = F.min(F.struct(*[make().alias(name) for name, make in order])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in key])


# Every this many batches, the latest version of every key is written as a snapshot, so readers
# merge one snapshot with the changes after it instead of replaying the whole changelog.
COMPACT_EVERY = 20


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
        return True
    except Exception:  # the path does not exist
        return False


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """Batch id of the newest complete snapshot (its writer's success marker present), if any."""
    if not _exists(spark, f"{out_dir}/snapshots"):
        return None
    ids = sorted((r[0] for r in spark.read.parquet(f"{out_dir}/snapshots").select("upto").distinct().collect()), reverse=True)
    for upto in ids:
        if _exists(spark, f"{out_dir}/snapshots/upto={upto}/_SUCCESS"):
            return int(upto)
    return None


def latest_rows(spark: SparkSession, out_dir: str, key: list[str], schema_columns: list[str], upto: int | None = None) -> DataFrame:
    """The current keyed table: the newest snapshot merged with the changes made after it."""
    log = spark.read.parquet(f"{out_dir}/changes")
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    base_id = _latest_snapshot(spark, out_dir)
    if upto is not None and base_id is not None and base_id > upto:
        base_id = None
    if base_id is not None:
        base = spark.read.parquet(f"{out_dir}/snapshots/upto={base_id}").withColumn(BATCH, F.lit(base_id).cast("int"))
        log = base.select(*schema_columns, BATCH).unionByName(log.where(F.col(BATCH) > base_id).select(*schema_columns, BATCH))
    return keep_first_per_key(log, key, [F.col(BATCH).desc()]).select(*schema_columns)


def compact(spark: SparkSession, out_dir: str, key: list[str], schema_columns: list[str], upto: int) -> None:
    """Writes the table as of batch ``upto`` as a snapshot (rewriting it if the batch is replayed)."""
    latest_rows(spark, out_dir, key, schema_columns, upto).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={upto}")


def _write_changes(
    out_dir: str,
    key: list[str],
    schema_columns: list[str],
    after: Callable[[SparkSession, int], None] | None = None,
    compact_every: int = COMPACT_EVERY,
):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/{BATCH}={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, out_dir, key, schema_columns, batch_id)
        if after is not None:
            after(batch.sparkSession, batch_id)

    return handle


def start_query(writer, spark: SparkSession, state_partitions: int | None = None) -> StreamingQuery:
    """Starts a streaming query, its stateful operators using ``state_partitions`` partitions.

    The state partition count is fixed when a query first starts (the checkpoint keeps it), so it
    is set only around the start and the session's own setting is restored right after. None
    keeps the session's setting.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _start(
    stream: DataFrame, name: str, checkpoint: str, handler, available_now: bool, state_partitions: int | None = None
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_query(writer, stream.sparkSession, state_partitions)


def read_stream(spark: SparkSession, source_dir: str, spec: schemas.TableSpec, files_per_batch: int | None) -> DataFrame:
    """Raw rows as a file stream in arrival (file) order, with the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# --- clean order items ----------------------------------------------------------------------------------


def start_items_upsert(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    after_batch: Callable[[SparkSession, int], None] | None = None,
    compact_every: int = COMPACT_EVERY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keeps ``out_dir`` current with the best version of every (order_id, order_item_id)."""
    spec = schemas.ORDER_ITEMS
    rows = read_stream(spark, source_dir, spec, files_per_batch).where(cleaning.required_filter(spec))
    best = best_versions(rows, list(spec.key), ITEM_ORDER, spec.columns)
    handler = _write_changes(out_dir, list(spec.key), spec.columns, after_batch, compact_every)
    return _start(best, "clean_order_items_upsert", checkpoint, handler, available_now, state_partitions)


def current_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean items table as of the last applied batch (defaults applied)."""
    spec = schemas.ORDER_ITEMS
    return cleaning.items_with_defaults(latest_rows(spark, out_dir, list(spec.key), spec.columns))


# --- reviews ---------------------------------------------------------------------------------------------


def start_review_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Types arriving review text, keeps the latest version per review_id, quarantines rejects.

    Two queries share the source: the keyed upsert, and an append-only reject quarantine.
    """
    spec = schemas.ORDER_REVIEWS
    text = read_stream(spark, source_dir, spec, files_per_batch)
    staged = cleaning.stage_reviews(text).where(cleaning.required_filter(spec))
    best = best_versions(staged, list(spec.key), REVIEW_ORDER, [f.name for f in schemas.STAGED_REVIEWS_SCHEMA.fields])
    review_cols = [f.name for f in schemas.STAGED_REVIEWS_SCHEMA.fields]
    handler = _write_changes(out_dir, ["review_id"], review_cols)
    upsert = _start(best, "review_upsert", f"{checkpoint}/upsert", handler, available_now, state_partitions)
    rejects = quality.review_rejects(read_stream(spark, source_dir, spec, files_per_batch))
    writer = (
        rejects.writeStream.queryName("review_rejects")
        .outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/rejects")
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return upsert, writer.start()


def current_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = [f.name for f in schemas.STAGED_REVIEWS_SCHEMA.fields]
    return cleaning.reviews_with_defaults(latest_rows(spark, out_dir, ["review_id"], cols))
