"""Nightly deliveries: raw rows that arrive over time, appended to staging and merged into the warehouse.

A delivery is all rows with one ``loaded_at``, in any of the raw tables. Orders and members (customers,
products, sellers) are sent again whenever they change, items may come before what they refer to, and
deliveries may overlap. Whatever the batches, the stored tables end up the same but for surrogate keys.

Appending writes one folder for each delivery and table, next to those of earlier deliveries. Merging keeps
orders, items and the fact in parts by month of purchase. It looks up the months that a batch touches, reads
only these and writes them anew; items that still miss their order or a member wait in a part of their own,
which every merge tries again. Each job commits all its tables together, so a job that fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.operators.checks import has_repeated_keys, union_all
from tidemart.operators.dedup import keep_first_per_key
from tidemart.plans import cleaning, measures, warehouse
from tidemart.plans.pipeline import lake_for
from tidemart.plans.sqltext import with_ctes
from tidemart.session import checkpointed
from tidemart.sources.lake import WHOLE, Lake, Published, PublishError

LOADED_AT = "loaded_at"
#: The log of appended deliveries: one row for each delivery and table.
DELIVERY_LOG = "delivery_log"
#: The part of items that lack their order, customer, product or seller.
WAITING = "waiting"

_LOG_SCHEMA = schemas.struct((LOADED_AT, schemas.TS), ("table_name", schemas.STR), ("appended_rows", T.LongType()), ("total_rows", T.LongType()))

# --- staging ------------------------------------------------------------------------------------------------


def append_deliveries(lake: Lake, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Appends the deliveries in ``batch`` (table name -> rows with ``loaded_at``) to the staging tables as they are.

    Deliveries that are in the log already are passed over, so appending one again adds nothing. Returns the
    log: loaded_at, table_name, appended_rows and total_rows, the rows of the table once that delivery was in.
    """
    run, staging = lake.new_run(), lake.current("staging")
    log = lake.read(staging.get(DELIVERY_LOG, Published(_LOG_SCHEMA.json(), {})))
    done = F.broadcast(log.select(LOADED_AT).distinct())  # one row for each delivery
    parts = {}
    for name, rows in batch.items():
        label = F.date_format(LOADED_AT, "yyyyMMdd'T'HHmmss.SSSSSS")
        parts[name] = lake.write_parts("staging", name, rows.join(done, LOADED_AT, "left_anti").withColumn("delivery", label), run, "delivery")
    counts = [
        lake.read(Published(rows.schema.json(), parts[name])).groupBy(LOADED_AT).agg(F.count(F.lit(1)).alias("appended_rows")).withColumn("table_name", F.lit(name))
        for name, rows in batch.items()
        if parts[name]
    ]
    if not counts:
        return log
    before = log.groupBy("table_name").agg(F.max("total_rows").alias("before"))
    so_far = F.sum("appended_rows").over(Window.partitionBy("table_name").orderBy(LOADED_AT))
    added = union_all(counts).join(before, "table_name", "left").withColumn("total_rows", so_far + F.coalesce("before", F.lit(0)))
    parts[DELIVERY_LOG] = {run: lake.write("staging", DELIVERY_LOG, added.select(*_LOG_SCHEMA.names).coalesce(1), run)}
    earlier = {name: staging[name].parts if name in staging else {} for name in parts}
    lake.publish({"staging": {name: earlier[name] | new for name, new in parts.items()}}, run)
    return lake.table("staging", DELIVERY_LOG)


# --- warehouse ----------------------------------------------------------------------------------------------

# Beside the clean columns the stored items keep price and freight as sent, where NULL isn't 0: the choice
# between versions of an item depends on it.
_SENT = {"price": "sent_price", "freight_value": "sent_freight_value"}
_MEMBERS = (
    (schemas.CUSTOMERS, cleaning.customers_candidates, "dim_customers", "customer_key"),
    (schemas.PRODUCTS, cleaning.products_candidates, "dim_products", "product_key"),
    (schemas.SELLERS, cleaning.sellers_candidates, "dim_sellers", "seller_key"),
)


def _latest(rows: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The version of each key that arrived last."""
    others = [F.col(c) for c in spec.columns if c not in spec.key]
    return keep_first_per_key(rows, spec.key, [F.col(LOADED_AT).desc_nulls_last(), *others])


def _as_sent(items: DataFrame) -> DataFrame:
    """Stored items with the values that their version was chosen by."""
    known = {c: sent for c, sent in _SENT.items() if sent in items.columns}
    return items.select(*[F.col(known.get(c, c)).alias(c) for c in schemas.ORDER_ITEMS.columns])


def _month(timestamp: str = "order_purchase_timestamp"):
    return F.date_format(timestamp, "yyyy-MM")


class _State:
    """The stored tables that a merge starts from; tables that don't exist yet are empty."""

    def __init__(self, lake: Lake):
        self.lake, self.core, self.mart = lake, lake.current("core"), lake.current("mart")

    def stored(self, layer: str, name: str, schema: T.StructType) -> Published:
        return getattr(self, layer).get(name, Published(schema.json(), {}))

    def others(self, layer: str, name: str, read: set[str]) -> dict[str, str]:
        """The folders that stay when the parts in ``read`` are written anew."""
        table = getattr(self, layer).get(name)
        return {label: path for label, path in table.parts.items() if label not in read} if table else {}


def merge_deliveries(lake: Lake, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Merges one or more deliveries (raw table name -> rows with ``loaded_at``) into clean tables and warehouse.

    The latest version of an order, customer, product or seller counts, and the best version of an item as
    in ``cleaning``; rows without their required columns are passed over. The fact then holds every item whose
    order, customer, product and seller have all arrived. Keys that exist never change, and merging a delivery
    again changes nothing. Tables may be missing from ``batch``. Returns the fact.
    """
    spark, run, state = lake.spark, lake.new_run(), _State(lake)
    core: dict = {}
    mart: dict = {}

    members = {}
    for spec, candidates, dim_name, key in _MEMBERS:
        table = state.stored("core", spec.clean_name, spec.schema)
        stored = lake.read(table)
        if spec.raw_name in batch:
            new = candidates(batch[spec.raw_name], LOADED_AT)
            merged = cleaning.guarded(_latest(stored.unionByName(new, allowMissingColumns=True), spec), spec)
            core[spec.clean_name] = lake.write("core", spec.clean_name, merged, run)
            stored = spark.read.parquet(core[spec.clean_name])
        rows = stored.select(*(warehouse.PRODUCT_ATTRIBUTES if spec is schemas.PRODUCTS else spec.columns))
        dimension = lake.read(state.stored("mart", dim_name, T.StructType([T.StructField(key, schemas.INT), *rows.schema.fields])))
        if spec.raw_name in batch or dim_name not in state.mart:
            mart[dim_name] = lake.write("mart", dim_name, warehouse.extend_dimension(dimension, rows, spec.key[0], key), run)
            dimension = spark.read.parquet(mart[dim_name])
        members[dim_name] = dimension.select(spec.key[0], key)

    order_schema = T.StructType([*schemas.ORDERS.schema.fields, T.StructField(LOADED_AT, schemas.TS)])
    stored_orders = state.stored("core", "orders", order_schema)
    stored_items = state.stored("core", "order_items", schemas.ORDER_ITEMS.schema)
    stored_fact = state.stored("mart", "fact_order_items", warehouse.FACT_SCHEMA)
    new_orders = spark.createDataFrame([], order_schema)
    if schemas.ORDERS.raw_name in batch:
        new_orders = _latest(cleaning.orders_candidates(batch[schemas.ORDERS.raw_name], LOADED_AT), schemas.ORDERS)
    new_items = spark.createDataFrame([], schemas.ORDER_ITEMS.schema)
    if schemas.ORDER_ITEMS.raw_name in batch:
        new_items = batch[schemas.ORDER_ITEMS.raw_name].select(*schemas.ORDER_ITEMS.columns)

    # The months to write anew: those of orders that changed or whose items did, and of waiting items that
    # now have all they refer to. Only ids and dates of the other months are read.
    known = lake.read(stored_orders).select("order_id", "customer_id", _month().alias("month"))
    waiting = lake.read(stored_items, {WAITING})
    complete = waiting.join(members["dim_products"], "product_id", "left_semi").join(members["dim_sellers"], "seller_id", "left_semi")
    admitted = known.join(complete, "order_id", "left_semi").join(members["dim_customers"], "customer_id", "left_semi")
    changed = known.join(new_orders.select("order_id").union(new_items.select("order_id")), "order_id", "left_semi")
    months = new_orders.select(_month().alias("month")).union(changed.select("month")).union(admitted.select("month")).distinct()
    read = {r["month"] for r in months.collect()} | {WAITING}
    labels = {label for table in (stored_orders, stored_items, stored_fact) for label in table.parts}
    if WHOLE in labels:  # a table that isn't in parts yet
        read |= labels

    orders = lake.read(stored_orders, read).unionByName(new_orders, allowMissingColumns=True)
    orders = cleaning.guarded(_latest(orders, schemas.ORDERS), schemas.ORDERS).withColumn("month", _month())
    order_parts = lake.write_parts("core", "orders", orders, run, "month")
    core["orders"] = state.others("core", "orders", read) | order_parts
    orders = lake.read(Published(orders.drop("month").schema.json(), order_parts))

    best = cleaning.items_best_versions(_as_sent(lake.read(stored_items, read)).unionByName(new_items))
    best = best.withColumns({sent: F.col(c) for c, sent in _SENT.items()})
    items = cleaning.guarded(cleaning.items_with_defaults(best, *_SENT.values()), schemas.ORDER_ITEMS)
    # Orders take their customer's key before they meet the items, whose rows are wider and more.
    keyed_orders = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date").join(members["dim_customers"], "customer_id", "left").drop("customer_id")
    placed = (
        items.join(warehouse.small_lookup(members["dim_products"]), "product_id", "left")
        .join(warehouse.small_lookup(members["dim_sellers"]), "seller_id", "left")
        .join(keyed_orders, "order_id", "left")
    )
    arrived = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull() & F.col("seller_key").isNotNull()
    placed = checkpointed(placed.withColumn("month", F.when(arrived, _month()).otherwise(F.lit(WAITING))))
    columns = [*schemas.ORDER_ITEMS.columns, *_SENT.values()]
    item_parts = lake.write_parts("core", "order_items", placed.select(*columns, "month"), run, "month")
    core["order_items"] = state.others("core", "order_items", read) | item_parts
    projection = measures.measures_materialized(lake.written_parts("core", "order_items", run, "month"), "month")
    projected = lake.write_parts("core", "item_measures_materialized", projection, run, "month", dealt=True)
    core["item_measures_materialized"] = state.others("core", "item_measures_materialized", read) | projected

    # The months' items were all placed anew, so their fact rows are replaced as a whole and only lend their keys.
    complete = warehouse.with_measures(placed.where(F.col("month") != WAITING)).select(*warehouse.FACT_COLUMNS[1:], "month")
    fact = warehouse.with_fact_keys(complete, lake.read(stored_fact, read), warehouse.largest_key(lake.read(stored_fact), "order_item_key"))
    fact_parts = lake.write_parts("mart", "fact_order_items", fact.select(*warehouse.FACT_COLUMNS, "month"), run, "month")
    mart["fact_order_items"] = state.others("mart", "fact_order_items", read) | fact_parts
    everything = lake.read(Published(orders.schema.json(), core["orders"]))
    mart["dim_date"] = lake.write("mart", "dim_date", warehouse.date_dimension(everything), run)

    written = lake.read(Published(warehouse.FACT_SCHEMA.json(), fact_parts))
    if has_repeated_keys(written, schemas.ORDER_ITEMS.key):
        raise PublishError("fact_order_items: repeated (order_id, order_item_id) after merge: not published")
    lake.publish({"core": core, "mart": mart}, run)
    return lake.table("mart", "fact_order_items")


def merge_batch(lake: Lake, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``merge_deliveries`` for raw orders and items without arrival times, which count as arriving now."""
    batch = {schemas.ORDERS.raw_name: orders, schemas.ORDER_ITEMS.raw_name: items}
    return merge_deliveries(lake, {name: rows.withColumn(LOADED_AT, F.localtimestamp()) for name, rows in batch.items()})


# --- jobs: (spark, folder of landed tables); outputs go to a lake of that folder -------------------------------


def landed_tables(spark: SparkSession, source_dir: str, *specs: schemas.TableSpec) -> dict[str, DataFrame]:
    """The landed rows of the given tables by raw table name, read with their declared schemas."""
    stamp = T.StructField(LOADED_AT, schemas.TS)
    return {
        spec.raw_name: spark.read.schema(T.StructType([stamp, *spec.schema.fields])).parquet(f"{source_dir.rstrip('/')}/{landed_name(spec)}.parquet")
        for spec in specs
    }


def landed_name(spec: schemas.TableSpec) -> str:
    return f"landed_{spec.raw_name.removeprefix('shop_')}"


def in_batches(landed: Mapping[str, DataFrame], size: int) -> Iterator[dict[str, DataFrame]]:
    """The landed deliveries in order of arrival, ``size`` at a time."""
    times = union_all([rows.select(LOADED_AT) for rows in landed.values()]).distinct().orderBy(LOADED_AT).collect()  # one for each delivery
    for k in range(0, len(times), size):
        arrived = F.col(LOADED_AT).between(F.lit(times[k][0]).cast("timestamp_ntz"), F.lit(times[k : k + size][-1][0]).cast("timestamp_ntz"))
        yield {name: rows.where(arrived) for name, rows in landed.items()}


def append_landed_deliveries(spark: SparkSession, source_dir: str, lake_root: str | None = None, size: int = 20) -> DataFrame:
    """Appends all landed deliveries to the staging tables, ``size`` at a time; the delivery log."""
    lake = lake_for(spark, f"{source_dir}/landed", lake_root)
    landed = landed_tables(spark, source_dir, *schemas.ALL_TABLES)
    for batch in in_batches(landed, size):
        append_deliveries(lake, batch)
    log = lake.table("staging", DELIVERY_LOG) if lake.has("staging", DELIVERY_LOG) else spark.createDataFrame([], _LOG_SCHEMA)
    names = F.create_map(*[F.lit(n) for spec in schemas.ALL_TABLES for n in (spec.raw_name, landed_name(spec))])
    return log.withColumn("table_name", names[F.col("table_name")])


def merge_landed_deliveries(spark: SparkSession, source_dir: str, lake_root: str | None = None, size: int = 20) -> DataFrame:
    """Merges all landed deliveries into a warehouse, ``size`` at a time; the fact after the last one."""
    lake = lake_for(spark, f"{source_dir}/landed", lake_root)
    landed = landed_tables(spark, source_dir, schemas.ORDERS, schemas.ORDER_ITEMS, schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SELLERS)
    for batch in in_batches(landed, size):
        merge_deliveries(lake, batch)
    return lake.table("mart", "fact_order_items") if lake.has("mart", "fact_order_items") else spark.createDataFrame([], warehouse.FACT_SCHEMA)


# --- the same results in SQL ------------------------------------------------------------------------------------

APPEND_LANDED_DELIVERIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT loaded_at, '{landed_name(spec)}' AS table_name, count(*) AS appended_rows,
  CAST(sum(count(*)) OVER (ORDER BY loaded_at) AS BIGINT) AS total_rows
FROM {landed_name(spec)} GROUP BY loaded_at"""
    for spec in schemas.ALL_TABLES
)


def _current_sql(spec: schemas.TableSpec) -> str:
    """The last version of each key among rows with their required columns."""
    required = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    return f"""
SELECT * EXCLUDE (loaded_at) FROM {landed_name(spec)} WHERE {required}
QUALIFY row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY loaded_at DESC) = 1
"""


# The raw tables as they stand after the last delivery; the statements of a full build then apply to them.
CURRENT_CTES = [(spec.raw_name, _current_sql(spec)) for spec in (schemas.ORDERS, schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SELLERS)] + [
    ("order_items", "SELECT * EXCLUDE (loaded_at) FROM landed_order_items")
]

# The merged fact without its keys, which depend on the batches.
MERGED_FACT_SQL = with_ctes(
    CURRENT_CTES + warehouse.SALES_CTES,
    """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, product_price, freight_value, total_price,
  delivery_time_days, profit_margin
FROM sales_rows
""",
)
