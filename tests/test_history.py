"""Customer versions and load profiles on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.plans.history import customer_versions, keep_profiles, sales_by_state
from tidemart.sources.lake import Lake

CUSTOMER = "loaded_at timestamp_ntz, customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"


def day(n):
    return dt.datetime(2024, 1, n)


def test_returning_to_earlier_values_starts_a_version(spark):
    cities = ["a", "a", None, "b", "a ", "a"]
    rows = [(day(n), "c", "u", "1", city, "X") for n, city in enumerate(cities, 1)] + [(day(9), "c", None, "1", "ignored", "X"), (day(1), "c", "u", "1", "a", "X")]
    found = customer_versions(spark.createDataFrame(rows, CUSTOMER)).orderBy("valid_from").collect()
    assert [(r.customer_city, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found] == [
        ("a", 1, 3, False), ("Unknown", 3, 4, False), ("b", 4, 5, False), ("a ", 5, 6, False), ("a", 6, None, True)
    ]


def test_sales_count_for_the_state_at_purchase(spark):
    rows = [(day(3), "c", "u", "1", "a", "X"), (day(5), "c", "u", "1", "a", "Y")]
    versions = customer_versions(spark.createDataFrame(rows, CUSTOMER))
    orders = spark.createDataFrame([("early", "c", day(1)), ("on the day", "c", day(5)), ("before", "c", day(4))], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    fact = spark.createDataFrame([("early", 1), ("on the day", 2), ("on the day", 2), ("before", 8)], "order_id string, total_price int")
    fact = fact.withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    assert sorted(map(tuple, sales_by_state(fact, orders, versions).collect())) == [("X", 2, 9, 0, 0), ("Y", 1, 4, 3, 13)]


def test_profiling_a_date_again_replaces_only_its_rows(spark, scratch):
    lake, shape = Lake(spark, f"{scratch}/lake"), "loaded_at timestamp_ntz, name string"
    keep_profiles(lake, {"t": spark.createDataFrame([(day(1), None), (day(1), " "), (day(4), "x"), (day(4), None)], shape)})
    trend = keep_profiles(lake, {"t": spark.createDataFrame([(day(4), "x"), (day(7), "y")], shape)}).orderBy("load_date").collect()
    assert [(r.load_date.day, r.row_count, r.null_count, r.blank_count, r.missing_share, r.previous_missing_share) for r in trend] == [
        (1, 2, 1, 1, 1.0, None), (4, 1, 0, 0, 0.0, 1.0), (7, 1, 0, 0, 0.0, 0.0)
    ]
