"""Stored histories: only a missing folder means that nothing has been written yet."""

from __future__ import annotations

import os
import re

import pytest

from tidemart import schemas
from tidemart.plans.pipeline import _violations
from tidemart.sources.lake import Lake
from tidemart.streaming.incremental import BATCH, REPORT_SCHEMA, _latest, _previous


def _damaged(folder: str) -> str:
    os.makedirs(folder)
    with open(f"{folder}/part-00000.parquet", "w") as f:
        f.write("deliberately no Parquet file, made up for this test")
    return folder


def test_missing_history_is_empty_and_damaged_history_stops_the_job(spark, scratch):
    assert Lake(spark, f"{scratch}/new").current_paths("core") == {}
    assert _previous(spark, f"{scratch}/none", 3, REPORT_SCHEMA).count() == 0
    _damaged(f"{scratch}/lake/_commits")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        Lake(spark, f"{scratch}/lake").current_paths("core")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        _previous(spark, _damaged(f"{scratch}/report"), 3, REPORT_SCHEMA)


def test_every_repeated_key_is_listed(spark):
    columns = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schemas.ORDERS.schema if f.name != "order_id"]
    orders = spark.range(42).selectExpr("cast(id % 21 as string) as order_id", *columns)
    message = _violations(orders, schemas.ORDERS)[0]
    assert message.startswith("21 repeated keys")
    assert spark.read.parquet(re.search("listed in ([^,]+),", message)[1]).count() == 21


def test_an_emptied_report_stays_empty(spark, scratch):
    row = ("toys", 1, 1, None, None, None)
    for batch, rows in enumerate([[row], []]):
        spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(f"{scratch}/report/{BATCH}={batch}")
    assert _previous(spark, f"{scratch}/report", 1, REPORT_SCHEMA).count() == 1
    assert _previous(spark, f"{scratch}/report", 2, REPORT_SCHEMA).count() == 0
    assert _latest(spark, f"{scratch}/report").count() == 0
