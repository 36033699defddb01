"""Physical plans: no row ever leaves the JVM, and filters reach the Parquet scans."""

from __future__ import annotations

import pytest

from tests.test_sql_twins import JOBS
from tidemart.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_in_the_plan(spark, data_root, name, job, sql):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_required_filters_are_pushed_to_the_scans(spark, data_root):
    plan = reports.report_category_sales(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id), IsNotNull(shipping_limit_date)]" in plan
    assert "PushedFilters: [IsNotNull(seller_id), IsNotNull(seller_state)]" in plan


def test_published_tables_are_read_column_pruned(spark, data_root, scratch):
    from tidemart.plans import pipeline, warehouse
    from tidemart.sources.lake import Lake
    from tidemart.sources.tables import read_all

    lake = Lake(spark, f"{scratch}/lake")
    pipeline.build_clean_layer(lake, read_all(spark, f"{data_root}/sf0.001"))
    pipeline.build_warehouse_layer(lake)
    sales = warehouse.star_sales_rows(pipeline.published_warehouse(lake), lake.table("core", "orders"))
    plan = reports.category_totals(sales)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_key:int,product_category_name:string>" in plan
