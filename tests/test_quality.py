"""Data quality listings on small made-up rows."""

from __future__ import annotations

from tidemart import schemas
from tidemart.plans.quality import key_conflicts
from tidemart.sources.tables import RawTables


def _raw(spark, **rows) -> RawTables:
    specs = {"orders": schemas.ORDERS, "customers": schemas.CUSTOMERS, "products": schemas.PRODUCTS, "sellers": schemas.SELLERS}
    specs |= {"order_items": schemas.ORDER_ITEMS, "order_payments": schemas.ORDER_PAYMENTS, "order_reviews": schemas.ORDER_REVIEWS}
    return RawTables(**{name: spark.createDataFrame(rows.get(name, []), spec.schema) for name, spec in specs.items()})


def test_only_rows_of_repeated_keys_are_compared_whole(spark):
    sellers = [("s1", "1", "a", "SP"), ("s1", "1", "b", "SP"), ("s1", "1", "b", "SP"), ("s2", "1", "a", "SP"), ("s3", "1", None, "SP"), ("s3", "1", None, "SP")]
    payments = [("o1", None, "card", 1, None), ("o1", None, "cash", 1, None), ("o1", 1, "card", 1, None)]
    found = key_conflicts(_raw(spark, sellers=sellers, order_payments=payments))
    assert sorted((r.table_name, r.row_count, r.version_count) for r in found.collect()) == [
        ("order_payments", 2, 2), ("shop_sellers", 2, 1), ("shop_sellers", 3, 2)
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 7  # no table is shuffled whole
