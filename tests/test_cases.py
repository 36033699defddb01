"""Hand-computed cases on small raw tables the tests build (all ids and text are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidemart import schemas
from tidemart.plans import analytics, cleaning, measures, reports, warehouse
from tidemart.sources.tables import RawTables

D = Decimal
T0 = dt.datetime(2018, 1, 1, 10, 0)


def _raw(spark, **tables) -> RawTables:
    frames = {}
    for spec in schemas.ALL_TABLES:
        field = {
            "shop_orders": "orders",
            "shop_customers": "customers",
            "shop_products": "products",
            "shop_sellers": "sellers",
        }.get(spec.raw_name, spec.raw_name)
        frames[field] = spark.createDataFrame(tables.get(field, []), spec.schema)
    return RawTables(**frames)


def _order(oid, cust, ts, delivered=None, status="delivered", approved=None, estimated=None):
    return (oid, cust, status, ts, approved, None, delivered, estimated or ts + dt.timedelta(days=20))


def _customer(cid, state="SP", city="sao paulo", zip_code="01001", person=None):
    return (cid, person or f"person-{cid}", zip_code, city, state)


def _product(pid, category="toys"):
    return (pid, category, 10, 100, 1, 500, 10, 10, 10)


def _item(oid, n, pid="p1", sid="s1", price="10.00", freight="1.00"):
    return (oid, n, pid, sid, T0, None if price is None else D(price), None if freight is None else D(freight))


def test_running_totals_ranks_and_moving_means(spark):
    orders = [
        _order("o1", "c1", T0, T0 + dt.timedelta(days=2)),
        _order("o2", "c1", T0, T0 + dt.timedelta(days=3)),
        _order("o3", "c1", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=6)),
        _order("o4", "c1", T0 + dt.timedelta(days=1, hours=2), T0 + dt.timedelta(days=11)),
    ]
    items = [_item("o1", 1, price="2.00"), _item("o2", 1, price="3.00"), _item("o3", 1, price="6.00"), _item("o4", 1, price="10.00")]
    raw = _raw(spark, orders=orders, customers=[_customer("c1")], products=[_product("p1")], sellers=[("s1", "01001", "x", "SP")], order_items=items)
    clean = cleaning.clean_all(raw)
    rows = analytics.sales_analysis(clean).orderBy("purchase_sequence").collect()
    assert [r["running_total_sales"] for r in rows] == [D("2.00"), D("5.00"), D("11.00"), D("21.00")]
    assert [r["customer_total_sales"] for r in rows] == [D("21.00")] * 4
    ties = analytics.running_total_time_ties(analytics.customer_item_rows(clean.orders, clean.order_items))
    assert [r["running_total"] for r in ties.orderBy("order_id").collect()] == [D("5.00"), D("5.00"), D("11.00"), D("21.00")]
    rolling = analytics.rolling_first_rows(analytics.delivered_category_rows(clean, unknown_category=False))
    assert [r["rolling_avg_3_deliveries"] for r in rolling.orderBy("category_order_sequence").collect()] == [2, 2, 3, 6]


def test_rank_ties_and_percent_rank(spark):
    orders = [_order(f"o{i}", "c1", T0 + dt.timedelta(hours=i), T0 + dt.timedelta(days=d)) for i, d in enumerate([1, 1, 4])]
    orders.append(_order("solo", "c2", T0, T0 + dt.timedelta(days=7)))
    items = [_item("o0", 1, price="10.00"), _item("o1", 1, price="10.00"), _item("o2", 1, price="5.00"), _item("solo", 1, pid="p2")]
    raw = _raw(
        spark,
        orders=orders,
        customers=[_customer("c1"), _customer("c2")],
        products=[_product("p1"), _product("p2", "books")],
        sellers=[("s1", "01001", "x", "SP")],
        order_items=items,
    )
    clean = cleaning.clean_all(raw)
    ranks = {r["order_id"]: r["price_rank"] for r in analytics.sales_analysis(clean).collect()}
    assert [ranks["o0"], ranks["o1"], ranks["o2"]] == [1, 1, 3]
    pct = {r["order_id"]: r["delivery_time_percentile"] for r in analytics.delivery_analysis(analytics.delivered_category_rows(clean, True)).collect()}
    assert [pct["o0"], pct["o1"], pct["o2"], pct["solo"]] == [0.0, 0.0, 1.0, 0.0]


def test_payment_count_and_orphan_item(spark):
    orders = [_order("o1", "c1", T0, T0 + dt.timedelta(days=1)), _order("o2", "c1", T0)]
    items = [_item("o1", 1), _item("o1", 2), _item("o2", 1), _item("gone", 1)]
    payments = [("o1", 1, "credit_card", 3, D("5.00")), ("o1", 2, "voucher", 2, D("6.00"))]
    raw = _raw(spark, orders=orders, customers=[_customer("c1")], products=[_product("p1")], sellers=[("s1", "01001", "x", "SP")],
               order_items=items, order_payments=payments)
    clean = cleaning.clean_all(raw)
    view = {(r["order_id"], r["order_item_id"]): r for r in measures.measures_view(clean.order_items, clean.orders, clean.order_payments).collect()}
    assert view[("o1", 1)]["payment_count"] == 5 and view[("o1", 2)]["payment_count"] == 5
    assert view[("o2", 1)]["payment_count"] is None
    assert view[("gone", 1)]["delivery_time_days"] is None
    fact_keys = {(r["order_id"], r["order_item_id"]) for r in warehouse.sales_rows(clean).collect()}
    assert ("gone", 1) not in fact_keys and ("o1", 1) in fact_keys


def test_defaults_and_repeats_in_the_right_order(spark):
    payments = [("o1", 1, "boleto", 1, None), ("o1", 1, "boleto", 1, D("-1.00"))]
    customers = [_customer("c1", city=None), _customer("c1", city="Unknown")]
    raw = _raw(spark, order_payments=payments, customers=customers)
    assert [r["payment_value"] for r in cleaning.clean_order_payments_table(raw.order_payments).collect()] == [D("-1.00")]
    assert cleaning.clean_customers_table(raw.customers).count() == 1


def test_conflicting_key_and_null_zip_fail(spark):
    raw = _raw(spark, orders=[_order("o1", "c1", T0, status="delivered"), _order("o1", "c1", T0, status="shipped")],
               customers=[_customer("c1", zip_code=None)])
    with pytest.raises(Exception, match="conflicting rows for key o1"):
        cleaning.clean_orders_table(raw.orders).collect()
    with pytest.raises(Exception, match="NULL in a required column"):
        cleaning.clean_customers_table(raw.customers).collect()


def test_null_category_paths(spark):
    orders = [_order("o1", "c1", T0, T0 + dt.timedelta(days=2))]
    raw = _raw(spark, orders=orders, customers=[_customer("c1")], products=[_product("p1", None)],
               sellers=[("s1", "01001", "x", "SP")], order_items=[_item("o1", 1)])
    clean = cleaning.clean_all(raw)
    assert analytics.sales_analysis(clean).collect()[0]["product_category_name"] is None
    assert reports.category_totals(warehouse.sales_rows(clean)).collect()[0]["product_category_name"] is None
    assert analytics.rolling_first_rows(analytics.delivered_category_rows(clean, False)).count() == 0
    assert analytics.delivery_analysis(analytics.delivered_category_rows(clean, True)).collect()[0]["product_category_name"] == "Unknown"
    assert reports.category_sales(warehouse.sales_rows(clean)).collect()[0]["product_category"] == "Unknown"


def test_seller_threshold_counts_delivered_orders(spark):
    orders, items = [], []
    for seller, delivered in (("s4", 4), ("s5", 5)):
        for i in range(delivered + 1):
            oid = f"{seller}-o{i}"
            done = T0 + dt.timedelta(days=3) if i < delivered else None
            orders.append(_order(oid, "c1", T0, done))
            items.append(_item(oid, 1, sid=seller))
    raw = _raw(spark, orders=orders, customers=[_customer("c1")], products=[_product("p1")],
               sellers=[("s4", "01001", "x", "SP"), ("s5", "01001", "x", "SP")], order_items=items)
    rows = reports.seller_delivery(warehouse.sales_rows(cleaning.clean_all(raw))).collect()
    assert [(r["seller_id"], r["order_count"], r["avg_delivery_days"]) for r in rows] == [("s5", 5, 3)]


def test_blanks_and_review_text(spark):
    sentinel = dt.datetime(1900, 1, 1)
    raw = _raw(
        spark,
        orders=[_order("o1", "c1", T0, approved=sentinel)],
        # Made-up review text with control characters and an untypable score.
        order_reviews=[("r1", "o1", "x", "  ", "a,b \"q\"\nline \U0001F600\u0000\u0001", "2018-01-02 00:00:00", None)],
    )
    assert cleaning.clean_orders_table(raw.orders).collect()[0]["order_approved_at"] is None
    staged = cleaning.stage_reviews(raw.order_reviews).collect()[0]
    assert staged["review_score"] is None and staged["review_comment_message"] == "a,b \"q\"\nline \U0001F600"
    clean = cleaning.clean_order_reviews_table(cleaning.stage_reviews(raw.order_reviews)).collect()[0]
    assert clean["review_score"] == 0 and clean["review_comment_title"] is None
