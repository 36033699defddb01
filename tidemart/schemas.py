"""Declared table specifications: columns and types, keys, required columns, lengths, defaults.

Schemas are declared, never inferred. Every raw table has a spec; the clean tables keep the raw
columns and types (reviews are typed from text on the way in).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableSpec:
    """One source table and the rules of its clean counterpart."""

    raw_name: str  # name of the raw table / file
    clean_name: str  # name of the published clean table
    audit_label: str  # label used in the load-count audit
    schema: T.StructType  # declared raw schema
    key: tuple[str, ...]  # key of the clean table
    required: tuple[str, ...]  # rows lacking any of these are dropped by cleaning
    not_null: tuple[str, ...]  # columns that must be non-NULL in the clean table
    max_lengths: dict[str, int] = field(default_factory=dict)  # declared text maxima (code points)
    reject_budget: int = 100  # unparseable lines tolerated by a CSV load

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ORDERS = TableSpec(
    raw_name="shop_orders",
    clean_name="orders",
    audit_label="Orders",
    schema=struct(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    required=("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date"),
    not_null=("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
    max_lengths={"order_id": 255, "customer_id": 255, "order_status": 50},
)

CUSTOMERS = TableSpec(
    raw_name="shop_customers",
    clean_name="customers",
    audit_label="Customers",
    schema=struct(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    key=("customer_id",),
    required=("customer_id", "customer_unique_id", "customer_state"),
    not_null=("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    max_lengths={
        "customer_id": 255,
        "customer_unique_id": 255,
        "customer_zip_code_prefix": 20,
        "customer_city": 100,
        "customer_state": 2,
    },
)

PRODUCTS = TableSpec(
    raw_name="shop_products",
    clean_name="products",
    audit_label="Products",
    schema=struct(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_length", INT),
        ("product_description_length", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    key=("product_id",),
    required=("product_id",),
    not_null=("product_id",),
    max_lengths={"product_id": 255, "product_category_name": 100},
)

SELLERS = TableSpec(
    raw_name="shop_sellers",
    clean_name="sellers",
    audit_label="Sellers",
    schema=struct(
        ("seller_id", STR),
        ("seller_zip_code_prefix", STR),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    key=("seller_id",),
    required=("seller_id", "seller_state"),
    not_null=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    max_lengths={"seller_id": 255, "seller_zip_code_prefix": 20, "seller_city": 100, "seller_state": 2},
)

ORDER_ITEMS = TableSpec(
    raw_name="order_items",
    clean_name="order_items",
    audit_label="Order Items",
    schema=struct(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    required=("order_id", "product_id", "seller_id", "shipping_limit_date"),
    not_null=("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    max_lengths={"order_id": 255, "product_id": 255, "seller_id": 255},
)

ORDER_PAYMENTS = TableSpec(
    raw_name="order_payments",
    clean_name="order_payments",
    audit_label="Order Payments",
    schema=struct(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    required=("order_id",),
    not_null=("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    max_lengths={"order_id": 255, "payment_type": 50},
)

# Reviews land as seven text columns; STAGED_REVIEWS_SCHEMA is the typed staging form.
ORDER_REVIEWS = TableSpec(
    raw_name="order_reviews",
    clean_name="order_reviews",
    audit_label="Order Reviews",
    schema=struct(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", STR),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", STR),
        ("review_answer_timestamp", STR),
    ),
    key=("review_id",),
    required=("review_id", "order_id", "review_creation_date"),
    not_null=("review_id", "order_id", "review_score", "review_creation_date"),
    max_lengths={"review_id": 255, "order_id": 255, "review_comment_title": 255},
    reject_budget=1000,
)

STAGED_REVIEWS_SCHEMA = struct(
    ("review_id", STR),
    ("order_id", STR),
    ("review_score", INT),
    ("review_comment_title", STR),
    ("review_comment_message", STR),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

ALL_TABLES: tuple[TableSpec, ...] = (ORDERS, CUSTOMERS, PRODUCTS, SELLERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)
BY_RAW_NAME = {spec.raw_name: spec for spec in ALL_TABLES}
BY_CLEAN_NAME = {spec.clean_name: spec for spec in ALL_TABLES}

# The blank timestamp that source systems write instead of NULL.
BLANK_TIMESTAMP = "1900-01-01 00:00:00"
