"""Reading raw tables stored as Parquet, one file or folder per table, with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader

from tidemart import schemas


def read_raw(spark: SparkSession, source_dir: str, spec: schemas.TableSpec) -> DataFrame:
    """One raw table, read with its declared schema (never inferred) so types are enforced."""
    return spark.read.schema(spec.schema).parquet(f"{source_dir.rstrip('/')}/{spec.raw_name}.parquet")


def read_if_written(reader: DataFrameReader, path: str, kind: str = "parquet") -> DataFrame | None:
    """A table that a job writes over time, or None if it hasn't been written yet. Any other error,
    such as a damaged file or a store that can't be reached, is raised: it isn't an empty history."""
    try:
        return reader.format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of one delivery."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def by_raw_name(self) -> dict[str, DataFrame]:
        return {
            schemas.ORDERS.raw_name: self.orders,
            schemas.CUSTOMERS.raw_name: self.customers,
            schemas.PRODUCTS.raw_name: self.products,
            schemas.SELLERS.raw_name: self.sellers,
            schemas.ORDER_ITEMS.raw_name: self.order_items,
            schemas.ORDER_PAYMENTS.raw_name: self.order_payments,
            schemas.ORDER_REVIEWS.raw_name: self.order_reviews,
        }


def read_all(spark: SparkSession, source_dir: str) -> RawTables:
    """All seven raw tables of a delivery folder. Reading is lazy: only used columns are scanned."""
    return RawTables(
        orders=read_raw(spark, source_dir, schemas.ORDERS),
        customers=read_raw(spark, source_dir, schemas.CUSTOMERS),
        products=read_raw(spark, source_dir, schemas.PRODUCTS),
        sellers=read_raw(spark, source_dir, schemas.SELLERS),
        order_items=read_raw(spark, source_dir, schemas.ORDER_ITEMS),
        order_payments=read_raw(spark, source_dir, schemas.ORDER_PAYMENTS),
        order_reviews=read_raw(spark, source_dir, schemas.ORDER_REVIEWS),
    )
