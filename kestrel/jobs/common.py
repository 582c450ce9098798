"""Reading the source tables of a data folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table under its declared schema (only the columns a plan uses are scanned)."""
    schema = {
        "shop_customers": schemas.SHOP_CUSTOMERS,
        "shop_orders": schemas.SHOP_ORDERS,
        "shop_items": schemas.SHOP_ITEMS,
        "raw_listings": schemas.RAW_LISTINGS,
    }[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def shop(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers, orders, items)."""
    return (
        read_source(spark, data_dir, "shop_customers"),
        read_source(spark, data_dir, "shop_orders"),
        read_source(spark, data_dir, "shop_items"),
    )


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "raw_listings")
