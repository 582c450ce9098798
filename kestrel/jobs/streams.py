"""Streaming jobs over the source tables, each run until the available input is consumed.

The source folder is read as a file stream; jobs stop when every file present at start has
been processed (``availableNow``), and keep their checkpoints so a later run continues with
files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas
from kestrel.jobs.common import shop, table_path
from kestrel.session import new_work_dir
from kestrel.sources.tables import read_table
from kestrel.streaming import commerce as sc
from kestrel.streaming import listings as sl
from kestrel.streaming.sources import table_stream
from kestrel.streaming.two_streams import start_orders_and_lines


def _table_name(work_dir: str, what: str) -> str:
    """A catalog name unique to one run's work folder."""
    return f"kestrel_{what}_{work_dir.rstrip('/').rsplit('/', 1)[-1]}"


def _forget(spark: SparkSession, table_name: str) -> None:
    """Remove this run's catalog entry for its static side; the table is external, so its
    files stay where the run wrote them."""
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_revenue_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue per state and year kept current while order lines stream in."""
    customers, orders, _ = shop(spark, data_dir)
    lines = table_stream(spark, table_path(data_dir, "shop_items"), schemas.SHOP_ITEMS)
    work = new_work_dir(spark, "streams")
    name = _table_name(work, "state_orders")
    static = sc.prepare_static(sc.state_orders(customers, orders), f"{work}/state_orders", "order_id", name)
    _run(sc.start_revenue_by_state_year(lines, static, f"{work}/revenue", f"{work}/checkpoint"))
    _forget(spark, name)
    return read_table(spark, f"{work}/revenue")


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines streamed in, enriched with order and customer attributes, appended once."""
    customers, orders, _ = shop(spark, data_dir)
    lines = table_stream(spark, table_path(data_dir, "shop_items"), schemas.SHOP_ITEMS)
    work = new_work_dir(spark, "streams")
    name = _table_name(work, "order_customers")
    static = sc.prepare_static(sc.order_customers(customers, orders), f"{work}/order_customers", "order_id", name)
    _run(sc.start_order_lines(lines, static, f"{work}/order_lines", f"{work}/checkpoint"))
    _forget(spark, name)
    return spark.read.parquet(f"{work}/order_lines")


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings cleaned as records stream in; publishes the rejected records and the production table, which it returns."""
    raw = table_stream(spark, table_path(data_dir, "raw_listings"), schemas.RAW_LISTINGS)
    work = new_work_dir(spark, "streams")
    survivors = sl.start_clean_listings(raw, f"{work}/listings", f"{work}/checkpoint/survivors")
    records = sl.start_record_log(raw, f"{work}/listings", f"{work}/checkpoint/records")
    _run(survivors)
    _run(records)
    return sl.publish_listings(spark, f"{work}/listings")


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of listing records per cleaning outcome while records stream in."""
    raw = table_stream(spark, table_path(data_dir, "raw_listings"), schemas.RAW_LISTINGS)
    work = new_work_dir(spark, "streams")
    _run(sl.start_clean_listings(raw, f"{work}/listings", f"{work}/checkpoint"))
    return sl.current_quality_report(spark, f"{work}/listings")


def stream_daily_orders_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order counts per status from an out-of-order order stream, late rows dropped."""
    orders = table_stream(spark, table_path(data_dir, "shop_orders"), schemas.SHOP_ORDERS)
    work = new_work_dir(spark, "streams")
    _run(sc.start_daily_orders(orders, f"{work}/daily_orders", f"{work}/checkpoint"))
    return sc.current_daily_orders(spark, f"{work}/daily_orders")


def stream_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their orders while both stream in, whichever comes first."""
    customers, _, _ = shop(spark, data_dir)
    orders = table_stream(spark, table_path(data_dir, "shop_orders"), schemas.SHOP_ORDERS)
    lines = table_stream(spark, table_path(data_dir, "shop_items"), schemas.SHOP_ITEMS)
    work = new_work_dir(spark, "streams")
    _run(start_orders_and_lines(customers, orders, lines, f"{work}/order_lines", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/order_lines")
