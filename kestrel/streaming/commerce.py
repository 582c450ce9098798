"""Shop streams: order lines arrive as files and are joined to the loaded orders and customers.

Both queries are stream-static inner joins; lines whose order or customer is missing never
match. The static side -- orders joined to their customers, one narrow row per order -- is
written once per run (``prepare_static``), bucketed by ``order_id``, so each micro-batch
joins its lines to one table without re-joining orders and customers or re-shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans import commerce as plan
from kestrel.streaming.batches import replace_with


def prepare_static(static: DataFrame, path: str, key: str | None = None, table_name: str | None = None) -> DataFrame:
    """Write the static side of a stream-static join once and read it back.

    With ``key`` and ``table_name`` the copy is a catalog table bucketed by ``key``: each
    micro-batch is then shuffled into those buckets and joined without moving the static
    side again, however many batches run.
    """
    if key is None or table_name is None:
        static.write.mode("errorifexists").parquet(path)
        return static.sparkSession.read.schema(static.schema).parquet(path)
    from kestrel.sources.layout import write_key_layout

    write_key_layout(static, table_name, path, key, static.columns)
    return static.sparkSession.table(table_name)


def order_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with their customer attributes, one row per order (the static side of enrichment)."""
    o = orders.select("order_id", "customer_id", "order_status", plan.TS).filter(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()
    )
    return o.join(plan._customers(customers, "customer_unique_id", "customer_state"), "customer_id")


def enriched_lines(lines: DataFrame, static_orders: DataFrame) -> DataFrame:
    """Streaming lines with their order and customer attributes (the order_lines columns)."""
    joined = plan._lines(lines, "order_item_id", "product_id", "seller_id", "price", "freight_value").join(static_orders, "order_id")
    return joined.select(*plan.ORDER_LINE_COLUMNS)


def start_order_lines(lines: DataFrame, static_orders: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append enriched lines to a Parquet table; the file sink commits each batch exactly once.

    ``static_orders`` is ``order_customers(...)``, ideally written once with ``prepare_static``.
    """
    writer = (
        enriched_lines(lines, static_orders)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def state_orders(customers: DataFrame, orders: DataFrame, status: str = plan.DELIVERED) -> DataFrame:
    """Orders of ``status`` with their customer's state and purchase year, one row per order."""
    return plan._state_orders(customers, orders, status, None, None)


def start_revenue_by_state_year(
    lines: DataFrame,
    static_orders: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep delivered revenue per state and year current as lines arrive.

    ``static_orders`` is ``state_orders(...)``, ideally written once with ``prepare_static``.
    The running aggregate lives in the query's state store (one row per state and year);
    after every batch the complete result replaces the published table.
    """
    so = static_orders
    revenue = (
        lines.select("order_id", "order_item_id", "price")
        .filter(F.col("order_id").isNotNull())
        .join(so, "order_id")
        .groupBy("customer_state", "purchase_year")
        .agg(F.count("order_item_id").alias("total_items"), F.sum("price").alias("total_revenue"))
    )
    writer = (
        revenue.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: replace_with(df, table_dir, batch_id))
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_daily_orders(
    orders: DataFrame, table_dir: str, checkpoint: str, lateness: str = "30 days", trigger: dict | None = None
) -> StreamingQuery:
    """Daily order counts per status from an out-of-order order stream.

    The watermark trails the newest purchase time seen by ``lateness``; rows older than
    that are dropped, and the state of days behind the watermark is released. Updated
    day counts of every batch are appended; the newest row per (day, status) is current.
    """
    from kestrel.streaming.batches import append_once

    # Watermarks need a zoned timestamp: read the wall-clock purchase time as a UTC instant,
    # computed from epoch microseconds so the session time zone plays no part.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("order_purchase_timestamp"))
    counts = (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("event_time", F.timestamp_micros(micros))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            "order_status",
            "order_count",
        )
    )

    def write(df: DataFrame, batch_id: int) -> None:
        append_once(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), table_dir, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_daily_orders(spark, table_dir: str) -> DataFrame:
    """The newest count of every (day, status) from the appended batch updates."""
    from kestrel.operators.cleaning import dedup_by_key
    from kestrel.sources.tables import read_table

    updates = read_table(spark, table_dir)
    return dedup_by_key(updates, ["day", "order_status"], [-F.col("batch_id")]).select("day", "order_status", "order_count")
