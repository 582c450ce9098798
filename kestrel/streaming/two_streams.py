"""Orders and order lines that both arrive as streams, joined whichever comes first.

Rows of either stream are kept in the query's state until their partner comes or their waiting
time is over. Where the state outgrows the executors' memory, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans import commerce as plan
from kestrel.streaming.commerce import order_customers

#: longer than the shop has existed, so that no pair is missed
WAIT = "7300 days"


def _timed(rows: DataFrame, time: str, at: str, wait: str) -> DataFrame:
    """``rows`` with ``at``, the time from which their waiting counts: ``time``, or their arrival if that is NULL.

    Only real times move the watermark, so a row without one can't make others late.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    known = rows.where(F.col(time).isNotNull()).withColumn(at, F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(time))))
    unknown = rows.where(F.col(time).isNull()).withColumn(at, F.current_timestamp())
    return known.withWatermark(at, wait).unionByName(unknown)


def joined_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame, wait: str = WAIT) -> DataFrame:
    """Streaming lines with the attributes of their streaming orders (the order_lines columns).

    ``wait`` is how far a row may lie behind the newest one of the streams, by purchase time for
    orders and shipping limit for lines, and still find its partner. Older rows are forgotten, and
    rows whose own times are further apart never match, so ``wait`` must cover the time from
    a purchase to its shipping limit. ``customers`` is a loaded table.
    """
    o = _timed(order_customers(customers, orders), plan.TS, "ordered_at", wait)
    l = lines.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("line_order_id"), "order_item_id", "product_id", "seller_id", "price", "freight_value", "shipping_limit_date"
    )
    l = _timed(l, "shipping_limit_date", "due_at", wait)
    span = F.expr(f"INTERVAL {wait}")
    near = (F.col("due_at") >= F.col("ordered_at") - span) & (F.col("due_at") <= F.col("ordered_at") + span)
    return l.join(o, (F.col("line_order_id") == F.col("order_id")) & near).select(*plan.ORDER_LINE_COLUMNS)


def start_orders_and_lines(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str, wait: str = WAIT, trigger: dict | None = None
) -> StreamingQuery:
    """Append joined lines to a Parquet table; the file sink commits each batch exactly once."""
    writer = (
        joined_lines(customers, orders, lines, wait)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
