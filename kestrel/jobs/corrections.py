"""Delivered revenue per state and year, kept current while orders are added, corrected and deleted.

A batch of changes takes back what its orders counted for before and adds what they count for
now; the totals of all other orders stay as they are. Orders and lines are only ever added to:
a changed order's earlier rows stay in their files and are passed over when the tables are read, until
``settle`` rewrites them. A batch changes all tables together, and is recognised by its name if it
comes again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.commerce import DELIVERED, TS
from kestrel.session import run_concurrently
from kestrel.sources.tables import committed_tags, publish_together, read_table, stage

GROUP = ["customer_state", "purchase_year"]
COUNTS = ["lines", "total_items", "priced", "revenue"]


@dataclass(frozen=True)
class Changes:
    """New and changed orders, each with all of its lines, and the ids of deleted orders (``order_id``)."""

    orders: DataFrame
    lines: DataFrame
    deleted: DataFrame


def _totals(customers: DataFrame, orders: DataFrame, lines: DataFrame, sign: int = 1) -> DataFrame:
    """What delivered orders count for, per state and year."""
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id", "customer_id", F.year(TS).alias("purchase_year"))
    placed = delivered.join(customers.select("customer_id", "customer_state"), "customer_id").select("order_id", *GROUP)
    counted = lines.select("order_id", "order_item_id", "price").join(placed, "order_id").groupBy(*GROUP)
    found = counted.agg(
        F.count(F.lit(1)).alias("lines"), F.count("order_item_id").alias("total_items"), F.count("price").alias("priced"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")
    )
    return found.select(*GROUP, *((F.col(c) * sign).cast("decimal(38,2)" if c == "revenue" else "long").alias(c) for c in COUNTS))


def _current(spark: SparkSession, shop_dir: str, table: str) -> DataFrame:
    """The rows of a table that no later batch has replaced, with ``batch``, the number of theirs."""
    replaced = read_table(spark, f"{shop_dir}/replaced").groupBy("order_id").agg(F.max("batch").alias("replaced_in"))
    rows = read_table(spark, f"{shop_dir}/{table}").join(replaced, "order_id", "left")
    return rows.where(F.col("replaced_in").isNull() | (F.col("batch") >= F.col("replaced_in"))).drop("replaced_in")


def current_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    return _current(spark, shop_dir, "orders").drop("batch")


def current_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    return _current(spark, shop_dir, "lines").drop("batch")


def start_revenue(customers: DataFrame, orders: DataFrame, lines: DataFrame, shop_dir: str) -> None:
    """Write orders, lines and their totals, from which changes go on."""
    spark, first = orders.sparkSession, F.lit(0).alias("batch")
    staged = run_concurrently(
        lambda: stage(orders.select("*", first), f"{shop_dir}/orders"),
        lambda: stage(lines.select("*", first), f"{shop_dir}/lines"),
        lambda: stage(spark.createDataFrame([], "order_id string, batch int"), f"{shop_dir}/replaced"),
        lambda: stage(_totals(customers, orders, lines), f"{shop_dir}/totals"),
    )
    publish_together(spark, staged)


def apply_changes(customers: DataFrame, changes: Changes, shop_dir: str, name: str) -> bool:
    """Apply the batch ``name`` to orders, lines and totals; False if it already was.

    An order in the batch replaces the earlier one with the same id together with all its lines.
    Only the batch's own orders are counted, as they were and as they are.
    """
    spark = customers.sparkSession
    tags = committed_tags(spark, f"{shop_dir}/totals")
    if name in tags:
        return False
    batch = F.lit(len(tags) + 1).alias("batch")
    replaced = stage(changes.orders.select("order_id").unionByName(changes.deleted.select("order_id")).where("order_id IS NOT NULL").distinct().select("*", batch), f"{shop_dir}/replaced")
    ids = spark.read.parquet(replaced.path).select("order_id")
    before = _totals(customers, current_orders(spark, shop_dir).join(ids, "order_id", "left_semi"), current_lines(spark, shop_dir).join(ids, "order_id", "left_semi"), sign=-1)
    after = _totals(customers, changes.orders, changes.lines)
    every = read_table(spark, f"{shop_dir}/totals").unionByName(before).unionByName(after)
    totals = every.groupBy(*GROUP).agg(*(F.sum(c).cast("decimal(38,2)" if c == "revenue" else "long").alias(c) for c in COUNTS)).where("lines > 0")
    orders, lines, now = run_concurrently(
        lambda: stage(changes.orders.select("*", batch), f"{shop_dir}/orders"),
        lambda: stage(changes.lines.select("*", batch), f"{shop_dir}/lines"),
        lambda: stage(totals, f"{shop_dir}/totals"),
    )
    publish_together(spark, [now], append=[orders, lines, replaced], tag=name)
    return True


def settle(spark: SparkSession, shop_dir: str) -> None:
    """Rewrite orders and lines without the rows that later batches have replaced."""
    staged = [stage(_current(spark, shop_dir, table), f"{shop_dir}/{table}") for table in ("orders", "lines")]
    staged.append(stage(read_table(spark, f"{shop_dir}/replaced").limit(0), f"{shop_dir}/replaced"))
    publish_together(spark, staged)


def current_revenue(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The written totals: delivered items and revenue per customer state and purchase year."""
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(20,2)").alias("total_revenue")
    return read_table(spark, f"{shop_dir}/totals").select(*GROUP, "total_items", revenue)
