"""Distinct buyers of any periods, answered from one small summary per day and customer state.

A summary is a theta sketch: of bounded size however many persons bought, and exact while they
are few. Summaries of any days can be merged, and two merged ones intersected, so neither orders nor
persons are read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.commerce import TS
from kestrel.sources.tables import publish, read_table, stage

#: a summary keeps up to 2 ** SIZE hashes of 8 bytes; estimates are then within about 2 %
SIZE = 14


def add_buyers(customers: DataFrame, orders: DataFrame, table_dir: str) -> None:
    """Add the summaries of these orders' days, leaving those already there as they are.

    Late orders of an earlier day may come with a later call, and orders that come twice change nothing.
    """
    bought = orders.where(F.col(TS).isNotNull()).select("customer_id", F.to_date(TS).alias("day"))
    persons = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id", "customer_state")
    summaries = bought.join(persons, "customer_id").groupBy("customer_state", "day").agg(F.theta_sketch_agg("customer_unique_id", SIZE).alias("buyers"))
    publish(orders.sparkSession, stage(summaries.repartitionByRange("day").sortWithinPartitions("day"), table_dir), append=True)


def buyers_in_periods(spark: SparkSession, table_dir: str, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date]) -> DataFrame:
    """Estimated distinct buyers per state in two ranges of days (both ends included), and in both of them."""
    within = lambda period: F.col("day").between(*(F.lit(d).cast("date") for d in period))
    merged = lambda period: F.theta_union_agg(F.when(within(period), F.col("buyers")), SIZE)
    by_state = read_table(spark, table_dir).where(within(first) | within(second)).groupBy("customer_state").agg(merged(first).alias("first"), merged(second).alias("second"))
    return by_state.select(
        "customer_state",
        F.coalesce(F.theta_sketch_estimate("first"), F.lit(0)).alias("buyers_first"),
        F.coalesce(F.theta_sketch_estimate("second"), F.lit(0)).alias("buyers_second"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("first", "second")), F.lit(0)).alias("buyers_both"),
    )
