"""Erasing persons from the shop tables while their orders stay countable.

An erased person's customer rows keep only their state, and get new customer ids that their orders
take over. A new id is a hash of the old one with a random key, which is made for one run and kept
in no table: the two tables agree without a written list of old and new ids, tasks that run again give the same
ids, and nobody can work out a new id afterwards. The key stands in the query plan, so
event logs that hold plans need the same protection as the tables before the erasure.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.constraints import ConstraintViolation
from kestrel.sources.tables import publish_together, read_staged, stage

PERSON = "customer_unique_id"
#: what tells about a person beside the ids
PERSONAL = ("customer_zip_code_prefix", "customer_city")


def _without_customer(orders: DataFrame, customers: DataFrame) -> int:
    return orders.select("customer_id").join(customers.select("customer_id"), "customer_id", "left_anti").count()


def erase_persons(customers: DataFrame, orders: DataFrame, persons: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write both tables under ``out_dir`` without the persons listed in ``persons`` (``customer_unique_id``).

    All other rows and values stay as they are, so erasing the same persons again changes nothing. Both tables are
    replaced together, after a check that no order has lost its customer; a stopped run leaves the earlier tables, and
    running it again completes the erasure. Data folders of earlier versions are not removed: they still hold the
    persons until whoever keeps the storage deletes them. Returns the folders of customers and orders.
    """
    spark = customers.sparkSession
    key = secrets.token_hex(32)
    new_id = F.substring(F.sha2(F.concat(F.lit(key), F.col("customer_id")).cast("binary"), 256), 1, 32)
    listed = persons.select(PERSON).where(F.col(PERSON).isNotNull()).distinct().withColumn("_erased", F.lit(True))
    marked = customers.join(listed, PERSON, "left")
    kept = lambda column, value: F.when(F.col("_erased"), value).otherwise(F.col(column)).alias(column)
    changed = {"customer_id": new_id, PERSON: F.lit(None), **{c: F.lit(None) for c in PERSONAL}}
    new_customers = marked.select(*(kept(c, changed[c]) if c in changed else F.col(c) for c in customers.columns))
    erased_ids = marked.where("_erased").select("customer_id", "_erased").distinct()
    new_orders = orders.join(erased_ids, "customer_id", "left").select(*(kept(c, new_id) if c == "customer_id" else F.col(c) for c in orders.columns))
    staged = [stage(new_customers, f"{out_dir}/shop_customers"), stage(new_orders, f"{out_dir}/shop_orders")]
    before = _without_customer(orders, customers)
    after = _without_customer(read_staged(spark, staged[1], orders.schema), read_staged(spark, staged[0], customers.schema))
    if before != after:
        raise ConstraintViolation(f"{after} orders would have no customer after the erasure, {before} had none before")
    publish_together(spark, staged)
    return staged[0].table_dir, staged[1].table_dir


def orders_with_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with what is known of its customer, NULL for an order without one."""
    return orders.select("order_id", "customer_id").join(customers, "customer_id", "left").select("order_id", "customer_id", PERSON, *PERSONAL, "customer_state")
