"""Ranks along linked lists, and running totals by position, for very large tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.common import staged

#: runs that one task ranks at the end
LAST_RUNS = 100_000
RUNS = StructType([StructField(name, LongType()) for name in ("item", "head", "offset", "next", "length")])


def _contracted(item: np.ndarray, following: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Join the list items of one block into runs.

    Per item: the first item of its run, its distance from there and, for that first item only,
    the item that follows the run and the run's length (else -1 and 0).
    """
    order = np.argsort(item)
    at = np.minimum(np.searchsorted(item[order], following), len(item) - 1)
    successor = order[at]
    linked = item[successor] == following
    jump, offset = np.arange(len(item)), np.zeros(len(item), np.int64)
    jump[successor[linked]] = np.flatnonzero(linked)
    offset[successor[linked]] = length[linked]
    while (jump[jump] != jump).any():
        offset += offset[jump]
        jump = jump[jump]
    last = np.flatnonzero(~linked)
    after, total = np.full(len(item), -1), np.zeros(len(item), np.int64)
    after[jump[last]] = following[last]
    total[jump[last]] = offset[last] + length[last]
    return [item, item[jump], offset, after, total]


def _contract(runs: DataFrame) -> DataFrame:
    def run(batches):
        schema = to_arrow_schema(RUNS)
        for batch in batches:
            if batch.num_rows:
                columns = _contracted(*(c.to_numpy() for c in batch.columns))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    return runs.mapInArrow(run, RUNS)


def rank_list(links: DataFrame) -> DataFrame:
    """``(item, position)``, from 0, for a linked list given as ``(item, next)`` of non-negative numbers.

    The last item's ``next`` is -1. Items that lie in one block of rows are joined into runs, and
    the list of runs is ranked in the same way, until one task can rank the few that are left. Rows are
    put in blocks by number first, which joins most neighbours if they have near numbers. Every
    second time an item drawn by lot is sent to the one that follows it, which removes about a
    quarter of the runs whatever their numbers. An empty table gives an empty result.
    """
    levels = []
    runs = links.select(F.col("item").cast("long"), F.col("next").cast("long"), F.lit(1).cast("long").alias("length"))
    while True:
        if len(levels) % 2:
            lot = F.pmod(F.xxhash64("item", F.lit(len(levels))), F.lit(2)) == 0
            together = F.when(lot & (F.col("next") >= 0), F.col("next")).otherwise(F.col("item"))
            dealt = runs.withColumn("together", together).repartition("together").sortWithinPartitions("together").drop("together")
        else:
            dealt = runs.repartitionByRange("item").sortWithinPartitions("item")
        levels.append(staged(_contract(dealt), "runs"))
        runs = levels[-1].where("length > 0").select(F.col("item"), F.col("next"), F.col("length"))
        if runs.count() <= LAST_RUNS:
            break

    def run(batches):
        blocks = [b for b in batches if b.num_rows]
        if blocks:
            item, _, offset, _, _ = _contracted(*(c.to_numpy() for c in pa.Table.from_batches(blocks).columns))
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(offset)], names=["head", "start"])

    starts = runs.repartition(1).mapInArrow(run, "head long, start long")
    for level in reversed(levels):
        found = level.join(starts, "head").select("item", (F.col("start") + F.col("offset")).alias("position"))
        starts = found.select(F.col("item").alias("head"), F.col("position").alias("start"))
    return found


def running(df: DataFrame, keys: list[str], position: str, values: list[str], total: Callable[[str], Column], add: Callable[[Column, Column], Column], block: int) -> DataFrame:
    """``df`` with every column of ``values`` replaced by its running total by ``position`` within ``keys``.

    ``position`` numbers the rows of a group without ties. Groups are cut into blocks of ``block`` positions, so
    that one group spreads over many tasks; only the blocks' totals meet. ``total`` aggregates a
    column and ``add`` puts two totals together; the total of no rows is 0.
    """
    df = df.withColumn("block", F.floor(F.col(position) / block))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, "block").agg(*(total(v).alias(v) for v in values))
    before = sums.select(*keys, "block", *(F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values))
    own = Window.partitionBy(*keys, "block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select(*(total(c).over(own).alias(c) if c in values else c for c in df.columns))
    joined = local.join(before, [*keys, "block"])
    return joined.select(*(add(F.col(c), F.col(f"before_{c}")).alias(c) if c in values else c for c in df.columns if c != "block"))
