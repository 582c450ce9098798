"""Running counts within groups that stay balanced when one group holds most of the rows.

``Window.partitionBy(key)`` sends every row of a key to one task, which buffers the whole
group. Here rows are instead range-partitioned on (key, order, unique tie-breaker), so a
large group is spread over several consecutive partitions, each sorted. Inside each
partition, runs of equal keys get running sums with Arrow compute. A group that continues
from earlier partitions then gets an offset, computed from one summary row per partition
(first key, last key, run totals, size): a table bounded by the partition count, so it is
collected and broadcast safely.

Row numbers are the running count with weight 1; weighted running counts (for example,
positions over a histogram of values with their multiplicities) use the same machinery.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.cleaning import sort_keys
from kestrel.session import checkpoint_root

_PID = "__part"
_SEQ = "__seq"
_LOCAL = "__local"
_FIRST = "__first_run"
_UID = "__uid"
_WEIGHT = "__weight"
_OFFSET = "__offset"


def _same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Element-wise key equality where two NULLs are the same key."""
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    return pc.or_kleene(pc.equal(a, b), both_null).fill_null(False)


def _running_sums(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running sums of the weight column within runs of equal ``key`` in one sorted partition.

    Adds the partition id, the row's index in the partition, its running sum within its run
    and whether it belongs to the partition's first run. Vectorised with Arrow compute.
    """
    pid = TaskContext.get().partitionId()
    seen = 0  # rows of this partition already emitted
    prev_key = None  # last key of the previous batch, as a one-element array
    prev_sum = 0  # running sum of the run still open at the end of the previous batch
    first_run_open = True
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        weights = batch.column(batch.schema.get_field_index(_WEIGHT)).cast(pa.int64())
        head_continues = seen > 0 and _same(keys.slice(0, 1), prev_key)[0].as_py()
        inner = _same(keys.slice(1), keys.slice(0, n - 1))
        continues = pa.concat_arrays([pa.array([head_continues]), inner])
        total = pc.cumulative_sum(weights)
        # running total just before each run starts, carried down the run; a run continued
        # from the previous batch starts at -prev_sum
        before = pc.subtract(total, weights)
        base = pc.if_else(continues, pa.scalar(None, pa.int64()), before)
        base = pc.fill_null(pc.fill_null_forward(base), -prev_sum)
        local = pc.subtract(total, base)
        idx = pa.array(range(n), pa.int64())
        breaks = pc.and_(pc.invert(continues), pc.greater(idx, 0) if seen == 0 else pa.array([True] * n))
        break_at = pc.index(breaks, True).as_py()
        first_break = n if break_at < 0 else break_at
        first = pc.less(idx, first_break) if first_run_open else pa.array([False] * n)
        first_run_open = first_run_open and first_break == n
        prev_key, prev_sum = keys.slice(n - 1, 1), local[n - 1].as_py()
        yield (
            batch.append_column(_PID, pa.array([pid] * n, pa.int32()))
            .append_column(_SEQ, pc.add(idx, seen))
            .append_column(_LOCAL, local)
            .append_column(_FIRST, first)
        )
        seen += n


def _offsets(stats: list) -> list[tuple[int, int]]:
    """(partition, offset of its first run) for partitions whose first key continues a group."""
    out = []
    carry_key, carry = None, 0
    have_prev = False
    for s in sorted(stats, key=lambda r: r["pid"]):
        if s["rows"] == 0:
            continue
        continues = have_prev and s["first_key"] == carry_key
        offset = carry if continues else 0
        if offset:
            out.append((s["pid"], offset))
        if s["first_run"] == s["rows"]:
            carry = offset + s["total"]
        else:
            carry = s["last_run"]
        carry_key, have_prev = s["last_key"], True
    return out


def running_count_balanced(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    name: str,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``sum(weight) OVER (PARTITION BY key ORDER BY order_by ROWS UNBOUNDED PRECEDING)``.

    Rows are ordered ascending with NULLs last; rows tied on ``key`` and every ``order_by``
    column are taken in an unspecified order, as with the window. ``weight`` (a non-negative
    integral column) defaults to 1 per row, which gives row numbers. NULL keys form one
    group. Lineage is cut with ``checkpoint()`` after the local pass, so the range
    partitioning is computed once and the offsets apply to exactly those partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    keyed = df.withColumn(_UID, F.monotonically_increasing_id()).withColumn(
        _WEIGHT, F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    )
    order = [F.col(key).asc_nulls_last()] + sort_keys(order_by) + [F.col(_UID).asc()]
    ranged = keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    extra = [
        T.StructField(_PID, T.IntegerType()),
        T.StructField(_SEQ, T.LongType()),
        T.StructField(_LOCAL, T.LongType()),
        T.StructField(_FIRST, T.BooleanType()),
    ]
    checkpoint_root(spark)
    local = ranged.mapInArrow(lambda it: _running_sums(key, it), T.StructType(ranged.schema.fields + extra)).checkpoint(eager=True)

    stats = (
        local.groupBy(_PID)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(_WEIGHT).alias("total"),
            F.min_by(key, _SEQ).alias("first_key"),
            F.max_by(key, _SEQ).alias("last_key"),
            F.max_by(_LOCAL, _SEQ).alias("last_run"),
            F.count_if(F.col(_FIRST)).alias("first_run"),
        )
        .withColumnRenamed(_PID, "pid")
        .collect()
    )
    offsets = _offsets([r.asDict() for r in stats])
    value = F.col(_LOCAL)
    if offsets:
        table = spark.createDataFrame(offsets, T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField(_OFFSET, T.LongType())]))
        local = local.join(F.broadcast(table), _PID, "left")
        value = value + F.when(F.col(_FIRST), F.coalesce(F.col(_OFFSET), F.lit(0))).otherwise(F.lit(0))
    return local.select(*columns, value.alias(name))


def number_rows_balanced(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY key ORDER BY order_by)`` (ascending, NULLs last),
    computed with balanced tasks (see the module docstring)."""
    numbered = running_count_balanced(df, key, order_by, name, None, partitions)
    return numbered.withColumn(name, F.col(name).cast("int"))
