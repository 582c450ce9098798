"""Physical layouts that let date filters and order joins skip work.

* **Date layout of orders.** A narrow copy partitioned by purchase year and status, range
  sorted by purchase time inside each partition, with a ``purchase_date`` DATE column.
  ``read_date_layout`` turns a time range into year and date bounds, so a one-year query
  lists only that year's folders and skips row groups by date statistics, then applies
  the exact time range.
* **Key layout of lines.** A copy bucketed and sorted by ``order_id``. Joining it to orders
  needs no exchange of the (large) line side: only the other side is shuffled into the
  same buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import in_period, year_bounds
from kestrel.sources.tables import new_version, read_table, write_table

TS = "order_purchase_timestamp"

# Folder keys of the date layout are copies of the columns (prefixed), so stored values
# stay exact even where a folder name cannot (NULL and empty text share one folder).
PART = "part_"
PART_YEAR = PART + "year"


def write_date_layout(
    df: DataFrame,
    table_dir: str,
    ts: str = TS,
    keys: tuple[str, ...] = ("order_status",),
    include: tuple[str, ...] = ("order_id", "customer_id"),
    date_col: str = "purchase_date",
    year_col: str = "purchase_year",
    partitions: int | None = None,
) -> int:
    """Write a narrow copy of ``df`` laid out by the year of ``ts`` and by ``keys``.

    The copy holds ``include``, ``keys``, ``ts``, its calendar date ``date_col`` and year
    ``year_col``; folders are split by year and by each key. Range partitioning on (year,
    keys, time) splits a large year-and-key group across several writer tasks instead of
    one, and leaves every file covering a narrow time range. Returns rows written.
    """
    n = partitions or _partitions_for(df)
    narrow = df.select(
        *include, *keys, ts, F.to_date(ts).alias(date_col), F.year(ts).alias(year_col)
    ).withColumns({PART_YEAR: F.col(year_col), **{PART + k: F.col(k) for k in keys}})
    order = [PART_YEAR, *[PART + k for k in keys], ts]
    laid_out = narrow.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return write_table(laid_out, table_dir, partition_by=[PART_YEAR, *[PART + k for k in keys]])


def _layout_schema(spark: SparkSession, table_dir: str) -> T.StructType:
    """Schema of a date layout with folder keys typed like the columns they copy."""
    inferred = read_table(spark, table_dir).schema
    by_name = {f.name: f for f in inferred.fields}
    fields = []
    for f in inferred.fields:
        if f.name == PART_YEAR:
            fields.append(T.StructField(f.name, T.IntegerType()))
        elif f.name.startswith(PART) and f.name[len(PART):] in by_name:
            fields.append(T.StructField(f.name, by_name[f.name[len(PART):]].dataType))
        else:
            fields.append(f)
    return T.StructType(fields)


def read_date_layout(
    spark: SparkSession,
    table_dir: str,
    status: str | None = None,
    start=None,
    end=None,
    ts: str = TS,
    date_col: str = "purchase_date",
    equals: dict | None = None,
) -> DataFrame:
    """Rows of a date layout, pruned to key values and ``[start, end)`` when given.

    ``equals`` maps key columns to values (``status`` is shorthand for ``order_status``).
    Each key filter is applied to its folder copy (folder pruning) and to the column (exact
    semantics); the time range adds year bounds (folder pruning) and date bounds (row-group
    skipping by the DATE column's statistics) to the exact range on ``ts``.
    """
    df = read_table(spark, table_dir, _layout_schema(spark, table_dir))
    wanted = dict(equals or {})
    if status is not None:
        wanted["order_status"] = status
    for col, value in wanted.items():
        folder = F.col(PART + col).isNull() if value in (None, "") else F.col(PART + col) == F.lit(value)
        df = df.filter(folder & F.col(col).eqNullSafe(F.lit(value)))
    if start is not None or end is not None:
        first, last = year_bounds(start, end)
        if first is not None:
            df = df.filter((F.col(PART_YEAR) >= first) & (F.col(date_col) >= F.lit(_as_date(start))))
        if last is not None:
            df = df.filter((F.col(PART_YEAR) <= last) & (F.col(date_col) <= F.lit(_last_date(end))))
        df = df.filter(in_period(ts, start, end))
    return df.select(*[c for c in df.columns if not c.startswith(PART)])


def _partitions_for(df: DataFrame) -> int:
    """Output partitions for a layout: the session's shuffle partition count, which
    ``kestrel.session.sizing_conf`` scales with the input volume. (Asking the DataFrame for
    its partition count would run its upstream shuffles once just to find out.)"""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_dt(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def _as_date(v) -> dt.date:
    return _to_dt(v).date()


def _last_date(end) -> dt.date:
    return (_to_dt(end) - dt.timedelta(microseconds=1)).date()


def write_key_layout(
    df: DataFrame,
    table_name: str,
    table_dir: str,
    key: str,
    columns: list[str],
    buckets: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``columns`` of ``df`` bucketed and sorted by ``key`` as catalog table ``table_name``.

    Each version goes to a new folder under ``table_dir`` as an external table of its own, which takes
    over the name once it is complete: a failed write leaves the old version in place, and no data is
    deleted. Rows are hashed into buckets with the same function Spark uses for joins. A bucket is
    written by one task, or by several into files of their own if a frequent key, or rows without
    one, make it large. ``partition_by`` adds folder columns (for example the year of the parent
    row), so a filtered reader lists only the folders it needs and still joins bucket by bucket.
    """
    spark = df.sparkSession
    n = buckets or min(_partitions_for(df), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    version = new_version()
    path, new_table = f"{table_dir}/data/{version}", f"{table_name}_{version.replace('-', '_')}"
    writer = df.select(*columns, *(partition_by or [])).hint("rebalance", n, key).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (
        writer.bucketBy(n, key)
        .sortBy(key)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(new_table)
    )
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(f"ALTER TABLE {new_table} RENAME TO {table_name}")
    return path
