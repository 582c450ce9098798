"""A layout in which a filter on any one of several columns skips most files.

Rows are ordered along a curve that winds through all columns at once: each column is cut into
parts with equally many rows, and the curve goes through these back and forth, so that
neighbours on it are close in every column. Each file holds one stretch of the curve. An index of
the least and greatest values per file, published together with the rows, tells a reader which files to open.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.numbering import running_count_balanced
from kestrel.session import run_concurrently
from kestrel.sources.tables import publish_together, read_staged, read_table, stage


def cut_values(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts`` values that cut the non-NULL rows of ``column`` into parts of nearly equal size.

    Rows are counted per value first, so a frequent value is one row of the sorted running count.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    running = running_count_balanced(counts.withColumn("every", F.lit(0)), "every", ["value"], "upto", "n")
    total = running.agg(F.max("upto")).first()[0]
    if not total:
        return []
    part = lambda rows: F.floor(rows * parts / F.lit(total))
    cuts = running.where(part(F.col("upto")) > part(F.col("upto") - F.col("n"))).select("value").collect()
    return sorted(r["value"] for r in cuts)[:-1]


def _place_on_curve(cuts: dict[str, list]) -> Column:
    """Where a row lies on the curve; NULL counts as the least value.

    The way through a column turns round after every step in the columns before it.
    """
    place = F.lit(0).cast("long")
    for column, values in cuts.items():
        part = sum(((F.col(column) > F.lit(v)).cast("int") for v in values), F.lit(0))
        part = F.coalesce(part, F.lit(0))
        place = place * (len(values) + 1) + F.when(place % 2 == 1, len(values) - part).otherwise(part)
    return place


def write_curve_layout(df: DataFrame, out_dir: str, columns: dict[str, str], files: int = 64) -> DataFrame:
    """Write all rows of ``df`` as ``out_dir/rows`` in about ``files`` files, and return the index of these files.

    ``columns`` maps a short name to each column that filters will use. The index has one row per file: ``file``,
    ``line_count`` and ``min_`` and ``max_`` of each short name, NULL where the file has no value. ``df`` is
    read several times and must give its rows in the same order each time, as a written table does.
    """
    spark = df.sparkSession
    parts = max(1, round(files ** (1 / len(columns))))
    # the last column is cut finer, since a file holds only a part of its range anyway
    wanted = [parts] * (len(columns) - 1) + [parts * 4]
    found = run_concurrently(*(lambda c=c, n=n: cut_values(df, c, n) for c, n in zip(columns.values(), wanted)))
    # rows that are equal in all columns are told apart by their position, so that they too fill several files
    order = ["_place", *reversed(columns.values()), "_position"]
    placed = df.withColumns({"_place": _place_on_curve(dict(zip(columns.values(), found))), "_position": F.monotonically_increasing_id()})
    rows = stage(placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place", "_position"), f"{out_dir}/rows")
    ends = [end(c).alias(f"{prefix}_{name}") for name, c in columns.items() for prefix, end in (("min", F.min), ("max", F.max))]
    written = read_staged(spark, rows, df.schema).select(F.col("_metadata.file_name").alias("file"), *columns.values())
    index = stage(written.groupBy("file").agg(F.count(F.lit(1)).alias("line_count"), *ends), f"{out_dir}/index")
    publish_together(spark, [rows, index])
    return read_table(spark, f"{out_dir}/index")


def read_curve_layout(spark: SparkSession, out_dir: str, columns: dict[str, str], name: str, first, last=None) -> DataFrame:
    """Rows whose column ``columns[name]`` is ``first``, or lies between ``first`` and ``last``; only files that may hold some are read."""
    last = first if last is None else last
    needed = read_table(spark, f"{out_dir}/index").where((F.col(f"max_{name}") >= F.lit(first)) & (F.col(f"min_{name}") <= F.lit(last)))
    files = {r["file"] for r in needed.select("file").collect()}
    rows = read_table(spark, f"{out_dir}/rows")
    paths = [p for p in rows.inputFiles() if unquote(p.rsplit("/", 1)[-1]) in files]
    chosen = spark.read.schema(rows.schema).parquet(*paths) if paths else rows.limit(0)
    return chosen.where(F.col(columns[name]).between(F.lit(first), F.lit(last)))
