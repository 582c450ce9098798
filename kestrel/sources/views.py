"""Named views so analysts can read reports by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_views(views: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a session view under its name, replacing any earlier one."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, row_count) for views read back by name, as one small union."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
