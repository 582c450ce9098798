"""Primary- and foreign-key checks as set-based jobs.

Parquet has no constraints, so loaders run these checks before writing and refuse to write
when any violation remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A load was refused because a key constraint does not hold."""


def pk_violations(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Key values that are NULL (in any key column) or held by more than one row.

    One aggregation with map-side partial counts, so a hot key costs one row per partition.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    cond = F.col(name) > 1
    for k in keys:
        cond = cond | F.col(k).isNull()
    return grouped.filter(cond)


def fk_violations(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (``left_anti`` join)."""
    parent_on = parent_on or on
    keys = parent.select(F.col(parent_on).alias(on)).filter(F.col(on).isNotNull())
    return child.filter(F.col(on).isNotNull()).join(keys, on, "left_anti")


def fk_violation_counts(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Violating key values with the number of child rows holding each."""
    return (
        fk_violations(child.select(on), parent, on, parent_on)
        .groupBy(on)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def assert_no_rows(df: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` when ``df`` has any row (stops at the first one found)."""
    if df.limit(1).count() > 0:
        raise ConstraintViolation(message)
