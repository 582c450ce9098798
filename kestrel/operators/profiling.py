"""Profiles of a table: value counts, repeated keys, pivots, previews and labelled counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Rows per distinct value of ``col`` (NULL is its own group), sorted by value, NULL first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(col).asc_nulls_first())


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "repeat_count") -> DataFrame:
    """Key values held by two or more rows, with how many (``GROUP BY ... HAVING COUNT(*) > 1``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: Column | str,
    values: Sequence,
    names: Sequence[str] | None = None,
    count_col: Column | str | None = None,
) -> DataFrame:
    """Cross-tab counts over a fixed list of pivot values; empty cells are 0.

    Rows whose pivot value is not listed are ignored, and keys with no listed value are
    absent. The values are passed explicitly, so Spark needs no extra job to find them.
    Each cell is a conditional count, so the whole table is one aggregation.
    """
    pc = F.col(pivot_col) if isinstance(pivot_col, str) else pivot_col
    counted = F.lit(1) if count_col is None else (F.col(count_col) if isinstance(count_col, str) else count_col)
    names = list(names) if names is not None else [str(v) for v in values]
    cells = [
        F.count(F.when(pc == F.lit(v), counted)).alias(n) for v, n in zip(values, names, strict=True)
    ]
    return df.filter(pc.isin(list(values))).groupBy(*keys).agg(*cells)


def preview(df: DataFrame, n: int, cols: Sequence[str] | None = None, order_by=None) -> DataFrame:
    """Any ``n`` rows (``TOP n``), optionally projected and ordered."""
    out = df.select(*cols) if cols else df
    if order_by is not None:
        out = out.orderBy(*order_by) if isinstance(order_by, (list, tuple)) else out.orderBy(order_by)
    return out.limit(n)


def labelled_counts(tables: Sequence[tuple[str, DataFrame]], label: str = "table_name", name: str = "row_count") -> DataFrame:
    """One row per (label, row count), built as a ``UNION ALL`` of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias(label), F.col(name)) for t, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
