"""Row-level cleaning: recoding categories, dropping incomplete rows, keeping one row per key.

Every mutation of the staging data is a transform that returns a new DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions._util import as_col


def recode(df: DataFrame, col: str, mapping: Mapping[str, str], ignore_case: bool = False) -> DataFrame:
    """Replace whole values of ``col`` found in ``mapping``; other values and NULL pass through."""
    return df.withColumn(col, recode_expr(F.col(col), mapping, ignore_case))


def recode_expr(col: Column | str, mapping: Mapping[str, str], ignore_case: bool = False) -> Column:
    """Column form of ``recode``. With ``ignore_case`` the match ignores case and trailing spaces."""
    c = as_col(col)
    collation = "UTF8_LCASE_RTRIM"
    key = F.collate(c, collation) if ignore_case else c
    out = None
    for src, dst in mapping.items():
        cond = key == (F.collate(F.lit(src), collation) if ignore_case else F.lit(src))
        out = F.when(cond, F.lit(dst)) if out is None else out.when(cond, F.lit(dst))
    return c if out is None else out.otherwise(c)


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is NULL."""
    return df.dropna(how="any", subset=list(cols))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay (SQL ``DELETE`` semantics)."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def sort_keys(order_by: Sequence[Column | str], nulls_last: bool = True) -> list[Column]:
    """Ascending sort keys, NULLs last unless asked otherwise."""
    cols = [as_col(c) for c in order_by]
    return [c.asc_nulls_last() if nulls_last else c.asc_nulls_first() for c in cols]


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str = "row_num"
) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order_by)``, ascending with NULLs last.

    Each group is numbered by one task, which suits groups of bounded size. For keys that
    may hold a large share of the rows use ``kestrel.operators.numbering.number_rows_balanced``.
    """
    w = Window.partitionBy(*keys).orderBy(*sort_keys(order_by))
    return df.withColumn(name, F.row_number().over(w))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by`` (ascending, NULLs last), or any
    row when no order is given.

    Filtering ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so a key held by a large share of the rows sends at most one row per input
    partition across the network.
    """
    marker = "__first"
    w = Window.partitionBy(*keys).orderBy(*sort_keys(order_by or keys))
    return df.withColumn(marker, F.row_number().over(w)).filter(F.col(marker) == 1).drop(marker)
