"""Grow a table by copying its original rows with suffixed keys and shifted timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import shift_days
from kestrel.functions.keys import suffix_key


def is_original(key_col: str, sep: str = "-"):
    """A key is original when it is non-NULL and does not contain ``sep``."""
    k = F.col(key_col)
    return k.isNotNull() & ~k.contains(sep)


def amplify(
    df: DataFrame,
    key: str,
    time_cols: Sequence[str],
    copies: int = 5,
    step_days: int = 15,
    sep: str = "-",
) -> DataFrame:
    """Every row once, plus ``copies`` copies of each original row.

    Copy ``i`` (1..copies) gets ``key || sep || i`` and every column in ``time_cols`` moved
    forward ``step_days * i`` days. Rows whose key is NULL or already contains ``sep`` are
    kept once and never copied, so running the job on its own output adds nothing new.
    A single ``explode`` over a generated sequence: one scan, no shuffle.
    """
    copy_col = "__copy"
    n = F.when(is_original(key, sep), F.lit(copies)).otherwise(F.lit(0))
    exploded = df.withColumn(copy_col, F.explode(F.sequence(F.lit(0), n)))
    i = F.col(copy_col)
    changes = {key: F.when(i == 0, F.col(key)).otherwise(suffix_key(key, i, sep))}
    for c in time_cols:
        changes[c] = shift_days(c, i * F.lit(step_days))
    return exploded.withColumns(changes).select(*df.columns)


def restore_originals(df: DataFrame, key: str, sep: str = "-") -> DataFrame:
    """Rows whose key is non-NULL and has no ``sep``: the originals of an amplified table."""
    return df.filter(is_original(key, sep))
