"""Ranked top-n, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (per group when ``partition_by`` is given), with a 1-based rank.

    The filter on ``row_number()`` lets Spark keep only the running top ``n`` per group in
    each input partition before anything is shuffled, so the work that reaches one task is
    bounded by ``n`` times the number of partitions, whatever the group sizes.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)
