"""Exact decimal ratios with half-up rounding.

Reports divide money sums by counts or by other sums. Spark's decimal division rounds the
quotient to a bounded scale before any final cast, and ``avg`` rounds to six places first,
so a mean of 1.00499975 would end as 1.01. ``div_half_up`` instead computes
``round_half_up(num / den, scale)`` with one exact integral division:

    q = (2 * |num| * 10^scale + |den|) div (2 * |den|),   result = sign * q / 10^scale

``div`` on decimals is exact (``divideToIntegralValue``), so no intermediate rounding
happens. Half-up means away from zero, as SQL and Java's ``HALF_UP`` define it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions._util import as_col


def div_half_up(num: Column | str, den: Column | str, scale: int = 2, precision: int = 20) -> Column:
    """``num / den`` rounded half up to ``scale`` places, as ``decimal(precision, scale)``.

    NULL when either side is NULL or ``den`` is zero. Works for integral and decimal inputs;
    the arithmetic never passes through floating point.
    """
    n = as_col(num)
    d = as_col(den)
    d_abs = F.abs(d)
    scaled = F.abs(n) * F.lit(2 * 10**scale).cast("decimal(20,0)") + d_abs
    quotient = F.call_function("div", scaled, d_abs * F.lit(2).cast("decimal(1,0)"))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = signed.cast("decimal(38,0)") * unit
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def money_mean(col: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """Aggregate: exact ``sum(col) / count(col)`` rounded half up to cents (not ``avg``)."""
    c = as_col(col)
    return div_half_up(F.sum(c), F.count(c), scale, precision)


def percent_loss(before: Column | str, after: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """``(before - after) * 100 / before`` exactly, half up; negative means growth; NULL if before is 0."""
    b = as_col(before)
    a = as_col(after)
    return div_half_up((b - a) * F.lit(100), b, scale, precision)


def percent_change(current: Column | str, previous: Column | str, scale: int = 2, precision: int = 12) -> Column:
    """``(current - previous) * 100 / previous`` exactly, half up; NULL when previous is NULL or 0."""
    c = as_col(current)
    p = as_col(previous)
    return div_half_up((c - p) * F.lit(100), p, scale, precision)


def half_up_sql(n: str, d: str, scale: int) -> str:
    """DuckDB SQL text for ``div_half_up(n, d, scale)`` on exact numbers with at most 2 decimals.

    Used by the reference SQL that states what reports return; ``n * 100`` and ``d * 100``
    are whole numbers, so the quotient is one exact integer division.
    """
    return (
        f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE sign(({n}) * ({d})) * "
        f"((2 * abs(CAST(({n}) * 100 AS HUGEINT)) * {10**scale} + abs(CAST(({d}) * 100 AS HUGEINT))) "
        f"// (2 * abs(CAST(({d}) * 100 AS HUGEINT)))) / {10**scale} END"
    )
