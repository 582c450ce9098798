"""Date and timestamp expressions.

Review dates arrive as text, mostly month-first ``M/D/YYYY`` with some ISO ``YYYY-MM-DD``.
A value is a date only when its trimmed text has one of those shapes *and* names a real
calendar day; ``2/30/2020``, ``5/21/19`` and empty text are NULL.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions._util import as_col

# Accepted review-date shapes: month-first with 1-2 digit month and day, and ISO.
MONTH_FIRST, ISO_DATE = "M/d/yyyy", "yyyy-MM-dd"
REVIEW_DATES = (MONTH_FIRST, ISO_DATE)

# Digits that each part of a date format stands for.
DATE_PARTS = {"yyyy": "([0-9]{4})", "MM": "([0-9]{2})", "M": "([0-9]{1,2})", "dd": "([0-9]{2})", "d": "([0-9]{1,2})"}


def _shape(date_format: str) -> tuple[str, dict[str, int]]:
    """The pattern of a date format such as ``M/d/yyyy``, and which group holds its y, M and d."""
    parts = re.findall(r"yyyy|MM?|dd?|[^yMd]+", date_format)
    groups = [p[0] for p in parts if p in DATE_PARTS]
    if "".join(parts) != date_format or sorted(groups) != ["M", "d", "y"]:
        raise ValueError(f"a date format has one yyyy, one M or MM and one d or dd, unlike {date_format!r}")
    pattern = "".join(DATE_PARTS.get(p) or re.escape(p) for p in parts)
    return rf"^{pattern}\z", {part: at for at, part in enumerate(groups, 1)}


def _ymd(text: Column, formats: Sequence[str]) -> tuple[Column, Column, Column]:
    """Year, month and day by the first of ``formats`` whose shape ``text`` has; NULL if it has none."""
    found = []
    for part in "yMd":
        value = F.lit(None).cast("string")
        for date_format in reversed(formats):
            pattern, group = _shape(date_format)
            value = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group[part])).otherwise(value)
        found.append(value.cast("int"))
    return tuple(found)


def _real_day(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) names a day of the proleptic Gregorian calendar, years 1-9999."""
    month_ok = y.between(1, 9999) & m.between(1, 12)
    # last_day of the first of the month is only built once the month is known to be valid
    days_in_month = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return month_ok & d.between(1, days_in_month)


def parse_date(col: Column | str, formats: Sequence[str] = REVIEW_DATES) -> Column:
    """Parse text in one of ``formats`` to a DATE, NULL when invalid. ``M`` and ``d`` take one or two digits."""
    text = F.trim(as_col(col))
    y, m, d = _ymd(text, formats)
    return F.when(_real_day(y, m, d), F.make_date(y, m, d))


def date_format_class(col: Column | str) -> Column:
    """Classify review-date text: null, empty, month_first, iso, invalid_day or other."""
    raw = as_col(col)
    text = F.trim(raw)
    mf, iso = text.rlike(_shape(MONTH_FIRST)[0]), text.rlike(_shape(ISO_DATE)[0])
    y, m, d = _ymd(text, REVIEW_DATES)
    real = _real_day(y, m, d)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(mf & real, F.lit("month_first"))
        .when(iso & real, F.lit("iso"))
        .when(mf | iso, F.lit("invalid_day"))
        .otherwise(F.lit("other"))
    )


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal. Python values go through ISO text, so neither the session
    nor the machine time zone can shift them."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_period(col: Column | str, start=None, end=None) -> Column:
    """Half-open range ``start <= col < end`` on the bare column, so Parquet can push it down.

    Either bound may be None. Bounds are date or timestamp strings (or datetime objects)
    compared as TIMESTAMP_NTZ. A NULL column value never qualifies.
    """
    c = as_col(col)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ts_literal(start))
    if end is not None:
        cond = cond & (c < ts_literal(end))
    return cond


def year_bounds(start=None, end=None) -> tuple[int | None, int | None]:
    """Calendar years touched by ``[start, end)``: the first and the last, inclusive."""

    def to_dt(v):
        if v is None or isinstance(v, dt.datetime):
            return v
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day)
        return dt.datetime.fromisoformat(str(v))

    s, e = to_dt(start), to_dt(end)
    first = s.year if s is not None else None
    last = (e - dt.timedelta(microseconds=1)).year if e is not None else None
    return first, last


def shift_days(col: Column | str, days: Column | int) -> Column:
    """Move a timestamp forward by whole days, keeping the time of day; NULL stays NULL."""
    n = F.lit(days) if isinstance(days, int) else days
    return as_col(col) + F.make_dt_interval(n)
