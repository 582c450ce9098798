"""Column expressions. Every function returns a ``Column`` built from Spark built-ins."""

from kestrel.functions.dates import (
    date_format_class,
    in_period,
    parse_date,
    shift_days,
    year_bounds,
)
from kestrel.functions.keys import suffix_key
from kestrel.functions.money import money_outcome, parse_money, strip_chars
from kestrel.functions.numeric import div_half_up, money_mean, percent_change, percent_loss
from kestrel.functions.text import normalise_city

__all__ = [
    "date_format_class",
    "div_half_up",
    "in_period",
    "money_mean",
    "money_outcome",
    "normalise_city",
    "parse_date",
    "parse_money",
    "percent_change",
    "percent_loss",
    "shift_days",
    "strip_chars",
    "suffix_key",
    "year_bounds",
]
