"""Money text -> exact decimals.

Scraped prices arrive as text such as ``"$1,060 "``. The cleaning rule deletes every
``$`` and ``,``, trims spaces, and accepts only an optional sign, digits and at most one
decimal point (with at least one digit). Anything else -- ``"N/A"``, ``""``, ``"$"``,
exponent notation such as ``"1e2"`` -- is NULL, and so is a value that does not fit the
target decimal after rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions._util import as_col

# Characters removed from money text before parsing: the dollar sign and the thousands comma.
MONEY_NOISE = "$,"

# Shape a stripped money value must have: sign, digits, at most one point, one digit at least. (\z: `$` would also match before a final line break.)
MONEY_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strip_chars(col: Column | str, chars: str = MONEY_NOISE) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(as_col(col), chars, "")


def _money_text(col: Column | str) -> Column:
    return F.trim(strip_chars(col))


def parse_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Parse money text into ``decimal(precision, scale)``; junk and overflow give NULL.

    The string-to-decimal cast rounds half up; ``try_cast`` turns overflow into NULL.
    """
    text = _money_text(col)
    return F.when(text.rlike(MONEY_SHAPE), text.try_cast(f"decimal({precision},{scale})"))


def money_outcome(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Classify money text as ``null`` (missing), ``parsed`` or ``junk``."""
    c = as_col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(parse_money(c, precision, scale).isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("junk"))
    )
