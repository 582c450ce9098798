from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions._util import as_col


def normalise_city(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case (Unicode, accents kept); empty gives NULL.

    White space is that of Java's ``\\s`` and of Unicode's separators, such as wide and non-breaking spaces.
    """
    c = F.lower(F.regexp_replace(as_col(col), r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+\z", ""))
    return F.when(c != "", c)
