from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions._util import as_col


def suffix_key(col: Column | str, i: Column | int, sep: str = "-") -> Column:
    """``key || sep || i``. NULL keys stay NULL (``concat``, unlike ``concat_ws``, propagates NULL)."""
    n = F.lit(i) if isinstance(i, int) else i
    return F.concat(as_col(col), F.lit(sep), n.cast("string"))
