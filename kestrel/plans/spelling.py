"""Rare misspellings of frequent names, found from the names themselves.

Names one edit apart share a form with at most one letter left out. Joining on these forms finds
all candidates without comparing every name with every other. Where the two letters stood then
tells whether it is really one edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import normalise_city


def _shortened(names: DataFrame) -> DataFrame:
    """Every name as it is (``at`` 0) and without each of its letters, as a hash."""
    place = F.sequence(F.lit(1), F.char_length("name"))
    without = lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.char_length("name")))
    forms = F.transform(place, lambda i: F.struct(F.xxhash64(without(i)).alias("form"), i.alias("at"), F.substring(F.col("name"), i, F.lit(1)).alias("letter")))
    whole = F.array(F.struct(F.xxhash64("name").alias("form"), F.lit(0).alias("at"), F.lit("").alias("letter")))
    return names.select("source", "name", "name_rows", F.explode(F.concat(whole, forms)).alias("f")).select("source", "name", "name_rows", "f.*")


def misspelled_names(texts: DataFrame, times: int = 50) -> DataFrame:
    """``(source, name, name_rows, suggestion, suggestion_rows)`` for texts given as ``(source, name)``.

    A name is suspect if another one of its source has at least ``times`` as many rows and
    differs by one edit: a letter added, left out or replaced, or two neighbours swapped. The most frequent such name
    is suggested, the first in binary order if several are. Case and surrounding white space don't
    count; NULL and empty names are ignored.
    """
    names = texts.select("source", normalise_city("name").alias("name")).where("name IS NOT NULL").groupBy("source", "name").agg(F.count(F.lit(1)).alias("name_rows"))
    forms = _shortened(names)
    frequent = forms.where(F.col("name_rows") >= times).select(
        "source", "form", F.col("name").alias("suggestion"), F.col("name_rows").alias("suggestion_rows"), F.col("at").alias("other_at"), F.col("letter").alias("other_letter")
    )
    replaced_or_added = (F.col("at") == F.col("other_at")) | (F.least("at", "other_at") == 0)
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("letter") == F.col("other_letter"))
    close = forms.join(frequent, ["source", "form"]).where((F.col("name") != F.col("suggestion")) & (F.col("suggestion_rows") >= F.col("name_rows") * times) & (replaced_or_added | swapped))
    # against different forms with equal hashes; a swap counts as two edits here
    close = close.where(F.levenshtein("name", "suggestion") <= 2)
    best = close.groupBy("source", "name", "name_rows").agg(F.min(F.struct((-F.col("suggestion_rows")).alias("order"), "suggestion", "suggestion_rows")).alias("best"))
    return best.select("source", "name", "name_rows", "best.suggestion", "best.suggestion_rows")
