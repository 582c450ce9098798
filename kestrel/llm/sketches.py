"""Document fingerprints: bottom-k sketches of word shingles, in Spark expressions only.

A sketch holds the ``size`` least distinct hashes of a text's shingles in ascending order.
The sketch of several parts together is the merged sketch of theirs, and two sketches give
estimates of how much their texts share and of how many distinct shingles each has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
#: documents next to each other in order that are handled together
NEIGHBOURS = 250
#: ranges of ids found by percentiles; each is then cut evenly, into at most as many parts
RANGES, MOST_PARTS = 256, 4096


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it stands in the result."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The sketch of a text, an array of longs. Fewer words than a shingle count as one; none give an empty array."""

    def hashes(words: Column) -> Column:
        following = lambda i: [F.get(words, i + n) for n in range(1, shingle_words)]
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *following(i)))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.slice(F.sort_array(F.array_distinct(_once(words, hashes))), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of distinct shingles that both texts have among those that either has; 1 for two empty texts."""
    either = merge(a, b, size)
    return _once(
        either, lambda m: F.when(F.size(m) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(m, a), b)) / F.size(m))
    )


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has; 1 for an empty first text."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_neighbours(documents: DataFrame, id_col: str, derive: dict[str, Column], following: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``following``: its value in the next row by descending id.

    After the last row comes the first. Rows with equal ids follow each other in the order of
    ``xxhash64`` of the ``following`` columns that the input has; null ids come last. ``derive``
    adds columns to every row first.

    Rows are dealt out by ranges of ids and each range finds its own neighbours, so a row moves
    once. The first row of each range also visits the range before it, where it is the
    neighbour of the last row. The table of ranges has at most ``RANGES * MOST_PARTS`` rows.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    percentages = [i / RANGES for i in range(1, RANGES)]
    found = documents.agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("least"), F.max(order).alias("most"), F.percentile_approx(order, percentages, 10_000).alias("cuts")
    ).first()
    cuts = sorted({found["least"] or 0, *(found["cuts"] or [])}) + [(found["most"] or 0) + 1]
    parts = min(MOST_PARTS, found["n"] // (len(cuts) * NEIGHBOURS) + 1)
    limits = F.array(*map(F.lit, cuts))
    place = F.least(F.size(F.filter(limits, lambda c: c <= order)), F.lit(len(cuts) - 1))
    low, high = F.element_at(limits, place).cast("double"), F.element_at(limits, place + 1).cast("double")
    part = F.least(F.floor((order.cast("double") - low) / (high - low) * parts), F.lit(parts - 1))
    ranged = documents.withColumns({"_order": order, "_range": place * parts + part})

    heads = ranged.groupBy("_range").agg(F.max("_order").alias("_order"))
    upwards, whole = Window.orderBy("_range"), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("_range", "_order", F.coalesce(F.lead("_range").over(upwards), F.first("_range").over(whole)).alias("_host"))
    own, visit = F.struct(F.col("_range"), F.lit(False).alias("_guest")), F.struct(F.col("_host").alias("_range"), F.lit(True).alias("_guest"))
    placed = ranged.join(F.broadcast(heads), ["_range", "_order"], "left")
    placed = placed.withColumn("_at", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, visit))))
    placed = placed.drop("_range", "_host").select("*", "_at._range", "_at._guest").drop("_at").repartition("_range")

    tie = F.xxhash64(*[c for c in following if c in documents.columns])
    window = Window.partitionBy("_range").orderBy("_guest", F.desc("_order"), tie)
    return (
        placed.withColumns(derive)
        .withColumns({f"next_{c}": F.lead(c).over(window) for c in following})
        .where(~F.col("_guest"))
        .drop("_order", "_range", "_guest")
    )


def fingerprint_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sketches of every document, of the next one by descending id, and of an edited text made of both.

    The edit replaces the last half of a document's code points, rounded down, by as many from
    the beginning of the next document, or by all of it if it is shorter. Returns the id, ``n_chars``, ``text``,
    ``edited`` and the sketches ``sketch``, ``edited_sketch`` and ``next_sketch``. Null texts
    count as empty. Repeated rows are kept, and an empty table gives an empty result.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    paired = with_neighbours(documents, "id", {"sketch": sketch(F.col("text"))}, ["text", "sketch"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    return paired.select(
        F.col("id").alias(id_col), length.cast("long").alias("n_chars"), "text", edited.alias("edited"), "sketch", "next_sketch"
    ).withColumn("edited_sketch", sketch(F.col("edited")))
