"""Flats that are listed under more than one id: close together and of nearly the same name.

Neither all rows nor all rows of a place are compared. A row is sent to the cells of a grid in space
that it lies in or next to, once for each of its rarest words: two names that share enough words share
one of those. So a crowded cell is split by words, and a frequent word by cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: how many words are told apart by how often they occur; all others are rarer than these
FREQUENT_WORDS = 10_000
_BLANKS = r"[\s\p{Z}\x{85}]*"
_DECIMAL = rf"^{_BLANKS}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){_BLANKS}\z"


def degrees(text: str, most: float) -> Column:
    """A coordinate written as a plain decimal number, NULL if it isn't one or lies beyond ``most``."""
    number = F.regexp_extract(text, _DECIMAL, 1).try_cast("double")
    return F.when(F.abs(number) <= most, number)


def name_words(name: str) -> Column:
    """The distinct words of a name in lower case: its longest runs of letters and digits."""
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.lower(w))))


def _rarest_words(flats: DataFrame, share: float) -> DataFrame:
    """Distinct ``flats`` with ``keys``, so many of a name's rarest words that any name with enough words in common has one of them.

    ``spare`` is how many words such a name may lack, and ``bits`` has a bit set for each word.
    """
    # repeated rows count here: any order of the words will do, and so nothing but words is moved to count them
    counts = flats.select(F.explode(_split("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    each = flats.distinct().withColumn("word", F.explode(_split("words")))
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)), "word")))["word"]
    # the small difference keeps a product such as 0.6 * 5 from being rounded up past a whole number
    needed = F.ceil(F.size("ranked") * F.lit(share) - 1e-9).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("word"), F.lit(64)).cast("int"))
    # however many words there are, the frequent ones stay few enough to be sent to every executor, and flats stay where they are
    ranked = each.join(F.broadcast(frequent), "word", "left").groupBy(*flats.columns).agg(by_rarity.alias("ranked"), F.bit_or(bit).alias("bits"))
    found = ranked.select(*flats.columns, "bits", "ranked", (F.size("ranked") - needed).alias("spare"))
    return found.withColumn("keys", F.slice("ranked", F.lit(1), F.col("spare") + 1)).drop("ranked")


def _split(words: str) -> Column:
    return F.split(words, " ")


def _in_cells(flats: DataFrame, metres: float) -> DataFrame:
    """One row per flat, key word and cell. Two flats within ``metres`` have the cell of the point midway in common.

    A cell is four times as wide as that: a flat is in or next to two cells on average, and in more if they are narrower.
    """
    lat, long = F.radians("lat"), F.radians("long")
    found = flats.withColumn("key", F.explode("keys")).drop("keys")
    for axis, at in (("x", F.cos(lat) * F.cos(long)), ("y", F.cos(lat) * F.sin(long)), ("z", F.sin(lat))):
        # the ground slopes along most axes, so the point midway is less far off there; the rest is for the earth's curve
        slope = F.sqrt(F.greatest(F.lit(0.0), 1 - at * at)) + metres / EARTH_RADIUS_M
        reach = metres / 2 * F.least(F.lit(1.0), slope) + 0.01
        ends = [F.floor((at * EARTH_RADIUS_M + side) / (4 * metres + 1)) for side in (-reach, reach)]
        found = found.withColumn(axis, F.explode(F.array_distinct(F.array(*ends))))
    return found.withColumn("cell", F.xxhash64("x", "y", "z", "key")).drop("x", "y", "z", "key")


def _may_share_words() -> Column:
    """False only if one name lacks too many words of the other: a quick test before the words are compared."""
    lacks = lambda one, other: F.bit_count(F.col(f"{one}.bits").bitwiseAND(F.bitwise_not(f"{other}.bits"))) <= F.col(f"{one}.spare")
    return lacks("a", "b") & lacks("b", "a")


def _across() -> Column:
    """The haversine of the angle between two flats."""
    half = lambda column: F.sin(F.radians(F.col(f"b.{column}") - F.col(f"a.{column}")) / 2)
    return half("lat") * half("lat") + F.cos(F.radians("a.lat")) * F.cos(F.radians("b.lat")) * half("long") * half("long")


def flats_under_several_ids(raw: DataFrame, metres: float = 300.0, share: float = 0.6) -> DataFrame:
    """``(id_a, id_b, distance_m, word_share)``: pairs of ids with rows that seem to be the same flat.

    Such rows lie at most ``metres`` apart, and the words found in both names are at least
    ``share`` of those found in either. ``distance_m`` is the least distance and ``word_share`` the
    greatest share among them. Rows without a valid position or without words are ignored, and
    repeated rows change nothing.
    """
    # words go as one text, which takes less room than an array
    flats = raw.select("id", degrees("lat", 90.0).alias("lat"), degrees("long", 180.0).alias("long"), F.array_join(name_words("name"), " ").alias("words"))
    flats = flats.where(F.col("lat").isNotNull() & F.col("long").isNotNull() & (F.col("words") != ""))
    placed = _in_cells(_rarest_words(flats, share), metres)
    angle = min(metres / EARTH_RADIUS_M, math.pi)
    close = (F.abs(F.col("a.lat") - F.col("b.lat")) <= math.degrees(angle) + 1e-9) & (_across() <= math.sin(angle / 2) ** 2)
    # placed rows take far more room than the table's size suggests, so they are never sent whole to every executor
    near = placed.alias("a").hint("merge").join(placed.alias("b"), (F.col("a.cell") == F.col("b.cell")) & _may_share_words() & close & (F.col("a.id") < F.col("b.id")))
    common = F.size(F.array_intersect(_split("a.words"), _split("b.words")))
    pairs = near.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        (2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(_across())))).alias("distance_m"),
        (common / (F.size(_split("a.words")) + F.size(_split("b.words")) - common)).alias("word_share"),
    )
    # too little in common is sorted out last: that test within the join makes each comparison many times slower
    least = F.min(F.when(F.col("word_share") >= share, F.col("distance_m")))
    found = pairs.groupBy("id_a", "id_b").agg(least.alias("distance_m"), F.max("word_share").alias("word_share"))
    return found.where(F.col("word_share") >= share)


#: Reference SQL (DuckDB): compares every row with every other.
FLATS_UNDER_SEVERAL_IDS_SQL = r"""
WITH read AS (
  SELECT DISTINCT id,
         TRY_CAST(regexp_extract(lat, '^[\s\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))[\s\p{Z}]*$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(long, '^[\s\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))[\s\p{Z}]*$', 1) AS DOUBLE) AS long,
         list_sort(list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS words
  FROM raw_listings
),
flats AS (SELECT * FROM read WHERE abs(lat) <= 90 AND abs(long) <= 180 AND len(words) > 0),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b,
         2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2))) AS distance_m,
         len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
  FROM flats a JOIN flats b ON a.id < b.id AND abs(a.lat - b.lat) < 0.003
)
SELECT id_a, id_b, min(distance_m) AS distance_m, max(common / (total - common)) AS word_share
FROM pairs WHERE distance_m <= 300 AND common / (total - common) >= 0.6
GROUP BY 1, 2
"""
