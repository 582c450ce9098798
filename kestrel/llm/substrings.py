"""Removing passages that occur more than once, in any documents, by exact word windows.

A window is ``window`` consecutive words of one text. Its minimiser is the least hash among
its runs of ``GRAM_WORDS`` words, so equal windows have equal minimisers. Consecutive windows
that share a minimiser travel together, as one string, to the minimiser's bucket. There the
strings' windows are sorted and counted, word by word and not by hash.

Two things keep what travels small. A filter of fixed size, made from counts of all minimisers,
holds back strings whose minimiser occurs once. Equal strings are counted before the shuffle.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kestrel.llm.common import map_slices, staged

GRAM_WORDS = 6
#: slots of the minimiser filter (16 MB a bitmap), and those in one row of it
SLOTS, ROW_SLOTS = 1 << 27, 1 << 17
#: a minimiser with more places than this sends each window on its own, to a bucket by its content
HOT_PLACES = 100_000
#: removed spans are sent to all tasks up to this many rows, and joined by a shuffle beyond
BROADCAST_ROWS = 1_000_000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _grams(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the word runs, the least of each window, and the runs in a window."""
    gram = min(GRAM_WORDS, window)
    count, within = len(words) - gram + 1, window - gram + 1
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), within
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    grams = np.zeros(count, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    return grams, _sliding(grams, within, np.minimum), within


def minimisers(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: the minimisers, and where each run begins (with the end of the last)."""
    _, least, _ = _grams(words, window)
    if not len(least):
        return least, np.zeros(1, np.int64)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]))
    return least[starts[:-1]], starts


def minimiser_places(words: list[bytes], window: int) -> np.ndarray:
    """The hash at every place that is least in some window. Equal windows have it at two places."""
    grams, least, within = _grams(words, window)
    if not len(least):
        return grams
    edge = np.zeros(within - 1, np.uint64)
    return grams[grams == _sliding(np.concatenate([edge, least, edge]), within, np.maximum)]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def minimiser_filter(documents: DataFrame, text_col: str, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps over slots: those of minimisers with at least two places, and with over ``HOT_PLACES``.

    Their size is the same for any corpus. In a very large one most slots are taken and more
    strings pass than need to, which changes no result.
    """

    def slots(texts):
        found = [minimiser_places(_words(t), window) % np.uint64(SLOTS) for t in texts]
        return [np.concatenate(found).astype(np.int32)]

    def bitmaps(rows: pd.DataFrame) -> pd.DataFrame:
        part, flags = int(rows["part"].iloc[0]), np.zeros((2, ROW_SLOTS), bool)
        at = rows["slot"].to_numpy() % ROW_SLOTS
        flags[0, at], flags[1, at] = True, rows["n"].to_numpy() > HOT_PLACES
        return pd.DataFrame({"part": [part], "twice": [np.packbits(flags[0]).tobytes()], "hot": [np.packbits(flags[1]).tobytes()]})

    counted = map_slices(documents.select(text_col), lambda: slots, StructType([StructField("slot", IntegerType(), False)]))
    counted = counted.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("part", (F.col("slot") / ROW_SLOTS).cast("int"))
    twice, hot = (np.zeros((SLOTS // ROW_SLOTS, ROW_SLOTS // 8), np.uint8) for _ in range(2))
    for row in counted.groupBy("part").applyInPandas(bitmaps, "part int, twice binary, hot binary").toLocalIterator():
        twice[row["part"]], hot[row["part"]] = (np.frombuffer(row[c], np.uint8) for c in ("twice", "hot"))
    return twice.ravel(), hot.ravel()


def _held(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1


def strings_of(text: str | None, window: int, twice: np.ndarray, hot: np.ndarray) -> list[tuple[int, int, str]]:
    """``(bucket, first word, words)`` of each run of windows whose minimiser may occur elsewhere."""
    words = _words(text)
    least, starts = minimisers(words, window)
    slots = least % np.uint64(SLOTS)
    keep = np.flatnonzero(_held(twice, slots))
    strings = []
    for run, bucket, alone in zip(keep.tolist(), least[keep].view(np.int64).tolist(), _held(hot, slots[keep]).tolist()):
        a, b = int(starts[run]), int(starts[run + 1])
        if alone:
            for at in range(a, b):
                string = b" ".join(words[at : at + window])
                strings.append((zlib.crc32(string), at, string.decode()))
        else:
            strings.append((bucket, a, b" ".join(words[a : b + window - 1]).decode()))
    return strings


def repeated_spans(strings: list[str], copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word spans covered by windows that occur at least twice: string number, first word, end.

    Words get ranks, and ranks of neighbouring runs are paired and sorted into ranks of runs
    twice as long, up to whole windows. Equal ranks thus mean equal words.
    """
    words = [s.split(" ") for s in strings]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    ranks = pd.factorize(np.array([w for row in words for w in row], object))[0].astype(np.int64)
    width = 1
    while width < window:
        step = min(width, window - width)
        pairs = ranks[:-step] * (ranks.max() + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        width += step
    owner = np.repeat(np.arange(len(words)), sizes)[: len(ranks)]
    inside = np.arange(len(ranks)) + window <= ends[owner]
    counts = np.bincount(ranks[inside], weights=copies[owner[inside]], minlength=len(ranks))
    again = np.flatnonzero(inside & (counts[ranks] > 1))
    first = np.ones(len(again), bool)
    first[1:] = (np.diff(again) > 1) | (np.diff(owner[again]) > 0)
    last = np.append(first[1:], True)[: len(again)]
    begin, end, number = again[first], again[last] + window, owner[again[first]]
    offset = ends[number] - sizes[number]
    return number, begin - offset, end - offset


def _without(words: list[bytes], spans) -> list[bytes]:
    covered = np.zeros(len(words) + 1, np.int64)
    for a, b in spans:
        covered[a] += 1
        covered[b] -= 1
    return [w for w, c in zip(words, np.cumsum(covered[:-1]).tolist()) if not c]


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``(id_col, n_words, n_removed, kept)``, one row per document.

    Every word covered by a window whose words also start at any other place, in the same
    document or another, is removed; ``kept`` has the others joined by single spaces. Windows
    are judged on the input. Null and short texts have no window and lose nothing. Repeated
    rows repeat all their windows. An empty table gives an empty result.
    """
    text_key = {"k1": F.xxhash64(text_col), "k2": F.xxhash64(F.lit(1), F.col(text_col))}  # equal texts have equal spans
    documents = documents.select(id_col, text_col).withColumns(text_key)
    twice, hot = minimiser_filter(documents, text_col, window)

    def apply(k1, k2, texts):
        rows = [(a, b, *found) for a, b, t in zip(k1, k2, texts) for found in strings_of(t, window, twice, hot)]
        return zip(*rows) if rows else ([], [], [], [], [])

    longs = [StructField(name, LongType(), False) for name in ("k1", "k2", "bucket")]
    schema = StructType([*longs, StructField("start", IntegerType(), False), StructField("string", StringType(), False)])
    strings = map_slices(documents.select("k1", "k2", text_col), lambda: apply, schema)
    string_key = {"s1": F.xxhash64("string"), "s2": F.xxhash64(F.lit(1), F.col("string"))}

    def count_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        number, a, b = repeated_spans(rows["string"].tolist(), rows["copies"].to_numpy(), window)
        return pd.DataFrame({"s1": rows["s1"].to_numpy()[number], "s2": rows["s2"].to_numpy()[number], "a": a, "b": b})

    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = (
        strings.groupBy("bucket", "string")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns(string_key)
        .groupBy(F.pmod("bucket", F.lit(buckets)))
        .applyInPandas(count_bucket, "s1 long, s2 long, a int, b int")
    )
    places = strings.select("k1", "k2", "start", *[c.alias(name) for name, c in string_key.items()])
    spans = places.join(repeated, ["s1", "s2"]).select("k1", "k2", F.struct(F.expr("start + a").alias("a"), F.expr("start + b").alias("b")).alias("span"))
    removed = staged(spans.groupBy("k1", "k2").agg(F.collect_set("span").alias("spans")), "repeated-spans")
    if removed.count() <= BROADCAST_ROWS:
        removed = F.broadcast(removed)

    def cut(ids, texts, spans):
        words = [_words(t) for t in texts]
        kept = [_without(w, [(s["a"], s["b"]) for s in found]) if found else w for w, found in zip(words, spans)]
        return ids, [len(w) for w in words], [len(w) - len(k) for w, k in zip(words, kept)], [b" ".join(k).decode() for k in kept]

    schema = StructType(
        [
            StructField(id_col, documents.schema[id_col].dataType),
            StructField("n_words", LongType(), False),
            StructField("n_removed", LongType(), False),
            StructField("kept", StringType(), False),
        ]
    )
    return map_slices(documents.join(removed, ["k1", "k2"], "left").select(id_col, text_col, "spans"), lambda: cut, schema)
