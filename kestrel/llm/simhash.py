"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A document's words (ASCII letters in lower case, split at ASCII white space) give shingles of
``shingle_words`` words, repeats included. A fingerprint bit is set when it is set in over half
of the shingles' XXH64 hashes. Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and groups are the connected components of these links.

Fingerprints that differ in at most ``max_bits`` bits agree in one of ``max_bits + 1`` blocks of
bits. Each fingerprint is therefore sent to one group per block, and a group that is crowded is
split again by blocks of its remaining bits. Within a group the join walks pairs of trie nodes
together from the root, adds up the bits in which they differ and drops a pair once that sum
exceeds ``max_bits``. Nothing on Spark's driver grows with the number of fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.common import map_slices, staged
from kestrel.llm.components import connected_components

SEED = 42
#: least and most fingerprints joined in one call, and in one group before it is split
TASK_ROWS = (2_000, 100_000)
#: how often a crowded group is split; with three blocks, 18 or 19 bits are then left, so a group has half a million fingerprints at most
SPLITS = 3
#: trie node pairs, or links, handled at once within a task
CHUNK = 1 << 19
#: node pairs with no more fingerprint pairs than this are compared directly
LEAF_PAIRS = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id_col, bits)``, one row per input row."""
    schema = StructType([StructField(id_col, documents.schema[id_col].dataType), StructField("bits", LongType(), False)])
    return map_slices(
        documents.select(id_col, text_col),
        lambda: lambda ids, texts: (ids, [fingerprint(t, shingle_words) for t in texts]),
        schema,
    )


def _blocks(free: list[int], parts: int) -> list[list[int]]:
    """The bit positions ``free`` cut into ``parts`` blocks of nearly equal length."""
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [free[a:b] for a, b in zip(cuts, cuts[1:])]


def _masks(max_bits: int) -> dict[int, list[int]]:
    """Masks of the bits that a group's fingerprints have in common, each with the masks that split its group.

    The first masks are under 0. Masks are signed, as Spark's integers are.
    """
    signed = lambda mask: mask - (mask >> 63 << 64)
    found, level = {}, [0]
    for _ in range(SPLITS + 1):
        below = []
        for mask in level:
            free = [b for b in range(64) if not mask >> b & 1]
            finer = [mask | sum(1 << b for b in block) for block in _blocks(free, max_bits + 1)]
            found[signed(mask)] = [signed(m) for m in finer]
            below += finer
        level = below
    return found


def _grouped(distinct: DataFrame, max_bits: int, most: int) -> DataFrame:
    """``(bits, mask)``: each fingerprint once per group it belongs to; a group shares ``bits & mask``.

    Any two fingerprints within ``max_bits`` bits meet in a group. Groups of more than ``most`` are split, up to ``SPLITS`` times.
    """
    masks = _masks(max_bits)
    finer = F.create_map(*(x for mask, below in masks.items() for x in (F.lit(mask).cast("long"), F.array(*(F.lit(m).cast("long") for m in below)))))
    value = F.col("bits").bitwiseAND(F.col("mask")).alias("value")
    visits = distinct.select("bits", F.explode(F.array(*(F.lit(m).cast("long") for m in masks[0]))).alias("mask"))
    for _ in range(SPLITS):
        crowded = staged(visits.groupBy("mask", value).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("mask", "value", F.lit(True).alias("split")), "crowded-groups")
        if crowded.isEmpty():
            break
        marked = visits.select("bits", "mask", value).join(crowded, ["mask", "value"], "left")
        visits = marked.select("bits", F.explode(F.when(F.col("split"), finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"))
    return visits


class _Groups:
    """Union-find over positions, merging whole arrays of links at a time."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            i, j = self.root[i], self.root[j]
            apart = i != j
            if not apart.any():
                return
            i, j = i[apart], j[apart]
            np.minimum.at(self.root, np.maximum(i, j), np.minimum(i, j))
            while (further := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = further


def join_tries(bits: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group, as a spanning forest.

    ``bits`` holds one group after the other, each sorted and without repeats; ``starts`` says where
    they begin. Returns two arrays: a fingerprint, and the first-placed one of those it is linked with. The
    connected components are the same as if every close pair were returned, with fewer rows than fingerprints.
    """
    groups = _Groups(len(bits))
    ones: dict[int, np.ndarray] = {}

    def middle(lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
        """Where the ones begin in each range that shares its first ``depth`` bits."""
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        return hi - (ones[depth][hi] - ones[depth][lo])

    def compare(alo, ahi, blo, bhi):
        width = bhi - blo
        sizes = (ahi - alo) * width
        pair = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        i, j = alo[pair] + at // width[pair], blo[pair] + at % width[pair]
        near = (np.bitwise_count(bits[i] ^ bits[j]) <= max_bits) & (i < j)
        groups.link(i[near], j[near])

    ends = np.append(starts[1:], len(bits))
    several = ends - starts > 1
    lo, hi = starts[several], ends[several]
    stack = [(0, lo, hi, lo, hi, np.zeros(len(lo), np.int64))]
    while stack:
        depth, alo, ahi, blo, bhi, spent = stack.pop()
        if len(alo) > CHUNK:
            half = len(alo) // 2
            stack += [(depth, *(x[part] for x in (alo, ahi, blo, bhi, spent))) for part in (slice(half), slice(half, None))]
            continue
        small = ((ahi - alo) * (bhi - blo) <= LEAF_PAIRS) | (depth == 64)
        compare(alo[small], ahi[small], blo[small], bhi[small])
        alo, ahi, blo, bhi, spent = (x[~small] for x in (alo, ahi, blo, bhi, spent))
        if not len(alo):
            continue
        amid, bmid = middle(alo, ahi, depth), middle(blo, bhi, depth)
        same = alo == blo  # a node with itself: its halves meet once
        children = []
        for (x, y), (u, v), cost in (
            ((alo, amid), (blo, bmid), 0),
            ((amid, ahi), (bmid, bhi), 0),
            ((alo, amid), (bmid, bhi), 1),
            ((amid, ahi), (blo, bmid), 1),
        ):
            keep = (y > x) & (v > u) & (spent + cost <= max_bits)
            if x is amid and cost:
                keep &= ~same
            children.append([z[keep] for z in (x, y, u, v, spent + cost)])
        stack.append((depth + 1, *(np.concatenate(z) for z in zip(*children))))
    linked = groups.root != np.arange(len(bits))
    return bits[linked], bits[groups.root[linked]]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` fingerprint links whose connected components are those of all close pairs.

    ``distinct`` has one column ``bits`` of distinct fingerprints.
    """
    rows = distinct.count() * (max_bits + 1)
    most = int(np.clip(rows // 32, *TASK_ROWS))

    def join_groups(part: pd.DataFrame) -> pd.DataFrame:
        bits, mask = part["bits"].to_numpy(), part["mask"].to_numpy()
        value = bits & mask
        order = np.lexsort((bits.view(np.uint64), value, mask))
        bits, value, mask = bits[order], value[order], mask[order]
        new = np.append(True, (value[1:] != value[:-1]) | (mask[1:] != mask[:-1]))
        a, b = join_tries(bits.view(np.uint64), np.flatnonzero(new), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # whole groups are put together at random, so that each call has about as many fingerprints
    call = F.pmod(F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))), F.lit(rows // most + 1))
    return _grouped(distinct, max_bits, most).groupBy(call.alias("call")).applyInPandas(join_groups, "a long, b long")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least id among all documents that can be reached over links, the
    document itself included. Documents with a null or wordless text have fingerprint zero and
    are linked like any other. Repeated rows are kept. Null ids are kept and never become a
    component's id unless it has no other. An empty table gives an empty result.
    """
    prints = staged(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    firsts = prints.groupBy("bits").agg(F.min(id_col).alias("first_id"))
    distinct = staged(firsts, "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("bits"), max_bits), "a", "b")
    grouped = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(least, "component").select("bits", "component_id")
    return prints.join(labels, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
