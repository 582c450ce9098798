"""Finding benchmark items in documents with a bounded edit distance.

Texts are compared in lower case with runs of white space as one space. An item may differ
from a document's passage by ``error_rate`` of its length. It is cut into one piece more than
that many edits, so at least one piece of any match is unchanged (the pigeonhole principle).
An Aho-Corasick automaton finds all pieces of all items in one reading of a document, and
Myers' bit-parallel algorithm measures the distance around the hits. Items too short to differ
by a whole character are found only as they are, between word boundaries.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from kestrel.llm.common import WIDE, map_slices

#: characters of benchmark text held in one automaton; a larger benchmark is searched in several passes
BLOCK_CHARS = 4_000_000
#: letters of scripts that put no spaces between words, so that a word may begin or end at any of them
UNSPACED = re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def _reaches(text: str, words: int, letters: int) -> bool:
    """Whether a normalised text has so many words or letters; an ideograph or syllable counts as three letters."""
    return text.count(" ") + 1 >= words or sum(map(str.isalnum, text)) + 2 * len(WIDE.findall(text)) >= letters


def _between_words(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends within a word."""
    sides = [text[at - 1 : at + 1] for at in (start, end) if 0 < at < len(text)]
    return not any(side[0].isalnum() and side[1].isalnum() and not UNSPACED.search(side) for side in sides)


def masks(pattern: str) -> dict[str, int]:
    """For each character, the bits of its places in ``pattern``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    return places


def closest(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edit distance between a pattern and any part of ``text``, and where the first such part ends."""
    every, last = (1 << length) - 1, 1 << (length - 1)
    more, less = every, 0  # rows of the distance matrix one above, or one below, the row before
    distance, best = length, (length, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = equal | less
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (every & ~(across | more)), more & across
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1) & every, (down << 1) & every
        more, less = down | (every & ~(diagonal | up)), up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class Searcher:
    """Searches texts for a block of ``(item id, normalised text)``."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        self.items = [(key, text, int(len(text) * error_rate), masks(text), masks(text[::-1])) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget, *_) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[object, int, str]]:
        """``(item id, distance, passage)`` for each item found: its closest passage, the first of equals."""
        begins: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                begins[number].add(end + 1 - length - offset)
        found = []
        for number, starts in sorted(begins.items()):
            key, item, budget, forward, backward = self.items[number]
            if not budget:
                if any(_between_words(text, at, at + len(item)) for at in starts):
                    found.append((key, 0, item))
                continue
            if (at := text.find(item)) >= 0:
                found.append((key, 0, text[at : at + len(item)]))
                continue
            best = (budget + 1, "")
            for a, b in _merged([(s - budget, s + len(item) + budget) for s in sorted(starts)]):
                part = text[max(a, 0) : b]
                distance, end = closest(forward, len(item), part)
                if distance < best[0]:
                    _, length = closest(backward, len(item), part[:end][::-1])
                    best = (distance, part[end - length : end])
            if best[0] <= budget:
                found.append((key, *best))
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans, sorted by start, as one."""
    out: list[tuple[int, int]] = []
    for a, b in spans:
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, least_words: int, least_letters: int):
    block, size = [], 0
    for key, text in benchmark.select(item_col, text_col).toLocalIterator():
        text = normalise(text)
        if not text or not _reaches(text, least_words, least_letters):
            continue
        block.append((key, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = 0.05,
    least_words: int = 5,
    least_letters: int = 15,
) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``distance`` and ``passage``.

    ``passage`` is the closest passage as compared (lower case, single spaces). The benchmark is
    a query set: it is read in blocks of bounded size and all documents are searched for each.
    Items with fewer words than ``least_words`` and fewer letters than ``least_letters``, such as single
    words, stand in unrelated texts by chance and are passed over; with both at 0 every item is searched for.
    Null and empty texts match nothing, and repeated documents or items give repeated rows. Without
    documents or items the result is empty. Texts of any length are searched whole.
    """
    schema = StructType(
        [
            StructField(id_col, documents.schema[id_col].dataType),
            StructField(item_col, benchmark.schema[item_col].dataType),
            StructField("distance", IntegerType(), False),
            StructField("passage", StringType(), False),
        ]
    )

    def searched(items):
        def make():
            searcher = Searcher(items, error_rate) if items else None

            def apply(ids, texts):
                rows = [(i, *hit) for i, t in zip(ids, texts) if t and searcher for hit in searcher.find(normalise(t))]
                return zip(*rows) if rows else ([], [], [], [])

            return apply

        return map_slices(documents.select(id_col, text_col), make, schema)

    result = None
    for items in _blocks(benchmark, item_col, item_text_col, least_words, least_letters):
        result = searched(items) if result is None else result.unionByName(searched(items))
    return result
