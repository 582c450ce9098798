"""Ranked lexical search: the documents that best match each of a set of queries.

Documents are turned into postings of the queries' terms once. Every task then scores a shard of
them term at a time, from the rarest term on, with one accumulator per document met. When the
terms still to come can't lift a new document to the k-th best partial score, no more
accumulators are made, and the rest of the terms only update those there are. The best
of every shard are merged by rank.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from kestrel.llm.common import map_slices, staged

#: ASCII letters and digits and all other characters beyond ASCII, in lower-cased UTF-8
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: characters of query text that are searched for at a time; their terms are sent to all tasks
BLOCK_CHARS = 50_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def _postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(id, length, terms, counts)`` per document with any term; ``terms`` holds those in ``numbers``."""

    def make():
        def apply(ids, texts):
            rows = []
            for i, text in zip(ids, texts):
                if found := terms_of(text):
                    counts = Counter(map(numbers.get, found))
                    counts.pop(None, None)
                    rows.append((i, len(found), list(counts), list(counts.values())))
            return zip(*rows) if rows else ([], [], [], [])

        return apply

    fields = [documents.schema.fields[0], StructField("length", LongType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(LongType()))]
    return map_slices(documents, make, StructType(fields))


def _best(scores: np.ndarray, ids: pa.Array, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by ascending id."""
    if len(scores) <= k:
        return np.arange(len(scores))
    at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    if len(at) > k:
        ranked = pc.sort_indices(pa.table({"score": scores[at], "id": ids.take(pa.array(at))}), [("score", "descending"), ("id", "ascending")])
        at = at[ranked.to_numpy()[:k]]
    return at


class Shard:
    """The k best documents per query among those seen so far by one task."""

    def __init__(self, queries: list[list[tuple[int, int]]], documents: int, words: int, k: int):
        self.queries = queries  # per query, (term, weight) from the rarest term on
        self.documents, self.words, self.k = documents, words, k
        self.best: dict[int, tuple[np.ndarray, pa.Array]] = {}

    def add(self, ids: pa.Array, lengths: list[int], terms: pa.ListArray, counts: pa.ListArray) -> None:
        norm = np.array([50 + 50 * n * self.documents // self.words for n in lengths], np.int64)
        document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        term, count, document = term[order], count[order], document[order]
        part = 1_000_000_000 * count // (1000 * count + 20 * norm[document])
        present, starts = np.unique(term, return_index=True)
        highest = np.maximum.reduceat(part, starts).tolist() if len(part) else []
        held = {t: (a, b, h) for t, a, b, h in zip(present.tolist(), starts.tolist(), [*starts[1:].tolist(), len(term)], highest)}
        for q, query in enumerate(self.queries):
            lists = [(weight, *held[t]) for t, weight in query if t in held]
            if lists:
                self._score(q, lists, ids, document, part)

    def _score(self, q: int, lists: list, ids: pa.Array, document: np.ndarray, part: np.ndarray) -> None:
        k, score = self.k, np.zeros(len(ids), np.int64)
        top, top_ids = self.best.get(q, (np.zeros(0, np.int64), ids[:0]))
        kth = int(top.min()) if len(top) == k else 0
        rest = sum(weight * highest for weight, _, _, highest in lists)
        creating = True
        for weight, start, end, highest in lists:
            if creating and np.count_nonzero(score) >= k:
                kth = max(kth, int(np.partition(score, -k)[-k]))
            creating = creating and rest >= kth  # an equal score can still win by its id
            at, more = document[start:end], weight * part[start:end]
            if not creating:
                known = score[at] > 0
                at, more = at[known], more[known]
            score[at] += more
            rest -= weight * highest
        found = np.flatnonzero(score >= max(kth, 1))
        if len(found):
            scores, found_ids = np.concatenate([top, score[found]]), pa.concat_arrays([top_ids, ids.take(pa.array(found))])
            at = _best(scores, found_ids, k)
            self.best[q] = scores[at], found_ids.take(pa.array(at))


def search(
    documents: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """``(query_id_col, rank, id_col, score)``: the ``k`` best documents of every query.

    A term weighs more the fewer documents hold it, and counts for more the more often it occurs
    in a document and the shorter that is (the BM25 family), in whole numbers throughout. Only
    scores above 0 are ranked; equal ones go by ascending id, null ids last. Null and empty texts
    have no terms: such queries have no rows, and such documents are not counted. Repeated rows on
    either side are ranked one by one. Other columns are ignored whatever their names. An empty table
    on either side gives an empty result. A long text takes memory in proportion to its length.
    """
    documents = documents.select(id_col, text_col)
    queries = queries.select(query_id_col, query_text_col)
    size = queries.agg(F.sum(F.char_length(query_text_col))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_CHARS)
    fields = [queries.schema[query_id_col], StructField("query", LongType()), documents.schema[id_col], StructField("score", LongType())]
    found = documents.sparkSession.createDataFrame([], StructType(fields))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(*queries.columns), F.lit(blocks)) == block).collect()
        found = found.unionByName(_search_block(documents, rows, k, block, StructType(fields)))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last(id_col))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(query_id_col, "rank", id_col, "score")


def _search_block(documents: DataFrame, queries: list, k: int, block: int, schema: StructType) -> DataFrame:
    """The best documents of every shard for each query of one block."""
    terms = [sorted(set(terms_of(text))) for _, text in queries]
    numbers = {t: n for n, t in enumerate(sorted(set().union(*terms)))}
    postings = staged(_postings(documents, numbers), "postings")
    n_documents, n_words = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in held.items()}
    known = [sorted((numbers[t] for t in row if weight.get(numbers[t])), key=lambda t: (held[t], t)) for row in terms]
    weighted = [[(t, weight[t]) for t in row] for row in known]
    query_ids = [row[0] for row in queries]

    def run(batches):
        arrow = to_arrow_schema(schema)
        shard = Shard(weighted, n_documents, n_words, k)
        for batch in batches:
            ids, lengths, found, counts = batch.columns
            shard.add(ids, lengths.to_pylist(), found, counts)
        for q, (scores, ids) in shard.best.items():
            n = len(ids)
            columns = [pa.array([query_ids[q]] * n, arrow.types[0]), pa.array([block << 32 | q] * n, pa.int64()), ids, pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return postings.mapInArrow(run, schema)
