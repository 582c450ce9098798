"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from kestrel.llm import search

WORDS = "the of and to stone River Blue café 漢字 walk's 12 a-b x mill_race".split()


def plain(documents, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(t))) for i, t in documents]
    lengths = [sum(c.values()) for _, c in counts]
    total, words = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(t for _, c in counts for t in c)
    out = Counter()
    for item, text in queries:
        scored = []
        for (i, c), n in zip(counts, lengths):
            score = 0
            for t in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * total // words)))
            if score > 0:
                scored.append((-score, i is None, i, score))
        scored.sort(key=lambda s: s[:3] if s[2] is not None else (s[0], True, 0))
        out.update((item, rank, i, score) for rank, (_, _, i, score) in enumerate(scored[:k], 1))
    return out


@pytest.mark.parametrize("k, batch", [(1, 40), (5, 7), (50, 10_000)])
def test_ranks_equal_those_of_scoring_everything(spark, k, batch):
    r = random.Random(k)
    text = lambda most: " ".join(r.choices(WORDS, weights=[2 ** -n for n in range(len(WORDS))], k=r.randint(0, most)))
    documents = [(i, text(60)) for i in range(400)]
    documents += [(400 + i, documents[i % 3][1]) for i in range(200)]  # a large group of copies: ties
    documents += [(600, None), (601, ""), (602, "stone " * 50_000), (None, "stone river mill_race"), documents[7], documents[7]]
    queries = [(i, text(12)) for i in range(30)] + [(30, None), (31, ""), (32, "nowhere"), (None, "blue stone"), (5, "x 12"), (5, "x 12")]
    r.shuffle(documents)
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in documents], "doc_id long, text string, score int, rank string, query int").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert Counter(map(tuple, search.search(docs, items, k).collect())) == plain(documents, queries, k)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_queries_in_several_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, WORDS[i % 9] + " stone mill") for i in range(90)], "doc_id long, text string")
    items = spark.createDataFrame([(i, w) for i, w in enumerate(WORDS)], "item_id long, text string")
    whole = Counter(map(tuple, search.search(docs, items, 3).collect()))
    monkeypatch.setattr(search, "BLOCK_CHARS", 20)
    assert Counter(map(tuple, search.search(docs, items, 3).collect())) == whole and len(whole) > 20
    assert search.search(docs.limit(0), items).collect() == search.search(docs, items.limit(0)).collect() == []
