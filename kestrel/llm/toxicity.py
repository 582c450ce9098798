"""Toxicity categories of documents by a chain of linear classifiers.

Categories are predicted one after the other. Each logistic model sees which words a text has,
which beginnings several of its words share, and the probabilities of the categories before it. For fitting, those earlier probabilities
come from models that had not seen the document (out-of-fold), as they will later on.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from kestrel.llm.common import map_slices, staged

#: labelled documents that the chain is fitted on; a larger set of labels is sampled
FIT_ROWS = 12_000
FOLDS = 4
#: words a model may use: the most telling ones that this many documents have
MODEL_WORDS, LEAST_DOCUMENTS = 400, 5
STEPS, RATE, DECAY = 300, 1.0, 1e-4
WORD = re.compile(r"\w+")
#: lengths of word beginnings, and how many different words of a text must share one for it to count
BEGINNINGS, SHARED_BY = (5, 7), (2, 3)


def words_of(text: str | None) -> set[str]:
    """The words of a text in lower case, and ``beginning-n`` for each beginning that ``n`` or more of them share.

    Insults are inflected and compounded, so a text may hold forms that no labelled text has.
    """
    words = set(WORD.findall((text or "").lower()))
    shared = Counter(w[:length] for length in BEGINNINGS for w in words if len(w) > length)
    return words | {f"{beginning}-{n}" for beginning, count in shared.items() for n in SHARED_BY if count >= n}


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Link:
    """One model of the chain: weights of words, of the earlier categories' log-odds, and a constant."""

    words: dict[str, float]
    earlier: np.ndarray
    constant: float

    def probability(self, words: set[str], before: list[float]) -> float:
        odds = self.constant + sum(self.words[w] for w in self.words.keys() & words)
        return float(_logistic(odds + sum(w * np.log(p / (1 - p)) for w, p in zip(self.earlier, before))))


def _telling(rows: list[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words whose presence depends most on the label, by the chi-squared statistic."""
    flat = np.concatenate(rows)
    have = np.bincount(flat, minlength=size)
    positive = np.bincount(flat, weights=np.repeat(labels, [len(r) for r in rows]), minlength=size)
    expected = have * labels.mean()
    score = (positive - expected) ** 2 / np.maximum(expected * (1 - have / len(rows)), 1e-9)
    score[have < LEAST_DOCUMENTS] = 0
    return np.argsort(-score, kind="stable")[: min(MODEL_WORDS, int((score > 0).sum()))]


def _fit(rows: list[np.ndarray], before: np.ndarray, labels: np.ndarray, vocabulary: list[str]) -> Link:
    chosen = _telling(rows, labels, len(vocabulary))
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    features = np.zeros((len(rows), len(chosen) + before.shape[1] + 1), np.float32)
    for i, r in enumerate(rows):
        at = place[r]
        features[i, at[at >= 0]] = 1
    features[:, len(chosen) : -1] = before / 4
    features[:, -1] = 1
    labels = labels.astype(np.float32)
    weights, ahead = np.zeros((2, features.shape[1]), np.float32)
    for step in range(STEPS):  # accelerated gradient descent
        slope = features.T @ (_logistic(features @ ahead) - labels) / np.float32(len(labels)) + np.float32(DECAY) * ahead
        following = ahead - np.float32(RATE) * slope
        ahead = following + np.float32(step / (step + 3)) * (following - weights)
        weights = following
    return Link(dict(zip((vocabulary[c] for c in chosen), weights.tolist())), weights[len(chosen) : -1] / 4, float(weights[-1]))


def fit_chain(texts: list[set[str]], labels: np.ndarray, folds: np.ndarray | None = None) -> list[Link]:
    """Fit one link per column of ``labels`` (0, 1, or NaN if not known), in order.

    ``folds`` gives each text a number below ``FOLDS``; equal texts should have equal ones.
    """
    vocabulary = sorted(set().union(*texts))
    number = {w: i for i, w in enumerate(vocabulary)}
    rows = [np.fromiter((number[w] for w in t), np.int64, len(t)) for t in texts]
    folds = np.arange(len(rows)) % FOLDS if folds is None else folds
    before, links = np.zeros((len(rows), 0)), []

    def fit(inside: np.ndarray, target: np.ndarray) -> Link:
        return _fit([rows[i] for i in inside], before[inside], target[inside], vocabulary)

    for column in range(labels.shape[1]):
        target = labels[:, column].astype(float)
        known = ~np.isnan(target)
        links.append(fit(np.flatnonzero(known), target))
        if column + 1 == labels.shape[1]:
            break
        unseen = np.full(len(rows), 0.5)
        for fold in range(FOLDS):
            inside = np.flatnonzero(known & (folds != fold))
            if not len(inside):
                continue
            link = fit(inside, target)
            for i in np.flatnonzero(folds == fold):
                unseen[i] = link.probability(texts[i], _logistic(before[i]).tolist())
        unseen = np.clip(unseen, 1e-6, 1 - 1e-6)
        before = np.column_stack([before, np.log(unseen / (1 - unseen))])
    return links


def chain_probabilities(links: list[Link], words: set[str]) -> list[float]:
    found: list[float] = []
    for link in links:
        found.append(min(max(link.probability(words, found), 1e-6), 1 - 1e-6))
    return found


def labelled_words(documents: DataFrame, labels: DataFrame, categories: list[str], id_col: str, text_col: str) -> DataFrame:
    """``words``, ``fold`` and a 0 or 1 for each category, of up to about ``FIT_ROWS`` labelled documents.

    The fold goes by the text, so that copies of a document are never on both sides of a split.
    """
    labels = labels.select(id_col, *categories).where(F.col(id_col).isNotNull() & F.coalesce(*categories).isNotNull())
    known = [F.max((F.col(c) > 0).cast("int")).alias(c) for c in categories]
    sample = labels.sample(min(1.0, FIT_ROWS / max(labels.count(), 1)), seed=7).groupBy(id_col).agg(*known)
    fold = F.pmod(F.xxhash64(text_col), F.lit(FOLDS)).cast("int").alias("fold")
    joined = documents.select(id_col, text_col, fold).join(F.broadcast(sample), id_col).select(text_col, "fold", *categories)
    schema = StructType([StructField("words", ArrayType(StringType())), *[StructField(c, IntegerType()) for c in ("fold", *categories)]])
    return staged(map_slices(joined, lambda: lambda texts, *rest: ([sorted(words_of(t)) for t in texts], *rest), schema), "labelled-words")


def telling_words(labelled: DataFrame, categories: list[str]) -> list[str]:
    """The words that say most about each category, ``MODEL_WORDS`` for each at most, by the chi-squared statistic."""
    sums = [F.sum(F.col(c).cast("double")).alias(c) for c in categories]
    total = labelled.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    counts = labelled.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(F.count(F.lit(1)).alias("have"), *sums)
    counts, chosen = counts.where(F.col("have") >= LEAST_DOCUMENTS), set()
    for c in categories:
        expected = F.col("have") * (total[c] / total["n"])
        score = (F.col(c) - expected) ** 2 / (expected * (1 - F.col("have") / total["n"]) + 1e-9)
        chosen.update(r["word"] for r in counts.orderBy(score.desc(), "word").limit(MODEL_WORDS).select("word").collect())
    return sorted(chosen)


def classify(documents: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of each category for every document, one row each: the id and a column per category.

    ``categories`` are columns of ``labels``, above 0 where a document belongs to the category and null
    where that isn't known. They are predicted in this order, so name the one that matters most last.
    Of several labels of a document the highest counts. Null and empty texts have no words, texts of any
    length are read whole, and repeated rows are kept. A category without labels of both kinds is left
    out of the chain and null; so are all if no word is in several labelled documents.
    """
    labelled = labelled_words(documents, labels, categories, id_col, text_col)
    kinds = labelled.agg(*[F.count_distinct(c).alias(c) for c in categories]).first()
    fitted = [c for c in categories if kinds[c] == 2]
    vocabulary = telling_words(labelled, fitted) if fitted else []
    if not vocabulary:
        return documents.select(id_col, *[F.lit(None).cast("double").alias(c) for c in categories])
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    rows = labelled.select(known.alias("words"), "fold", *[F.col(c).cast("double") for c in fitted]).collect()
    targets = np.array([[r[c] for c in fitted] for r in rows], float)
    links = fit_chain([set(r["words"]) for r in rows], targets, np.array([r["fold"] for r in rows]))

    def apply(ids, texts):
        found = dict(zip(fitted, zip(*[chain_probabilities(links, words_of(t)) for t in texts])))
        return ids, *[found.get(c, [None] * len(ids)) for c in categories]

    schema = StructType([StructField(id_col, documents.schema[id_col].dataType), *[StructField(c, DoubleType()) for c in categories]])
    return map_slices(documents.select(id_col, text_col), lambda: apply, schema)
