"""Preparing a document table for training a language model, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next one's ``docs``. All but the last return the columns of ``documents``.
Rows are told apart by id and content, so repeated ids and null ids are handled one by one.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import benchmarks, credentials, language, pieces, simhash
from kestrel.llm.common import read_table, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_PROBABILITY = 0.5
#: rows named for removal are sent to all tasks up to this many, and joined by a shuffle beyond
BROADCAST_ROWS = 1_000_000


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``: its id and two hashes of all its columns."""
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64(*COLUMNS).alias("a"), F.xxhash64(F.lit(1), *COLUMNS).alias("b")).alias("row"))


def _joined(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """Join with a table of distinct rows, broadcast if it is small."""
    named = staged(named, "named-rows")
    if named.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)
    hashes = [docs["row"][c] == named["row"][c] for c in ("a", "b")]
    return docs.join(named, [*hashes, docs["row"]["doc_id"].eqNullSafe(named["row"]["doc_id"])], how)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, or with no likely language.

    If no text is labelled with a language, only those without letters are dropped.
    """
    model = language.fit_letters(docs, "text", "lang")
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    docs = _identified(docs)
    texts = docs.select("row", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    found = language.identify(texts, model, ["row"])
    rejected = found.where(F.coalesce(F.col("probability"), F.lit(0.0)) < LEAST_PROBABILITY).select("row").distinct()
    return _joined(docs, rejected, "left_anti").select(*COLUMNS)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group, once if its row is repeated."""
    docs = _identified(docs)
    found = simhash.near_duplicates(docs, id_col="row", shingle_words=3, max_bits=2)
    copies = found.groupBy("row", "component_id").agg(F.count(F.lit(1)).alias("copies"))
    first = F.col("row").eqNullSafe(F.col("component_id"))
    named = copies.where(~first | (F.col("copies") > 1)).select("row", first.alias("first"))
    alone = _joined(docs, named.select("row"), "left_anti").select(*COLUMNS)
    repeated = _joined(docs, named.where("first").select("row"), "left_semi").select(*COLUMNS).dropDuplicates()
    return alone.unionByName(repeated)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = _identified(docs)
    found = benchmarks.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), id_col="row")
    return _joined(docs, found.select("row").distinct(), "left_anti").select(*COLUMNS)


def without_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in all texts by their kind."""
    rest = docs.select("text", F.struct("doc_id", "lang", "source", "n_chars").alias("rest"))
    found = credentials.find_credentials(rest, id_col="rest")
    length = F.when(F.size("spans") > 0, F.char_length("redacted").cast("long")).otherwise(F.col("rest.n_chars"))
    return found.select("rest.doc_id", F.col("redacted").alias("text"), "rest.lang", "rest.source", length.alias("n_chars"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the ``ids`` that a model is trained on, and the ``text`` they decode to."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.encode_texts(docs, model).withColumnRenamed("decoded", "text")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("credentials", without_credentials),
    ("pieces", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
