"""Each corpus operator applied to the text tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the whole of its tables and returns one
result. Texts are returned as SHA-256 digests where they would repeat the input.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import benchmarks, byte_pairs, credentials, html_text, language, licenses, pieces, prefix_trie, search, simhash, sketches, substrings, toxicity
from kestrel.llm.common import map_slices, read_table

def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and the like."""
    return html_text.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, however short, up to small edits."""
    documents, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return benchmarks.find_benchmark_passages(documents, items, least_words=0, least_letters=0)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of an edited copy and of the next document are."""
    found = sketches.fingerprint_edits(read_table(spark, data_dir, "documents"))
    own, edited = F.col("sketch"), F.col("edited_sketch")
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.as_text(own).alias("fingerprint"),
        sketches.as_text(edited).alias("edited_fingerprint"),
        sketches.resemblance(own, edited).alias("near_edited"),
        sketches.resemblance(own, F.col("next_sketch")).alias("near_next"),
        sketches.containment(own, edited).alias("contained_in_edited"),
        sketches.distinct_shingles(own).alias("distinct_shingles"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    found = substrings.remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of every page's main text.

    A document's declared language is its ``lang`` and its host its ``source``. A page declares
    its language in its markup, and its address gives host and suffix. One of ``doc_id`` and
    ``page_id`` is null.
    """
    documents, pages = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "pages")
    model = language.fit_letters(documents, "text", "lang")
    known = pages.select("page_id", "html", language.declared_in(F.col("html")).alias("declared"), language.host_of(F.col("url")).alias("host"))
    schema = known.withColumnRenamed("html", "text").schema
    articles = map_slices(known, lambda: lambda ids, htmls, *rest: (ids, [html_text.main_text(h) for h in htmls], *rest), schema)
    texts = documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host")).unionByName(
        articles.withColumn("suffix", language.suffix_of(F.col("host"))), allowMissingColumns=True
    )
    return language.identify(texts, model, ["doc_id", "page_id"])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    detected = F.transform("detections", lambda d: d["label"])
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        listed(F.col("base_labels")).alias("base_labels"), listed(F.concat("base_labels", detected)).alias("labels"), "score",
    )


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as ids of a SentencePiece model, and decoded again.

    ``tokenizer_dir`` holds the model; by default it is the folder named by ``TOKENIZER_DIR``.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return piece_digests(pieces.encode_texts(read_table(spark, data_dir, "documents"), model))


def piece_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as ids of a byte-level BPE vocabulary, and decoded again.

    ``tokenizer_dir`` holds the rank file; by default it is the folder named by ``TOKENIZER_DIR``.
    """
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, and toxic (``score``); ``toxic`` from one half on."""
    found = toxicity.classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["quality", "toxic"])
    return found.select("doc_id", "quality", F.col("toxic").alias("score"), F.coalesce(F.col("toxic") >= 0.5, F.lit(False)).alias("toxic"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("spans")).alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item by their words."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, and what its subtree saves if shared turns are read once.

    ``turns`` has the columns of the table ``conversations``. A beginning is told by the least
    conversation that has it and its number of turns.
    """
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    found = nodes.join(prefix_trie.ends_digests(ends), "node", "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
