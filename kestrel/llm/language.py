"""Language of texts by Bayes' rule over several kinds of evidence.

For each language, the logarithms of these are added up:

* the likelihood of the text's letter triples under a model fitted on labelled texts,
* the likelihood of the declared language (such as a page's ``lang`` attribute), from how often
  each declaration goes with each language in the whole table,
* the prior of the host, from the languages of all its texts, smoothed towards those of its
  address suffix, which are smoothed towards those of the whole table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from kestrel.llm.common import map_slices, staged

#: labelled texts that the letter model is fitted on, shared out evenly among the languages, and how many each has at least
SAMPLE_ROWS, LANGUAGE_ROWS = 10_000, 200
CODES = 1 << 16
#: triples of one text overlap and repeat, so they count as fewer independent observations, up to a limit
TRIPLE_WEIGHT, MOST_TRIPLES = 0.2, 500
#: observations that a smoothing parent counts for
PARENT_WEIGHT = 10.0


def _codes(text: str | None) -> np.ndarray:
    """Hashed byte triples of a text's words in lower case; empty if it has no letters."""
    text = text or ""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_letters(labelled: DataFrame, text_col: str, language_col: str) -> tuple[list[str], np.ndarray]:
    """All languages that texts are labelled with, and the log-probability of each hashed triple in each (``CODES`` rows).

    Every language is fitted on a sample of its own, so a rare one is known as well as a frequent one.
    The table takes 256 KB per language.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where("text <> '' and language <> ''")
    rows = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(rows)
    if not languages:
        return [], np.zeros((CODES, 0), np.float32)
    each = max(SAMPLE_ROWS // len(languages), LANGUAGE_ROWS)
    sample = labelled.sampleBy("language", {name: min(1.0, each / n) for name, n in rows.items()}, seed=7)
    place = {name: i for i, name in enumerate(languages)}

    def count(texts, labels):
        totals = {}
        for t, label in zip(texts, labels):
            totals[label] = totals.get(label, 0) + np.bincount(_codes(t), minlength=CODES)
        found = [(place[label], code, int(n[code])) for label, n in totals.items() for code in np.flatnonzero(n).tolist()]
        return zip(*found) if found else ([], [], [])

    schema = StructType([StructField("language", IntegerType()), StructField("code", IntegerType()), StructField("n", LongType())])
    letters = np.full((CODES, len(languages)), 0.1, np.float32)
    summed = map_slices(sample, lambda: count, schema).groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas()
    letters[summed["code"], summed["language"]] += summed["n"]
    letters /= letters.sum(axis=0, dtype=np.float64).astype(np.float32)
    return languages, np.log(letters, out=letters)


def _tally(scored: DataFrame, keys: list[str], languages: list[str], name: str) -> DataFrame:
    """``keys`` and, as an array called ``name``, how many of their texts look most like each language."""
    counts = scored.groupBy(*keys, "best").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = counts.groupBy(*keys).agg(F.collect_list(F.when(F.col("best").isNotNull(), F.struct("best", "n"))).alias("found"))
    by_place = F.map_from_entries("found")
    every = F.sequence(F.lit(0), F.lit(len(languages) - 1))
    return found.select(*keys, F.transform(every, lambda i: F.coalesce(F.try_element_at(by_place, i), F.lit(0.0))).alias(name))


def _smoothed(counts: Column, parent: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, parent, lambda n, p: (n + PARENT_WEIGHT * p) / (total + PARENT_WEIGHT))


def identify(
    texts: DataFrame,
    model: tuple[list[str], np.ndarray],
    id_cols: list[str],
    text_col: str = "text",
    declared_col: str = "declared",
    host_col: str = "host",
    suffix_col: str = "suffix",
) -> DataFrame:
    """``id_cols``, ``language`` and its ``probability`` for every row of ``texts``.

    Null or unknown declarations, hosts and suffixes count as values of their own. A text that
    is null, empty or without letters gives no evidence about its language: both results are null.
    Repeated rows are kept. Without any language in the model all results are null.
    """
    languages, letters = model
    if not languages:
        return texts.select(*id_cols, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    context = {"declared": declared_col, "host": host_col, "suffix": suffix_col}
    given = texts.select(*id_cols, *[F.coalesce(F.lower(c), F.lit("")).alias(name) for name, c in context.items()], F.col(text_col).alias("text"))

    def likelihoods(*columns):
        *rest, rows = columns
        found = []
        for t in rows:
            codes = _codes(t)
            total = np.zeros(len(languages))
            for at in range(0, len(codes), 1 << 16):
                total += letters[codes[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
            found.append((total / len(codes) * min(len(codes), MOST_TRIPLES) * TRIPLE_WEIGHT).tolist() if len(codes) else None)
        return *rest, found, [None if f is None else int(np.argmax(f)) for f in found]

    schema = StructType([*given.schema.fields[:-1], StructField("letters", ArrayType(DoubleType(), False)), StructField("best", IntegerType())])
    scored = staged(map_slices(given, lambda: likelihoods, schema), "language-likelihoods")

    hosts = _tally(scored, ["suffix", "host"], languages, "n_host")
    suffixes = _tally(scored, ["suffix"], languages, "n_suffix")
    found = {r["best"]: r["n"] for r in scored.where("best is not null").groupBy("best").agg(F.count(F.lit(1)).alias("n")).collect()}
    overall = [float(found.get(i, 0)) for i in range(len(languages))]
    everywhere = F.lit([(n + 1.0) / (sum(overall) + len(languages)) for n in overall])
    priors = hosts.join(suffixes, "suffix").select("suffix", "host", _smoothed(F.col("n_host"), _smoothed(F.col("n_suffix"), everywhere)).alias("prior"))
    # as a table of its own it is broadcast if small, and else joined so that Spark can split a host with very many texts
    priors = staged(priors, "host-priors")
    totals = F.lit([n + PARENT_WEIGHT for n in overall])
    declared = _tally(scored, ["declared"], languages, "n")
    declared = declared.select("declared", F.zip_with("n", totals, lambda n, total: (n + 0.5) / total).alias("declares"))

    summed = F.zip_with(F.zip_with("letters", "prior", lambda a, p: a + F.log(p)), "declares", lambda a, p: a + F.log(p))
    joined = scored.join(priors, ["suffix", "host"]).join(declared, "declared").withColumn("evidence", summed)
    top = F.array_max("evidence")
    share = 1 / F.aggregate("evidence", F.lit(0.0), lambda a, e: a + F.exp(e - top))
    names = F.lit(languages)
    likeliest = F.when(F.col("letters").isNotNull(), F.element_at(names, F.array_position("evidence", top).cast("int")))
    return joined.select(*id_cols, likeliest.alias("language"), share.alias("probability"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def declared_in(html: Column) -> Column:
    """The primary language of a page's ``<html lang="...">``; empty if it declares none."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]{0,500}?\blang\s*=\s*["']?([A-Za-z]{2,3})\b""", 1))
