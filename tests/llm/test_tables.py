"""Every corpus query and the pipeline over whole tables, clean and odd."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from kestrel.llm import queries
from kestrel.llm.common import read_table
from tests.conftest import scale_dir

PER_DOCUMENT = ["near_duplicate_documents", "document_sketches", "repeated_passages", "license_notices", "document_pieces", "toxic_documents", "document_credentials"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, name, scale):
    ids = Counter(r.doc_id for r in read_table(spark, scale_dir(scale), "documents").select("doc_id").collect())
    assert Counter(r.doc_id for r in getattr(queries, name)(spark, scale_dir(scale)).collect()) == ids


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_and_passage_queries(spark, scale):
    folder = scale_dir(scale)
    pages, documents = read_table(spark, folder, "pages").count(), read_table(spark, folder, "documents").count()
    assert queries.page_main_text(spark, folder).count() == pages
    assert queries.text_languages(spark, folder).count() == pages + documents
    assert queries.benchmark_passages(spark, folder).where("distance = 0").count() > 0


def test_pieces_are_those_of_the_library(spark):
    folder = scale_dir("sf0.001")
    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for r in read_table(spark, folder, "documents").collect():
        ids = model.encode(r.text or "")
        want[r.doc_id] = (len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))
    assert {r[0]: tuple(r[1:]) for r in queries.document_pieces(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_one_of_each_group_and_no_leaks(spark, scale):
    folder = scale_dir(scale)
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    leaks = {r.doc_id for r in queries.benchmark_passages(spark, folder).collect()}
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert kept and not leaks & set(kept)
    if scale != "odd":
        assert len({groups[i] for i in kept}) == len(kept)


@pytest.mark.parametrize("label", [None, ""])
def test_documents_without_any_language_label_are_kept(spark, label):
    rows = [(1, "the old mill"), (2, "старая мельница"), (3, "12 + 3"), (4, ""), (5, None), (5, "漢字")]
    docs = spark.createDataFrame([(i, t, label, "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "the old mill"), (2, "старая мельница"), (5, "漢字")]


def test_pipeline_stages_take_empty_tables(spark):
    folder = scale_dir("sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
