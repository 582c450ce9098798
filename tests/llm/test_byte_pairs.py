"""Byte-level BPE against the tokenizer library, on odd texts made up for the test."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from kestrel.llm import byte_pairs

SCHEMA = "doc_id long, text string, ids int, decoded string"  # the last two have names that the operator uses itself
PIECES = ["a", "b", "th", "ing", " ", "  ", "\n", "'s", "'", "1", "23", "é", "漢", "!", "...", "\x1c", "\x85", "՘", "Ᲊ", "🙂", "　", "\r\n", "aaaa", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, vocabulary):
    r = random.Random(4)
    rows = [(i, "".join(r.choices(PIECES, k=r.randint(0, 40)))) for i in range(3000)]
    rows += [(3000, "a" * 200_000), (3001, "ab " * 50_000), (3002, None), (3003, ""), (None, "the river"), rows[5], rows[5]]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    own = library(byte_pairs.Encoder(vocabulary))
    want = Counter((i, packed(own.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    found = byte_pairs.encode_texts(documents, vocabulary)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found.collect()) == want
    assert byte_pairs.encode_texts(documents.limit(0), vocabulary).collect() == []


def test_full_table_and_few_new_words_change_nothing(vocabulary, monkeypatch):
    r = random.Random(5)
    texts = [["".join(r.choices(PIECES, k=20)) for _ in range(10)] for _ in range(40)]
    want = list(byte_pairs.Encoder(vocabulary).encode(texts))
    monkeypatch.setattr(byte_pairs, "TABLE_WORDS", 50)
    monkeypatch.setattr(byte_pairs, "NEW_WORDS", 30)
    assert list(byte_pairs.Encoder(vocabulary).encode(texts)) == want


@pytest.mark.parametrize("together", [0, 3, 300])
def test_a_better_merge_that_comes_up_late_goes_first(together):
    """A vocabulary made up so that joining two tokens opens a merge of a lower rank."""
    import base64

    tokens = [bytes([b]) for b in range(256)]
    tokens[:0] = [b"abc", b"cabc"]  # lower ranks than the parts they are made of
    tokens += [b"ab", b"ca", b"bc", b"aa", b"aab"]
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    encoder = byte_pairs.Encoder(lines)
    r = random.Random(6)
    parts = list({"".join(r.choices("abc", k=r.randint(2, 12))) for _ in range(2000)} - {t.decode("latin-1") for t in tokens})
    own = library(encoder)
    assert encoder.replay([p.encode() for p in parts], together) == [packed(own.encode_ordinary(p)) for p in parts]
