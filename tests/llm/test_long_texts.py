"""Texts of a megabyte that once took minutes, and parts of articles that are easily lost; all made up for the test."""

import random
import re
import time
from collections import Counter

import pytest

from kestrel.llm import credentials, html_text, licenses

LONG = 1_000_000
PROSE = "the long and short of it is that we are here " * 6


def repeated(piece):
    return piece * (LONG // len(piece))


@pytest.mark.parametrize("page", ["<span>a ", "<div>a</p></table>", "<p class='ad'>a", "<li class='ad'>a</ul>"])
def test_pages_with_very_many_open_elements(page):
    start = time.monotonic()
    html_text.main_text(repeated(page))
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("piece", ["-----BEGIN RSA PRIVATE KEY-----\nabc ", "-----BEGIN PRIVATE KEY----------END A ", "xoxb-", "eyJ", "eyJa.eyJb", "password ", "AKIA", "0a1b2c "])
def test_texts_full_of_beginnings_of_credentials(piece):
    start = time.monotonic()
    credentials.finder()(repeated(piece))
    assert time.monotonic() - start < 10


def test_text_full_of_license_names(spark):
    text = repeated("mit license ")
    start = time.monotonic()
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.detections) == len(text) // 12 and [d.start for d in row.detections[:3]] == [1, 13, 25]
    assert time.monotonic() - start < 60


def test_article_keeps_links_and_short_parts_but_no_adverts():
    page = f"<article><h1>T</h1><p>Tiny.</p><p><a>See the source</a></p><p>Tail.</p><p>{PROSE}</p></article>"
    assert html_text.main_text(page) == "\n\n".join(["T", "Tiny.", "See the source", "Tail.", PROSE.strip()])
    page = f"""<article><p>Keep this.<p class="ad">Buy now<p>And this.<ul><li class="advert">Cheap<li>Item</ul>
        <ins class="adsbygoogle">More</ins><img class="ad">After the picture<p>{PROSE}</article>"""
    assert html_text.main_text(page) == "\n\n".join(["Keep this.", "And this.", "Item", "After the picture", PROSE.strip()])


def plain_base(text):
    """The three plain kinds of credentials, by their patterns alone."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_plain_credentials_equal_their_patterns():
    r = random.Random(6)
    pieces = ["password", "Token", "api_key", "apikey", "secret", ":", "=", " ", '"', "'", "abc123", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "eyJ", "xoxb-", "é", "\n", "-", "."]
    find = credentials.finder()
    for _ in range(20_000):
        text = "".join(r.choices(pieces, k=r.randint(1, 14)))
        assert [s for s in find(text) if s[0] in ("assign", "access", "hex")] == plain_base(text)


def test_license_phrases_equal_plain_counting(spark):
    r = random.Random(7)
    pieces = ["CC", "by", "cc by", "General Public License", "all rights", "reserved", "mit license", "é", "x-1", ".", " ", "\n", "apache"]
    texts = [(n, " ".join(r.choices(pieces, k=r.randint(0, 30)))) for n in range(400)]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id][1].lower())
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert Counter(set(row.base_labels)) == Counter({label for _, label in places})
        spans = [(d.start, d.end) for d in row.detections]
        assert spans == sorted(spans) and all(a[1] < b[1] for a, b in zip(spans, spans[1:]))
