"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import benchmarks, components, credentials, html_text, language, licenses, simhash, sketches, substrings, toxicity

SCHEMA = "doc_id long, text string, bits int, spans string"  # the last two have names that operators use themselves
WORDS = "the of and to stone river Blue café 漢字 walk's 12 a-b x".split()


def texts(n=120, seed=3):
    """Random texts with copies, near copies, a shared passage, periodic text and odd rows."""
    r = random.Random(seed)
    passage = " ".join(r.choices(WORDS, k=14))
    rows = []
    for i in range(n):
        words = r.choices(WORDS, k=r.choice([0, 1, 4, 30, 200]))
        if i % 7 == 0:
            words[len(words) // 2 : 0] = passage.split(" ")
        rows.append((i, r.choice([" ", "\n", " \t"]).join(words)))
    rows += [(n, rows[5][1]), (n + 1, None), (n + 2, ""), (n + 3, " \n "), (n + 4, "na " * 300), (n + 5, "word " * 30_000)]
    rows += [rows[3], rows[3], (None, "the river"), (None, None)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, "s") for i, t in texts()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, documents, nothing):
    found = simhash.near_duplicates(documents).collect()
    rows = texts()
    prints = {t: plain_fingerprint(t) for _, t in rows}
    group = {p: {p} for p in prints.values()}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    least = lambda p: min((i for i, t in rows if i is not None and prints[t] in group[p]), default=None)
    want = Counter((i, f"{prints[t]:016x}", least(prints[t])) for i, t in rows)
    assert Counter(map(tuple, found)) == want
    assert simhash.near_duplicates(nothing).collect() == []


def test_trie_join_finds_the_groups_of_all_close_pairs():
    r = np.random.default_rng(5)
    centres = r.integers(0, 2**63, 40, dtype=np.uint64)
    near = [c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres for a, b in r.integers(0, 64, (60, 2))]
    bits = np.unique(np.array([*centres, *near], np.uint64))

    def groups(links):
        root = {int(b): int(b) for b in bits}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in links:
            root[find(int(a))] = find(int(b))
        together = {}
        for b in root:
            together.setdefault(find(b), set()).add(b)
        return {frozenset(v) for v in together.values()}

    want = groups((a, b) for a in bits for b in bits[np.bitwise_count(bits ^ a) <= 2])
    found = list(zip(*simhash.join_tries(bits, np.array([0]), 2)))
    assert groups(found) == want and len(found) < len(bits)
    # two groups in one call are joined apart, though each fingerprint has its like in both
    twice = list(zip(*simhash.join_tries(np.concatenate([bits, bits[::2]]), np.array([0, len(bits)]), 2)))
    assert groups(twice) == want


def test_fingerprints_two_bits_apart_meet_in_a_group_at_every_split():
    masks = simhash._masks(2)
    sample = random.Random(1)
    for _ in range(300):
        apart = (1 << sample.randrange(64)) | (1 << sample.randrange(64))
        level = [0]
        for _ in range(simhash.SPLITS + 1):
            level = [m for mask in level for m in masks[mask] if not m & apart]
            assert level


def test_crowded_groups_are_split_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_ROWS", (40, 40))
    r = np.random.default_rng(8)
    near = [0xABCD << 48 | int(x) << 30 for x in r.integers(0, 1 << 18, 400)] + [int(x) for x in r.integers(0, 1 << 62, 100)]
    bits = np.unique(np.array(near, np.uint64))
    distinct = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    sizes = lambda rows: Counter((x.mask, x.bits & x.mask) for x in rows.collect())
    whole, split = sizes(simhash._grouped(distinct, 2, 10_000)), sizes(simhash._grouped(distinct, 2, 40))
    assert max(whole.values()) >= 400 and max(split.values()) <= 40
    linked = lambda a, b: components.connected_components(spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a long, b long"), "a", "b").collect()
    close = [(a, b) for a in bits for b in bits[np.bitwise_count(bits ^ a) <= 2] if a != b]
    found = [(x.a, x.b) for x in simhash.near_links(distinct, 2).collect()]
    want, got = (Counter(map(tuple, linked(*(np.array(side, dtype).view(np.int64) for side in zip(*pairs))))) for pairs, dtype in ((close, np.uint64), (found, np.int64)))
    assert want and got == want


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(500, 500), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 300), 100)}


@pytest.mark.parametrize("hot", [100_000, 3])
def test_repeats_equal_counting_every_window(documents, nothing, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_PLACES", hot)
    window, rows = 12, texts()
    split = [(i, (t or "").split()) for i, t in rows]
    counts = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
    want = Counter()
    for key, w in split:
        covered = {j for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want[key, len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)] += 1
    assert Counter(map(tuple, substrings.remove_repeats(documents, window=window).collect())) == want
    assert substrings.remove_repeats(nothing).collect() == []


def test_sketches_follow_true_overlap_and_order(spark, documents, nothing):
    rows = sorted(((i, t or "") for i, t in texts() if i is not None), key=lambda r: -r[0])
    unique = spark.createDataFrame(list(dict(rows).items()), "doc_id long, text string")
    rows = sorted(dict(rows).items(), reverse=True)
    found = {r.doc_id: r for r in sketches.fingerprint_edits(unique).withColumn("near", sketches.resemblance(F.col("sketch"), F.col("edited_sketch"))).collect()}
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[key].edited, found[key].n_chars) == (edited, len(text))
        a, b = shingles(text.split()), shingles(edited.split())
        assert abs(found[key].near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert sketches.fingerprint_edits(documents).count() == len(texts())
    assert sketches.fingerprint_edits(nothing).collect() == []


def test_sketches_merge(spark):
    a, b = " ".join(map(str, range(900))), " ".join(map(str, range(600, 2000)))
    one, two = sketches.sketch(F.lit(a)), sketches.sketch(F.lit(b))
    both = sketches.merge(one, two)
    row = spark.range(1).select(sketches.distinct_shingles(both).alias("n"), sketches.containment(one, two).alias("c"), sketches.resemblance(both, one).alias("r")).first()
    assert row.n == pytest.approx(1992, rel=0.3) and row.c == pytest.approx(296 / 896, abs=0.2) and row.r == pytest.approx(896 / 1992, abs=0.2)


def test_license_phrases_and_rules(spark, nothing):
    rows = [
        (1, "CC-BY 4.0; ALL rights\nreserved. cc  by", 3, ["cc-by", "reserved"], "cc-by-4.0"),
        (2, "GNU Lesser General Public License v2.1", 1, ["gpl"], "lgpl-2.1"),
        (3, "all rights all rights reserved", 1, ["reserved"], None),
        (4, "SPDX-License-Identifier: Apache-2.0", 0, [], "apache-2.0"),
        (5, None, 0, [], None),
        (6, "...", 0, [], None),
        (7, "mit license " * 500, 0, [], "mit"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")).collect()}
    for key, text, n, labels, detected in rows:
        assert (found[key].n_base, sorted(found[key].base_labels)) == (n, labels)
        assert found[key].n_words == len(re.findall(r"[0-9a-z]+", (text or "").lower()))
        assert detected is None or detected in {d.label for d in found[key].detections}
    assert (found[1].first_word, found[1].last_word, found[3].first_word) == (0, 7, 2)
    assert {d.label for d in found[2].detections} == {"lgpl-2.1"}  # the shorter "general public license" lies within it
    assert len(found[7].detections) == 500 and len(licenses.rules()) > 200
    assert licenses.scan_licenses(nothing).collect() == []


def test_license_tags_name_the_version(spark):
    tags = {"GPL-2.0": "gpl-2.0", "GPL-2.0-only": "gpl-2.0", "BSD-3-Clause": "bsd-3-clause", "LGPL-2.1-or-later": "lgpl-2.1", "GPL-9.5": "gpl", "MIT": "mit"}
    rows = spark.createDataFrame([(t, f"x SPDX-License-Identifier: {t} */") for t in tags], "doc_id string, text string")
    assert {r.doc_id: [d.label for d in r.detections] for r in licenses.scan_licenses(rows).collect()} == {t: [label] for t, label in tags.items()}


def test_credentials_with_and_without_valid_checksums(spark, nothing):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up for the test, as are all values here
    import zlib

    n, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, check = n // 62, credentials.BASE62[n % 62] + check
    text = f"é Token: abc123 password=ab AKIA{'Q' * 16} ghp_{body}{check} ghp_{body}000000 {'0af' * 9}"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in credentials.find_credentials(rows).collect()}
    assert [s.kind for s in found[1].spans] == ["assign", "access", "github", "hex"]
    assert [text[s.start : s.end] for s in found[1].spans][0] == "Token: abc123"
    assert found[1].redacted == f"é [assign] password=ab [access] [github] ghp_{body}000000 [hex]"
    assert (found[2].spans, found[2].redacted, found[3].redacted) == ([], None, "")
    assert credentials.find_credentials(nothing).collect() == []


def test_benchmark_items_with_edits(spark, nothing):
    item = "a quick brown fox jumps over one lazy dog near the old stone bridge at dawn"
    edited = item.replace("quick", "quack").replace("stone", "ston")
    documents = spark.createDataFrame([(1, f"x {item.upper()}\n y"), (2, f"so {edited} it is"), (3, item[:40]), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "fox")], "item_id long, text string")
    found = benchmarks.find_benchmark_passages(documents, items).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 0, item), (2, 7, 2, edited)]
    assert benchmarks.find_benchmark_passages(nothing, items).collect() == []
    assert benchmarks.find_benchmark_passages(documents, items.limit(0)).collect() == []


def test_benchmark_items_that_are_short_or_without_spaces(spark):
    long = "老磨坊矗立在河边，村里已经没有人记得是谁建造了它，也没有人记得它是什么时候停下来的"
    items = [(1, long), (2, "中国的首都是哪里"), (3, "Who wrote the old book?"), (4, "เมืองหลวงของประเทศไทยคืออะไร"), (5, "art of the new age"), (6, "河边")]
    rows = [(1, f"他说{long.replace('谁', '何')}。"), (2, "请问中国的首都是哪里呢"), (3, "Q: who wrote  the old book? A: me"), (4, "ถามว่าเมืองหลวงของประเทศไทยคืออะไรครับ")]
    rows += [(5, "part of the new age"), (6, "art of the new ages"), (7, "part of the new age, art of the new age"), (8, "who wrote the odd book?")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = benchmarks.find_benchmark_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0), (7, 5, 0), (8, 3, 1)]


def plain_distance(item, text):
    """Least edit distance between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (c != d)))
    return min(row)


def test_benchmark_items_of_any_length_equal_comparing_every_passage(spark):
    r = random.Random(6)
    make = lambda most: "".join(r.choices("ab ", (5, 5, 2), k=r.randint(0, most)))
    items = [(i, make(60)) for i in range(60)] + [(60, None), (61, "b")]
    texts = [make(60) for _ in range(60)]
    for i in range(60):  # some documents hold an item, changed in up to three places
        passage = list(items[i][1] or "")
        for _ in range(min(r.randint(0, 3), len(passage))):
            passage[r.randrange(len(passage))] = r.choice(["", "a", "xy"])
        texts.append(make(20) + "".join(passage) + make(20))
    want = set()
    for doc, text in enumerate(texts):
        text = " ".join(text.split())
        for key, item in items:
            item = " ".join((item or "").split())
            budget = int(len(item) * 0.1)
            if item and not budget and re.search(rf"(?<!\w){item}(?!\w)", text):
                want.add((doc, key, 0))
            elif budget and (distance := plain_distance(item, text)) <= budget:
                want.add((doc, key, distance))
    documents, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = benchmarks.find_benchmark_passages(documents, benchmark, error_rate=0.1, least_words=0, least_letters=0).collect()
    assert {(f.doc_id, f.item_id, f.distance) for f in found} == want and len(found) == len(want)
    assert {0, 1, 2, 3} <= {w[2] for w in want}
    assert all(plain_distance(f.passage, " ".join(texts[f.doc_id].split())) == 0 for f in found)


def test_main_text_of_untidy_pages():
    story = "The old mill stands by the river and it has been there for as long as anyone in the village can remember."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies to make the site work for you and to show you adverts.</div>
      <div><h1>The  mill</h1><p>{story}<p>It is &amp; was<br>old.</div><div id=comments><p>{story} Nice!</p></div>
      <ul><li><a href=/a>More about mills</a></li></ul><footer>&copy; All</footer>"""
    assert html_text.main_text(page) == f"The mill\n\n{story}\n\nIt is & was old."
    assert [html_text.main_text(h) for h in (None, "", "<p", "<article>Hi</article>")][::3] == ["", "Hi"]


@pytest.mark.parametrize(
    "story",
    [
        "Старая мельница стоит у реки, и никто в деревне уже не помнит, кто её построил и когда она остановилась.",
        "Ο παλιός μύλος στέκεται δίπλα στο ποτάμι και κανείς στο χωριό δεν θυμάται πια ποιος τον έχτισε.",
        "老磨坊矗立在河边，村里已经没有人记得是谁建造了它，也没有人记得它是什么时候停下来的。",
        "Vanha mylly seisoo joen rannalla, eikä kukaan kylässä enää muista, kuka sen rakensi ja milloin se pysähtyi.",
    ],
)
def test_main_text_in_languages_without_listed_function_words(story):
    page = f"<body><div><a href=/>{story}</a></div><div><p>{story}</p><p>{story}</p></div><footer>{story}</footer></body>"
    assert html_text.main_text(page) == f"{story}\n\n{story}"
    quoted = "The old mill stands by the river and it has been there for as long as anyone in the village can remember."
    assert "mylly" in story or story in html_text.main_text(f"<p>{quoted}</p><p>{story}</p><p>{quoted}</p>")


def test_main_text_in_elements_named_after_parts_they_lack_or_hold():
    story = "The old mill stands by the river and it has been there for as long as anyone in the village can remember."
    for names in ("content no-sidebar", "has-sidebar", "post comments-open", "content-sidebar-wrap", "with_ads"):
        assert html_text.main_text(f"<div class='{names}'><p>{story}</p></div>") == story
        assert html_text.main_text(f"<article class='{names}'><p>{story}</p></article>") == story
    for names in ("sidebar", "post-comments", "x site-footer__inner", "cookie-law-info", "ad-300x250", "Sidebar-Left"):
        assert html_text.main_text(f"<p>{story}</p><div class='{names}'><p>{story}</p></div>") == story
        assert html_text.main_text(f"<div class='{names}'><p>Menu</p><article><p>{story}</p><div class=ad>{story}</div></article></div>") == story
    comments = f"<div id=comments><article><p>{story}</p></article><article><p>{story}</p></article></div>"
    assert html_text.main_text(f"<p>{story}</p><p>{story}</p>{comments}") == f"{story}\n\n{story}"


def test_language_evidence_is_combined(spark, nothing):
    samples = {"en": "the house and the garden of the king", "de": "das haus und der garten des königs"}
    labelled = spark.createDataFrame([(t, k) for k, t in samples.items() for _ in range(20)], "text string, lang string")
    model = language.fit_letters(labelled, "text", "lang")
    rows = [(i, samples["de"], "de", "a.de", "de") for i in range(30)] + [(90, "in", "de", "a.de", "de"), (91, None, "en", None, None), (92, "123", "en", "b", "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    found = {r.doc_id: r for r in language.identify(texts, model, ["doc_id"]).collect()}
    assert len(found) == 33 and found[0].language == found[90].language == "de"
    assert found[91].language is found[92].language is None
    assert language.fit_letters(nothing, "text", "spans")[0] == []


def test_every_labelled_language_is_told_however_rare(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 100)
    r = random.Random(6)
    words = {f"l{i:02}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for i in range(80)}  # made-up languages
    rows = [(" ".join(r.choices(w, k=12)), name) for name, w in words.items() for _ in range(4000 if name == "l00" else 2)]
    languages, letters = language.fit_letters(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert languages == sorted(words) and letters.shape[1] == 80
    texts = spark.createDataFrame([(name, " ".join(w), None, None, None) for name, w in words.items()], "doc_id string, text string, declared string, host string, suffix string")
    assert all(row.doc_id == row.language for row in language.identify(texts, (languages, letters), ["doc_id"]).collect())


def test_toxicity_on_documents_not_fitted_on(spark, nothing):
    r = random.Random(2)
    make = lambda bad: " ".join(r.choices(WORDS, k=40) + (r.choices(["idiot", "stupid", "vile"], k=3) if bad else []))
    rows = [(i, make(i % 4 == 0)) for i in range(800)] + [(None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("clashing name"))
    insult = {i: "idiot" in (text or "") for i, text in rows}
    known = [(i, int(insult[i]) if i % 5 else None, int(i % 4 == 0), 1) for i in range(400)] + [(None, 1, 1, 1), (0, 0, 0, 1), (5, None, None, None)]
    labels = spark.createDataFrame(known, "doc_id long, insult int, toxic int, always int")
    found = toxicity.classify(documents, labels, ["insult", "always", "toxic"]).collect()
    assert len(found) == 801 and {x.always for x in found} == {None}
    unseen = [x for x in found if x.doc_id is not None and x.doc_id >= 400]
    assert np.mean([(x.toxic >= 0.5) == (x.doc_id % 4 == 0) for x in unseen]) > 0.98
    assert np.mean([(x.insult >= 0.5) == insult[x.doc_id] for x in unseen]) > 0.98
    assert {x.toxic for x in toxicity.classify(documents, labels.limit(0), ["toxic"]).collect()} == {None}
    assert toxicity.classify(nothing, labels, ["toxic"]).collect() == []


def test_copies_of_a_labelled_text_share_a_fold(spark):
    documents = spark.createDataFrame([(i, f"text {i % 10}") for i in range(100)], "doc_id long, text string")
    labelled = toxicity.labelled_words(documents, documents.select("doc_id", F.lit(1).alias("toxic")), ["toxic"], "doc_id", "text").collect()
    folds = {(tuple(x.words), x.fold) for x in labelled}
    assert len(labelled) == 100 and len(folds) == 10 and len({fold for _, fold in folds}) > 1


def test_toxicity_of_forms_that_no_labelled_text_has():
    r = random.Random(4)
    form = lambda: "dummkopf" + r.choice("abcdefghijklmnop") + r.choice("abcdefghijklmnop")  # made-up forms of one insult
    make = lambda bad: toxicity.words_of(" ".join(r.choices(WORDS, k=40) + [form() for _ in range(3 if bad else 0)]))
    (link,) = toxicity.fit_chain([make(i % 4 == 0) for i in range(400)], np.array([[int(i % 4 == 0)] for i in range(400)]))
    found = [toxicity.chain_probabilities([link], make(i % 4 == 0))[0] >= 0.5 for i in range(400)]
    assert np.mean([f == (i % 4 == 0) for i, f in enumerate(found)]) > 0.98
