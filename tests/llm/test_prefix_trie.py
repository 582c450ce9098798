"""The tree of shared beginnings against a plain version, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import prefix_trie, queries, tours

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"  # the last two have names that the operator uses itself


def plain(turns, conversations=()):
    own = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        steps = tuple(t[2:] for t in sorted(own[conv], key=lambda t: t[:2]))
        for d in range(len(steps) + 1):
            members[steps[:d]].append(conv)
        ends[steps].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = set()
    total = {}
    for node in sorted(members, key=len, reverse=True):
        below = [total[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        total[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *total[node], digest))
    return out


def made_up(seed, n):
    """Conversations that branch off one another, many copies of one, and odd turns."""
    r = random.Random(seed)
    every = [[("user", "a")]]
    for _ in range(n):
        start = r.choice(every)
        every.append(start[: r.randint(0, len(start))] + [(r.choice(["user", "assistant", None]), r.choice(["a", "bb", "é漢", "", None])) for _ in range(r.randint(1, 3))])
    every += [every[3]] * n
    turns = [(c, t if t else None, *turn) for c, steps in enumerate(every) for t, turn in enumerate(steps)]
    return turns + [(None, 1, "user", "lost"), (5000, 7, "user", "x" * 100_000)] + [(5001, t, "user", "again") for t in range(300)]


@pytest.mark.parametrize("last_runs, batch", [(100_000, 10_000), (20, 50)])
def test_every_beginning_equals_the_plain_tree(spark, monkeypatch, last_runs, batch):
    monkeypatch.setattr(tours, "LAST_RUNS", last_runs)
    monkeypatch.setattr(prefix_trie, "TURN_BLOCK", 2 if batch == 50 else 100_000)
    turns = made_up(batch, 150)
    random.Random(1).shuffle(turns)
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(4)
    others = spark.createDataFrame([(9000,), (3,), (None,)], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = [tuple(r) for r in queries.shared_beginnings(table, others).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = plain(turns, [9000, 3])
    assert len(found) == len(want) and set(found) == want


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert queries.shared_beginnings(nothing).collect() == []
    only = queries.shared_beginnings(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == plain([], [4, 2])


def test_list_in_random_order_is_ranked(spark, monkeypatch):
    monkeypatch.setattr(tours, "LAST_RUNS", 100)
    items = random.Random(2).sample(range(10**6), 3000)
    links = spark.createDataFrame(list(zip(items, [*items[1:], -1])), "item long, next long")
    assert {r.item: r.position for r in tours.rank_list(links).collect()} == {item: n for n, item in enumerate(items)}
