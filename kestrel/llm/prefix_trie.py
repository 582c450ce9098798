"""The tree of shared beginnings of conversations, and what sharing them saves.

A node is a distinct sequence of first turns. Totals over its subtree come from an Euler tour:
every node gets an arc in and an arc out, the tour through all arcs is a linked list, and once that
is ranked, a subtree is the stretch between a node's two arcs, whose total is a difference of
two running totals. Neither a long conversation nor a beginning that very many share, nor a
deep or wide tree, has to fit in one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import staged
from kestrel.llm.tours import rank_list, running
from kestrel.operators.numbering import running_count_balanced

#: turns of one conversation that a task totals at a time
TURN_BLOCK = 100_000


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv, depth, x, y, chars, before_x, before_y)`` per turn.

    ``x`` and ``y`` are two hashes of all turns up to this one, and those before are without it.
    """
    numbered = running_count_balanced(turns, "conv", ["known", "turn", "a", "b"], "depth")
    own = numbered.select("conv", "depth", "chars", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("depth", "b", "a").alias("y"))
    own = own.withColumns({"own_x": F.col("x"), "own_y": F.col("y")})
    both = running(own, ["conv"], "depth", ["x", "y"], F.bit_xor, lambda a, b: a.bitwiseXOR(b), TURN_BLOCK)
    without = lambda v: F.col(v).bitwiseXOR(F.col(f"own_{v}")).alias(f"before_{v}")
    return both.select("conv", "depth", "x", "y", "chars", without("x"), without("y"))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``(item, next)``: the arcs of the Euler tour, 2n into node n and 2n + 1 out of it."""
    into, out_of = lambda c: 2 * F.col(c), lambda c: 2 * F.col(c) + 1
    first = children.where("place = 1").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    entering = nodes.select("node").join(first, "node", "left").select(into("node").alias("item"), F.coalesce(into("child"), out_of("node")).alias("next"))
    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    leaving = children.join(following, ["parent", "place"], "left").select(
        out_of("node").alias("item"), F.coalesce(into("sibling"), out_of("parent")).alias("next")
    )
    root = nodes.where("depth = 0").select(out_of("node").alias("item"), F.lit(-1).cast("long").alias("next"))
    return entering.unionByName(leaving).unionByName(root)


def _subtree_totals(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """``(node, n_children, n_leaves, saved)``, the last two summed over the node's subtree."""
    counts = children.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = staged(
        nodes.join(counts, "node", "left").select(
            "node",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ),
        "tree-weights",
    )
    ranked = rank_list(staged(_tour(nodes, children), "tour"))
    arcs = ranked.select(F.expr("item div 2").alias("node"), (F.col("item") % 2 == 0).alias("entering"), "position").join(own, "node")
    # weights count on the way in
    weighted = arcs.select("node", "entering", "position", "n_children", *(F.when(F.col("entering"), F.col(w)).otherwise(0).alias(w) for w in ("leaves", "saved")), F.col("leaves").alias("own_leaves"), F.col("saved").alias("own_saved"))
    blocks = 4 * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = running(weighted, [], "position", ["leaves", "saved"], F.sum, lambda a, b: a + b, max(1000, 2 * nodes.count() // blocks + 1))
    inside = lambda w: F.sum(F.when(F.col("entering"), F.col(f"own_{w}") - F.col(w)).otherwise(F.col(w)))
    return totals.groupBy("node").agg(F.max("n_children").alias("n_children"), inside("leaves").alias("n_leaves"), inside("saved").alias("saved"))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    length: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The tree of shared beginnings, as a table of nodes and one of where conversations end.

    Nodes: ``node`` (a number), ``conv`` (the least conversation that begins so), ``depth`` (turns; 0
    for the root), ``parent_conv``, ``n_convs``, ``n_children``, and over the node's subtree ``n_leaves`` and
    ``saved``: what need not be read again if every shared turn is read once. ``length`` measures a
    turn, by default in characters of its text. Ends: ``(conv, node)`` per conversation.

    ``conversations`` names conversations that count even if they have no turns. Turns go by
    ``turn_col``, null first, equal ones by content; repeated rows are repeated turns. A null role or
    text is an empty one. Turns without a conversation are ignored, as are other columns,
    whatever their names. Without conversations both tables are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    size = F.char_length(text) if length is None else length
    conv = F.col(conv_col).alias("conv")
    own = turns.where(F.col(conv_col).isNotNull()).select(
        conv, F.col(turn_col).isNotNull().cast("int").alias("known"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), size.cast("long").alias("chars"),
    )
    prefixes = staged(_prefixes(own), "prefixes")

    place = F.struct("depth", "x", "y")
    reached = prefixes.select("conv", place.alias("place"))
    if conversations is not None:
        zero = F.lit(0).cast("long")
        known = conversations.where(F.col(conv_col).isNotNull()).select(conv, F.struct(zero.alias("depth"), zero.alias("x"), zero.alias("y")).alias("place"))
        reached = reached.unionByName(known)
    last = staged(reached.groupBy("conv").agg(F.max("place").alias("place")).select("conv", "place.*"), "ends")

    below = prefixes.groupBy("depth", "x", "y").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.max("before_x").alias("before_x"), F.max("before_y").alias("before_y")
    )
    root = last.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").withColumns(
        {c: F.lit(0).cast("long") for c in ("depth", "x", "y", "chars")} | {c: F.lit(None).cast("long") for c in ("before_x", "before_y")}
    )
    # numbered while they are written, so that a number stays with its node, and near conversations have near numbers
    every = below.unionByName(root).repartitionByRange("conv", "depth").sortWithinPartitions("conv", "depth")
    nodes = staged(every.withColumn("node", F.monotonically_increasing_id()), "nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("before_x"), F.col("y").alias("before_y"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    edges = nodes.select("node", "depth", "before_x", "before_y").join(above, ["depth", "before_x", "before_y"]).select("node", "parent", "parent_conv")
    children = staged(running_count_balanced(edges, "parent", ["node"], "place"), "children")

    found = nodes.select("node", "conv", "depth", "n_convs").join(children.select("node", "parent_conv"), "node", "left").join(_subtree_totals(nodes, children), "node")
    return found, last.join(nodes.select("depth", "x", "y", "node"), ["depth", "x", "y"]).select("conv", "node")


def ends_digests(ends: DataFrame) -> DataFrame:
    """``(node, sha256)``: a digest of the conversations that end in each node, ascending and joined by commas.

    Sorted stretches of ids are put together in many tasks; only their text then passes through
    one task per node, piece by piece.
    """

    def stretches(batches):
        for batch in batches:
            rows: list[tuple] = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not rows or rows[-1][0] != node:
                    rows.append((node, conv, []))
                rows[-1][2].append(str(conv))
            columns = [[r[0] for r in rows], [r[1] for r in rows], [",".join(r[2]) for r in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], batch.schema.types[1]), pa.array(columns[2], pa.string())], names=["node", "first", "ids"])

    def digests(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["node", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], names=["node", "sha256"])

    first = ends.schema["conv"].dataType.simpleString()
    ordered = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    parts = ordered.mapInArrow(stretches, f"node long, first {first}, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node long, sha256 string")
