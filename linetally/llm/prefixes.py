"""The trie of conversations: which openings they share, and how much text a shared opening saves.

Conversations with the same turns throughout collapse into one weighted sequence first, so each is
followed only once, however often it occurs. A prefix is known by 128 bits: sums over its turns of two
hashes of place, role and text. Sums can be taken piece by piece, so even the turns of one conversation
are spread over many tasks, and no text is shuffled.

A sequence that is no proper prefix of another is a leaf. Every prefix then adds up its sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.components import join_groups
from linetally.operators import materialize, order_ranges, running_total
from linetally.session import default_chunks, new_work_dir, shuffles_released

_WORD = r"[^\x20\x09-\x0D]+"


def _node(depth: Column, one: Column, two: Column) -> Column:
    return F.struct(F.xxhash64(depth, one).alias("one"), F.xxhash64(two, depth).alias("two"))


def _summed(turns: DataFrame, values: list[str]) -> DataFrame:
    """Replaces ``values`` by their sums over the conversation so far; parts of one lie in several chunks."""
    piece, others = ["chunk", "conv_id"], [c for c in turns.columns if c not in values]
    so_far = Window.partitionBy(*piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.groupBy(*piece).agg(*(F.sum(c).alias(c) for c in values))
    before = pieces.select(*piece, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in values))
    here = turns.select(*others, *(F.sum(c).over(so_far).alias(c) for c in values)).join(before, piece)
    return here.select(*others, *((F.col(c) + F.col(f"{c}_before")).cast("decimal(38,0)").alias(c) for c in values))


def _placed(turns: DataFrame, folder: str) -> DataFrame:
    """For each turn its depth, its prefix (``node``), the prefix before it, its words and the words so far."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("second"), text, role).alias("y"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    order = ["turn", "x", "y"]
    ranged = order_ranges(rows, ["conv_id", *order], default_chunks(turns.sparkSession), f"{folder}/ranges")
    deep = running_total(ranged, ["conv_id"], order, out="depth")
    own = [F.xxhash64("depth", c).cast("decimal(20,0)") for c in ("x", "y")]
    hashed = deep.select("conv_id", "chunk", "depth", "words", own[0].alias("p"), own[1].alias("q"), own[0].alias("one"), own[1].alias("two"), F.col("words").alias("upto"))
    placed = _summed(hashed, ["one", "two", "upto"]).select(
        "conv_id",
        "depth",
        _node(F.col("depth"), F.col("one"), F.col("two")).alias("node"),
        _node(F.col("depth") - 1, *((F.col(a) - F.col(b)).cast("decimal(38,0)") for a, b in (("one", "p"), ("two", "q")))).alias("parent"),
        "words",
        F.col("upto").cast("long").alias("upto"),
    )
    return materialize(placed, f"{folder}/placed")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending numbers of each node's conversations, joined by commas.

    Numbers are joined to pieces of text where they lie, so that the one task that hashes a node, piece
    after piece, reads few rows even if most conversations are alike.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, numbers = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            texts = [",".join(map(str, numbers[a:b])) for a, b in zip(starts, [*starts[1:], len(nodes)])]
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(starts, pa.int32())), pa.array([numbers[a] for a in starts], pa.int64()), pa.array(texts, pa.string())], names=["node", "first", "numbers"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, running = None, None, hashlib.sha256()
        for batch in batches:
            kind, done = batch["node"].type, []
            for node, numbers in zip(batch["node"].to_pylist(), batch["numbers"]):
                if node == now:
                    running.update(b",")
                else:
                    done.append((now, running.hexdigest()))
                    now, running = node, hashlib.sha256()
                running.update(numbers.as_py().encode())
            done = [d for d in done if d[0]]
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["node", "digest"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([running.hexdigest()])], names=["node", "digest"])

    node = f"node {ends.schema['node'].dataType.simpleString()}"
    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(join, f"{node}, first long, numbers string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, f"{node}, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id of every conversation, also
    of those without turns. A conversation's turns are taken by ``turn``, null first; those of the same
    ``turn`` in an order that depends on role and text alone. A null role or text counts as empty, and repeated
    rows are turns of their own. Rows without a conv_id are left out. Without conversations there are no rows.

    Columns: ``conv_id``, the smallest conversation that opens so; ``depth`` in turns; ``parent_conv_id``, that of
    the opening one turn shorter; ``n_convs`` that open so; ``n_children``, openings one turn longer; ``n_leaves``,
    openings at or below that nothing goes on from; ``saved_tokens``, the words at or below that need not be
    kept twice; ``ends_sha256``, the hash of the ascending, comma-joined numbers of conversations that end here.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "prefixes")
    with shuffles_released(spark):
        placed = _placed(turns, folder)
        zero = F.lit(0).cast("decimal(38,0)")
        root = _node(F.lit(0).cast("long"), zero, zero)
        last = placed.groupBy("conv_id").agg(F.max(F.struct("depth", "node", "upto")).alias("last"))
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = known.join(last, "conv_id", "left").select(
            "conv_id", F.coalesce("last.node", root).alias("node"), F.coalesce("last.upto", F.lit(0)).alias("all")
        )
        ends = materialize(ends, f"{folder}/ends")
        whole = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("all").alias("all"))
        sequences = materialize(whole, f"{folder}/sequences")

        own = sequences.select("conv_id", "weight", "all")
        after = placed.join(own, "conv_id").select(
            "conv_id", "depth", "node", "parent", "weight", (F.col("all") - F.col("upto") + F.col("words")).alias("rest")
        )
        tops = own.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(None).alias("parent"), "weight", F.col("all").alias("rest"))
        prefixes = materialize(after.union(tops), f"{folder}/prefixes")

        inner = prefixes.where("parent is not null").select(F.col("parent").alias("node")).distinct()
        leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
        # A prefix belongs to its smallest conversation. What a sequence has of its own is its end, from some turn on.
        first = prefixes.groupBy("node").agg(F.min(F.struct("conv_id", "rest")).alias("first"))
        new = first.groupBy("first.conv_id").agg(F.max("first.rest").alias("new"))
        facts = own.select("conv_id").join(leaves, "conv_id", "left").join(new, "conv_id", "left").na.fill(0)
        saved = F.col("weight") * F.col("rest") - F.least("rest", "new")
        nodes = prefixes.join(facts, "conv_id").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("depth").alias("depth"),
            F.max("parent").alias("parent"),
            F.sum("weight").alias("n_convs"),
            F.sum("leaf").alias("n_leaves"),
            F.sum(saved).alias("saved_tokens"),
        )
        nodes = materialize(nodes, f"{folder}/nodes")

    below = nodes.where("parent is not null")
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    linked = join_groups(below, parents.select("parent", "parent_conv_id", "n_children"), "parent", "n_children", nodes.count())
    tied = linked.select("node", "parent_conv_id").join(nodes, "node", "right").join(children, "node", "left").join(_end_digests(ends), "node", "left")
    return tied.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_leaves").cast("long").alias("n_leaves"),
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
