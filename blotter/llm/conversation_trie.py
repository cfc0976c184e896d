"""A prefix trie of conversations, with subtree totals by parallel tree contraction.

Conversations that begin with the same turns share the nodes of those turns.  A
node is named by its smallest conversation and its depth, and a prefix is recognised
by a 128-bit hash of its turns, so no conversation is ever compared with another.

Subtree totals can't be summed level by level: one conversation of a hundred thousand
turns would take as many jobs.  Instead the tree is contracted.  Each round rakes all
leaves into their parents and bridges over single children's parents, no two in a row;
both at least halve their part of the tree.  Then the rounds are undone, last one first,
and every bridged node gets its total from the child it was bridged to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.llm.tables import cut

WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ("leaves", "saved")


def prefixes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, prefix, parent, words, ends)``: a row for every first ``depth`` turns of each conversation, 0 included.

    ``words`` counts the words of the last of these turns; ``ends`` tells whether it is the conversation's last.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = told.select("*", F.row_number().over(by_turn).cast("long").alias("depth"), F.lead("conv_id").over(by_turn).isNull().alias("ends"))
    placed = placed.withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    before = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({f"{c}_all": F.bit_xor(F.col(c)).over(before) for c in "ab"})
    below = placed.select("conv_id", "depth", F.struct(F.col("a_all").alias("a"), F.col("b_all").alias("b")).alias("prefix"),
                          F.struct(F.col("a_all").bitwiseXOR(F.col("a")).alias("a"), F.col("b_all").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
                          "words", "ends")
    root = F.expr("named_struct('a', 0L, 'b', 0L)")
    spoken = turns.where("conv_id is not null").select("conv_id", F.lit(False).alias("ends"))
    if members is not None:
        spoken = spoken.union(members.where("conv_id is not null").select("conv_id", F.lit(True)))
    # A conversation with turns doesn't end at the root, whatever ``members`` says.
    roots = spoken.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    return below.union(roots.select("conv_id", F.lit(0).cast("long"), root, F.lit(None).cast(below.schema["parent"].dataType), F.lit(0).cast("long"), "ends"))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``(depth, prefix, ends_sha256)`` of the comma-joined ids of ``ends``, read in order and never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, None

        def closed(nodes: list[tuple]) -> pa.RecordBatch:
            depth, a, b, sha = zip(*nodes, strict=True) if nodes else ((), (), (), ())
            return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sha, pa.string())],
                                              ["depth", "a", "b", "ends_sha256"])

        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in ("depth", "a", "b")])
            firsts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])) if batch.num_rows else []
            ids, done = batch["conv_id"].to_pylist(), []
            for i, j in zip(firsts, [*firsts[1:], batch.num_rows], strict=True):
                node, joined = tuple(keys[:, i].tolist()), ",".join(map(str, ids[i:j])).encode()
                if node == open_node:
                    digest.update(b"," + joined)
                    continue
                if digest:
                    done.append((*open_node, digest.hexdigest()))
                open_node, digest = node, hashlib.sha256(joined)
            yield closed(done)
        if digest:
            yield closed([(*open_node, digest.hexdigest())])

    ordered = ends.select("depth", "prefix.a", "prefix.b", "conv_id").repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string").select("depth", F.struct("a", "b").alias("prefix"), "ends_sha256")


def _turned(bits: int, turn: int, depth: Column) -> Column:
    """A bit of ``depth``: the lowest in round 0, then the next, and all of them again, turned over."""
    bit = F.shiftright(depth, turn % bits).bitwiseAND(1)
    return (bit == 1) if turn // bits % 2 == 0 else (bit == 0)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``(conv_id, depth, leaves, saved)`` summed over the subtree of every node, itself included.

    ``nodes`` has ``conv_id``, ``depth`` and ``parent_conv_id`` (the parent lies one
    level up), ``kids`` (the number of children) and the node's own ``leaves`` and ``saved``.
    """
    tree = nodes.select(F.struct("conv_id", "depth").alias("id"),
                        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("up"),
                        "kids", *TOTALS, *[F.lit(0).cast("long").alias(f"{t}_over") for t in TOTALS])
    bits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds = []
    while True:
        leaf = F.col("kids") == 0
        below = tree.where("up is not null").groupBy(F.col("up").alias("id")).agg(
            F.count_if(leaf).alias("raked"), *[F.sum(F.when(leaf, F.col(t) + F.col(f"{t}_over")).otherwise(0)).alias(f"{t}_raked") for t in TOTALS],
            F.max(F.when(~leaf, F.struct("id", *[f"{t}_over" for t in TOTALS]))).alias("child"))
        bridged = (F.col("kids") == 1) & F.col("up").isNotNull() & F.col("child").isNotNull()
        bridged &= _turned(bits, len(rounds), F.col("id.depth")) & ~_turned(bits, len(rounds), F.col("child.id.depth"))
        step = cut(tree.join(below, "id", "left").withColumn("bridged", F.coalesce(bridged, F.lit(False))))
        rounds.append(step)
        if not step.where("kids > 0").limit(1).count():
            break
        over = step.where("bridged").select(F.col("id").alias("up"), F.col("up").alias("next"), *[(F.col(t) + F.col(f"{t}_over")).alias(f"{t}_more") for t in TOTALS])
        tree = step.where("kids > 0 and not bridged").join(over, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("kids") - F.coalesce("raked", F.lit(0))).alias("kids"),
            *[(F.col(t) + F.coalesce(f"{t}_raked", F.lit(0))).alias(t) for t in TOTALS],
            *[(F.col(f"{t}_over") + F.coalesce(f"{t}_more", F.lit(0))).alias(f"{t}_over") for t in TOTALS])
    total = None
    for step in reversed(rounds):
        found = step.where("kids = 0").select("id", *TOTALS)
        if total is not None:
            child = total.select(F.col("id").alias("low"), *[F.col(t).alias(f"{t}_low") for t in TOTALS])
            lifted = step.where("bridged").join(child, F.col("child.id") == F.col("low")).select(
                "id", *[(F.col(t) + F.col(f"child.{t}_over") + F.col(f"{t}_low")).alias(t) for t in TOTALS])
            found = cut(total.union(found).union(lifted))
        total = found
    return total.select("id.*", *TOTALS)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn`` (null first), ``role`` and ``text`` (null as
    empty); turns with one number stand in a fixed order.  ``members(conv_id)`` adds
    conversations without turns.  Rows without ``conv_id`` are left out; without any
    conversation there is no node.

    ``conv_id`` is the smallest conversation that begins so and, with ``depth``, names
    the node; ``parent_conv_id`` with the depth above names its parent.  ``n_convs``
    counts the conversations, ``n_children`` the nodes right below, ``n_leaves`` the
    nodes without children in the subtree, and ``saved_tokens`` the words of the
    subtree's turns that needn't be read again when a shared turn is read once.
    ``ends_sha256`` digests the ids of the conversations that end here.
    """
    rows = cut(prefixes(turns, members))
    nodes = rows.groupBy("depth", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                F.first("parent").alias("parent"), F.first("words").alias("words"))
    nodes = cut(nodes.join(_ends_digests(rows.where("ends")), ["depth", "prefix"], "left"))
    kids = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("prefix")).agg(F.count("*").alias("kids"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(kids, ["depth", "prefix"], "left").join(above, ["depth", "parent"], "left")
    tree = cut(tree.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("kids", F.lit(0)).alias("kids"),
                           F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    totals = subtree_totals(tree.withColumn("leaves", F.when(F.col("kids") == 0, 1).otherwise(0).cast("long")))
    return tree.drop("saved").join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), "ends_sha256")
