"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, where a bounded
sample has few vectors; those so close to the split that a link may cross it go to
both sides.  A group too dense to be split stays one leaf.  Where the sample is too
small for the table, large leaves are split again, each by samples of its own.
Vectors are compared exactly within the leaves of all trees, and the links found
are united.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.components import connected_components
from blotter.llm.tables import cut

TREES, SAMPLE, LEAF = 8, 20_000, 800
#: Vectors go to both sides within so many standard deviations of a linked pair's gap along a direction.
SPILL = 0.25
#: A split with a greater share of its vectors within ``MARGIN`` times the spill would part a dense group, and isn't made.
CROWDED, MARGIN = 0.4, 2
#: Vectors of the sample that a split needs, for their density to show.
FEWEST = 32
#: A leaf that is split again is sampled to about so many vectors, and its vectors are dealt to tasks of about ``DEALT``.
LEAF_SAMPLE, DEALT = 4_000, 20_000
#: Directions tried for a split, and the shares of the vectors below it.
TRIED, CUTS = 4, np.linspace(0.3, 0.7, 9)
#: A leaf with more vectors is compared in pairs of blocks of so many, by as many tasks.
BLOCK = 2_000


def grow(sample: np.ndarray, leaf: int, spill: float, random: np.random.Generator) -> tuple | None:
    """A tree of ``(direction, low, high, left, right)``, split until the sample's leaves hold ``leaf`` vectors or fewer, or are crowded.

    Vectors within ``spill`` of a split are on both sides of it.
    """
    if len(sample) <= leaf:
        return None
    directions = random.normal(size=(TRIED, sample.shape[1]))
    directions /= np.sqrt((directions * directions).sum(1, keepdims=True))
    best = (CROWDED * len(sample), None, 0.0)
    for direction in directions:
        at = np.sort(sample @ direction)
        cuts = np.quantile(at, CUTS)
        both = np.searchsorted(at, cuts + MARGIN * spill, "right") - np.searchsorted(at, cuts - MARGIN * spill, "left")
        if both.min() < best[0]:
            best = (both.min(), direction, cuts[both.argmin()])
    _, direction, middle = best
    if direction is None:
        return None
    at, low, high = sample @ direction, middle - spill, middle + spill
    left, right = sample[at <= high], sample[at >= low]
    if max(len(left), len(right)) == len(sample):
        return None
    return direction, low, high, grow(left, leaf, spill, random), grow(right, leaf, spill, random)


def leaves(tree: tuple | None, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and leaf of every place a vector falls in, and the number of leaves."""
    rows, places, count = [], [], 0

    def down(node: tuple | None, index: np.ndarray) -> None:
        nonlocal count
        if node is None:
            rows.append(index)
            places.append(np.full(len(index), count))
            count += 1
            return
        direction, low, high, left, right = node
        at = vectors[index] @ direction
        down(left, index[at <= high])
        down(right, index[at >= low])

    down(tree, np.arange(len(vectors)))
    return np.concatenate(rows), np.concatenate(places), count


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.asarray(column.flatten(), float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links of the vectors in a leaf, or between two blocks of it.

    A link that an earlier leaf holds too isn't counted again, and the vectors that
    share most of an earlier leaf aren't compared with each other again.  ``root`` is
    the smallest id that the vector reaches by the links compared here.
    """
    table = table.combine_chunks()
    vectors, ids, sizes, block = _matrix(table["vector"].combine_chunks()), *(np.asarray(table[c]) for c in ("rep", "size", "block"))
    leaf, (low, high) = table["leaf"][0].as_py(), (table["low"][0].as_py(), table["high"][0].as_py())
    places = table["leaves"].combine_chunks()
    row, place = np.repeat(np.arange(len(ids)), np.diff(np.asarray(places.offsets))), np.asarray(places.flatten())
    names, place = np.unique(place[(before := place < leaf)], return_inverse=True)
    earlier = np.zeros((len(ids), len(names)), np.float32)
    earlier[row[before], place] = 1
    fresh = len(ids)
    if len(names):
        again = earlier[:, earlier.sum(0).argmax()]
        fresh, order = int((again == 0).sum()), np.argsort(again, kind="stable")
        table, vectors, ids, sizes, block, earlier = table.take(order), *(x[order] for x in (vectors, ids, sizes, block, earlier))
    linked = np.zeros((len(ids), len(ids)), bool)
    links = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), 500):
        part, others = slice(at, at + 500), slice(len(ids) if at < fresh else fresh)
        near = vectors[part] @ vectors[others].T >= least
        if at < fresh:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if low != high:
            near &= block[part, None] != block[None, others]
        linked[part, others] = near
        links[part] = (near & (earlier[part] @ earlier[others].T == 0)) @ sizes[others]
    root, far = ids.copy(), np.iinfo(np.int64).max
    some = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(some, some)]
    while len(some):
        new = np.minimum(root[some], np.array([root[some][x].min(initial=far) for x in linked]))
        if (new == root[some]).all():
            break
        root[some] = new
    out = table.select(["key", "rep"]).append_column("links", pa.array(links)).append_column("root", pa.array(root))
    return out.filter(pa.array((links > 0) | (root != ids)))


def near_vectors(vectors: DataFrame, least: float = 0.9, seed: int = 0) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors link at a cosine of ``least`` or more.  ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the vector with that id.
    Vectors that are null, zero or empty, or hold null or non-finite numbers, link
    with nothing; shorter vectors count as ending in zeros.  Equal vectors are one
    node of the search, and each counts as a link of the others.  Rows that share
    an id share its component.  A row without an id is linked like any other and
    never kept.

    The trees are fitted to at most ``SAMPLE`` vectors, further splits of a leaf to
    about ``LEAF_SAMPLE`` of its own, and every vector is searched.
    """
    good = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    key = F.when(good, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = vectors.select("vec_id", "embedding", key.alias("key"))
    classes = cut(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("size"), F.first("embedding").alias("vector")))
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    classes = classes.withColumn("vector", F.expr(f"concat(vector, array_repeat(cast(0 as float), {width or 0} - size(vector)))"))
    found = _search(classes.where("rep is not null"), count, least, seed)
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    united = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    joined = (rows.drop("embedding").join(classes.select("key", "rep", "size").join(links, "key", "left"), "key", "left")
              .join(united, F.col("rep") == F.col("node"), "left"))
    component = F.coalesce("component", "rep", "vec_id")
    return joined.select("vec_id", F.coalesce(F.col("size") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def split_large(placed: DataFrame, spill: float, seed: int = 0) -> DataFrame:
    """``placed(key, vector, leaf)`` with leaves split until they hold at most about ``2 * LEAF`` vectors or are crowded.

    Each large leaf has a tree of its own, fitted once to a sample of the leaf.
    """
    most, schema = LEAF, placed.select("key", "vector", "leaf").schema

    def fit(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        leaf, count = table["leaf"][0].as_py(), table["n"][0].as_py()
        sample = _matrix(table["vector"].combine_chunks())
        tree = grow(sample, max(FEWEST, most * len(sample) // count), spill, np.random.default_rng([seed, leaf % (1 << 64)]))
        return pa.table({"leaf": [leaf], "n": [count], "tree": pa.array([tree and pickle.dumps(tree)], pa.binary())})

    def split(members: pa.Table, trees: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        row, part, _ = leaves(pickle.loads(trees["tree"][0].as_py()), _matrix(members["vector"].combine_chunks()))
        return members.select(["key", "vector", "leaf"]).take(pa.array(row)).append_column("part", pa.array(part, pa.int64()))

    while True:
        large = placed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > 2 * most)
        sampled = placed.join(large, "leaf").where(F.pmod(F.xxhash64(F.lit("sample"), "key"), F.col("n")) < LEAF_SAMPLE)
        trees = cut(sampled.select("leaf", "n", "vector").groupBy("leaf").applyInArrow(fit, "leaf long, n long, tree binary")
                    .where("tree is not null").withColumn("blocks", F.ceil(F.col("n") / DEALT)))
        if trees.isEmpty():
            return placed
        told = placed.join(trees.select("leaf", F.col("blocks").alias("among")), "leaf", "left")
        members = told.where("among is not null").withColumn("block", F.pmod(F.xxhash64("key"), F.col("among"))).drop("among")
        trees = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
        parts = members.groupBy("leaf", "block").cogroup(trees.groupBy("leaf", "block")).applyInArrow(
            split, f"key {schema['key'].dataType.simpleString()}, vector {schema['vector'].dataType.simpleString()}, leaf long, part long")
        placed = cut(told.where("among is null").select(schema.names).union(
            parts.select("key", "vector", F.xxhash64("leaf", "part").alias("leaf"))))


def _search(classes: DataFrame, count: int, least: float, seed: int) -> DataFrame:
    """``(key, rep, links, root)``, one row for each leaf in which a vector has links."""
    taken = classes.select("key", "vector").orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    trees: list[tuple | None] = [None]
    if count > LEAF:
        sample, random = _matrix(taken), np.random.default_rng(seed)
        spill = SPILL * np.sqrt(max(0, 2 - 2 * least) / sample.shape[1])
        trees = [grow(sample, max(FEWEST, LEAF * len(sample) // count), spill, random) for _ in range(TREES)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, row, leaf, vectors = 0, [], [], _matrix(batch["vector"])
            for tree in trees:
                r, p, n = leaves(tree, vectors)
                row.append(r)
                leaf.append(p + first)
                first += n
            row, leaf = np.concatenate(row), np.concatenate(leaf)
            order = np.argsort(row, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            yield batch.append_column("leaves", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order])))

    kind = classes.schema["vector"].dataType.simpleString()
    placed = classes.mapInArrow(place, f"key struct<a: long, b: long>, rep long, size long, vector {kind}, leaves array<long>")
    if count > LEAF and FEWEST * count > LEAF * len(taken):
        parts = split_large(placed.select("key", "vector", F.explode("leaves").alias("leaf")), spill, seed)
        placed = placed.drop("leaves").join(parts.groupBy("key").agg(F.collect_set("leaf").alias("leaves")), "key")
    placed = placed.withColumn("leaf", F.explode("leaves"))
    large = (placed.groupBy("leaf").count().where(F.col("count") > 2 * BLOCK)
             .select("leaf", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    dealt = placed.join(large, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    return cut(dealt.groupBy("leaf", "low", "high").applyInArrow(
        lambda table: _compare(table, least), "key struct<a: long, b: long>, rep long, links long, root long"))

