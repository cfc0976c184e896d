"""Link documents that share most of their word shingles, by a token-group matrix.

Min-hash bands bring documents that may be similar into one family.  Inside a
family, similar documents form groups, and a matrix holds which shingles occur in
each group.  A document's overlap with a group's union bounds its overlap with
every member, so only groups that can hold a partner are opened and compared
exactly.

Loosely similar documents can chain into a family of any size.  Such a family is
compared in blocks first, and then only where documents share a band and aren't
united yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.llm.components import connected_components
from blotter.llm.hashing import WORD_KINDS, mix, pieces, shingles, token_hashes
from blotter.llm.key_filter import split
from blotter.llm.tables import cut, free_name

WORDS, PERCENT = 5, 75
#: A pair at the least similarity has no band in common in 1 of 37 billion cases.
BANDS, ROWS = 64, 4
#: A family with more than twice as many documents or shingles is crowded, and compared in blocks of so many.
BLOCK, BLOCK_SHINGLES = 2_000, 1_000_000
#: Documents of a crowded family that every block is compared with.
HUBS = 8
#: Documents in a group of the matrix.
GROUP = 32

U32, U64 = np.uint32, np.uint64
_ODD = (mix(np.arange(1, BANDS * ROWS + 1, dtype=U64)) >> U64(32)).astype(U32)[:, None] | U32(1)
_MASK = (mix(np.arange(5001, BANDS * ROWS + 5001, dtype=U64)) >> U64(32)).astype(U32)[:, None]


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in order of their hashes."""
    for _, data, offsets in pieces(texts):
        tokens, begins = token_hashes(data, offsets, WORD_KINDS)
        for i in range(len(begins) - 1):
            yield np.unique(shingles(tokens[begins[i]:begins[i + 1]], words))


def _digest(found: np.ndarray) -> tuple[int, int]:
    """Two numbers that are the same for equal sets."""
    mixed = mix(found)
    return tuple(int(mix(np.array([x.sum(dtype=U64) + U64(len(x))]))[0].astype(np.int64)) for x in (mixed, mix(mixed + U64(1))))


def _bands(found: np.ndarray) -> np.ndarray:
    keys = (found >> U64(32)).astype(U32)
    low = np.full(len(_ODD), 0xFFFFFFFF, U32)
    for at in range(0, len(keys), 8192):
        low = np.minimum(low, ((keys[None, at:at + 8192] ^ _MASK) * _ODD).min(1))
    rows = low.reshape(BANDS, ROWS).astype(U64)
    joined = np.arange(BANDS, dtype=U64)
    for row in rows.T:
        joined = mix(joined + row)
    return joined.astype(np.int64)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                digests.append(_digest(found))
                bands.append(_bands(found) if len(found) else None)
            a, b = zip(*digests, strict=True) if digests else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "a", "b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, a long, b long, bands array<long>")


def _shared_bands(classes: DataFrame) -> DataFrame:
    """``(band, rep, low)`` for sets that share a band with another; ``low`` is the smallest of them."""
    banded = classes.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high").drop("high")
    return banded.join(shared, "band")


def matrix_links(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the place of the first set in its component of links."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    order = np.lexsort((np.arange(n), [int(mix(s).min()) for s in sets]))  # sets with the same smallest hash are often similar
    groups = [order[i:i + GROUP] for i in range(0, n, GROUP)]
    matrix = np.zeros((len(names), len(groups)), bool)
    held = []
    for g, members in enumerate(groups):
        held.append(np.concatenate([tokens[begins[i]:begins[i + 1]] for i in members]))
        matrix[held[-1], g] = True
    starts = [np.concatenate([[0], np.cumsum(sizes[members])[:-1]]) for members in groups]
    least, most = np.array([sizes[m].min() for m in groups]), np.array([sizes[m].max() for m in groups])
    root = np.arange(n)
    mark = np.zeros(len(names), bool)
    place = np.empty(n, int)
    place[order] = np.arange(n) // GROUP
    for i in order:
        own = tokens[begins[i]:begins[i + 1]]
        overlap = matrix[own].sum(0)
        can = (100 * overlap >= percent * sizes[i]) & (100 * most >= percent * sizes[i]) & (100 * sizes[i] >= percent * least)
        mark[own] = True
        for g in np.flatnonzero(can & (np.arange(len(groups)) >= place[i])):
            members = groups[g]
            if (root[members] == root[i]).all():
                continue
            both = np.add.reduceat(mark[held[g]], starts[g], dtype=np.int64)
            for j in members[100 * both >= percent * (sizes[i] + sizes[members] - both)]:
                if root[i] != root[j]:
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
        mark[own] = False
    return root


def _compare(docs: DataFrame, deals: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: documents with the first of their component among those they are compared with.

    ``deals(rep, a, b, deals)`` says where each set goes: for every ``(part, own, first, last)``
    to the tasks in which its block ``own`` of that part meets the blocks ``first`` to ``last``.
    """
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(deals, "rep")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"], words))
            same = [_digest(s) == d for s, d in zip(found, zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True), strict=True)]
            rest = batch.select(["rep", "deals"]).append_column("found", pa.array([s.tobytes() for s in found], pa.binary()))
            yield rest.filter(pa.array(same, pa.bool_()))

    def compare(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["rep"])
        order = np.argsort(ids, kind="stable")
        root = matrix_links([np.frombuffer(table["found"][int(i)].as_buffer(), U64) for i in order], percent)
        return pa.table({"a": ids[order], "b": ids[order][root]})

    dealt = texts.mapInArrow(sets, f"rep long, deals {deals.schema['deals'].dataType.simpleString()}, found binary")
    dealt = dealt.select("rep", "found", F.explode("deals").alias("deal")).select("rep", "found", "deal.*")
    dealt = dealt.withColumn("other", F.explode(F.sequence("first", "last")))
    dealt = dealt.select("rep", "found", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.groupBy("part", "low", "high").applyInArrow(compare, "a long, b long")


def _deal(part: str, own: Column, first: Column, last: Column) -> Column:
    return F.struct(F.col(part).alias("part"), *[c.cast("long").alias(name) for c, name in ((own, "own"), (first, "first"), (last, "last"))])


def _blocks(documents: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(documents / BLOCK, shingles / BLOCK_SHINGLES))


def _by_family(members: DataFrame, shared: DataFrame) -> DataFrame:
    """Deals that compare each family whole, or a crowded one block by block, each block with the family's hubs.

    A hub is a document that very many others share a band with.  It joins the near
    copies of a large group across blocks.
    """
    crowded = members.where("blocks > 1").select("family", F.col("rep").alias("low")).distinct()
    order = Window.partitionBy("family").orderBy(F.desc("n"), "low")
    hubs = (shared.groupBy("low").agg(F.count("*").alias("n")).join(crowded, "low").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= HUBS).select(F.col("low").alias("rep"), F.lit(True).alias("hub")))
    hub, block = F.lit(-1), F.pmod(F.xxhash64("rep"), F.col("blocks"))
    deal = F.when(F.col("hub"), _deal("family", hub, F.lit(0), F.col("blocks") - 1)).otherwise(_deal("family", block, hub, hub))
    return members.join(hubs, "rep", "left").select("rep", "a", "b", F.array(deal).alias("deals"))


def by_band(members: DataFrame, classes: DataFrame, united: DataFrame) -> DataFrame:
    """Deals that compare the documents of crowded families that share a band and aren't united yet.

    In each band, those outside its largest component meet all others.  So a chain of
    loosely similar documents is compared in small parts, and a large group of near
    copies isn't compared in all pairs.
    """
    rows = (classes.join(members.where("blocks > 1").select("rep").distinct(), "rep").join(united.withColumnRenamed("node", "rep"), "rep")
            .select("rep", "a", "b", "n_shingles", "component", F.explode("bands").alias("band")))
    parts = (rows.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
             .groupBy("band").agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                  F.count("*").alias("components")).where("components > 1"))
    parts = parts.select("band", F.col("main.component").alias("main"), (_blocks(F.col("n"), F.col("size")) <= 2).alias("small"),
                         _blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("loose"),
                         _blocks(F.col("main.n"), F.col("main.size")).alias("rest"))
    name, loose, rest, united_there = F.xxhash64("rep"), F.col("loose"), F.col("rest"), F.col("component") == F.col("main")
    own = F.when(F.col("small"), 0).when(united_there, loose + F.pmod(name, rest)).otherwise(F.pmod(name, loose))
    last = F.when(F.col("small"), 0).when(united_there, loose - 1).otherwise(loose + rest - 1)
    return rows.join(parts, "band").groupBy("rep", "a", "b").agg(F.collect_list(_deal("band", own, F.lit(0), last)).alias("deals"))


def _united(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, component)`` for sets that share a band with another."""
    shared = _shared_bands(classes)
    families = cut(connected_components(shared.select(F.col("rep").alias("a"), F.col("low").alias("b")))
                   .select(F.col("node").alias("rep"), F.col("component").alias("family")))
    members = classes.select("rep", "a", "b", "n_shingles").join(families, "rep")
    sizes = members.groupBy("family").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    members = cut(members.join(sizes, "family").withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(F.lit(1))))
    if members.where("blocks > 1").isEmpty():
        whole = F.array(_deal("family", F.lit(0), F.lit(0), F.lit(0))).alias("deals")
        return connected_components(_compare(docs, members.select("rep", "a", "b", whole), words, percent))
    links = cut(_compare(docs, _by_family(members, shared), words, percent))
    others = _compare(docs, by_band(members, classes, cut(connected_components(links))), words, percent)
    return connected_components(links.union(others))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when they share at least ``percent`` hundredths of their
    distinct runs of ``words`` words, A-Z in lower case; a shorter text is one run.
    ``component_id`` is the smallest id that links reach.  Null texts and those
    without words have no shingles and no links.  Rows that share an id share its
    component; rows without an id link with nothing and have no component.
    """
    profiles = cut(_profiles(docs, words))
    classes = cut(profiles.where("n_shingles > 0 and doc_id is not null").groupBy("a", "b")
                  .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    united = _united(docs, classes, words, percent)
    near = classes.select("a", "b", "rep").join(united.withColumnRenamed("node", "rep"), "rep", "left")
    near = near.select("a", "b", F.coalesce("component", "rep").alias("component"))
    rows = profiles.drop("bands").join(near, ["a", "b"], "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; of rows that share an id one stays.

    Rows without an id stay.  Only rows that may go are shuffled.
    """
    key, copy = free_name(docs, "id"), free_name(docs, "copy")
    found = near_copies(docs, words, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(F.col("component_id") < F.col("doc_id")).alias(copy))
    found = cut(found.where(F.col(copy) | (F.col("n") > 1)).select(F.col("doc_id").alias(key), copy))
    told = docs.withColumn(key, F.coalesce("doc_id", F.lit(-1 << 63)))
    doubtful, others = split(told, key, found)
    joined = doubtful.join(found, key, "left")
    again = joined.where(~F.col(copy)).dropDuplicates([key])
    return joined.where(F.col(copy).isNull()).select(docs.columns).union(again.select(docs.columns)).union(others.select(docs.columns))
