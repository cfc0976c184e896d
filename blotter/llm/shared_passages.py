"""Remove passages that an earlier document holds too, by relative Lempel-Ziv parsing.

Every document is the reference of those with a greater id.  The reference is
indexed in blocks: each run of ``length`` words has an anchor, the short word run
inside it with the smallest hash, and neighbouring runs with one anchor form a block
of ``length`` to twice as many words.  Equal passages thus have equal blocks, wherever
they stand.

A document is parsed into the longest pieces that the index knows: as long as its
blocks are known whole, the factor goes on.  A factor ends where a block is known in
part, by its anchor only; there, each run of ``length`` words is looked up by itself.
Runs that an earlier document holds are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.hashing import SPACE, Polynomial, pieces
from blotter.llm.key_filter import split
from blotter.llm.tables import cut

LENGTH = 50
#: Words of an anchor.
ANCHOR = 16
#: Texts are hashed in pieces of about this many bytes, and cut this many at a time, to bound a task's memory.
PIECE_BYTES = 1 << 18
ROWS = 256
BYTES = Polynomial(3)


class Words:
    """The words of some texts, and hashes of word runs that don't depend on the white space between."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word = ~SPACE[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] |= word[edges]
        last[edges - 1] |= word[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last)
        used = word.copy()
        used[start[start > 0] - 1] = True  # one white space between two words stays
        place = np.cumsum(used)
        self.start, self.end = place[start] - 1, place[end]
        self.sums = BYTES.prefixes(np.where(word, data, 0x20)[used].astype(np.uint8))
        self.text = np.searchsorted(offsets, start, "right") - 1
        self.begins = np.searchsorted(self.text, np.arange(len(offsets)))

    def runs(self, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """The hash of ``length`` words from each ``first`` on."""
        return BYTES.spans(self.sums, self.start[first], self.end[first + length - 1])

    def blocks(self, length: int, anchor: int) -> tuple[np.ndarray, ...]:
        """Anchor hash, first and last run of ``length`` words of every block."""
        n = len(self.start) - length + 1
        if n < 1:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        names = self.runs(np.arange(len(self.start) - anchor + 1), anchor)
        place = np.arange(n)
        chosen = place + np.lib.stride_tricks.sliding_window_view(names, length - anchor + 1).argmin(1)
        whole = self.text[:n] == self.text[length - 1:]
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (chosen[1:] != chosen[:-1]) | (self.text[1:n] != self.text[:n - 1]) | (whole[1:] != whole[:-1])
        cuts = np.flatnonzero(edge)
        kept = whole[cuts[:-1]]
        first, last = cuts[:-1][kept], cuts[1:][kept] - 1
        return names[chosen[first]], first, last


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, key, anchor, block, first, last)``: all blocks, with the places of their first and last run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = np.asarray(batch["doc_id"]), np.asarray(batch["key"])
            for begin, data, offsets in pieces(batch["text"], PIECE_BYTES):
                words = Words(data, offsets)
                anchor, first, last = words.blocks(length, min(ANCHOR, length))
                text = words.text[first]
                block, before = words.runs(first, last - first + length), words.begins[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[begin + text], keys[begin + text], anchor.view(np.int64), block.view(np.int64),
                                           (first - before).astype(np.int32), (last - before).astype(np.int32))],
                    ["doc_id", "key", "anchor", "block", "first", "last"])

    return docs.mapInArrow(run, "doc_id long, key long, anchor long, block long, first int, last int")


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, key, anchor, run, first)``: every run of ``length`` words in the listed ``blocks`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, listed = np.asarray(batch["doc_id"]), np.asarray(batch["key"]), batch["blocks"].to_pylist()
            for begin, data, offsets in pieces(batch["text"], PIECE_BYTES):
                words = Words(data, offsets)
                rows = [(i, b["anchor"], b["first"], b["last"]) for i in range(len(offsets) - 1) for b in listed[begin + i]]
                text, anchor, first, last = np.array(rows, np.int64).reshape(-1, 4).T
                n = last - first + 1
                row = np.repeat(np.arange(len(n)), n)
                at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                text = text[row]
                found = words.runs(words.begins[text] + at, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[begin + text], keys[begin + text], anchor[row], found.view(np.int64), at.astype(np.int32))],
                    ["doc_id", "key", "anchor", "run", "first"])

    return docs.mapInArrow(run, "doc_id long, key long, anchor long, run long, first int")


def factors(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, key, first, last)``: runs of ``length`` words that a smaller id holds, by their first words' places.

    ``docs`` has ``doc_id``, ``key`` and ``text``; ids aren't null.
    """
    blocks = cut(_blocks(docs, length))
    index = blocks.groupBy("anchor", "block").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
    index = cut(index.groupBy("anchor").agg(
        F.min("source").alias("source"), F.max("latest").alias("latest"), F.count("*").alias("n"),
    ).where("source < latest").select("anchor", F.expr("n > 1").alias("in_part")))
    some = cut(blocks.join(index, "anchor"))  # nothing follows the join in its stage, so that a hot anchor can be split
    known = some.groupBy("anchor", "block").agg(F.min("doc_id").alias("source"))
    some = some.join(known, ["anchor", "block"])
    whole = some.where("doc_id > source").select("doc_id", "key", "first", "last")
    ends = cut(some.where("doc_id = source and in_part").groupBy("doc_id", "key").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("blocks")))
    texts, _ = split(docs, "key", ends.select("key"))
    runs = cut(_runs(texts.join(ends, ["doc_id", "key"]), length))
    earliest = runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")).where("source < latest")
    part = runs.join(earliest, ["anchor", "run"]).where("doc_id > source")
    return whole.union(part.select("doc_id", "key", "first", F.col("first").alias("last")))


def _without(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The words that no span covers, joined by a space; the number of words, and of those removed."""
    words = text.split()
    kept, at = [], 0
    for span in sorted(spans or [], key=lambda s: s["first"]):
        kept += words[at:span["first"]]
        at = max(at, span["last"] + length)
    kept += words[at:]
    return b" ".join(kept), len(words), len(words) - len(kept)


def cut_shared_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs(doc_id, text)``.

    Every word goes that lies in a run of ``length`` words which also starts in a
    document with a smaller id; ``kept`` holds the others, joined by single spaces.
    Words are runs of anything but ASCII white space, compared as written.  Null and
    empty texts have no words.  Rows without an id are left whole and aren't a source.
    Rows that share an id don't count as earlier than each other.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    found = cut(factors(docs.where("doc_id is not null"), length).groupBy("doc_id", "key").agg(
        F.collect_set(F.struct("first", "last")).alias("spans")))
    schema = "doc_id long, n_words long, n_removed long, kept string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            listed = batch["spans"].to_pylist() if "spans" in batch.schema.names else [None] * len(texts)
            kept, n, removed = zip(*(_without(text or b"", spans, length) for text, spans in zip(texts, listed, strict=True)), strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    some, others = split(docs, "key", found.select("key"), run, schema)
    parsed = some.join(found, ["doc_id", "key"], "left").select("doc_id", "text", "spans")
    return parsed.mapInArrow(run, schema).union(others)
