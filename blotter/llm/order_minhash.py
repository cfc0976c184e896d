"""Document fingerprints that follow edit distance (order min-hash).

Each of many hash functions picks the smallest of a text's numbered word runs (a
run that occurs again counts as a new one) and keeps them in the order of the
text.  The share of equal picks estimates how much text, in order, two documents
have in common.

In a stretch without white space that is longer than any usual word, each character
counts as a word, so scripts without spaces and long codes are told apart by their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.hashing import WORD_KINDS, mix, pieces, shingles, token_hashes

#: Bytes of the longest word that is taken whole.
LONGEST = 24
#: Words in a run, hash functions, and runs that each function picks.
RUN, FUNCTIONS, PICKED = 2, 64, 2
U32, U64 = np.uint32, np.uint64
_ODD = (mix(np.arange(1, FUNCTIONS + 1, dtype=U64)) >> U64(32)).astype(U32)[:, None] | U32(1)
_MASK = (mix(np.arange(1001, FUNCTIONS + 1001, dtype=U64)) >> U64(32)).astype(U32)[:, None]
#: Runs that are hashed at once.
BLOCK = 1 << 13


def fingerprint(words: np.ndarray) -> np.ndarray:
    """``FUNCTIONS`` 32-bit numbers for a text's word hashes; those of no words are all 0."""
    runs = shingles(words, RUN)
    if not len(runs):
        return np.zeros(FUNCTIONS, U32)
    order = np.argsort(runs, kind="stable")
    first = np.concatenate([[True], runs[order][1:] != runs[order][:-1]])
    begin = np.maximum.accumulate(np.where(first, np.arange(len(runs)), 0))
    numbered = np.empty(len(runs), U64)
    numbered[order] = runs[order] + mix((np.arange(len(runs)) - begin).astype(U64) + U64(7))
    keys = (mix(numbered) >> U64(32)).astype(U32)
    lows, places = [], []
    for at in range(0, len(keys), BLOCK):
        hashed = (keys[None, at:at + BLOCK] ^ _MASK) * _ODD
        for _ in range(min(PICKED, hashed.shape[1])):
            place = hashed.argmin(1)[:, None]
            lows.append(np.take_along_axis(hashed, place, 1))
            places.append(place + at)
            np.put_along_axis(hashed, place, U32(0xFFFFFFFF), 1)
    low, place = np.hstack(lows), np.hstack(places)
    picked = np.sort(np.take_along_axis(place, np.argsort(low, 1, kind="stable")[:, :PICKED], 1), 1)
    joined = np.zeros(FUNCTIONS, U64)
    for column in picked.T:
        joined = mix(joined + runs[column])
    return (joined >> U64(32)).astype(U32) | U32(1)


def fingerprints(texts: pa.Array) -> np.ndarray:
    out = np.zeros((len(texts), FUNCTIONS), U32)
    for first, data, offsets in pieces(texts):
        words, begins = token_hashes(data, offsets, WORD_KINDS, LONGEST)
        for i in range(len(begins) - 1):
            out[first + i] = fingerprint(words[begins[i]:begins[i + 1]])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal numbers of fingerprints, row by row: 1 for equal texts."""
    return (a == b).mean(-1)


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)`` and compare it with an edited text and the next document.

    The next document has the next smaller ``doc_id``; after the smallest comes the
    largest.  The edited text has its last half replaced by as much of the next
    document's beginning.  Returns ``(doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next)``.  A null text is empty, a null
    id is the smallest, rows with one id are ordered by a hash of their texts,
    and a single document follows itself.

    Documents are dealt out by ranges of ids; the first of a range is also sent to
    the range before it, so every text crosses the network about once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    tops, top = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges + 1)], 100 * ranges), F.max("key")).first()
    tops = np.unique(np.array([*(tops or []), *([] if top is None else [top])], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch["key"])
            part = np.searchsorted(tops, keys)
            prints = pa.array([x.tobytes() for x in fingerprints(batch["text"])], pa.binary())
            rows = pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.zeros(len(part), bool)), *batch.columns, prints], ["part", "tail", "key", "text", "print"])
            yield rows
            if (edge := tops[part] == keys).any():
                again = rows.filter(pa.array(edge))
                after = (np.asarray(again["part"]) + 1) % len(tops)
                yield pa.RecordBatch.from_arrays([pa.array(after), pa.array(np.ones(len(after), bool)), *again.columns[2:]], rows.schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = list(zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True))
                pairs = [(a, b) for a, b in zip([last, *rows], rows, strict=False) if a and not a[1] and a[0] == b[0]]
                last = rows[-1]
                if not pairs:
                    continue
                edited = [_edit(a[3], b[3]) for a, b in pairs]
                own, following = (np.array([np.frombuffer(p[i][4], U32) for p in pairs]) for i in (0, 1))
                after = fingerprints(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([a[2] for a, _ in pairs]), pa.array([len(a[3]) for a, _ in pairs]), pa.array(edited),
                    pa.array([x.astype(">u4").tobytes().hex() for x in own]), pa.array([x.astype(">u4").tobytes().hex() for x in after]),
                    pa.array(likeness(own, after)), pa.array(likeness(own, following))],
                    ["key", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    dealt = docs.mapInArrow(deal, "part long, tail boolean, key long, text string, print binary")
    placed = dealt.repartition("part").sortWithinPartitions("part", "tail", F.desc("key"), F.xxhash64("text"))
    out = placed.mapInArrow(compare, "key long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return out.select(F.nullif("key", F.lit(-1 << 63)).alias("doc_id"), *out.columns[1:])
