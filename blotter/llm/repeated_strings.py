"""Remove long byte strings that occur more than once in a corpus.

A suffix array would put equal strings side by side, but sorting every suffix
moves many times the corpus.  As in the difference-cover construction, only
sampled positions are named and compared first.  The sample is chosen by content
(the smallest hash among the short strings inside a long one), so equal long
strings hold a sampled position at the same place.  Where a sampled name occurs
once, no long string around it repeats.  The suffixes that remain around the
others are named by their full prefix, sorted, and compared with their neighbours.

Names are 64-bit hashes instead of ranks, so naming needs no sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from blotter.llm.hashing import Polynomial, mix, pieces
from blotter.llm.key_filter import key_filter, may_hold, split
from blotter.llm.tables import cut, free_name

LENGTH = 200
#: Length of the sampled strings.
SEED = 72
BYTES = Polynomial(2)
#: Texts are sampled in pieces of about this many bytes, so that their hashes stay in the processor's cache.
PIECE_BYTES = 1 << 18
U64 = np.uint64
_PLACE = U64((1 << 24) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, ~U64(0))
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def samples(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sampled names, and the first and last long string that each stands for.

    Also returns the text of each, and the name of all bytes that those strings cover.
    """
    seed = min(SEED, length)
    if len(data) < length:
        return (np.zeros(0, U64),) + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),)
    sums = BYTES.prefixes(data)
    n = len(data) - seed + 1
    names = mix((sums[seed:] - sums[:n]) * BYTES.inverses[:n] + U64(seed))
    chosen = _least((names & ~_PLACE) | (np.arange(n, dtype=U64) & _PLACE), length - seed + 1)
    edge = np.ones(len(chosen) + 1, bool)
    edge[1:-1] = chosen[1:] != chosen[:-1]
    ends = offsets[1:] - length + 1  # behind the last long string of each text
    edge[offsets[offsets < len(edge)]] = True
    edge[ends[ends > 0]] = True
    cuts = np.flatnonzero(edge)
    first, last = cuts[:-1], cuts[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first + length <= offsets[text + 1]
    first, last, text = first[inside], last[inside], text[inside]
    anchor = first + ((chosen[first] - first.astype(U64)) & _PLACE).astype(np.int64)
    return names[anchor], first, last, text, BYTES.spans(sums, first, last + length)


def _sampled(texts: DataFrame, length: int) -> DataFrame:
    """The name of every sampled position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in pieces(batch["text"], PIECE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(samples(data, offsets, length)[0].view(np.int64))], ["name"])

    return texts.select("text").mapInArrow(run, "name long")


def _places(texts: DataFrame, repeated: np.ndarray, length: int) -> DataFrame:
    """``(key, size, name, around, first, last)`` of the sampled positions whose name may be repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch["key"])
            for begin, data, offsets in pieces(batch["text"], PIECE_BYTES):
                name, first, last, text, around = samples(data, offsets, length)
                some = may_hold(repeated, name)
                first, last, text = first[some], last[some], text[some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys[begin + text], np.diff(offsets)[text], name[some].view(np.int64), around[some].view(np.int64),
                                           first - offsets[text], last - offsets[text])], ["key", "size", "name", "around", "first", "last"])

    return texts.select("key", "text").mapInArrow(run, "key long, size long, name long, around long, first long, last long")


def _partly_repeated(texts: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """``(around, low, high)``: runs of long strings that repeat, counted from the start of ``around``.

    ``mixed(around, key)`` names the surroundings to look into, and a text that holds each.
    Of all places with the same bytes around them one is taken, and each of its long
    strings is named, sorted and compared with its neighbour.
    """
    wanted, holders = key_filter(mixed, "around"), key_filter(mixed.select("key").distinct(), "key")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["text"].filter(pa.array(may_hold(holders, np.asarray(batch["key"]))))
            for _, data, offsets in pieces(held, PIECE_BYTES):
                _, first, last, _, around = samples(data, offsets, length)
                some = np.flatnonzero(may_hold(wanted, around))
                some = some[np.unique(around[some], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(around[some].view(np.int64)), pa.array([data[first[i]:last[i] + length].tobytes() for i in some], pa.binary())], ["around", "bytes"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, data, offsets in pieces(batch["bytes"], PIECE_BYTES):
                counts = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = offsets[row] + at
                prefix = BYTES.spans(BYTES.prefixes(data), start, start + length)
                yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), pa.array(np.asarray(batch["around"])[begin + row]), pa.array(at, pa.int32())],
                                                 ["prefix", "around", "at"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose prefix equals that of the row before or after; the last row waits for the next batch."""
        held, equal = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            prefix = np.asarray(rows["prefix"])
            same = prefix[1:] == prefix[:-1]
            repeated = np.concatenate([[equal], same]) | np.concatenate([same, [False]])
            yield rows.slice(0, len(prefix) - 1).filter(pa.array(repeated[:-1])).select(["around", "at"])
            held, equal = rows.slice(len(prefix) - 1), bool(repeated[-1])
        if held is not None and equal:
            yield held.select(["around", "at"])

    around = texts.select("key", "text").mapInArrow(surroundings, "around long, bytes binary").groupBy("around").agg(F.first("bytes").alias("bytes"))
    named = around.join(mixed, "around", "left_semi").mapInArrow(suffixes, "prefix long, around long, at int")
    ordered = named.repartition("prefix").sortWithinPartitions("prefix")
    found = ordered.mapInArrow(neighbours, "around long, at int").groupBy("around").agg(F.sort_array(F.collect_list("at")).alias("at"))
    runs = F.expr("""filter(transform(at, (x, i) -> struct(x as low, i as i)), s -> s.i = 0 or at[cast(s.i as int) - 1] < s.low - 1)""")
    runs = found.withColumn("runs", runs).select("around", F.explode(F.expr(
        "transform(runs, (r, j) -> struct(cast(r.low as long) as low, cast(case when j + 1 < size(runs) then at[runs[j + 1].i - 1] else at[size(at) - 1] end as long) as high))")).alias("run"))
    return runs.select("around", "run.*")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(key, size, spans)`` for texts with bytes in a string of ``length`` bytes that also starts elsewhere.

    ``key`` and ``size`` are the text's ``xxhash64`` and bytes; ``spans`` are the
    starts and ends of the strings' runs, which may overlap.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text").where(F.octet_length("text") >= length)
    repeated = cut(_sampled(texts, length).groupBy("name").count().where("count > 1").select("name"))
    places = cut(_places(texts, key_filter(repeated, "name"), length))
    around = cut(places.groupBy("around").agg(F.first("name").alias("name"), F.min("key").alias("key"), F.count("*").alias("n")))
    several = around.groupBy("name").count().where("count > 1")
    mixed = cut(around.join(several, "name", "left_semi").select("around", "key"))  # nothing follows the join in its stage, so that a hot name can be split
    whole = around.where("n > 1").select("around", F.lit(0).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))
    part = _partly_repeated(texts, mixed, length).join(whole, "around", "left_anti")
    high = F.coalesce(F.col("first") + F.col("high"), "last")
    spans = places.drop("name").join(whole.union(part), "around").select(
        "key", "size", F.struct((F.col("first") + F.col("low")).alias("start"), (high + length).alias("end")).alias("span"))
    return spans.groupBy("key", "size").agg(F.collect_set("span").alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs]


def cut_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` for every row.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else in the table, the same text included.  Texts are taken as UTF-8,
    null as empty.  All copies of a text of ``length`` bytes or more go whole.
    The four columns replace any of their names.
    """
    spans = cut(repeated_spans(docs, length))
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    names, sizes = docs.columns, ["n_bytes", "n_removed", "n_spans"]
    key, n, listed = (free_name(docs, name) for name in ("key", "size", "spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch[listed].to_pylist(), strict=True):
                text, runs = text or b"", _merged(spans)
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
                rows.append((kept, len(text), len(text) - len(kept), len(runs)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3), strict=True))],
                                             [*names, "kept", *sizes])

    rest, clean = split(docs.withColumn(key, F.xxhash64("text")), key, spans.select("key"))
    size, none = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.lit(0).cast("long")
    clean = clean.select(*names, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"), size.alias("n_bytes"),
                         none.alias("n_removed"), none.alias("n_spans"))
    found = spans.select(F.col("key").alias(key), F.col("size").alias(n), F.col("spans").alias(listed))
    rest = rest.withColumn(n, size).join(found, [key, n], "left").select(*names, listed)
    return clean.union(rest.mapInArrow(remove, T.StructType([*docs.schema, *clean.schema[-4:]])))
