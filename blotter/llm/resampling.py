"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted, one from texts labelled
good and one from the whole corpus, for single tokens and for pairs.  A text's
importance is the ratio of its likelihoods under the two, by tokens or by pairs,
whichever is lower, and a Gumbel top-k over the importances draws the sample
without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.hashing import SPACE, mix, pieces, token_hashes
from blotter.llm.tables import cut

#: Buckets for single tokens, and as many for pairs.
BUCKETS = 1 << 18
#: At most so many labelled rows, chosen by a hash of their ids, are used to fit the target model and the cut.
LABELLED = 20_000
#: Every so many labelled rows set the cut and don't count towards the target model.
HELD_OUT = 4
#: Single tokens count only if the log of their ratio is lower: the many that differ by chance would hide a few bad words.
TELLING = -2.0
#: Log importance, below 0, at which texts are cut; the Gumbel noise is small beside it.
CUT_AT = 20.0

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Letters and digits form tokens, and so do runs of punctuation.
KINDS = np.where(SPACE, 0, np.where(_LETTERS, 1, 2)).astype(np.uint8)


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, and the text and bucket of each single token and pair of tokens."""
    for first, data, offsets in pieces(texts):
        tokens, begins = token_hashes(data, offsets, KINDS)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
        pair = text[1:] == text[:-1]
        pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])[pair]
        buckets = np.concatenate([tokens % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
        yield first, np.concatenate([text, text[1:][pair]]), buckets.astype(np.int64)


def fit(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log ratio of the target's to the corpus's share of each n-gram bucket.

    ``target_ids(doc_id)`` names the good texts; it is broadcast, so it must be bounded.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            target = np.asarray(batch["target"])
            for first, text, bucket in _features(batch["text"]):
                counts[0] += np.bincount(bucket[target[text + first]], minlength=2 * BUCKETS)
                counts[1] += np.bincount(bucket, minlength=2 * BUCKETS)
        some = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, counts[:, some])], ["bucket", "target", "raw"])

    target_ids = target_ids.select("doc_id", F.lit(True).alias("target")).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(target_ids), "doc_id", "left")
    rows = rows.select(F.coalesce("target", F.lit(False)).alias("target"), "text")
    counted = (rows.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket")
               .agg(F.sum("target"), F.sum("raw")).toArrow())
    counts = np.zeros((2, 2 * BUCKETS))
    bucket, *sums = (column.to_numpy() for column in counted.columns)
    counts[:, bucket] = sums
    target, raw = counts.reshape(2, 2, BUCKETS)
    expected = raw * (target.sum(1, keepdims=True) / np.maximum(raw.sum(1, keepdims=True), 1))
    ratio = np.log((target + 1) / (expected + 1))
    ratio[0, ratio[0] > TELLING] = 0
    return ratio.ravel()


def _weigh(batch: pa.RecordBatch, model: np.ndarray) -> np.ndarray:
    """Log ratio of each text's likelihoods by single tokens and by pairs, over the root of their number."""
    weights = np.zeros((batch.num_rows, 2))
    for first, text, bucket in _features(batch["text"]):
        place = 2 * text + (bucket >= BUCKETS)
        size = 2 * (int(text.max(initial=-1)) + 1)
        sums, counts = np.bincount(place, model[bucket], size), np.bincount(place, minlength=size)
        weights[first:first + size // 2] = (sums / np.sqrt(np.maximum(counts, 1))).reshape(-1, 2)
    return weights


def _noise(batch: pa.RecordBatch, seed: int) -> np.ndarray:
    """Gumbel noise drawn from each row's id."""
    ids = np.asarray(batch["doc_id"].cast(pa.int64()).fill_null(-1)).astype(np.uint64)
    uniform = ((mix(ids * np.uint64(2) + mix(np.full(1, seed, np.uint64))) >> np.uint64(11)) + 0.5) / (1 << 53)
    return -np.log(-np.log(uniform))


def importance(docs: DataFrame, model: np.ndarray, seed: int = 0) -> DataFrame:
    """``(doc_id, by_token, by_pair, noise)`` for every row; a text without tokens has log ratios of 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, _weigh(batch, model).T), pa.array(_noise(batch, seed))],
                                             ["doc_id", "by_token", "by_pair", "noise"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, by_token double, by_pair double, noise double")


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest of a column of finite numbers, found by histograms of ever smaller ranges."""
    value = F.col(column)
    low, high = values.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        part = F.floor((value - low) / (high - low) * 1000)
        counted = values.where(value.between(low, high)).groupBy(part.alias("part")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, n, low, high in sorted(counted, reverse=True):
            if above + n >= k:
                break
            above += n
        if above + n == k:
            return low
    return low


@dataclass
class Sampler:
    """A fitted sampler: rows with a key of at least ``least_key`` are in the sample."""

    model: np.ndarray
    scale: np.ndarray
    seed: int
    keys: DataFrame
    least_key: float

    def decisions(self) -> DataFrame:
        """``(doc_id, log_weight, sample_key, kept)`` for every row."""
        return self.keys.withColumn("kept", F.col("sample_key") >= self.least_key)

    def sample(self, docs: DataFrame) -> DataFrame:
        """The sampled rows of ``docs``, with all their columns."""
        model, scale, seed, least_key = self.model, self.scale, self.seed, self.least_key

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array((_weigh(batch, model) * scale).min(1) + _noise(batch, seed) >= least_key))

        return docs.mapInArrow(keep, docs.schema)


def fit_sampler(docs: DataFrame, labels: DataFrame, clean_lost: float = 0.005, seed: int = 0) -> Sampler:
    """Fit the models and the sample size for ``docs(doc_id, text)`` with ``labels(doc_id, quality, toxic)``.

    Good texts are those labelled with quality 1 and not toxic.  The sample is as
    large as the number of texts whose importance reaches that of all but
    ``clean_lost`` of the good texts held out.  Without such labels every row is
    kept.  Rows that share an id and text share their fate.
    """
    good = (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    good = cut(good.withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0))
    model = fit(docs, good.where("not held_out"))
    weighed = cut(importance(docs, model, seed))
    held = np.array(weighed.join(F.broadcast(good.where("held_out")), "doc_id").select("by_token", "by_pair").limit(LABELLED).collect())
    lowest = np.quantile(held, clean_lost / 2, axis=0) if len(held) else np.zeros(2)
    scale = CUT_AT / np.maximum(-lowest, 0.01)
    log_weight = F.least(F.col("by_token") * float(scale[0]), F.col("by_pair") * float(scale[1]))
    keys = weighed.select("doc_id", log_weight.alias("log_weight"), (log_weight + F.col("noise")).alias("sample_key"))
    least = float(np.quantile((held * scale).min(1), clean_lost)) if len(held) else 0.0
    size = keys.where(F.col("log_weight") >= least).count() if len(held) else 0
    return Sampler(model, scale, seed, keys, kth_largest(keys, "sample_key", size) if size else -math.inf)
