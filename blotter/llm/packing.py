"""Group texts of similar length into batches that waste little padding.

Bucket boundaries come from the length histogram of the whole table: dynamic
programming picks those with the least total padding.  Batches of up to a token
budget then form inside each bucket.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from blotter.llm.tables import cut

#: A bucket is packed in parts of at least so many batches, of which only the last may be part-filled.
BATCHES = 50


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``histogram`` maps a length to how many texts have it.  With the texts up to some
    length in the earlier buckets, the cost of the next bucket is a line over its upper
    length.  The lines' slopes fall, so the lowest one at each length is found in one pass.
    """
    tops = sorted(histogram)
    counts = [0, *accumulate(histogram[t] for t in tops)]
    totals = [0, *accumulate(histogram[t] * t for t in tops)]
    cost, back = [0], []
    for _ in range(min(buckets, len(tops))):
        lines, lowest, after, cut_at = [], 0, [0], [0]
        for j, top in enumerate(tops, 1):
            if j <= len(cost):
                line = (counts[j - 1], cost[j - 1] + totals[j - 1], j - 1)
                while len(lines) > lowest + 1 and _never_lowest(lines[-2], lines[-1], line):
                    lines.pop()
                lines.append(line)
            while len(lines) > lowest + 1 and lines[lowest + 1][1] - lines[lowest + 1][0] * top <= lines[lowest][1] - lines[lowest][0] * top:
                lowest += 1
            below, base, i = lines[lowest]
            after.append(base - below * top + counts[j] * top - totals[j])
            cut_at.append(i)
        cost = after
        back.append(cut_at)
    j, ends = len(tops), []
    for cut_at in reversed(back):
        if j:
            ends.append(tops[j - 1])
            j = cut_at[j]
    return ends[::-1]


def _never_lowest(first: tuple, middle: tuple, last: tuple) -> bool:
    """Whether one of the other two lines (fall, start) lies below ``middle`` everywhere."""
    return (last[1] - first[1]) * (middle[0] - first[0]) <= (middle[1] - first[1]) * (last[0] - first[0])


def pack(docs: DataFrame, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """``(doc_id, n_tokens, bucket_tokens, batch_id)`` for every row of ``docs(doc_id, text)``.

    ``n_tokens`` counts words between ASCII white space; null and empty texts have 0.
    A text is padded to ``bucket_tokens``, its bucket's upper length, and a batch
    holds at most ``budget`` padded tokens; a text in a bucket longer than the
    budget is a batch of its own.  Large buckets are dealt evenly into parts of
    ``BATCHES`` batches or more, so no task gathers a whole one.  Repeated rows are
    packed as often as they occur.
    """
    lengths = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("n_tokens"))
    lengths = cut(lengths.withColumn("row", F.monotonically_increasing_id()))
    histogram = dict(lengths.groupBy("n_tokens").count().collect())  # a row for each length that occurs, however many texts have it
    slots, below = [], -1
    for end in optimal_boundaries(histogram, buckets) or [0]:
        texts = sum(n for length, n in histogram.items() if below < length <= end)
        held, below = max(1, budget // max(1, end)), end
        slots.append(F.struct(*(F.lit(x).cast("long").alias(name) for name, x in
                                (("end", end), ("held", held), ("parts", max(1, texts // (held * BATCHES)))))))
    slot = F.element_at(F.filter(F.array(*slots), lambda s: s["end"] >= F.col("n_tokens")), 1)
    dealt = lengths.withColumn("slot", slot).select(
        "doc_id", "n_tokens", F.col("slot.end").alias("bucket_tokens"), "slot.held", F.pmod("row", "slot.parts").alias("part"))
    order = Window.partitionBy("bucket_tokens", "part").orderBy(F.desc("n_tokens"), "doc_id")
    return (dealt.withColumn("batch", F.floor((F.row_number().over(order) - 1) / F.col("held")))
            .select("doc_id", "n_tokens", "bucket_tokens", F.concat_ws("-", "bucket_tokens", "part", "batch").alias("batch_id")))
