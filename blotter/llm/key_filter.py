"""A bit map of keys that lets tasks pass over most rows before a join.

It grows with the number of keys, up to a size that every task can hold.  A row with
an unset bit has no partner; the join decides about the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: At most 2**BITS bits (32 MB).
BITS = 28
BITS_PER_KEY = 16


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit map as 64-bit words, with the two bits set that each 64-bit key's lowest and highest bits name.

    ``keys`` is read twice, first to count it.
    """
    size = min(max(keys.count() * BITS_PER_KEY, 1 << 16).bit_length(), BITS)
    key = F.col(column)
    cells = keys.select(F.explode(F.array(key.bitwiseAND((1 << size) - 1), F.shiftrightunsigned(key, 64 - size))).alias("cell"))
    words = (cells.groupBy(F.expr("cell >> 6").alias("word")).agg(F.expr("bit_or(1L << cast(cell & 63 as int))").alias("bits"))).toArrow()
    bits = np.zeros(1 << size - 6, np.int64)
    bits[np.asarray(words["word"])] = np.asarray(words["bits"])
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the filter."""
    keys, size = keys.view(np.uint64), len(bits).bit_length() + 5

    def is_set(cell: np.ndarray) -> np.ndarray:
        return (bits[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) != 0

    return is_set(keys & np.uint64((1 << size) - 1)) & is_set(keys >> np.uint64(64 - size))


def split(rows: DataFrame, key: str, keys: DataFrame, finish: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None,
          schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a partner in ``keys``, and the others; both read ``rows`` anew.  ``key`` is never null.

    ``finish`` turns the others into rows of ``schema`` at once.  A second ``mapInArrow``
    would keep two Python workers in every task, each with batches of its own.
    """
    bits = rows.sparkSession.sparkContext.broadcast(key_filter(keys, keys.columns[0]))

    def only(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, np.asarray(batch[key])) == wanted))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = only(batches, False)
        return finish(rest) if finish else rest

    return rows.mapInArrow(lambda batches: only(batches, True), rows.schema), rows.mapInArrow(others, schema or rows.schema)
