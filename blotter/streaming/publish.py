"""Publishing micro-batch results so that a replayed batch is harmless.

Each batch is written under ``<out>/batch=<id>/attempt=<token>``.  Spark's
commit protocol makes a written attempt all-or-nothing, and a batch that is
replayed after a failure produces the same rows again under a new token, so
nothing is ever deleted or overwritten.  Readers take, per key, the row of
the highest batch (all attempts of one batch hold the same rows).

Outputs that publish only changed keys also get a full snapshot under
``<out>/snapshot=<id>/...`` every ``SNAPSHOT_EVERY`` batches, so a reader opens
the latest one and the few batches since, however long the stream has run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs

SNAPSHOT_EVERY = 50


def write_batch(df: DataFrame, out_dir: str, batch_id: int, kind: str = "batch") -> None:
    df.write.mode("errorifexists").parquet(f"{out_dir}/{kind}={batch_id:012d}/attempt={uuid.uuid4().hex}")


def finished_attempts(spark: SparkSession, out_dir: str, kind: str = "batch") -> Iterator[tuple[int, str]]:
    """``(batch number, path)`` of one finished attempt of each batch, the latest batch first."""
    for name in sorted((n for n in fs.list_names(spark, out_dir) if n.startswith(f"{kind}=")), reverse=True):
        for attempt in fs.list_names(spark, f"{out_dir}/{name}"):
            path = f"{out_dir}/{name}/{attempt}"
            if attempt.startswith("attempt=") and fs.exists(spark, f"{path}/_SUCCESS"):
                yield int(name.split("=")[1]), path
                break


def latest_snapshot(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame | None:
    """The rows of the highest batch with a finished attempt (for jobs that publish full results)."""
    found = next(finished_attempts(spark, out_dir), None)
    return found and spark.read.parquet(found[1]).select(*columns)


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Per key, the values from the highest batch that published it (for update-mode outputs).

    A key appears at most once per batch, so ``max_by`` on the batch number picks one
    row; its buffer is fixed-width, so Spark hash-aggregates it.  None before the first batch.
    """
    start, snapshot = next(finished_attempts(spark, out_dir, "snapshot"), (-1, None))
    paths = [snapshot] if snapshot else []
    for number, path in finished_attempts(spark, out_dir):
        if number <= start:
            break
        paths.append(path)
    if not paths:
        return None
    order = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:batch|snapshot)(?:=|%3D)(\d+)/attempt", 1).cast("long")
    rows = spark.read.parquet(*paths).select(*keys, *values, order.alias("_batch"))
    return rows.groupBy(*keys).agg(*[F.max_by(v, "_batch").alias(v) for v in values])


def publish_changes(df: DataFrame, out_dir: str, batch_id: int, keys: list[str], values: list[str]) -> None:
    """Write the changed keys of one batch and, every ``SNAPSHOT_EVERY`` batches, all keys."""
    write_batch(df, out_dir, batch_id)
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        write_batch(latest_per_key(df.sparkSession, out_dir, keys, values), out_dir, batch_id, "snapshot")
