"""Keyed tables: one row per key, created once and then upserted.

A keyed table is a folder of numbered Parquet versions, each either the whole
table or only the rows that an upsert changed::

    <table>/version=00000001-<token>/part-*.parquet, _SUCCESS
    <table>/change=00000002-<token>/...

Readers take the last whole version and lay the later changes over it.  An upsert
thus writes what it changes; once the changes add up to a good part of the table,
they are folded into a new whole version.  Only folders that Spark's commit
protocol finished (they hold ``_SUCCESS``) are read, so a writer that died half-way
leaves no trace and the version being replaced stays readable.  Applying the same
updates twice gives the same rows.  One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs
from blotter.operators.aggregate import latest_by_key
from blotter.session import work_dir

_VERSION = re.compile(r"^(?:version|change)=(\d{8})-([0-9a-f]+)$")
#: Changes are folded in when there are so many and they take this share of the table, or at the latest after MOST_CHANGES.
LEAST_CHANGES, SHARE, MOST_CHANGES = 8, 0.25, 200


class TableExistsError(FileExistsError):
    """Raised when creating a keyed table that already has a committed version."""


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(number, path)`` of every finished version, oldest first."""
    found = []
    for name in fs.list_names(spark, table):
        m = _VERSION.match(name)
        if m and fs.exists(spark, f"{table}/{name}/_SUCCESS"):
            found.append((int(m.group(1)), f"{table}/{name}"))
    return sorted(found)


def table_exists(spark: SparkSession, table: str) -> bool:
    return bool(committed_versions(spark, table))


def _current(spark: SparkSession, table: str) -> tuple[str, list[str]]:
    """The last whole version and the changes since."""
    paths = [path for _, path in committed_versions(spark, table)]
    whole = [i for i, path in enumerate(paths) if path.startswith(f"{table}/version=")]
    if not whole:
        raise FileNotFoundError(f"keyed table {table} has no finished version")
    return paths[whole[-1]], paths[whole[-1] + 1:]


def read_keyed(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the current rows of a keyed table, optionally only some columns."""
    path, changes = _current(spark, table)
    df = spark.read.parquet(path)
    if changes:
        df = _changed(df, spark.read.parquet(*changes))
    return df.select(*columns) if columns else df


def _changed(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with the last change of each key in their place.

    Only the changes are grouped; Spark broadcasts their keys while they are few.
    """
    key = F.struct(*changes.select("key.*").columns)
    order = changes.select("place.*").columns[:-1]
    if order:  # a stored row may come after the change
        stored = rows.select(key.alias("key"), F.struct(*order, F.lit(0).alias("number")).alias("place"), F.struct(*rows.columns).alias("row"))
        changes = changes.unionByName(stored.join(changes.select("key").distinct(), "key", "left_semi"))
    newest = changes.groupBy("key").agg(F.max_by("row", "place").alias("row"))
    kept = rows.join(newest.select(F.col("key").alias("_key")), key == F.col("_key"), "left_anti")
    return kept.unionByName(newest.select("row.*"))


def write_next_version(spark: SparkSession, df: DataFrame, table: str) -> str:
    versions = committed_versions(spark, table)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{table}/version={number:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_keyed(spark: SparkSession, df: DataFrame, table: str, keys: list[str] | None = None,
                order_by: list | None = None, values: list[str] | None = None) -> str:
    """Create a keyed table; fail if it exists.

    ``df`` is written as is when it already holds one row per key.  Given
    ``keys`` and ``order_by``, it is first reduced to one row per key, the
    row greatest in ``order_by`` winning (see ``latest_by_key``), keeping
    ``values`` (default: every other column).
    """
    if table_exists(spark, table):
        raise TableExistsError(f"keyed table {table} already exists")
    if keys:
        kept = values or [c for c in df.columns if c not in keys]
        df = latest_by_key(df, keys, order_by or [], kept)
    return write_next_version(spark, df, table)


def upsert_keyed(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                 order_by: list[str] | None = None) -> str:
    """Replace rows whose keys appear in ``updates``, add new keys and keep the rest.

    ``updates`` must hold one row per key and the table's columns.  A missing table
    is created from the updates alone.  Keys match null-safely.  With ``order_by``,
    a stored row that is greater in these columns stays.  Only the updates are
    written, unless changes have piled up (see the module).  Empty updates write nothing.
    """
    # The updates are tested for rows and then written; checkpointing them to
    # the shared folder computes them once and cuts their lineage.
    work_dir(spark)
    updates = updates.checkpoint(eager=True)
    if not table_exists(spark, table):
        return write_next_version(spark, updates, table)
    number, last = committed_versions(spark, table)[-1]
    if updates.isEmpty():
        return last  # nothing to apply: the current version stays
    path = f"{table}/change={number + 1:08d}-{uuid.uuid4().hex}"
    place = F.struct(*(order_by or []), F.lit(number + 1).alias("number"))
    change = updates.select(F.struct(*keys).alias("key"), place.alias("place"), F.struct(*updates.columns).alias("row"))
    change.write.mode("errorifexists").parquet(path)
    whole, changes = _current(spark, table)
    grown = len(changes) >= LEAST_CHANGES and sum(fs.size(spark, c) for c in changes) >= SHARE * fs.size(spark, whole)
    if grown or len(changes) >= MOST_CHANGES:
        return write_next_version(spark, read_keyed(spark, table), table)
    return path


def single_row_per_key(df: DataFrame, keys: list[str]) -> bool:
    """True when no key repeats (a check for tests and assertions)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).filter("c > 1").limit(1).count() == 0
