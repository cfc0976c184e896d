"""Streaming jobs over a tables folder, each run until the available input is processed.

Each job takes ``(spark, tables_dir)`` and optional locations for its
checkpoint and outputs (by default fresh folders under the shared working
folder).  Re-running a job with the same locations resumes from its
checkpoint and processes only input that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import new_output_dir
from blotter.sources.tables import read_table, table_path
from blotter.streaming.counts import run_crimes_by_year, run_daily_counts, run_requests_by_ip, run_web_visits
from blotter.streaming.upsert import run_crime_upsert


def _dirs(spark: SparkSession, name: str, base: str | None) -> str:
    return base or new_output_dir(spark, name)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def streaming_crimes_by_year(spark: SparkSession, tables_dir: str,
                             base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of good extract lines per year field, published in full after each batch."""
    base = _dirs(spark, "streaming_crimes_by_year", base)
    out = run_crimes_by_year(spark, table_path(tables_dir, "crime_lines"), f"{base}/checkpoint",
                             f"{base}/counts", max_files_per_trigger)
    return _or_empty(spark, out, "year string, n bigint")


def streaming_requests_by_ip(spark: SparkSession, tables_dir: str,
                             base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of log lines per client address, late and repeated lines included."""
    base = _dirs(spark, "streaming_requests_by_ip", base)
    out = run_requests_by_ip(spark, table_path(tables_dir, "access_log"), f"{base}/checkpoint",
                             f"{base}/counts", max_files_per_trigger)
    return _or_empty(spark, out, "ip_address string, n bigint")


def streaming_daily_counts(spark: SparkSession, tables_dir: str,
                           base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of incidents per incident day; late rows, however late, are counted."""
    base = _dirs(spark, "streaming_daily_counts", base)
    out = run_daily_counts(spark, table_path(tables_dir, "crimes"), f"{base}/checkpoint",
                           f"{base}/counts", max_files_per_trigger)
    return _or_empty(spark, out, "incident_date date, n bigint")


def streaming_web_visits(spark: SparkSession, tables_dir: str,
                         base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests grouped into visits as the log streams in, published in full after each batch."""
    base = _dirs(spark, "streaming_web_visits", base)
    out = run_web_visits(spark, table_path(tables_dir, "access_log"), f"{base}/checkpoint", f"{base}/visits", max_files_per_trigger)
    return _or_empty(spark, out, "client string, started bigint, seconds bigint, requests bigint")


def streaming_crime_upsert(spark: SparkSession, tables_dir: str,
                           base: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract lines merged continuously into the keyed incident table; bad lines quarantined."""
    base = _dirs(spark, "streaming_crime_upsert", base)
    return run_crime_upsert(spark, read_table(spark, tables_dir, "crimes"),
                            table_path(tables_dir, "crime_lines"), f"{base}/table", f"{base}/checkpoint",
                            f"{base}/quarantine", max_files_per_trigger)
