"""Running counts over streams of extract lines, log lines and incident rows.

Each job is a stateful streaming aggregation: Spark keeps one state row per
key in its checkpointed state store and, after each micro-batch, publishes
either the full table of counts (``complete`` mode) or the keys that changed
(``update`` mode).  Progress and state live in the checkpoint folder, so a
stopped job resumes where it left off: no line is lost or counted twice.

No watermark is set on purpose: a watermark would let Spark discard late
rows, and these counts must include every row however late it arrives.  The
state is bounded by the number of keys (years, days, clients), not by rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from blotter.fs import stream_source_path
from blotter.functions.dates import with_incident_day
from blotter.functions.text import client_address
from blotter.plans import sql_parts as S
from blotter.plans.weblog import web_visits
from blotter.sources.crime_lines import good_rows, parse_crime_lines
from blotter.sources.tables import ACCESS_LOG_SCHEMA, CRIME_LINES_SCHEMA, CRIMES_SCHEMA
from blotter.streaming.publish import latest_per_key, latest_snapshot, publish_changes, write_batch


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder (or a single file) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _start(counts: DataFrame, mode: str, checkpoint: str, out_dir: str, name: str,
           every: str | None = None) -> StreamingQuery:
    """Start the query: with ``every`` (such as ``"1 minute"``) it keeps running on that
    interval; without it, it processes the input available now and stops."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            write_batch(batch, out_dir, batch_id)
        else:
            publish_changes(batch, out_dir, batch_id, [c for c in counts.columns if c != "n"], ["n"])

    writer = (counts.writeStream.outputMode(mode).queryName(f"{name}_{uuid.uuid4().hex[:8]}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _run(counts: DataFrame, mode: str, checkpoint: str, out_dir: str, name: str) -> None:
    _start(counts, mode, checkpoint, out_dir, name).awaitTermination()


def crimes_by_year_stream(lines: DataFrame) -> DataFrame:
    """Good extract lines counted per year field."""
    return good_rows(parse_crime_lines(lines)).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def start_crimes_by_year(spark: SparkSession, lines_path: str, checkpoint: str, out_dir: str,
                         every: str = "1 minute") -> StreamingQuery:
    """Keep counting extract lines per year as files arrive; read results with :func:`latest_snapshot`."""
    lines = read_stream(spark, lines_path, CRIME_LINES_SCHEMA)
    return _start(crimes_by_year_stream(lines), "complete", checkpoint, out_dir, "crimes_by_year", every)


def run_crimes_by_year(spark: SparkSession, lines_path: str, checkpoint: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available extract file, publish the full counts after each batch, return the latest."""
    lines = read_stream(spark, lines_path, CRIME_LINES_SCHEMA, max_files_per_trigger)
    _run(crimes_by_year_stream(lines), "complete", checkpoint, out_dir, "crimes_by_year")
    return latest_snapshot(spark, out_dir, ["year", "n"])


def requests_by_ip_stream(log: DataFrame) -> DataFrame:
    return log.select(client_address("line").alias("ip_address")).groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("n"))


def start_requests_by_ip(spark: SparkSession, log_path: str, checkpoint: str, out_dir: str,
                         every: str = "1 minute") -> StreamingQuery:
    """Keep counting log lines per client as files arrive; read results with :func:`latest_per_key`."""
    log = read_stream(spark, log_path, ACCESS_LOG_SCHEMA)
    return _start(requests_by_ip_stream(log), "update", checkpoint, out_dir, "requests_by_ip", every)


def run_requests_by_ip(spark: SparkSession, log_path: str, checkpoint: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running requests per client; publishes changed clients after each batch."""
    log = read_stream(spark, log_path, ACCESS_LOG_SCHEMA, max_files_per_trigger)
    _run(requests_by_ip_stream(log), "update", checkpoint, out_dir, "requests_by_ip")
    return latest_per_key(spark, out_dir, ["ip_address"], ["n"])


VISITS = ["client", "started", "seconds", "requests"]


def start_web_visits(spark: SparkSession, log_path: str, checkpoint: str, out_dir: str,
                     every: str = "1 minute") -> StreamingQuery:
    """Keep grouping requests into visits as log files arrive; read results with :func:`latest_snapshot`."""
    return _start(web_visits(read_stream(spark, log_path, ACCESS_LOG_SCHEMA)), "complete", checkpoint, out_dir, "web_visits", every)


def run_web_visits(spark: SparkSession, log_path: str, checkpoint: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits over all available log files; a late line can still extend a visit or join two."""
    log = read_stream(spark, log_path, ACCESS_LOG_SCHEMA, max_files_per_trigger)
    _run(web_visits(log), "complete", checkpoint, out_dir, "web_visits")
    return latest_snapshot(spark, out_dir, VISITS)


def daily_counts_stream(crimes: DataFrame) -> DataFrame:
    """Incidents per incident day.

    Incidents without a day are dropped after counting: a filter on the day would be
    pushed below the staged date fields and repeat them all (see ``blotter.functions.dates``).
    """
    days = with_incident_day(crimes.select("crime_date"), "crime_date", "incident_date")
    counts = days.groupBy("incident_date").agg(F.count(F.lit(1)).alias("n"), F.count("incident_date").alias("dated"))
    return counts.filter("dated > 0").drop("dated")


def start_daily_counts(spark: SparkSession, crimes_path: str, checkpoint: str, out_dir: str,
                       every: str = "1 minute") -> StreamingQuery:
    """Keep counting incidents per incident day as files arrive; read results with :func:`latest_per_key`."""
    crimes = read_stream(spark, crimes_path, CRIMES_SCHEMA)
    return _start(daily_counts_stream(crimes), "update", checkpoint, out_dir, "daily_counts", every)


DAILY_COUNTS_SQL = (f"SELECT {S.incident_day('crime_date')} AS incident_date, count(*) AS n FROM crimes "
                    f"WHERE {S.incident_day('crime_date')} IS NOT NULL GROUP BY 1")


def run_daily_counts(spark: SparkSession, crimes_path: str, checkpoint: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running incidents per incident day, late rows included; publishes changed days per batch."""
    crimes = read_stream(spark, crimes_path, CRIMES_SCHEMA, max_files_per_trigger)
    _run(daily_counts_stream(crimes), "update", checkpoint, out_dir, "daily_counts")
    return latest_per_key(spark, out_dir, ["incident_date"], ["n"])
