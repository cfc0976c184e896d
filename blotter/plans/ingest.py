"""Ingestion of later incident extracts and their merge into the keyed incident table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregate import latest_by_key
from blotter.operators.keyed import read_keyed, table_exists, upsert_keyed, write_keyed
from blotter.plans.loads import KEYED_CRIMES_SQL, keyed_crimes
from blotter.sources.crime_lines import good_rows, line_counts, parse_crime_lines, rejected_rows

log = logging.getLogger(__name__)


def ingest_crime_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Parse extract lines once; write them by kind, and the number of lines of each kind.

    Good rows lie in ``lines/kind=good``, quarantined ones in ``lines/kind=rejected``;
    the outputs are read from these folders.
    """
    parsed = parse_crime_lines(lines)
    parsed.write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/lines")
    written = spark.read.schema(parsed.schema).parquet(f"{out_dir}/lines")
    line_counts(written).write.mode("errorifexists").parquet(f"{out_dir}/counts")
    outputs = {"incidents": good_rows(written), "quarantine": rejected_rows(written),
               "counts": spark.read.parquet(f"{out_dir}/counts")}
    counts = {row["kind"]: row["n"] for row in outputs["counts"].collect()}  # at most three rows
    log.info("ingested %s: good=%d rejected=%d header=%d", out_dir, counts.get("good", 0),
             counts.get("rejected", 0), counts.get("header", 0))
    return outputs


def quarantine_crime_lines(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Write only the lines that cannot become incident rows, with the reason for each."""
    rejected_rows(parse_crime_lines(lines)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def crime_updates(lines: DataFrame) -> DataFrame:
    """One update per incident id from extract lines: the last good line in arrival order.

    Arrival order is file name, then line number.  Carries ``primary_type``
    and ``year`` of that line, plus its ``(file_name, line_no)`` position.
    """
    good = good_rows(parse_crime_lines(lines))
    position = F.struct(F.col("file_name"), F.col("line_no"))
    return latest_by_key(good.withColumn("position", position), ["id"], ["position"],
                         ["primary_type", "year", "position"])


def ensure_keyed_crimes(spark: SparkSession, crimes: DataFrame, table: str) -> None:
    """Create the keyed incident table from ``crimes`` if it does not exist yet."""
    if not table_exists(spark, table):
        write_keyed(spark, keyed_crimes(crimes), table)


def upsert_crime_updates(spark: SparkSession, crimes: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Apply extract lines to the keyed incident table and return its new version.

    Matching ids take the type and year of their last line; new ids are
    added; the rest keep their values.  Re-running with the same lines
    replaces the same keys with the same values, so it changes nothing.
    """
    ensure_keyed_crimes(spark, crimes, table)
    updates = crime_updates(lines).select("id", "primary_type", "year")
    upsert_keyed(spark, updates, table, ["id"])
    return read_keyed(spark, table, ["id", "primary_type", "year"])


def year_summary(spark: SparkSession, keyed_table: str, summary_table: str) -> DataFrame:
    """Count ids per year over the keyed incident table and upsert the counts by year."""
    keyed = read_keyed(spark, keyed_table, ["id", "year"])
    counts = keyed.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    upsert_keyed(spark, counts, summary_table, ["year"])
    return read_keyed(spark, summary_table, ["year", "n"])


YEAR_SUMMARY_SQL = f"SELECT year, count(*) AS n FROM ({KEYED_CRIMES_SQL}) GROUP BY year"
