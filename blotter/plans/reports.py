"""Analyses that publish their result as files: several ranked reports from one count.

Each report job counts once, writes the full table, reads that written
table back and cuts the ranked reports from it.  The written table is the
hand-off, so the raw incidents are scanned once, the lineage of the ranked
reports stops at a file in the shared folder, and losing an executor never
sends the job back to the raw data.  Ranked reports are small and written
in rank order as one file each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.aggregate import bottom_k, top_k
from blotter.plans import crimes as C
from blotter.session import work_dir
from blotter.sinks.files import (overwrite_directory, read_tsv, single_ordered,
                                 write_excel_csv, write_single_file, write_tsv)
from blotter.sources.text import INCIDENT_CSV_OPTIONS, create_external_table
from blotter.sources.tables import CRIMES_SCHEMA


def counts_schema(key: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()), T.StructField("n", T.LongType())])


def write_reports(spark: SparkSession, counts: DataFrame, key: str, out_dir: str,
                  ranks: dict[str, tuple[str, int]], fmt: str = "tsv") -> DataFrame:
    """Feed several reports from one count: ``all`` plus each ranked report.

    ``ranks`` maps a report name to ``("top" | "bottom", k)``.  The full
    count is stored once; the full report goes to ``out_dir/all`` and the
    ranked ones are cut from it and written in rank order, one file each.
    ``fmt`` is ``"tsv"`` (tab-separated) or ``"csv"`` (doubled quotes).
    Returns the counted rows of every report, with a ``report`` column.
    """
    write = write_excel_csv if fmt == "csv" else write_tsv
    work_dir(spark)
    counts = counts.checkpoint()
    write(counts, f"{out_dir}/all")
    parts = [counts.withColumn("report", F.lit("all"))]
    for name, (direction, k) in ranks.items():
        ranked = top_k(counts, "n", [key], k) if direction == "top" else bottom_k(counts, "n", [key], k)
        order = [F.col("n").desc() if direction == "top" else F.col("n").asc(),
                 F.col(key).asc_nulls_first()]
        write(single_ordered(ranked, *order), f"{out_dir}/{name}")
        parts.append(ranked.withColumn("report", F.lit(name)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("report", key, "n")


def block_reports(spark: SparkSession, crimes: DataFrame, out_dir: str) -> DataFrame:
    """Blocks: the full count, the 20 busiest and the 20 quietest, as CSV with doubled quotes."""
    return write_reports(spark, C.crimes_by_block(crimes), "block", out_dir,
                           {"top20": ("top", 20), "bottom20": ("bottom", 20)}, "csv")


BLOCK_REPORTS_SQL = (
    f"SELECT 'all' AS report, block, n FROM ({C.CRIMES_BY_BLOCK_SQL}) "
    f"UNION ALL SELECT 'top20', block, n FROM ({C.TOP_BLOCKS_SQL}) "
    f"UNION ALL SELECT 'bottom20', block, n FROM ({C.LOWEST_BLOCKS_SQL})")


def location_reports(spark: SparkSession, crimes: DataFrame, out_dir: str) -> DataFrame:
    """Locations: the full count, the 10 most dangerous and the 11 safest, tab-separated."""
    return write_reports(spark, C.crimes_by_location(crimes), "location_desc", out_dir,
                           {"top10": ("top", 10), "bottom11": ("bottom", 11)}, "tsv")


LOCATION_REPORTS_SQL = (
    f"SELECT 'all' AS report, location_desc, n FROM ({C.CRIMES_BY_LOCATION_SQL}) "
    f"UNION ALL SELECT 'top10', location_desc, n FROM ({C.MOST_DANGEROUS_LOCATIONS_SQL}) "
    f"UNION ALL SELECT 'bottom11', location_desc, n FROM ({C.SAFEST_LOCATIONS_SQL})")


def arrest_type_reports(spark: SparkSession, crimes: DataFrame, out_dir: str) -> DataFrame:
    """Arrests per type: the full count and the 15 types with most arrests, tab-separated."""
    return write_reports(spark, C.arrests_by_type(crimes), "primary_type", out_dir,
                           {"top15": ("top", 15)}, "tsv")


ARREST_TYPE_REPORTS_SQL = (
    f"SELECT 'all' AS report, primary_type, n FROM ({C.ARRESTS_BY_TYPE_SQL}) "
    f"UNION ALL SELECT 'top15', primary_type, n FROM ({C.TOP_ARREST_TYPES_SQL})")


def year_type_reports(spark: SparkSession, crimes: DataFrame, out_dir: str,
                      year: str = C.DEFAULT_YEAR) -> DataFrame:
    """Types within one year: the full count and the 15 most common, tab-separated."""
    return write_reports(spark, C.types_in_year(crimes, year), "primary_type", out_dir,
                           {"top15": ("top", 15)}, "tsv")


YEAR_TYPE_REPORTS_SQL = (
    f"SELECT 'all' AS report, primary_type, n FROM ({C.TYPES_IN_YEAR_SQL}) "
    f"UNION ALL SELECT 'top15', primary_type, n FROM ({C.TOP_TYPES_IN_YEAR_SQL})")


def blocks_in_community_report(spark: SparkSession, crimes: DataFrame, out_path: str,
                               community: float = C.DEFAULT_COMMUNITY) -> DataFrame:
    """Blocks of one community, busiest first, written as one ordered tab-separated file."""
    work_dir(spark)
    counts = C.blocks_in_community(crimes, community).checkpoint()
    order = [F.col("n").desc(), F.col("community").asc_nulls_first(), F.col("block").asc_nulls_first()]
    write_single_file(counts, out_path, *order)
    return counts


def year_arrest_file(crimes: DataFrame, out_path: str) -> DataFrame:
    """Counts per (year, arrest), also written as one file of ``(year_arrest,count)`` lines.

    The counts are checkpointed to the shared folder first, so the file and
    the returned rows come from one scan.
    """
    work_dir(crimes.sparkSession)
    counts = C.crimes_by_year_arrest(crimes).checkpoint(eager=True)
    label = F.concat_ws("_", F.coalesce("year", F.lit("null")), F.coalesce("arrest", F.lit("null")))
    write_single_file(counts.select(label.alias("label"), "n"), out_path, "label", style="pairs")
    return counts


TOP_COMMUNITIES_QUERY = """
SELECT community, count(*) AS n
FROM `{table}`
GROUP BY community
ORDER BY n DESC, community ASC NULLS FIRST
LIMIT {k}
"""


def top_communities_from_files(spark: SparkSession, incident_files: str, out_file: str,
                               out_dir: str, k: int = 20, table: str = "crimes_files",
                               fmt: str = "csv", null_text: str = "") -> DataFrame:
    """The ``k`` busiest communities by SQL over incident files declared as a table where they lie.

    In CSV files, ``null_text`` stands for null.  The result goes to one ordered tab-separated file and replaces
    ``out_dir`` with Ctrl-A separated lines (null written ``\\N``).
    """
    options = {**INCIDENT_CSV_OPTIONS, "nullValue": null_text} if fmt == "csv" else {}
    create_external_table(spark, table, CRIMES_SCHEMA, incident_files, fmt=fmt, **options)
    result = spark.sql(TOP_COMMUNITIES_QUERY.format(table=table, k=int(k)))
    write_single_file(result, out_file, F.col("n").desc(), F.col("community").asc_nulls_first())
    # The export is cut from the written file, so the incident files are scanned once.
    written = read_tsv(spark, out_file, counts_schema("community"))
    overwrite_directory(spark, written, out_dir)
    return written
