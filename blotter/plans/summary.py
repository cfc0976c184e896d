"""All single-key incident counts from one scan of the incident table.

Each count job reads the incident table on its own.  When many of them run
together (a nightly refresh), this job computes them in one pass instead:
one scan, one ``GROUPING SETS`` aggregate and one shuffle.  Spark expands
each row once per grouping set inside the scan stage and aggregates partially
right after, so the shuffle carries one partial row per (set, key) and task,
and a hot key costs no more than any other.

The result is long: ``dimension`` names the grouping set, ``key`` and
``arrest`` hold its key values, and three counts serve the different jobs:
all rows, rows with an id, and rows with a location.  ``refresh_count_reports``
writes the summary once and cuts the block, location, community and yearly
reports from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregate import top_k
from blotter.plans.crimes import CRIMES_BY_YEAR_SQL, TOP_COMMUNITIES_SQL
from blotter.plans.reports import BLOCK_REPORTS_SQL, LOCATION_REPORTS_SQL, write_reports
from blotter.sinks.files import write_single_file

# Grouping sets, named by the dimension they count; year and arrest go together.
DIMENSIONS = {
    "year": ["year"],
    "community": ["community"],
    "block": ["block"],
    "location_desc": ["location_desc"],
    "primary_type": ["primary_type"],
    "year_arrest": ["year", "arrest"],
}
_COLUMNS = ["year", "community", "block", "location_desc", "primary_type", "arrest"]


def incident_counts_by_dimension(crimes: DataFrame) -> DataFrame:
    """``(dimension, key, arrest, n, n_with_id, n_with_location)`` for every dimension and key.

    ``arrest`` is set only for ``year_arrest``.  ``n`` counts rows,
    ``n_with_id`` rows with a non-null id (the block counts) and
    ``n_with_location`` rows with a non-null location (the location counts).
    """
    sets = list(DIMENSIONS.values())
    grouped = crimes.groupingSets(sets, *_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.count("id").alias("n_with_id"),
        F.count("location_desc").alias("n_with_location"),
        F.grouping_id(*_COLUMNS).alias("_gid"))
    dimension = None
    key = None
    for name, cols in DIMENSIONS.items():
        gid = _gid_of(cols)
        dimension = (F.when(F.col("_gid") == gid, F.lit(name)) if dimension is None
                     else dimension.when(F.col("_gid") == gid, F.lit(name)))
        key = (F.when(F.col("_gid") == gid, F.col(cols[0])) if key is None
               else key.when(F.col("_gid") == gid, F.col(cols[0])))
    return grouped.select(dimension.alias("dimension"), key.alias("key"),
                          F.when(F.col("_gid") == _gid_of(DIMENSIONS["year_arrest"]),
                                 F.col("arrest")).alias("arrest"),
                          "n", "n_with_id", "n_with_location")


def _gid_of(cols: list[str]) -> int:
    return sum(1 << (len(_COLUMNS) - 1 - i) for i, c in enumerate(_COLUMNS) if c not in cols)


INCIDENT_COUNTS_BY_DIMENSION_SQL = """
SELECT 'year' AS dimension, year AS key, CAST(NULL AS VARCHAR) AS arrest, count(*) AS n, count(id) AS n_with_id,
       count(location_desc) AS n_with_location FROM crimes GROUP BY year
UNION ALL SELECT 'community', community, NULL, count(*), count(id), count(location_desc) FROM crimes GROUP BY community
UNION ALL SELECT 'block', block, NULL, count(*), count(id), count(location_desc) FROM crimes GROUP BY block
UNION ALL SELECT 'location_desc', location_desc, NULL, count(*), count(id), count(location_desc) FROM crimes
          GROUP BY location_desc
UNION ALL SELECT 'primary_type', primary_type, NULL, count(*), count(id), count(location_desc) FROM crimes
          GROUP BY primary_type
UNION ALL SELECT 'year_arrest', year, arrest, count(*), count(id), count(location_desc) FROM crimes GROUP BY year, arrest
"""


def refresh_count_reports(spark: SparkSession, crimes: DataFrame, out_dir: str) -> DataFrame:
    """Refresh the block, location, community and yearly count reports from one scan.

    The one-scan summary is written once as a table under ``out_dir``; every
    report is cut from that table: blocks as full, top-20 and bottom-20 CSV
    reports, locations as full, top-10 and bottom-11 tab-separated reports,
    the 20 busiest communities and the yearly counts as one ordered file
    each.  Returns ``(family, report, key, n)`` for every row written.
    """
    incident_counts_by_dimension(crimes).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary")

    def counts(dimension: str, key: str, measure: str) -> DataFrame:
        return summary.filter(F.col("dimension") == dimension).select(F.col("key").alias(key),
                                                                      F.col(measure).alias("n"))

    written = [
        ("blocks", "block", write_reports(
            spark, counts("block", "block", "n_with_id"), "block", f"{out_dir}/blocks",
            {"top20": ("top", 20), "bottom20": ("bottom", 20)}, "csv")),
        ("locations", "location_desc", write_reports(
            spark, counts("location_desc", "location_desc", "n_with_location"), "location_desc",
            f"{out_dir}/locations", {"top10": ("top", 10), "bottom11": ("bottom", 11)}, "tsv")),
    ]
    busiest = top_k(counts("community", "community", "n"), "n", ["community"], 20)
    write_single_file(busiest, f"{out_dir}/communities", F.col("n").desc(), F.col("community").asc_nulls_first())
    written.append(("communities", "community", busiest.withColumn("report", F.lit("top20"))))
    write_single_file(counts("year", "year", "n"), f"{out_dir}/years", F.col("year").asc_nulls_first())
    written.append(("years", "year", counts("year", "year", "n").withColumn("report", F.lit("all"))))
    parts = [df.select(F.lit(family).alias("family"), "report", F.col(key).alias("key"), "n")
             for family, key, df in written]
    return reduce(DataFrame.unionByName, parts)


REFRESH_COUNT_REPORTS_SQL = f"""
SELECT 'blocks' AS family, report, block AS key, n FROM ({BLOCK_REPORTS_SQL})
UNION ALL SELECT 'locations', report, location_desc, n FROM ({LOCATION_REPORTS_SQL})
UNION ALL SELECT 'communities', 'top20', community, n FROM ({TOP_COMMUNITIES_SQL})
UNION ALL SELECT 'years', 'all', year, n FROM ({CRIMES_BY_YEAR_SQL})
"""
