"""Data-quality counts for the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.plans import sql_parts as S

_FLAGS = ["bad_date", "no_time", "null_community", "null_location", "odd_arrest"]


def crime_quality_by_year(crimes: DataFrame) -> DataFrame:
    """Per year: rows, unreadable dates, dates without time, missing community or location,
    arrest flags other than ``TRUE``/``FALSE`` and rows whose id occurs more than once.

    The flags are summed per (id, year) first, which collapses exact
    repeats on the map side; a window over id then marks repeated ids
    (each id holds at most one row per year after that), and a last small
    aggregate rolls everything up per year.
    """
    staged = dates.with_date_time_fields(
        crimes.select("id", "year", "crime_date", "community", "location_desc", "arrest"),
        "crime_date", month="_month")
    flags = staged.select(
        "id", "year",
        (~dates.has_three_numbers("crime_date")).cast("int").alias("bad_date"),
        F.col("_month").isNull().cast("int").alias("no_time"),
        F.col("community").isNull().cast("int").alias("null_community"),
        F.col("location_desc").isNull().cast("int").alias("null_location"),
        (~F.coalesce(F.col("arrest").isin("TRUE", "FALSE"), F.lit(False))).cast("int").alias("odd_arrest"),
    )
    per_id_year = flags.groupBy("id", "year").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f).alias(f) for f in _FLAGS])
    id_rows = F.sum("rows").over(Window.partitionBy("id"))
    marked = per_id_year.withColumn("repeated_id", F.when(id_rows > 1, F.col("rows")).otherwise(0))
    return marked.groupBy("year").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        *[F.sum(f).cast("bigint").alias(f) for f in _FLAGS],
        F.sum("repeated_id").cast("bigint").alias("repeated_id"))


CRIME_QUALITY_BY_YEAR_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM crimes)
SELECT year,
       count(*) AS rows,
       CAST(sum(CASE WHEN coalesce(regexp_matches(split_part(crime_date, ' ', 1), '^\\d+/\\d+/\\d+$'), false)
                     THEN 0 ELSE 1 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN {S.has_date_time('crime_date')} THEN 0 ELSE 1 END) AS BIGINT) AS no_time,
       CAST(sum(CASE WHEN community IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_community,
       CAST(sum(CASE WHEN location_desc IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_location,
       CAST(sum(CASE WHEN arrest IN ('TRUE', 'FALSE') THEN 0 ELSE 1 END) AS BIGINT) AS odd_arrest,
       CAST(sum(CASE WHEN id_rows > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_id
FROM counted GROUP BY year
"""
