"""Row-level enrichment of incidents: derived date fields and SQL-callable functions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.sql import register_functions
from blotter.plans import sql_parts as S


def enrich_crime_dates(crimes: DataFrame) -> DataFrame:
    """Every incident with month name, full year, incident day, weekday, hour label and processing days.

    One output row per input row, repeats kept.  A narrow projection: no
    shuffle, so it streams through the scan at full parallelism.
    """
    rows = crimes.select("id", "crime_date", "last_update")
    rows = dates.with_date_time_fields(rows, "crime_date", month="month", full_year="full_year",
                                       hour_bucket="hour_bucket")
    rows = dates.with_incident_day(rows, "crime_date", "incident_date")
    rows = dates.with_incident_day(rows, "last_update", "_updated")
    return rows.select("id", "month", "full_year", "incident_date",
                       dates.weekday_name(F.col("incident_date")).alias("weekday"), "hour_bucket",
                       F.datediff(F.col("_updated"), F.col("incident_date")).alias("processing_days"))


ENRICH_CRIME_DATES_SQL = (
    f"SELECT id, {S.month_name('crime_date')} AS month, {S.full_year('crime_date')} AS full_year, "
    f"{S.incident_day('crime_date')} AS incident_date, "
    f"{S.weekday_name(S.incident_day('crime_date'))} AS weekday, "
    f"{S.hour_bucket('crime_date')} AS hour_bucket, "
    f"CAST({S.days_between('crime_date', 'last_update')} AS INTEGER) AS processing_days FROM crimes")


def write_enriched(spark: SparkSession, crimes: DataFrame, out_path: str) -> DataFrame:
    """Write the enriched incidents as a Parquet table and return it as read back."""
    enrich_crime_dates(crimes).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


CRIME_SQL_FUNCTIONS_QUERY = """
SELECT id,
       DateToMonth(crime_date) AS month,
       TypeDescription(primary_type, description) AS type_description,
       Upper(location_desc) AS upper_location
FROM `{view}`
"""


def crime_sql_functions(spark: SparkSession, crimes: DataFrame, view: str | None = None) -> DataFrame:
    """Register the scalar functions and apply them to every incident through SQL.

    The incidents are exposed to SQL under ``view`` (a fresh name by
    default, so no view of the caller is replaced); the view is dropped once
    the query is analysed, which binds its plan.
    """
    register_functions(spark)
    name = view or f"_blotter_crimes_{uuid.uuid4().hex[:8]}"
    crimes.createOrReplaceTempView(name)
    result = spark.sql(CRIME_SQL_FUNCTIONS_QUERY.format(view=name))
    if view is None:
        spark.catalog.dropTempView(name)
    return result


CRIME_SQL_FUNCTIONS_SQL = (
    f"SELECT id, {S.month_name('crime_date')} AS month, "
    f"{S.composite_key('primary_type', 'description')} AS type_description, "
    "upper(location_desc) AS upper_location FROM crimes")
