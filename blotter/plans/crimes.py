"""Counts and rankings over the incident table.

Every function takes the raw ``crimes`` DataFrame (21 text columns) and
returns a small aggregate.  Keys stay text exactly as written: ``25`` and
``025`` are different communities, and a null key is its own group.  Rows
whose derived date field is null drop out of the analyses that group by
it, and only there: a junk date still counts per year.

Each analysis is a filter, a projection and one grouped count, so Spark
reads only the needed columns, pushes equality filters into the Parquet
scan and aggregates partially before the single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.text import composite_key
from blotter.operators.aggregate import (bottom_k, count_by, count_non_null_by, count_present_by, int_mean,
                                         sort_by, top_k, where_equal, where_numeric_equal)
from blotter.plans import sql_parts as S

ARREST_FLAG = "TRUE"
DEFAULT_BLOCK = "100XX W OHARE ST"
DEFAULT_YEAR = "2014"
DEFAULT_COMMUNITY = 25
# The violent incident types used for community profiles, in alphabetical order.
VIOLENT_TYPES = ["ARSON", "CRIM SEXUAL ASSAULT", "HOMICIDE"]


# -- plain counts ------------------------------------------------------------

def crimes_by_year(crimes: DataFrame) -> DataFrame:
    """Incidents per ``year`` value; rows with junk dates still count."""
    return count_by(crimes, "year")


CRIMES_BY_YEAR_SQL = "SELECT year, count(*) AS n FROM crimes GROUP BY year"


def arrests_by_year(crimes: DataFrame, flag: str = ARREST_FLAG) -> DataFrame:
    """Incidents whose ``arrest`` is exactly ``TRUE`` (upper case), per year."""
    return count_by(where_equal(crimes, arrest=flag), "year")


ARRESTS_BY_YEAR_SQL = "SELECT year, count(*) AS n FROM crimes WHERE arrest = 'TRUE' GROUP BY year"


def crimes_by_community(crimes: DataFrame) -> DataFrame:
    """Incidents per community text."""
    return count_by(crimes, "community")


CRIMES_BY_COMMUNITY_SQL = "SELECT community, count(*) AS n FROM crimes GROUP BY community"


def crimes_by_block(crimes: DataFrame) -> DataFrame:
    """Rows with a non-null id, per block."""
    return count_non_null_by(crimes, "block", "id")


CRIMES_BY_BLOCK_SQL = "SELECT block, count(id) AS n FROM crimes GROUP BY block"


def top_blocks(crimes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest blocks."""
    return top_k(crimes_by_block(crimes), "n", ["block"], k)


TOP_BLOCKS_SQL = S.top(CRIMES_BY_BLOCK_SQL, "n", ["block"], 20)


def lowest_blocks(crimes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` quietest blocks."""
    return bottom_k(crimes_by_block(crimes), "n", ["block"], k)


LOWEST_BLOCKS_SQL = S.top(CRIMES_BY_BLOCK_SQL, "n", ["block"], 20, descending=False)


def crimes_by_location(crimes: DataFrame) -> DataFrame:
    """Per kind of location; the null group is present with 0."""
    return count_non_null_by(crimes, "location_desc", "location_desc")


CRIMES_BY_LOCATION_SQL = ("SELECT location_desc, count(location_desc) AS n FROM crimes "
                          "GROUP BY location_desc")


def most_dangerous_locations(crimes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(crimes_by_location(crimes), "n", ["location_desc"], k)


MOST_DANGEROUS_LOCATIONS_SQL = S.top(CRIMES_BY_LOCATION_SQL, "n", ["location_desc"], 10)


def safest_locations(crimes: DataFrame, k: int = 11) -> DataFrame:
    return bottom_k(crimes_by_location(crimes), "n", ["location_desc"], k)


SAFEST_LOCATIONS_SQL = S.top(CRIMES_BY_LOCATION_SQL, "n", ["location_desc"], 11, descending=False)


def top_theft_locations(crimes: DataFrame, primary_type: str = "THEFT", k: int | None = 15) -> DataFrame:
    """Where incidents of one type happen most; ``k=None`` keeps every location."""
    counts = crimes_by_location(where_equal(crimes, primary_type=primary_type))
    return top_k(counts, "n", ["location_desc"], k) if k else counts


TOP_THEFT_LOCATIONS_SQL = S.top(
    "SELECT location_desc, count(location_desc) AS n FROM crimes WHERE primary_type = 'THEFT' "
    "GROUP BY location_desc", "n", ["location_desc"], 15)


def arrests_by_type(crimes: DataFrame, flag: str = ARREST_FLAG) -> DataFrame:
    """Arrest rows per type, counting non-null types (the null group has 0)."""
    return count_non_null_by(where_equal(crimes, arrest=flag), "primary_type", "primary_type")


ARRESTS_BY_TYPE_SQL = ("SELECT primary_type, count(primary_type) AS n FROM crimes "
                       "WHERE arrest = 'TRUE' GROUP BY primary_type")


def top_arrest_types(crimes: DataFrame, flag: str = ARREST_FLAG, k: int = 15) -> DataFrame:
    return top_k(arrests_by_type(crimes, flag), "n", ["primary_type"], k)


TOP_ARREST_TYPES_SQL = S.top(ARRESTS_BY_TYPE_SQL, "n", ["primary_type"], 15)


def crimes_by_type_description(crimes: DataFrame) -> DataFrame:
    """Per joined ``type_description`` text (a null part is written ``null``)."""
    key = composite_key("primary_type", "description").alias("type_description")
    return count_by(crimes.select(key), "type_description")


CRIMES_BY_TYPE_DESCRIPTION_SQL = (
    f"SELECT {S.composite_key('primary_type', 'description')} AS type_description, count(*) AS n "
    "FROM crimes GROUP BY 1")


def crimes_by_type_location(crimes: DataFrame) -> DataFrame:
    """Per joined ``type_location`` text (a null part is written ``null``)."""
    key = composite_key("primary_type", "location_desc").alias("type_location")
    return count_by(crimes.select(key), "type_location")


CRIMES_BY_TYPE_LOCATION_SQL = (
    f"SELECT {S.composite_key('primary_type', 'location_desc')} AS type_location, count(*) AS n "
    "FROM crimes GROUP BY 1")


def types_in_year(crimes: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per type within one year of the year column (non-null types counted)."""
    return count_non_null_by(where_equal(crimes, year=year), "primary_type", "primary_type")


TYPES_IN_YEAR_SQL = ("SELECT primary_type, count(primary_type) AS n FROM crimes "
                     "WHERE year = '2014' GROUP BY primary_type")


def top_types_in_year(crimes: DataFrame, year: str = DEFAULT_YEAR, k: int = 15) -> DataFrame:
    return top_k(types_in_year(crimes, year), "n", ["primary_type"], k)


TOP_TYPES_IN_YEAR_SQL = S.top(TYPES_IN_YEAR_SQL, "n", ["primary_type"], 15)


def violent_crimes_by_community(crimes: DataFrame, types: list[str] = VIOLENT_TYPES) -> DataFrame:
    """Rows of the violent types per (community, type)."""
    return count_by(crimes.filter(F.col("primary_type").isin(types)), "community", "primary_type")


VIOLENT_CRIMES_BY_COMMUNITY_SQL = (
    "SELECT community, primary_type, count(*) AS n FROM crimes "
    "WHERE primary_type IN ('ARSON', 'HOMICIDE', 'CRIM SEXUAL ASSAULT') GROUP BY community, primary_type")


def block_by_year(crimes: DataFrame, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Yearly counts for one block."""
    return count_by(where_equal(crimes, block=block), "year")


BLOCK_BY_YEAR_SQL = ("SELECT year, count(*) AS n FROM crimes WHERE block = '100XX W OHARE ST' "
                     "GROUP BY year")


def crimes_by_year_arrest(crimes: DataFrame) -> DataFrame:
    """Per (year, arrest) pair as written, unfiltered."""
    return count_by(crimes, "year", "arrest")


CRIMES_BY_YEAR_ARREST_SQL = "SELECT year, arrest, count(*) AS n FROM crimes GROUP BY year, arrest"


def top_communities(crimes: DataFrame, k: int = 20) -> DataFrame:
    return top_k(crimes_by_community(crimes), "n", ["community"], k)


TOP_COMMUNITIES_SQL = S.top(CRIMES_BY_COMMUNITY_SQL, "n", ["community"], 20)


def blocks_in_community(crimes: DataFrame, community: float = DEFAULT_COMMUNITY) -> DataFrame:
    """All blocks of the community whose text reads as ``community``, busiest first."""
    counts = count_by(where_numeric_equal(crimes, "community", community), "community", "block")
    return sort_by(counts, "n", ["community", "block"])


BLOCKS_IN_COMMUNITY_SQL = (
    "SELECT community, block, count(*) AS n FROM crimes WHERE TRY_CAST(community AS DOUBLE) = 25 "
    "GROUP BY community, block ORDER BY n DESC, community ASC NULLS FIRST, block ASC NULLS FIRST")


# -- arrest shares -----------------------------------------------------------

def _arrest_rate(crimes: DataFrame, key: str, flag: str) -> DataFrame:
    is_arrest = (F.col("arrest") == F.lit(flag)).cast("int")
    return (crimes.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(is_arrest), F.lit(0)).cast("bigint")
                 .alias("arrests"))
            .withColumn("rate", F.col("arrests") / F.col("n")))


def arrest_rate_by_year(crimes: DataFrame, flag: str = ARREST_FLAG) -> DataFrame:
    """Rows, arrests and arrest share per year."""
    return _arrest_rate(crimes, "year", flag)


ARREST_RATE_BY_YEAR_SQL = (
    "SELECT year, count(*) AS n, CAST(count(*) FILTER (WHERE arrest = 'TRUE') AS BIGINT) AS arrests, "
    "count(*) FILTER (WHERE arrest = 'TRUE') / count(*) AS rate FROM crimes GROUP BY year")


def arrest_rate_by_type(crimes: DataFrame, flag: str = ARREST_FLAG) -> DataFrame:
    """Rows, arrests and arrest share per incident type."""
    return _arrest_rate(crimes, "primary_type", flag)


ARREST_RATE_BY_TYPE_SQL = ARREST_RATE_BY_YEAR_SQL.replace("year", "primary_type")


def arrest_rate_by_community(crimes: DataFrame, flag: str = ARREST_FLAG) -> DataFrame:
    """Rows, arrests and arrest share per community text."""
    return _arrest_rate(crimes, "community", flag)


ARREST_RATE_BY_COMMUNITY_SQL = ARREST_RATE_BY_YEAR_SQL.replace("year", "community")


def domestic_share_by_type(crimes: DataFrame, flag: str = "TRUE") -> DataFrame:
    """Rows, rows flagged domestic (exactly ``TRUE``) and their share, per incident type."""
    is_domestic = (F.col("domestic") == F.lit(flag)).cast("int")
    return (crimes.groupBy("primary_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(is_domestic), F.lit(0)).cast("bigint").alias("domestic"))
            .withColumn("share", F.col("domestic") / F.col("n")))


DOMESTIC_SHARE_BY_TYPE_SQL = (
    "SELECT primary_type, count(*) AS n, CAST(count(*) FILTER (WHERE domestic = 'TRUE') AS BIGINT) AS domestic, "
    "count(*) FILTER (WHERE domestic = 'TRUE') / count(*) AS share FROM crimes GROUP BY primary_type")


# -- date-derived counts -----------------------------------------------------
#
# Date fields are derived in staged projections (see blotter.functions.dates)
# and rows whose field is null are dropped after aggregating, so each regex
# runs once per row and every generated method stays small.

def _dt(crimes: DataFrame, **fields) -> DataFrame:
    return dates.with_date_time_fields(crimes, "crime_date", **fields)


def crimes_by_month_year(crimes: DataFrame) -> DataFrame:
    """Per month name and full year, both from the date-time match."""
    keyed = _dt(crimes.select("crime_date"), month="month", full_year="year")
    return count_present_by(keyed, ["month", "year"], ["month"])


CRIMES_BY_MONTH_YEAR_SQL = (
    f"SELECT {S.month_name('crime_date')} AS month, {S.full_year('crime_date')} AS year, count(*) AS n "
    f"FROM crimes WHERE {S.has_date_time('crime_date')} GROUP BY 1, 2")


def crimes_by_month(crimes: DataFrame) -> DataFrame:
    """Per month name across years."""
    keyed = _dt(crimes.select("crime_date"), month="month")
    return count_present_by(keyed, ["month"], ["month"])


CRIMES_BY_MONTH_SQL = (f"SELECT {S.month_name('crime_date')} AS month, count(*) AS n FROM crimes "
                       f"WHERE {S.has_date_time('crime_date')} GROUP BY 1")


def monthly_type_trend(crimes: DataFrame) -> DataFrame:
    """Per (type, full year, month name)."""
    keyed = _dt(crimes.select("primary_type", "crime_date"), month="month", full_year="year")
    return count_present_by(keyed, ["primary_type", "year", "month"], ["month"])


MONTHLY_TYPE_TREND_SQL = (
    f"SELECT primary_type, {S.full_year('crime_date')} AS year, {S.month_name('crime_date')} AS month, "
    f"count(*) AS n FROM crimes WHERE {S.has_date_time('crime_date')} GROUP BY 1, 2, 3")


def type_by_month_in_year(crimes: DataFrame, primary_type: str = "CRIMINAL DAMAGE",
                          year: str = DEFAULT_YEAR) -> DataFrame:
    """Monthly counts for one type within one year of the year column."""
    rows = where_equal(crimes, primary_type=primary_type, year=year).select("crime_date")
    return count_present_by(_dt(rows, month="month"), ["month"], ["month"])


TYPE_BY_MONTH_IN_YEAR_SQL = (
    f"SELECT {S.month_name('crime_date')} AS month, count(*) AS n FROM crimes "
    f"WHERE primary_type = 'CRIMINAL DAMAGE' AND year = '2014' AND {S.has_date_time('crime_date')} "
    "GROUP BY 1")


def block_by_month(crimes: DataFrame, block: str = DEFAULT_BLOCK) -> DataFrame:
    """Monthly counts for one block, year and month from the date-time match."""
    rows = where_equal(crimes, block=block).select("crime_date")
    return count_present_by(_dt(rows, month="month", full_year="year"), ["year", "month"], ["month"])


BLOCK_BY_MONTH_SQL = (
    f"SELECT {S.full_year('crime_date')} AS year, {S.month_name('crime_date')} AS month, count(*) AS n "
    f"FROM crimes WHERE block = '100XX W OHARE ST' AND {S.has_date_time('crime_date')} GROUP BY 1, 2")


def crimes_by_hour(crimes: DataFrame) -> DataFrame:
    """Per hour label (``9-10`` and ``09-10`` stay apart)."""
    keyed = _dt(crimes.select("crime_date"), hour_bucket="hour_bucket")
    return count_present_by(keyed, ["hour_bucket"], ["hour_bucket"])


CRIMES_BY_HOUR_SQL = (f"SELECT {S.hour_bucket('crime_date')} AS hour_bucket, count(*) AS n FROM crimes "
                      f"WHERE {S.hour_bucket('crime_date')} IS NOT NULL GROUP BY 1")


def type_by_hour(crimes: DataFrame, primary_type: str = "MOTOR VEHICLE THEFT") -> DataFrame:
    """Per hour label for one incident type."""
    return crimes_by_hour(where_equal(crimes, primary_type=primary_type))


TYPE_BY_HOUR_SQL = (f"SELECT {S.hour_bucket('crime_date')} AS hour_bucket, count(*) AS n FROM crimes "
                    f"WHERE primary_type = 'MOTOR VEHICLE THEFT' AND {S.hour_bucket('crime_date')} IS NOT NULL "
                    "GROUP BY 1")


def _with_weekday(df: DataFrame) -> DataFrame:
    return (dates.with_incident_day(df, "crime_date", "_day")
            .withColumn("weekday", dates.weekday_name(F.col("_day"))).drop("_day"))


def crimes_by_weekday(crimes: DataFrame) -> DataFrame:
    """Per weekday of the (leniently read) incident day."""
    keyed = _with_weekday(crimes.select("crime_date"))
    return count_present_by(keyed, ["weekday"], ["weekday"])


CRIMES_BY_WEEKDAY_SQL = (
    f"SELECT {S.weekday_name(S.incident_day('crime_date'))} AS weekday, count(*) AS n FROM crimes "
    f"WHERE {S.incident_day('crime_date')} IS NOT NULL GROUP BY 1")


def crimes_by_weekday_year(crimes: DataFrame) -> DataFrame:
    """Per weekday of the incident day and the year column as written."""
    keyed = _with_weekday(crimes.select("crime_date", "year"))
    return count_present_by(keyed, ["weekday", "year"], ["weekday"])


CRIMES_BY_WEEKDAY_YEAR_SQL = (
    f"SELECT {S.weekday_name(S.incident_day('crime_date'))} AS weekday, year, count(*) AS n FROM crimes "
    f"WHERE {S.incident_day('crime_date')} IS NOT NULL GROUP BY 1, 2")


def weekday_hour_matrix(crimes: DataFrame) -> DataFrame:
    """Per (weekday, hour label); rows lacking either drop out."""
    keyed = _dt(_with_weekday(crimes.select("crime_date")), hour_bucket="hour_bucket")
    return count_present_by(keyed, ["weekday", "hour_bucket"], ["weekday", "hour_bucket"])


WEEKDAY_HOUR_MATRIX_SQL = (
    f"SELECT {S.weekday_name(S.incident_day('crime_date'))} AS weekday, "
    f"{S.hour_bucket('crime_date')} AS hour_bucket, count(*) AS n FROM crimes "
    f"WHERE {S.incident_day('crime_date')} IS NOT NULL AND {S.hour_bucket('crime_date')} IS NOT NULL "
    "GROUP BY 1, 2")


# -- processing times --------------------------------------------------------
#
# Unusable rows (either date unreadable) carry a null ``days``; sum and count
# skip nulls, and groups without a usable row are dropped after aggregating.

def _with_days(crimes: DataFrame, *keep: str) -> DataFrame:
    return dates.with_processing_days(crimes.select(*keep, "crime_date", "last_update"),
                                      "crime_date", "last_update", "days").select(*keep, "days")


def processing_days_by_case(crimes: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Days from incident to last update, summed per case number, for one year."""
    rows = _with_days(where_equal(crimes, year=year), "case_number")
    return (rows.groupBy("case_number")
            .agg(F.sum(F.col("days").cast("bigint")).alias("days"), F.count("days").alias("_usable"))
            .filter(F.col("_usable") > 0).drop("_usable"))


_DAYS = S.days_between("crime_date", "last_update")
PROCESSING_DAYS_BY_CASE_SQL = (
    f"SELECT case_number, CAST(sum({_DAYS}) AS BIGINT) AS days FROM crimes "
    f"WHERE year = '2014' AND {_DAYS} IS NOT NULL GROUP BY case_number")


def avg_processing_days_by_type(crimes: DataFrame) -> DataFrame:
    """Truncated mean processing days per type, all years."""
    rows = _with_days(crimes, "primary_type")
    return (rows.groupBy("primary_type").agg(int_mean("days").alias("avg_days"), F.count("days").alias("_usable"))
            .filter(F.col("_usable") > 0).drop("_usable"))


AVG_PROCESSING_DAYS_BY_TYPE_SQL = (
    f"SELECT primary_type, CAST(trunc(sum({_DAYS}) / count({_DAYS})) AS BIGINT) AS avg_days FROM crimes "
    f"WHERE {_DAYS} IS NOT NULL GROUP BY primary_type")


def processing_days_by_year_type(crimes: DataFrame) -> DataFrame:
    """Usable rows, total and truncated mean processing days per (year, type)."""
    rows = _with_days(crimes, "year", "primary_type")
    return (rows.groupBy("year", "primary_type")
            .agg(F.count("days").alias("rows"),
                 F.sum(F.col("days").cast("bigint")).alias("total_days"),
                 int_mean("days").alias("avg_days"))
            .filter(F.col("rows") > 0))


PROCESSING_DAYS_BY_YEAR_TYPE_SQL = (
    f"SELECT year, primary_type, count(*) AS rows, CAST(sum({_DAYS}) AS BIGINT) AS total_days, "
    f"CAST(trunc(sum({_DAYS}) / count(*)) AS BIGINT) AS avg_days FROM crimes "
    f"WHERE {_DAYS} IS NOT NULL GROUP BY year, primary_type")


# -- rankings within groups --------------------------------------------------

def top_blocks_per_year(crimes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest blocks of each year, ranked 1..k.

    Blocks are counted per year first (partial aggregation absorbs a hot
    block), so the ranking window only sees one row per (year, block).
    """
    counts = count_by(crimes, "year", "block")
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("block").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("year", "rank", "block", "n")


TOP_BLOCKS_PER_YEAR_SQL = (
    "SELECT year, CAST(rank AS INTEGER) AS rank, block, n FROM ("
    "SELECT year, block, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, block ASC NULLS FIRST) "
    "AS rank FROM (SELECT year, block, count(*) AS n FROM crimes GROUP BY year, block)) WHERE rank <= 5")
