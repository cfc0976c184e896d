"""Weeks in which a community has far more incidents than in its past year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import with_incident_day
from blotter.plans import sql_parts as S

#: The first week with a whole year before it, as the incidents begin in January 2001.
FIRST_WEEK, WEEKS = "2001-12-31", 52


def crime_surges(crimes: DataFrame, first_week: str = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """``(community, week, n, expected, surge)`` for every community and week with incidents, from ``first_week`` on.

    ``week`` is its Monday, and ``expected`` the community's mean over the ``weeks``
    before, in which weeks without incidents count as 0.  A surge exceeds that by more
    than three times the root of one more than the mean.  Only the weekly counts are put in order.
    """
    dated = with_incident_day(crimes.select("community", "crime_date"), "crime_date", "day")
    counts = dated.groupBy("community", F.trunc("day", "week").alias("week")).agg(F.count(F.lit(1)).alias("n"), F.count("day").alias("dated"))
    past = Window.partitionBy("community").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -7)
    expected = F.coalesce(F.sum("n").over(past), F.lit(0)) / weeks
    rows = counts.where("dated > 0").withColumn("expected", expected).where(F.col("week") >= F.lit(first_week).cast("date"))
    return rows.select("community", "week", "n", "expected", (F.col("n") > F.col("expected") + 3 * F.sqrt(F.col("expected") + 1)).alias("surge"))


CRIME_SURGES_SQL = f"""
WITH weekly AS (
  SELECT community, date_trunc('week', {S.incident_day('crime_date')})::DATE AS week, count(*) AS n FROM crimes GROUP BY ALL),
compared AS (
  SELECT a.community, a.week, a.n, coalesce(sum(b.n), 0) / 52 AS expected
  FROM weekly a LEFT JOIN weekly b ON a.community IS NOT DISTINCT FROM b.community AND date_diff('day', b.week, a.week) BETWEEN 7 AND 364
  WHERE a.week >= '2001-12-31' GROUP BY ALL)
SELECT *, n > expected + 3 * sqrt(expected + 1) AS surge FROM compared
"""
