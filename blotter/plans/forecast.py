"""Forecast of yearly incident counts per community from a least-squares trend.

For each community the yearly counts over the table's whole year range
(a year with no incident counts as 0) are fitted with a straight line, and
the line is extended a few years past the last year.  A second fit that
leaves out the last year measures how well the trend predicts a year it has
not seen.  Both fits need only a few sums per community, so the whole forecast
is one grouped aggregate; no community-by-year grid is ever built and no row
leaves the executors.

An incident's year is certain when its year column agrees with its date.  Only
such incidents are fitted, so a mistyped year can't stretch the range; how many
others a community has is reported as ``left_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import with_incident_day
from blotter.session import work_dir

HORIZON = 3


def yearly_counts(crimes: DataFrame) -> DataFrame:
    """``(community, year, n)``; the year is null where column and date disagree.

    ``025`` is community 25; a community that is no whole number stays as written.
    """
    community = F.coalesce(F.col("community").try_cast("int").cast("string"), F.col("community"))
    dated = with_incident_day(crimes.select(community.alias("community"), F.col("year").try_cast("int").alias("said"), "crime_date"), "crime_date", "day")
    dated = dated.withColumn("year", F.year("day"))
    return (dated.select("community", F.when(F.col("said") == F.col("year"), F.col("year")).alias("year"))
            .groupBy("community", "year").agg(F.count(F.lit(1)).alias("n")))


def _line(years: int, total: Column, weighted: Column) -> tuple[Column, Column]:
    """Least-squares slope and value at the first of ``years`` years, from the sums of n and of n times the year's place."""
    m, sx = float(years), years * (years - 1) / 2.0
    spread = m * (m - 1) * m * (2 * m - 1) / 6.0 - sx * sx
    slope = (m * weighted - sx * total) / spread if spread else F.lit(0.0)
    return slope, (total - slope * sx) / m


def crime_rate_forecast(crimes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per community: a fitted trend and predicted counts for the ``horizon`` years after the last.

    Columns: ``community``, ``year``, ``predicted_n`` (never below 0), ``trend``
    (incidents per year), ``observed_mean``, ``backtest_error``: the absolute error of
    predicting the last observed year from a fit on the years before it (null with
    fewer than three years), and ``left_out``: incidents whose year is uncertain.
    No rows without any certain year.
    """
    # The yearly counts (communities x years, small) are checkpointed to the
    # shared folder once; the span and the fits read them instead of
    # scanning the incident table again.
    work_dir(crimes.sparkSession)
    counts = yearly_counts(crimes).checkpoint(eager=True)
    # The year range is two numbers from one aggregate row.
    span = counts.agg(F.min("year").alias("y0"), F.max("year").alias("y1")).first()
    y0, y1 = (span["y0"], span["y1"]) if span["y0"] is not None else (0, 0)
    place, n = F.col("year") - y0, F.col("n")
    zero = F.lit(0.0)
    sums = counts.groupBy("community").agg(
        F.coalesce(F.sum(F.when(place >= 0, n)).cast("double"), zero).alias("total"),
        F.coalesce(F.sum(place * n).cast("double"), zero).alias("weighted"),
        F.coalesce(F.sum(F.when(F.col("year") == y1, n)).cast("double"), zero).alias("last"),
        F.coalesce(F.sum(F.when(F.col("year").isNull(), n)), F.lit(0)).alias("left_out"))
    last_place = y1 - y0
    trend, first = _line(last_place + 1, F.col("total"), F.col("weighted"))
    error = F.lit(None).cast("double")
    if last_place >= 2:
        slope, start = _line(last_place, F.col("total") - F.col("last"), F.col("weighted") - last_place * F.col("last"))
        error = F.abs(F.greatest(zero, start + slope * last_place) - F.col("last"))
    ahead = sums.where(F.lit(span["y0"] is not None)).withColumn("year", F.explode(F.sequence(F.lit(y1 + 1), F.lit(y1 + horizon))))
    return ahead.select("community", "year", F.greatest(zero, first + trend * (F.col("year") - y0)).alias("predicted_n"),
                        trend.alias("trend"), (F.col("total") / (last_place + 1)).alias("observed_mean"),
                        error.alias("backtest_error"), "left_out")
