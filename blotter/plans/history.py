"""How incidents changed from the export through the later extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_time_fields
from blotter.sources.crime_lines import good_rows, parse_crime_lines

EXPORT = "export"


def incident_history(crimes: DataFrame, lines: DataFrame) -> DataFrame:
    """``(id, version, primary_type, arrest, source, current)``: every change of an incident's type or arrest flag.

    An id's rows of the export come first, by their last update, then the good
    extract lines in order of arrival.  A row that changes neither field is no version.
    ``source`` is ``export`` or the name of the extract file, and ``current`` marks the
    last version, which the keyed incident table holds after the same extracts.

    Repeated rows are merged before they are put in order, so an id that is exported
    over and over doesn't weigh on the task that holds it.
    """
    exported = with_date_time_fields(crimes.select("id", "primary_type", "arrest", "last_update"), "last_update", moment="moment")
    exported = exported.select("id", F.lit(None).cast("string").alias("file_name"), F.col("moment").cast("long").alias("place"), "primary_type", "arrest")
    later = good_rows(parse_crime_lines(lines)).select("id", "file_name", F.col("line_no").alias("place"), "primary_type", "arrest")
    versions = exported.union(later).where("id is not null").distinct()
    by_age = Window.partitionBy("id").orderBy(*[F.asc_nulls_first(c) for c in ("file_name", "place", "primary_type", "arrest")])
    state = F.struct("primary_type", "arrest")
    # The row before is compared as a whole: two nulls are equal, and the first row has none before it.
    changed = versions.withColumn("before", F.lag(state).over(by_age)).where(~F.col("before").eqNullSafe(state))
    return changed.select("id", F.row_number().over(by_age).alias("version"), "primary_type", "arrest",
                          F.coalesce("file_name", F.lit(EXPORT)).alias("source"), F.lead("id").over(by_age).isNull().alias("current"))
