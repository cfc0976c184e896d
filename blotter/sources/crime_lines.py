"""Raw incident extract lines parsed into incident rows, with bad lines set aside.

A line is comma-separated; a field may be enclosed in double quotes, a
doubled quote inside is one quote, and commas inside quotes do not split.
Every line lands in exactly one class:

* ``header``: the first field is exactly ``ID``;
* rejected ``empty``: nothing but white space;
* rejected ``short``: fewer than 21 fields;
* rejected ``no_id``: 21 or more fields but an empty first field;
* ``good``: anything else; fields past the 21st are ignored.

Parsing is Spark's own CSV parser (``from_csv``) applied to the line column,
so it runs inside the scan stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import CRIME_COLUMNS, CRIMES_SCHEMA

N_FIELDS = len(CRIME_COLUMNS)
# A quoted field without its doubled quotes: it opens at the start of the line or
# right after a comma and runs to the next quote or line end, without backtracking.
QUOTED_FIELD = r'(?:^|(?<=,))"[^"]*+(?:"|$)'
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def field_count(line) -> Column:
    """Number of fields: commas outside quoted fields, plus one."""
    line = F.col(line) if isinstance(line, str) else line
    bare = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def parse_crime_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every line.

    Returns ``file_name, line_no, line, kind, reason`` and the 21 incident
    columns (null unless ``kind`` is ``good``).  ``kind`` is ``header``,
    ``good`` or ``rejected``; ``reason`` is set for rejected lines.
    """
    parsed = F.from_csv(F.col("line"), CRIMES_SCHEMA.simpleString(), _CSV_OPTIONS)
    staged = lines.select("file_name", "line_no", "line", parsed.alias("f"),
                          field_count("line").alias("n_fields"))
    first = F.col("f.id")
    is_header = F.coalesce(first == "ID", F.lit(False))
    reason = (F.when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("n_fields") < N_FIELDS, F.lit("short"))
              .when(F.coalesce(first, F.lit("")) == "", F.lit("no_id")))
    # Kind and reason get their own projection, so the 21 field expressions
    # below read a column instead of each repeating the classification.
    classified = staged.withColumn("reason", reason).withColumn(
        "kind", F.when(is_header, F.lit("header")).when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("good")))
    good = F.col("kind") == "good"
    fields = [F.when(good, F.nullif(F.col(f"f.{c}"), F.lit(""))).alias(c) for c in CRIME_COLUMNS]
    return classified.select("file_name", "line_no", "line", "kind",
                             F.when(F.col("kind") == "rejected", F.col("reason")).alias("reason"), *fields)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Incident rows of the good lines, with their file name and line number."""
    return parsed.filter(F.col("kind") == "good").select("file_name", "line_no", *CRIME_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with the reason."""
    return parsed.filter(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def line_counts(parsed: DataFrame) -> DataFrame:
    """Lines per kind (``good``, ``rejected``, ``header``)."""
    return parsed.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def split_bad_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: incident rows of the good lines, and rejected lines with their reason.

    Header lines are in neither.  Both come from one parse of the lines.
    """
    parsed = parse_crime_lines(lines)
    return good_rows(parsed), rejected_rows(parsed)
