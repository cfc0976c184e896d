"""Readers for delimited text, regex-structured lines and web access logs.

These cover the raw file shapes the analyses were first written against:
comma-separated incident exports, ``::``-delimited ratings files,
``;``-delimited book files with a header, web server logs and a headed
feature matrix.  All of them are Spark's own CSV and text sources, so files
are split across tasks and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.sql import sql_string
from blotter.functions.text import client_address, double_or_zero
from blotter.sources.tables import CRIMES_SCHEMA


# The incident export format: comma-separated, fields with a comma or quote
# quoted with the quote doubled, an empty field for null, no header.
INCIDENT_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "header": "false"}


def read_crimes(spark: SparkSession, path: str, header: bool = False, line_breaks: bool = False) -> DataFrame:
    """Comma-separated incident files into the 21 string columns.

    Quoted fields may hold commas; a doubled quote inside quotes is one
    quote.  An empty field is null.  Short lines are padded with nulls.
    With ``line_breaks`` quoted fields may also hold these, and each file is read by one task.
    """
    return (spark.read.schema(CRIMES_SCHEMA).options(**INCIDENT_CSV_OPTIONS)
            .option("header", header).option("multiLine", line_breaks).option("mode", "PERMISSIVE").csv(path))


def write_crimes(df: DataFrame, path: str, mode: str = "errorifexists", null_text: str = "") -> None:
    """Write incident rows in the export format that :func:`read_crimes` reads.

    A ``null_text`` other than the empty field keeps nulls and empty texts apart.
    """
    (df.write.mode(mode).options(**{**INCIDENT_CSV_OPTIONS, "nullValue": null_text})
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def create_external_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                          fmt: str = "csv", **options: str) -> None:
    """Declare files as an SQL table where they lie, so ``spark.sql`` can query them.

    The table is a session view over the files (``CREATE TEMPORARY VIEW ...
    USING``): nothing is copied, nothing is registered in a metastore, and
    replacing or dropping it never touches the files.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in {**options, "path": path}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({columns}) USING {fmt} OPTIONS ({opts})")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::") -> DataFrame:
    """Text split on a (possibly multi-character) delimiter, no header, no quoting."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").csv(path)


def regex_fields(lines: DataFrame, column: str, pattern: str, columns: list[str],
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One column per capture group of ``pattern``; lines the pattern does not match are skipped.

    Columns named in ``keep`` are carried along unchanged.
    """
    line = F.col(column)
    return (lines.filter(line.rlike(pattern))
            .select(*[F.regexp_extract(line, pattern, i + 1).alias(name)
                      for i, name in enumerate(columns)], *keep))


def read_regex(spark: SparkSession, path: str, pattern: str, columns: list[str]) -> DataFrame:
    """Text files read line by line through a field pattern (see :func:`regex_fields`)."""
    return regex_fields(spark.read.text(path), "value", pattern, columns)


def read_semicolon_csv(spark: SparkSession, path: str, schema: T.StructType,
                       encoding: str = "UTF-8", escape: str = '"', line_breaks: bool = False) -> DataFrame:
    """``;``-delimited, quoted files with a header line, such as book catalogs.

    ``escape`` stands before a quote inside a quoted field: another quote, or a backslash.
    With ``line_breaks`` quoted fields may hold these, and each file is read by one task.
    """
    return (spark.read.schema(schema).option("sep", ";").option("header", True).option("multiLine", line_breaks)
            .option("quote", '"').option("escape", escape).option("encoding", encoding).csv(path))


def access_log_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Split log lines at the first ``-``: the client address and the rest of the line."""
    line = F.col(column)
    return lines.select(client_address(line).alias("ip_address"),
                        F.expr(f"substr(`{column}`, instr(`{column}`, '-') + 1)").alias("message"))


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Web server log text files into ``(ip_address, message)``."""
    return access_log_fields(spark.read.text(path).withColumnRenamed("value", "line"))


def read_feature_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV whose first column is a label and the rest numeric features.

    Returns ``(label, features)``; a feature that does not parse is 0.
    """
    raw = spark.read.option("header", True).csv(path)
    label, *features = raw.columns
    return raw.select(F.col(f"`{label}`").alias("label"),
                      F.array(*[double_or_zero(F.col(f"`{c}`")) for c in features]).alias("features"))
