"""Report writers on top of Spark's CSV and text sinks.

Spark's CSV writer trims white space and escapes quotes with a backslash by
default; the writers here set those options explicitly so that a value
comes back exactly as it went out.  A null is written as ``\\N`` and an empty
text as ``""``, so the two stay distinct when the report is read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import fs
from blotter.functions.sql import sql_string

_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "quote": '"', "escape": '"', "nullValue": "\\N"}


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tab-separated part files with no header; fails if the path exists unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**_EXACT).option("sep", "\t").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_EXACT).option("sep", "\t").csv(path)


def write_excel_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Comma-separated files in which a quote inside a quoted value is doubled."""
    df.write.mode(mode).options(**_EXACT).option("header", header).csv(path)


def read_excel_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    return spark.read.schema(schema).options(**_EXACT).option("header", header).csv(path)


def single_ordered(df: DataFrame, *order) -> DataFrame:
    """All rows in one partition, sorted: the shape of a one-file report.

    Only the finished result is moved to one task; everything before it
    (scans, partial and final aggregates) stays parallel.  Use it for
    results whose size is bounded by their keys, never for raw rows.
    """
    one = df.repartition(1)
    return one.sortWithinPartitions(*order) if order else one


def write_single_file(df: DataFrame, path: str, *order, style: str = "tsv",
                      mode: str = "errorifexists") -> None:
    """Write one file, optionally ordered.

    ``style="tsv"`` writes tab-separated fields; ``style="pairs"`` expects
    two columns and writes ``(key,value)`` lines.
    """
    shaped = single_ordered(df, *order)
    if style == "pairs":
        key, value = shaped.columns
        lines = shaped.select(F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","),
                                       F.col(value).cast("string"), F.lit(")")).alias("value"))
        lines.write.mode(mode).text(path)
    else:
        write_tsv(shaped, path, mode)


def overwrite_directory(spark: SparkSession, df: DataFrame, path: str,
                        sep: str = "\u0001", null_text: str = "\\N") -> str | None:
    """Replace folder ``path`` by one that holds the rows of ``df`` and nothing else.

    Fields are split by Ctrl-A and nulls written ``\\N``, through SQL ``INSERT
    OVERWRITE DIRECTORY`` into a new folder beside ``path``, which takes its name once
    it is complete.  A folder that had the name before is kept: it is renamed to
    ``<path>.replaced-<token>``, which is returned, for its owner to remove.
    """
    path, token = path.rstrip("/"), uuid.uuid4().hex[:12]
    new, old = f"{path}.new-{token}", f"{path}.replaced-{token}"
    view = f"_blotter_export_{token}"
    df.createOrReplaceTempView(view)
    sep_sql = "".join(c if c.isalnum() else f"\\u{ord(c):04x}" for c in sep)
    null_sql = null_text.replace("\\", "\\\\")
    spark.sql(f"INSERT OVERWRITE DIRECTORY {sql_string(new)} USING csv "
              f"OPTIONS ('sep' '{sep_sql}', 'nullValue' '{null_sql}', 'quote' '', "
              f"'ignoreLeadingWhiteSpace' 'false', 'ignoreTrailingWhiteSpace' 'false') "
              f"SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    replaces = fs.exists(spark, path)
    if replaces:
        fs.rename(spark, path, old)
    fs.rename(spark, new, path)
    return old if replaces else None


def write_partitioned(df: DataFrame, path: str, partition_col: str, order_col: str, files: int,
                      mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, in about ``files`` files.

    Rows are range-partitioned on ``(partition_col, order_col)`` first, so
    each task holds a contiguous slice of one or two partition values and
    writes one or two files, instead of every task writing a small file
    into every partition folder.  A value that holds a third of the rows is
    spread over a third of the tasks.  Readers then skip whole folders when
    they filter on ``partition_col``.
    """
    (df.repartitionByRange(files, F.col(partition_col), F.col(order_col))
     .write.mode(mode).partitionBy(partition_col).parquet(path))
