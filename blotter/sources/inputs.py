"""A job's tables, held as Parquet or as the delimited text files that they come in.

In a tables folder, ``<name>.parquet`` is read if it exists.  Otherwise the text
form is: ``crimes.csv`` (comma-separated, no header), ``movies.dat``,
``movie_users.dat`` and ``movie_ratings.dat`` (fields split by ``::``),
``books.csv``, ``book_users.csv`` and ``book_ratings.csv`` (split by ``;``, with a
header), and ``access_log.log`` (lines).  Each may be a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs
from blotter.sources import tables
from blotter.sources.text import read_crimes, read_delimited, read_semicolon_csv


def _text_form(spark: SparkSession, folder: str, name: str, line_breaks: bool) -> DataFrame:
    if name == "crimes":
        return read_crimes(spark, f"{folder}/crimes.csv", line_breaks=line_breaks)
    if name == "access_log":
        return spark.read.text(f"{folder}/access_log.log").withColumnRenamed("value", "line")
    if name.startswith("movie"):
        return read_delimited(spark, f"{folder}/{name}.dat", tables.TABLE_SCHEMAS[name])
    return read_semicolon_csv(spark, f"{folder}/{name}.csv", tables.TABLE_SCHEMAS[name], line_breaks=line_breaks)


def read_table(spark: SparkSession, tables_dir: str, name: str, *, with_order: bool = False,
               line_breaks: bool = False) -> DataFrame:
    """Read one table by name, as :func:`blotter.sources.tables.read_table` does, from either form.

    With ``line_breaks`` quoted fields of text files may hold these; each file is then read by one task.
    """
    folder = tables_dir.rstrip("/")
    if name == "crime_lines" or fs.exists(spark, tables.table_path(folder, name)):
        return tables.read_table(spark, folder, name, with_order=with_order)
    df = _text_form(spark, folder, name, line_breaks)
    if with_order:  # text has no row numbers: the place of its split in the file, then the row's place in the split
        df = df.withColumn(tables.ORDER_COLUMN, F.struct(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row")))
    return df
