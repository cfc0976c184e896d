"""The services' own text files as lasting SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import fs
from blotter.functions.sql import sql_string
from blotter.sources.inputs import read_table

SOURCES = ["crimes", "movies", "movie_users", "movie_ratings", "books", "book_users", "book_ratings"]


def declare_tables(spark: SparkSession, folder: str, database: str) -> list[str]:
    """Make every table stored in ``folder`` known to SQL as ``database.name``, and return these names.

    A catalog that outlasts the session (a cluster's metastore) keeps the names, and
    :func:`load_source_files` has entered them there.  Where the catalog lives in the
    session only, a later session calls this first.  The tables lie where they are;
    a name that exists is pointed at them, and no file is touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name in fs.list_names(spark, folder):
        if not fs.exists(spark, f"{folder}/{name}/_SUCCESS"):
            continue
        table, location = f"`{database}`.`{name}`", sql_string(f"{folder}/{name}")
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {location}")
        names.append(f"{database}.{name}")
    return names


def measures(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, n, filled, characters)``: rows, values that aren't null, and the characters of these as text."""
    lengths = [F.char_length(F.col(f"`{c}`").cast("string")) for c in table.columns]
    filled = sum((length.isNotNull().cast("long") for length in lengths), F.lit(0).cast("long"))
    characters = sum((F.coalesce(length, F.lit(0)).cast("long") for length in lengths), F.lit(0).cast("long"))
    return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled"),
                     F.coalesce(F.sum(characters), F.lit(0)).alias("characters"))


def load_source_files(spark: SparkSession, files: str, out_dir: str, database: str = "sources",
                      line_breaks: bool = True) -> DataFrame:
    """Load the incident, movie and book files in ``files`` into SQL tables and report what each holds.

    The files are named as in :mod:`blotter.sources.inputs`.  Empty fields become null;
    everything else stays as written.  The tables are stored in ``out_dir`` and can be
    queried as ``database.crimes`` and so on, in this session and later ones (see :func:`declare_tables`).

    With ``line_breaks`` quoted fields may hold these, and each file is read by one
    task; turn it off for very large files without them.
    """
    for name in SOURCES:
        read_table(spark, files, name, line_breaks=line_breaks).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    declare_tables(spark, out_dir, database)
    reports = [measures(spark.table(f"{database}.{name}"), name) for name in SOURCES]
    result = reports[0]
    for report in reports[1:]:
        result = result.union(report)
    return result
