"""The project's tables, kept raw as the jobs receive them, and how to read them.

Each table is a Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Readers return lazy DataFrames: Spark prunes the columns a job
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 columns of an incident export, in file order.
CRIME_COLUMNS = [
    "id", "case_number", "crime_date", "block", "iucr", "primary_type",
    "description", "location_desc", "arrest", "domestic", "beat", "district",
    "ward", "community", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "last_update", "latitude", "longitude",
]
CRIMES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CRIME_COLUMNS])

CRIME_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
ACCESS_LOG_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

TABLE_SCHEMAS = {
    "crimes": CRIMES_SCHEMA,
    "crime_lines": CRIME_LINES_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "movies": T.StructType([T.StructField("movie_id", T.LongType()),
                            T.StructField("title", T.StringType()),
                            T.StructField("genres", T.StringType())]),
    "movie_users": T.StructType([T.StructField("user_id", T.LongType()),
                                 T.StructField("gender", T.StringType()),
                                 T.StructField("age", T.IntegerType()),
                                 T.StructField("occupation", T.IntegerType()),
                                 T.StructField("zipcode", T.StringType())]),
    "movie_ratings": T.StructType([T.StructField("user_id", T.LongType()),
                                   T.StructField("movie_id", T.LongType()),
                                   T.StructField("rating", T.IntegerType()),
                                   T.StructField("rated_at", T.LongType())]),
    "books": T.StructType([T.StructField(c, T.StringType()) for c in (
        "book_id", "title", "author", "publication_year", "publisher",
        "image_url_s", "image_url_m", "image_url_l")]),
    "book_users": T.StructType([T.StructField("user_id", T.LongType()),
                                T.StructField("location", T.StringType()),
                                T.StructField("age", T.StringType())]),
    "book_ratings": T.StructType([T.StructField("user_id", T.LongType()),
                                  T.StructField("book_id", T.StringType()),
                                  T.StructField("rating", T.IntegerType())]),
}

ORDER_COLUMN = "_table_order"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *,
               with_order: bool = False) -> DataFrame:
    """Read one table by name.

    With ``with_order`` the result carries ``_table_order``, the row's place
    in the table (file path, then row index within the file), taken at the
    scan so that "the last row in table order" stays well defined after any
    shuffle.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    if with_order:
        df = df.withColumn(ORDER_COLUMN, F.struct(F.col("_metadata.file_path").alias("file"),
                                                  F.col("_metadata.row_index").alias("row")))
    return df
