"""Keyed loads: each source table reduced to one row per key and written as a keyed table.

"Last write wins" is decided by an explicit ordering, never by the order in
which Spark happens to see rows: the latest moment in ``last_update``, the
greatest ``rated_at``, or the row's place in its table (file path and row
index, captured at the scan).  The reduction is a ``max`` over a struct, an
ordinary aggregate with a map-side partial step, so a key repeated many
times costs no more than a key seen once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_time_fields
from blotter.operators.aggregate import latest_by_key
from blotter.plans import sql_parts as S
from blotter.sources.tables import ORDER_COLUMN


def keyed_crimes(crimes: DataFrame) -> DataFrame:
    """One row per incident id: type and year of its latest revision.

    The latest revision has the latest ``last_update`` moment (text without
    one sorts lowest); ties go to the greatest ``(primary_type, year)``.
    """
    staged = with_date_time_fields(crimes.select("id", "primary_type", "year", "last_update"),
                                   "last_update", moment="_moment")
    return latest_by_key(staged, ["id"], ["_moment", "primary_type", "year"], ["primary_type", "year"])


KEYED_CRIMES_SQL = f"""
SELECT id, primary_type, year FROM (
  SELECT id, primary_type, year,
         row_number() OVER (PARTITION BY id ORDER BY {S.moment_key('last_update')} DESC NULLS LAST,
                            primary_type DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM crimes) WHERE rn = 1
"""


def _last_in_table(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    return latest_by_key(df, [key], [ORDER_COLUMN], values).select(key, *values)


def keyed_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id, from its last row in table order."""
    return _last_in_table(movies, "movie_id", ["title", "genres"])


def keyed_movie_users(users: DataFrame) -> DataFrame:
    """One row per user id, from its last row in table order."""
    return _last_in_table(users, "user_id", ["gender", "age", "occupation", "zipcode"])


def keyed_books(books: DataFrame) -> DataFrame:
    """One row per book id, from its last row in table order; all text kept as written."""
    return _last_in_table(books, "book_id", ["title", "author", "publication_year", "publisher",
                                              "image_url_s", "image_url_m", "image_url_l"])


def keyed_book_users(users: DataFrame) -> DataFrame:
    """One row per user id, from its last row in table order; age stays text."""
    return _last_in_table(users, "user_id", ["location", "age"])


def _last_in_table_sql(table: str, key: str, values: list[str]) -> str:
    cols = ", ".join([key] + values)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY pos DESC) AS rn "
            f"FROM (SELECT *, row_number() OVER () AS pos FROM {table})) WHERE rn = 1")


KEYED_MOVIES_SQL = _last_in_table_sql("movies", "movie_id", ["title", "genres"])
KEYED_MOVIE_USERS_SQL = _last_in_table_sql("movie_users", "user_id",
                                           ["gender", "age", "occupation", "zipcode"])
KEYED_BOOKS_SQL = _last_in_table_sql("books", "book_id", ["title", "author", "publication_year", "publisher",
                                                          "image_url_s", "image_url_m", "image_url_l"])
KEYED_BOOK_USERS_SQL = _last_in_table_sql("book_users", "user_id", ["location", "age"])


def keyed_movie_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest rating, ties to the greater rating.

    ``row_key`` is the user id, one space, the movie id.
    """
    latest = latest_by_key(ratings, ["user_id", "movie_id"], ["rated_at", "rating"], ["rating", "rated_at"])
    row_key = F.concat_ws(" ", F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    return latest.select(row_key.alias("row_key"), "user_id", "movie_id", "rating", "rated_at")


KEYED_MOVIE_RATINGS_SQL = """
SELECT CAST(user_id AS VARCHAR) || ' ' || CAST(movie_id AS VARCHAR) AS row_key, user_id, movie_id, rating, rated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
      FROM movie_ratings) WHERE rn = 1
"""


def keyed_book_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, book id as written): the greatest rating; 0 ratings are kept."""
    best = ratings.groupBy("user_id", "book_id").agg(F.max("rating").alias("rating"))
    row_key = F.concat_ws(" ", F.col("user_id").cast("string"), F.col("book_id"))
    return best.select(row_key.alias("row_key"), "user_id", "book_id", "rating")


KEYED_BOOK_RATINGS_SQL = """
SELECT CAST(user_id AS VARCHAR) || ' ' || book_id AS row_key, user_id, book_id, max(rating) AS rating
FROM book_ratings GROUP BY user_id, book_id
"""
