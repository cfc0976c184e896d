"""Movie and book ratings: counts, means and rankings.

Ratings are skewed: a few movies and users carry a large share of all rows.
Each analysis therefore reduces ratings to one row per join key (count and
sum) *before* joining them to a catalog or user table, so the join sees one
row per movie or user however hot it is, and the means are recombined
exactly from the sums.  Spark chooses broadcast or sort-merge for the join
from the measured size of each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.aggregate import count_by, count_non_null_by, having, latest_by_key, top_k
from blotter.sources.tables import ORDER_COLUMN
from blotter.sources.text import regex_fields

# Field pattern of a '::'-delimited catalog line whose fields may not contain ':'.
NO_COLON_CATALOG_PATTERN = r"^([^:]*)::([^:]*)::([^:]*)$"


def current_movies(movies: DataFrame) -> DataFrame:
    """One row per movie id: the last row of that id in table order.

    ``movies`` must carry the table order column taken at the scan.
    """
    return latest_by_key(movies, ["movie_id"], [ORDER_COLUMN], ["title", "genres"])


def _rating_totals(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n_ratings"),
                                    F.sum(F.col("rating").cast("bigint")).alias("rating_sum"))


def users_by_gender(users: DataFrame) -> DataFrame:
    """Raters per gender as written; the null group is present with 0."""
    return count_non_null_by(users, "gender", "gender")


USERS_BY_GENDER_SQL = "SELECT gender, count(gender) AS n FROM movie_users GROUP BY gender"


def movies_with_multiple_ratings(ratings: DataFrame, more_than: int = 1) -> DataFrame:
    """Movie ids with more than ``more_than`` rating rows (users not deduplicated)."""
    return having(count_by(ratings, "movie_id"), F.col("n") > more_than)


MOVIES_WITH_MULTIPLE_RATINGS_SQL = ("SELECT movie_id, count(*) AS n FROM movie_ratings "
                                    "GROUP BY movie_id HAVING count(*) > 1")


def _top_titles(catalog: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    totals = _rating_totals(ratings, "movie_id")
    joined = totals.join(catalog.select("movie_id", "title"), "movie_id", "inner")
    per_title = joined.groupBy("title").agg(
        (F.sum("rating_sum").cast("double") / F.sum("n_ratings")).alias("avg_rating"))
    return top_k(per_title, "avg_rating", ["title"], k)


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` titles with the highest mean rating; namesake movies merge by title."""
    return _top_titles(current_movies(movies), ratings, k)


_CURRENT_MOVIES_SQL = """
current_movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM movies)) WHERE rn = 1)"""

TOP_RATED_MOVIES_SQL = f"""
WITH {_CURRENT_MOVIES_SQL}
SELECT title, avg(rating) AS avg_rating
FROM movie_ratings r JOIN current_movies m USING (movie_id)
GROUP BY title ORDER BY avg_rating DESC, title ASC NULLS FIRST LIMIT 25
"""


def catalog_lines(movies: DataFrame) -> DataFrame:
    """The catalog rendered as ``movie_id::title::genres`` lines, keeping the table order."""
    line = F.concat_ws("::", F.col("movie_id").cast("string"), "title", "genres")
    return movies.select(line.alias("line"), ORDER_COLUMN)


def top_rated_movies_regex(movies: DataFrame, ratings: DataFrame, k: int = 25) -> DataFrame:
    """As :func:`top_rated_movies`, with the catalog read back through a field pattern that
    admits no ``:``, so titles or genres holding a colon never take part."""
    parsed = regex_fields(catalog_lines(movies), "line", NO_COLON_CATALOG_PATTERN,
                          ["movie_id", "title", "genres"], keep=(ORDER_COLUMN,))
    parsed = parsed.withColumn("movie_id", F.col("movie_id").cast("bigint"))
    return _top_titles(current_movies(parsed), ratings, k)


TOP_RATED_MOVIES_REGEX_SQL = f"""
WITH {_CURRENT_MOVIES_SQL.replace("FROM movies", "FROM movies WHERE NOT contains(title, ':') AND NOT contains(genres, ':')")}
SELECT title, avg(rating) AS avg_rating
FROM movie_ratings r JOIN current_movies m USING (movie_id)
GROUP BY title ORDER BY avg_rating DESC, title ASC NULLS FIRST LIMIT 25
"""


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalog movie with its number of rating rows and mean rating (null when unrated)."""
    totals = _rating_totals(ratings, "movie_id")
    stats = current_movies(movies).select("movie_id", "title").join(totals, "movie_id", "left")
    return stats.select(
        "movie_id", "title",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.col("rating_sum").cast("double") / F.col("n_ratings")).alias("avg_rating"))


MOVIE_RATING_STATS_SQL = f"""
WITH {_CURRENT_MOVIES_SQL}
SELECT m.movie_id, m.title, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM current_movies m LEFT JOIN movie_ratings r USING (movie_id)
GROUP BY m.movie_id, m.title
"""


def rating_counts_by_gender(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows and mean rating per rater gender; ratings by unknown users drop out."""
    totals = _rating_totals(ratings, "user_id")
    joined = totals.join(users.select("user_id", "gender"), "user_id", "inner")
    return joined.groupBy("gender").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("rating_sum").cast("double") / F.sum("n_ratings")).alias("avg_rating"))


RATING_COUNTS_BY_GENDER_SQL = """
SELECT u.gender, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM movie_ratings r JOIN movie_users u USING (user_id)
GROUP BY u.gender
"""


def book_rating_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalog book with all ratings counted and the mean of explicit (above 0) ones."""
    explicit = F.col("rating") > 0
    totals = ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.when(explicit, 1)).alias("n_explicit"),
        F.sum(F.when(explicit, F.col("rating").cast("bigint"))).alias("explicit_sum"))
    stats = books.select("book_id").join(totals, "book_id", "left")
    return stats.select(
        "book_id",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_explicit", F.lit(0)).cast("bigint").alias("n_explicit"),
        (F.col("explicit_sum").cast("double") / F.col("n_explicit")).alias("avg_explicit"))


BOOK_RATING_STATS_SQL = """
SELECT b.book_id, count(r.rating) AS n_ratings, count(r.rating) FILTER (WHERE r.rating > 0) AS n_explicit,
       avg(r.rating) FILTER (WHERE r.rating > 0) AS avg_explicit
FROM books b LEFT JOIN book_ratings r USING (book_id)
GROUP BY b.book_id
"""
