"""Ratings and web-log analyses against reference SQL and small made-up rows."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import ratings as R
from blotter.sources.tables import ORDER_COLUMN, read_table


def _tables(spark, tables):
    return {
        "movies": read_table(spark, tables, "movies", with_order=True),
        "ratings": read_table(spark, tables, "movie_ratings"),
        "users": read_table(spark, tables, "movie_users"),
        "books": read_table(spark, tables, "books"),
        "book_ratings": read_table(spark, tables, "book_ratings"),
        "log": read_table(spark, tables, "access_log"),
    }


def _movies(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "pos long, movie_id long, title string, genres string")
    return df.withColumn(ORDER_COLUMN, F.struct("pos"))


def test_small_catalog(spark):
    # Made-up catalog and ratings; movie 3 is a namesake of movie 1, movie 2 has a colon.
    movies = _movies(spark, [(1, "Harbor (1995)", "Drama"), (2, "Orbit: Part II (1999)", "Sci-Fi"),
                             (3, "Harbor (1995)", "Comedy"), (4, "Unseen (2000)", "Drama")])
    ratings = spark.createDataFrame([(1, 1, 5, 100), (2, 1, 4, 101), (1, 2, 5, 102), (3, 3, 1, 103),
                                     (2, 1, 2, 104), (3, 9, 5, 105)],
                                    "user_id long, movie_id long, rating int, rated_at long")
    users = spark.createDataFrame([(1, "F"), (2, "M"), (3, "M")], "user_id long, gender string")
    top = [(r["title"], r["avg_rating"]) for r in R.top_rated_movies(movies, ratings).collect()]
    assert top == [("Orbit: Part II (1999)", 5.0), ("Harbor (1995)", 3.0)]
    regex = [(r["title"], r["avg_rating"]) for r in R.top_rated_movies_regex(movies, ratings).collect()]
    assert regex == [("Harbor (1995)", 3.0)]
    multi = {r["movie_id"]: r["n"] for r in R.movies_with_multiple_ratings(ratings).collect()}
    assert multi == {1: 3}
    assert {r["gender"]: r["n"] for r in R.users_by_gender(users).collect()} == {"F": 1, "M": 2}
    stats = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in R.movie_rating_stats(movies, ratings).collect()}
    assert stats[4] == (0, None) and stats[1] == (3, 11 / 3)
