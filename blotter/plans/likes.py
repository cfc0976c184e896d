"""Movies liked by the same users, and recommendations from them."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.aggregate import latest_by_key
from blotter.session import work_dir

LIKED, NEIGHBOURS, RECOMMENDED = 4, 10, 10
#: A task counts about ``BLOCK * BLOCK`` pairs of likes.
BLOCK = 1000


def latest_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating)``: each user's latest rating of each movie of the catalog."""
    latest = latest_by_key(ratings.where("user_id is not null"), ["user_id", "movie_id"], ["rated_at"], ["rating"])
    return latest.join(movies.select("movie_id").distinct(), "movie_id", "left_semi").select("user_id", "movie_id", "rating")


def _both(likes: DataFrame, blocks: int) -> DataFrame:
    """``(a, n_a, b, n_b, both)``: users who like both movies of each pair that any user likes; each pair comes once.

    Movies are dealt into ``blocks``, and all likes of two blocks meet in one task, which
    counts their pairs where it makes them: the shuffle holds likes, not pairs.  A like
    goes only to those blocks in which its user has likes.  A join of the likes with
    themselves would deal them out by user as well, and the counts would need a shuffle.
    """
    placed = likes.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))
    others = placed.groupBy("user_id").agg(F.collect_set("block").alias("others"))
    met = placed.join(others, "user_id").withColumn("other", F.explode("others")).select(
        "user_id", "movie_id", "n", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    # By range and with spare partitions, each pair of blocks gets one of its own.
    users = met.repartitionByRange(blocks * (blocks + 1), "i", "j").groupBy("i", "j", "user_id").agg(
        *[F.collect_list(F.when(F.col("block") == F.col(side), F.struct("movie_id", "n"))).alias(f"in_{side}") for side in ("i", "j")])
    pairs = users.withColumn("a", F.explode("in_i")).withColumn("b", F.explode("in_j")).where("i < j or a.movie_id < b.movie_id")
    return pairs.groupBy("i", "j", F.col("a.movie_id").alias("a"), F.col("a.n").alias("n_a"), F.col("b.movie_id").alias("b"), F.col("b.n").alias("n_b")).agg(
        F.count(F.lit(1)).alias("both")).drop("i", "j")


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """``(movie_id, rank, similar_id, similarity)``: each movie's ``k`` best partners among the pairs."""
    alike = F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")),
                             F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id"))))
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_id")
    return (pairs.select(alike.alias("similarity"), ways.alias("way")).select("way.*", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("movie_id", "rank", "similar_id", "similarity"))


def similar_by_likes(likes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each movie's ``k`` most similar ones by the users of ``likes(user_id, movie_id)``, which holds no row twice.

    The similarity of two movies is the share of users who like both among those who
    like at least one.
    """
    work_dir(likes.sparkSession)
    sizes = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    sized = likes.join(sizes, "movie_id").checkpoint()
    users = sized.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = users.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0
    return _ranked(_both(sized, max(1, ceil(sqrt(pairs) / BLOCK))), k)


def similar_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each movie, the ten most liked by the same users; a rating of 4 or more is a like."""
    return similar_by_likes(latest_ratings(movies, ratings).where(F.col("rating") >= LIKED).drop("rating"))


def movie_recommendations(movies: DataFrame, ratings: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: up to ``k`` movies that the user hasn't rated.

    A movie scores the sum of its similarities to the movies the user likes that have it
    among their ten most similar ones.
    """
    work_dir(ratings.sparkSession)
    latest = latest_ratings(movies, ratings).checkpoint()
    likes = latest.where(F.col("rating") >= LIKED).drop("rating")
    near = similar_by_likes(likes).select("movie_id", "similar_id", "similarity")
    # All that concerns a user meets once: the scores' parts, and the movies that the user rated.
    parts = likes.join(near, "movie_id").select("user_id", F.col("similar_id").alias("movie_id"), "similarity")
    parts = parts.union(latest.select("user_id", "movie_id", F.lit(None).cast("double"))).repartition("user_id")
    scores = parts.groupBy("user_id", "movie_id").agg(
        F.round(F.sum("similarity"), 9).alias("score"), F.count_if(F.col("similarity").isNull()).alias("rated"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return (scores.where("rated = 0 and score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", "score"))


_SIMILAR = """
latest AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
  FROM movie_ratings WHERE movie_id IN (SELECT movie_id FROM movies) GROUP BY ALL),
likes AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4),
sizes AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (
  SELECT p.movie_id, similar_id, p.n / (s.n + t.n - p.n) AS similarity
  FROM pairs p JOIN sizes s ON p.movie_id = s.movie_id JOIN sizes t ON similar_id = t.movie_id),
similar_movies AS (
  SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)::INT AS rank, similar_id, similarity
  FROM alike QUALIFY rank <= 10)"""

SIMILAR_MOVIES_SQL = f"WITH {_SIMILAR} SELECT * FROM similar_movies"

MOVIE_RECOMMENDATIONS_SQL = f"""
WITH {_SIMILAR},
scores AS (
  SELECT user_id, similar_id AS movie_id, round(sum(similarity), 9) AS score
  FROM likes JOIN similar_movies USING (movie_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM scores ANTI JOIN latest USING (user_id, movie_id) WHERE score > 0 QUALIFY rank <= 10
"""
