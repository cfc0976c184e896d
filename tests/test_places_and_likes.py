"""Analyses that relate incidents or users to each other, against SQL and plain Python."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from blotter.plans import likes, spatial, surges
from blotter.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("analysis, tables, sql", [
    (spatial.near_repeat_burglaries, ["crimes"], spatial.NEAR_REPEAT_BURGLARIES_SQL),
    (spatial.crime_hotspots, ["crimes"], spatial.CRIME_HOTSPOTS_SQL),
    (surges.crime_surges, ["crimes"], surges.CRIME_SURGES_SQL),
    (likes.similar_movies, ["movies", "movie_ratings"], likes.SIMILAR_MOVIES_SQL),
    (likes.movie_recommendations, ["movies", "movie_ratings"], likes.MOVIE_RECOMMENDATIONS_SQL),
])
def test_results_equal_sql(spark, scale, analysis, tables, sql):
    folder = f"{data_root()}/{scale}"
    assert_same_rows(analysis(*[read_table(spark, folder, t) for t in tables]), duck_over(folder), sql)


def test_near_repeats_of_ids_with_several_places(spark):
    """Made-up incidents on a coarse grid, so that many lie exactly at the limits; some ids moved."""
    rng, start = random.Random(1), date(2014, 1, 1)
    rows = [(f"i{rng.randrange(90)}", start + timedelta(days=rng.randrange(0, 200, 7)), 660.0 * rng.randrange(-6, 6), 660.0 * rng.randrange(6))
            for _ in range(150)]
    rows += [(f"hot{i}", start, 0.0, 0.0) for i in range(300)] + rows[:40]
    followers, gaps = defaultdict(set), defaultdict(list)
    for a, day, x, y in set(rows):
        for b, later, u, v in set(rows):
            gap = (later - day).days
            if a != b and 0 <= gap <= 28 and (x - u) ** 2 + (y - v) ** 2 <= 1320 ** 2:
                followers[a].add(b)
                gaps[a].append(gap)
    found = spatial.near_repeats(spark.createDataFrame(rows, "id string, day date, x double, y double")).collect()
    assert {r.id: (r.followers, r.days_to_next) for r in found} == {a: (len(followers[a]), min(gaps[a], default=None)) for a, *_ in rows}
    assert len(found) == len({a for a, *_ in rows})


def test_hotspots_of_few_or_equal_cells_and_of_doubled_rows(spark, sf01):
    def found(rows):
        return {tuple(r) for r in spatial.crime_hotspots(spark.createDataFrame(rows, "x_coordinate string, y_coordinate string")).collect()}

    assert found([]) == set()
    assert found([("1", "-1"), ("2639.9", "-2640"), ("1e3", "5"), (None, "5"), ("+5", "5"), ("5\n", "5")]) == {(0, -1, 2, None)}
    assert {z for *_, z in found([("1", "1"), ("99999", "1")])} == {None}
    crimes = read_table(spark, sf01, "crimes")
    once, twice = ({(r.cell_x, r.cell_y): r.z for r in spatial.crime_hotspots(c).collect()} for c in (crimes, crimes.union(crimes)))
    assert once == twice


def test_similar_movies_of_heavy_users(spark, monkeypatch):
    """Made-up likes, with users that are dealt into many blocks, and movies of very different size."""
    monkeypatch.setattr(likes, "BLOCK", 7)
    rng = random.Random(3)
    liked = {(u, m) for u in range(80) for m in range(60) if rng.random() < (0.9 if u < 4 else 2 / (m + 2))}
    fans = defaultdict(set)
    for user, movie in liked:
        fans[movie].add(user)
    expected = []
    for a in fans:
        best = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if a != b and fans[a] & fans[b])[:3]
        expected += [(a, rank, b, -s) for rank, (s, b) in enumerate(best, 1)]
    found = likes.similar_by_likes(spark.createDataFrame(sorted(liked), "user_id long, movie_id long"), 3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_likes_not_pairs_are_shuffled_to_count_them(spark):
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], "user_id long, movie_id long, n long")
    after_shuffles = likes._both(rows, 2)._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "count(1)" in after_shuffles and "explode(in_i" in after_shuffles and "explode(in_j" in after_shuffles


def test_scores_of_a_user_are_summed_and_ranked_after_one_shuffle(spark, sf01):
    found = likes.movie_recommendations(read_table(spark, sf01, "movies"), read_table(spark, sf01, "movie_ratings"))
    after_shuffles = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "sum(similarity" in after_shuffles and "Window" in after_shuffles and "Join" not in after_shuffles


def test_likes_with_nulls_repeats_and_later_ratings(spark):
    """Made-up ratings: user 2 changes their mind, user 3 also has a rating without a value."""
    movies = spark.createDataFrame([(1,), (2,), (3,), (3,)], "movie_id long")
    ratings = spark.createDataFrame([(1, 1, 5, 1), (1, 1, 5, 1), (1, 2, 4, 1), (None, 1, 5, 1), (None, 2, 5, 1), (2, 1, 5, 1), (2, 1, 1, 2),
                                     (3, 9, 5, 1), (3, 1, 5, 1), (3, None, 5, 1), (3, 2, None, 1), (3, 3, 5, 1)],
                                    "user_id long, movie_id long, rating int, rated_at long")
    assert sorted(map(tuple, likes.similar_movies(movies, ratings).collect())) == [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.5), (3, 1, 1, 0.5)]
    assert list(map(tuple, likes.movie_recommendations(movies, ratings).collect())) == [(1, 1, 3, 0.5)]
    assert likes.similar_movies(movies, ratings.where("rating > 5")).collect() == likes.movie_recommendations(movies, ratings.where("rating > 5")).collect() == []


def test_later_weeks_change_no_surge(spark, sf01):
    crimes = read_table(spark, sf01, "crimes")
    early = {tuple(r) for r in surges.crime_surges(crimes.where("year < '2008'")).where("week < '2007-06-01'").collect()}
    late = {tuple(r) for r in surges.crime_surges(crimes).where("week < '2007-06-01'").collect()}
    # A few incidents carry another year than their date; they are in one of the two tables only.
    assert len(early & late) > 0.9 * len(late)
