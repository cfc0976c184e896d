"""Keyed loads, the keyed table store and upserts."""

import pytest
from blotter.operators import keyed
from blotter.operators.keyed import (TableExistsError, committed_versions, read_keyed, single_row_per_key,
                                     upsert_keyed, write_keyed)
from blotter.plans import loads
from blotter.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_over

CASES = [
    ("crimes", False, loads.keyed_crimes, loads.KEYED_CRIMES_SQL),
    ("movies", True, loads.keyed_movies, loads.KEYED_MOVIES_SQL),
    ("movie_users", True, loads.keyed_movie_users, loads.KEYED_MOVIE_USERS_SQL),
    ("movie_ratings", False, loads.keyed_movie_ratings, loads.KEYED_MOVIE_RATINGS_SQL),
    ("books", True, loads.keyed_books, loads.KEYED_BOOKS_SQL),
    ("book_users", True, loads.keyed_book_users, loads.KEYED_BOOK_USERS_SQL),
    ("book_ratings", False, loads.keyed_book_ratings, loads.KEYED_BOOK_RATINGS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,ordered,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_keyed_load_matches_sql(spark, table, ordered, fn, sql, which):
    tables = f"{data_root()}/{which}"
    assert_same_rows(fn(read_table(spark, tables, table, with_order=ordered)), duck_over(tables), sql)


def test_write_keyed_fails_when_table_exists(spark, scratch, sf01):
    keyed = loads.keyed_book_ratings(read_table(spark, sf01, "book_ratings"))
    write_keyed(spark, keyed, f"{scratch}/t")
    with pytest.raises(TableExistsError):
        write_keyed(spark, keyed, f"{scratch}/t")
    table = read_keyed(spark, f"{scratch}/t")
    assert single_row_per_key(table, ["row_key"])


def test_table_order_spans_files(spark, scratch):
    # Two files of one table; table order is file path order, then row order.
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = f"{scratch}/movies.parquet"
    os.makedirs(folder)
    schema = pa.schema([("movie_id", pa.int64()), ("title", pa.string()), ("genres", pa.string())])
    pq.write_table(pa.table({"movie_id": [1, 2, 1], "title": ["Old (1990)", "Other (1991)", "Mid (1990)"],
                             "genres": ["Drama", "Comedy", "Drama"]}, schema=schema), f"{folder}/part-0.parquet")
    pq.write_table(pa.table({"movie_id": [1], "title": ["New (1990)"], "genres": ["Drama|Comedy"]},
                            schema=schema), f"{folder}/part-1.parquet")
    movies = read_table(spark, scratch, "movies", with_order=True)
    got = {r["movie_id"]: r["title"] for r in loads.keyed_movies(movies.repartition(3)).collect()}
    assert got == {1: "New (1990)", 2: "Other (1991)"}


def test_upsert_replaces_adds_keeps_and_is_idempotent(spark, scratch):
    base = spark.createDataFrame([("1", "THEFT", "2014"), ("2", "ARSON", "2013")], "id string, primary_type string, year string")
    updates = spark.createDataFrame([("2", "HOMICIDE", "2013"), ("3", "THEFT", None)], "id string, primary_type string, year string")
    write_keyed(spark, base, f"{scratch}/k")
    upsert_keyed(spark, updates, f"{scratch}/k", ["id"])
    once = sorted(tuple(r) for r in read_keyed(spark, f"{scratch}/k").collect())
    upsert_keyed(spark, updates, f"{scratch}/k", ["id"])
    twice = sorted(tuple(r) for r in read_keyed(spark, f"{scratch}/k").collect())
    assert once == twice == [("1", "THEFT", "2014"), ("2", "HOMICIDE", "2013"), ("3", "THEFT", None)]
    assert [n for n, _ in committed_versions(spark, f"{scratch}/k")] == [1, 2, 3]


def test_unfinished_version_is_never_read(spark, scratch):
    base = spark.createDataFrame([("1", "THEFT", "2014")], "id string, primary_type string, year string")
    write_keyed(spark, base, f"{scratch}/k")
    # A version folder without _SUCCESS stands for a write that died half-way.
    spark.createDataFrame([("9", "X", "1")], base.schema).write.parquet(f"{scratch}/k/version=00000002-dead/_temporary/x")
    assert [tuple(r) for r in read_keyed(spark, f"{scratch}/k").collect()] == [("1", "THEFT", "2014")]


def test_write_keyed_reduces_to_one_row_per_key(spark, scratch):
    rows = spark.createDataFrame([("1", 5, "old"), ("1", 9, "new"), ("2", 1, "only")], "id string, t int, v string")
    write_keyed(spark, rows, f"{scratch}/k", keys=["id"], order_by=["t"], values=["v"])
    assert sorted(tuple(r) for r in read_keyed(spark, f"{scratch}/k").collect()) == [("1", "new"), ("2", "only")]


def test_empty_upsert_keeps_the_current_version(spark, scratch):
    base = spark.createDataFrame([("1", "THEFT", "2014")], "id string, primary_type string, year string")
    first = write_keyed(spark, base, f"{scratch}/k")
    assert upsert_keyed(spark, base.limit(0), f"{scratch}/k", ["id"]) == first
    assert [n for n, _ in committed_versions(spark, f"{scratch}/k")] == [1]


def test_upserts_write_their_own_rows_until_changes_pile_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_CHANGES", 3)
    schema = "id string, v long"
    expected = {None: 0, **{str(i): 0 for i in range(100)}}
    write_keyed(spark, spark.createDataFrame(list(expected.items()), schema), f"{scratch}/k")
    for n in range(1, 5):
        changed = {None: n, str(n): n, f"new{n}": n}
        expected |= changed
        path = upsert_keyed(spark, spark.createDataFrame(list(changed.items()), schema), f"{scratch}/k", ["id"])
        assert spark.read.parquet(path).count() == (len(expected) if n == 3 else 3)
        assert {r["id"]: r["v"] for r in read_keyed(spark, f"{scratch}/k").collect()} == expected


def test_a_later_stored_row_stays(spark, scratch):
    schema = "id string, v string, at int"
    write_keyed(spark, spark.createDataFrame([("1", "stored", 5), ("2", "stored", None)], schema), f"{scratch}/k")
    for rows in ([("1", "early", 4), ("2", "new", 1)], [("2", "newer", 3)], [("2", "late arrival", 2)]):
        upsert_keyed(spark, spark.createDataFrame(rows, schema), f"{scratch}/k", ["id"], order_by=["at"])
    assert sorted(tuple(r) for r in read_keyed(spark, f"{scratch}/k").collect()) == [("1", "stored", 5), ("2", "newer", 3)]
