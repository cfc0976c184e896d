import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["crimes", "crime_lines", "movies", "movie_users", "movie_ratings",
          "books", "book_users", "book_ratings", "access_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("blotter-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="blotter-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, (list, tuple)):
        return tuple(_norm_value(y) for y in x)
    if x is None or isinstance(x, (int, str)):
        return x
    return str(x)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(df, con, sql):
    got = normalize(tuple(r) for r in df.collect())
    expected = normalize(con.execute(sql).fetchall())
    missing = [r for r in expected if r not in got][:5]
    extra = [r for r in got if r not in expected][:5]
    assert got == expected, f"missing {missing} extra {extra}"
