"""The general operators on small made-up rows."""

import os

from pyspark.sql import functions as F

from blotter.functions.text import composite_key, double_or_zero, token, upper_text
from blotter.operators.aggregate import (bottom_k, count_non_null_by, having, int_mean_by, mean_by, pivot_counts,
                                         sort_by, sum_by, top_k, where_in, where_matches)
from blotter.sources.text import read_access_log


def _rows(spark):
    return spark.createDataFrame(
        [("A", "x", "-7"), ("A", "y", "0"), ("B", None, "3"), ("B", "x", "4"), (None, "z", "n/a"), ("C", "y", "1")],
        "k string, tag string, v string")


def test_filters(spark):
    df = _rows(spark)
    assert sorted(r["v"] for r in where_in(df, "k", ["A", "C"]).collect()) == ["-7", "0", "1"]
    assert sorted(r["v"] for r in where_matches(df, "v", r"^-?\d$").collect()) == ["-7", "0", "1", "3", "4"]
    counts = count_non_null_by(df, "k", "tag")
    assert sorted(tuple(r) for r in having(counts, F.col("n") > 1).collect()) == [("A", 2)]


def test_sums_and_means(spark):
    df = _rows(spark).withColumn("i", F.col("v").try_cast("int"))
    assert {r["k"]: r["s"] for r in sum_by(df, "k", "i", "s").collect()} == {"A": -7, "B": 7, None: None, "C": 1}
    # Truncation toward zero: -7 over 2 is -3, not -4.
    assert {r["k"]: r["m"] for r in int_mean_by(df, "k", "i", "m").collect()} == {"A": -3, "B": 3, None: None, "C": 1}
    assert {r["k"]: r["m"] for r in mean_by(df, "k", "v", "m").collect()} == {"A": -3.5, "B": 3.5, None: None, "C": 1.0}


def test_pivot_and_rankings(spark):
    long = spark.createDataFrame([("1", "ARSON", 2), ("1", "HOMICIDE", 1), ("2", "ARSON", 5)],
                                 "c string, t string, n long")
    wide = {r["c"]: tuple(r)[1:] for r in pivot_counts(long, "c", "t", ["ARSON", "HOMICIDE"], names=["a", "h"]).collect()}
    assert wide == {"1": (2, 1), "2": (5, 0)}
    counts = spark.createDataFrame([("b", 2), (None, 2), ("a", 5), ("c", 1)], "k string, n long")
    assert [r["k"] for r in top_k(counts, "n", ["k"], 3).collect()] == ["a", None, "b"]
    assert [r["k"] for r in bottom_k(counts, "n", ["k"], 2).collect()] == ["c", None]
    assert [r["k"] for r in sort_by(counts, "n", ["k"], descending=False).collect()] == ["c", None, "b", "a"]


def test_text_functions(spark):
    df = spark.createDataFrame([("6/9/13 22:15", "THEFT", None, "1.5"), ("x", None, "SIMPLE", "bad")],
                               "d string, a string, b string, f string")
    got = df.select(token("d", " ", 1).alias("t"), composite_key("a", "b").alias("k"),
                    upper_text(F.lit("ab")).alias("u"), upper_text(F.lit(None).cast("string")).alias("n"),
                    double_or_zero("f").alias("f")).collect()
    assert [tuple(r) for r in got] == [("22:15", "THEFT_null", "AB", None, 1.5), (None, "null_SIMPLE", "AB", None, 0.0)]


def test_access_log_files(spark, scratch):
    # Made-up log lines.
    os.makedirs(f"{scratch}/log")
    with open(f"{scratch}/log/access.log", "w") as f:
        f.write('192.0.2.1 - - [01/Jan/2024:00:00:00 -0600] "GET / HTTP/1.1" 200 512\n'
                'dial-7.example.net - - [01/Jan/2024:00:00:02 -0600] "GET / HTTP/1.1" 200 512\n')
    rows = [tuple(r) for r in read_access_log(spark, f"{scratch}/log").collect()]
    assert rows[0][0] == "192.0.2.1" and rows[1][0] == "dial"
    assert rows[1][1].startswith("7.example.net")
