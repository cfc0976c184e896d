"""Values at the edges of what dates, numbers and fields can hold; all texts are made up for the tests."""

import datetime as dt

from blotter.functions.dates import hour_bucket, incident_day, with_date_time_fields, with_incident_day
from blotter.functions.text import numeric_equals
from blotter.plans.reports import block_reports
from blotter.sources.crime_lines import field_count

DAYS = {"1/1/4": dt.date(4, 1, 1), "1/40000/14": dt.date(2123, 7, 8), "1201/1/14": dt.date(2114, 1, 1),
        "1/1/0050": dt.date(50, 1, 1), "1/1/14": dt.date(2014, 1, 1), "0/0/14": dt.date(2013, 11, 30), "2/30/14": dt.date(2014, 3, 2),
        "12/31/9999": dt.date(9999, 12, 31), "1/1/10000": None, "99999999999999999999/1/14": None, "1/x/14": None}


def test_any_three_numbers_name_a_day(spark):
    rows = spark.createDataFrame([(t,) for t in DAYS], "t string")
    assert {r.t: r.d for r in rows.select("t", incident_day("t").alias("d")).collect()} == DAYS
    assert {r.t: r.d for r in with_incident_day(rows, "t", "d").collect()} == DAYS


def test_any_hour_gets_a_label(spark):
    rows = spark.createDataFrame([("1/1/14 2147483647:00",), ("1/1/14 99999999999999999999:00",)], "t string")
    labels = ["2147483647-2147483648", "99999999999999999999-100000000000000000000"]
    assert [r.h for r in rows.select(hour_bucket("t").alias("h")).collect()] == labels
    assert [r.h for r in with_date_time_fields(rows, "t", hour_bucket="h", moment="m").collect()] == labels


def test_long_quoted_fields_are_counted(spark):
    lines = ['a,"' + "x," * 500_000 + '",b', 'a,"' + '""' * 200_000 + ',",b', 'a,"",b', '"a ""b"", c",d']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(field_count("line").alias("n"))
    assert [r.n for r in rows.collect()] == [3, 3, 3, 2]


def test_letters_after_digits_are_no_number(spark):
    rows = spark.createDataFrame([(x,) for x in ["25", "025", "25.0", "25D", "25f", None]], "t string")
    assert [r.t for r in rows.where(numeric_equals("t", 25)).collect()] == ["25", "025", "25.0"]


def test_reports_return_keys_as_they_are(spark, scratch):
    keys = ["\\N", "", None, 'q"x', "two\nlines"]
    crimes = spark.createDataFrame([(str(i), k) for i, k in enumerate(keys)], "id string, block string")
    got = [r.block for r in block_reports(spark, crimes, f"{scratch}/r").where("report = 'all'").collect()]
    assert sorted(got, key=str) == sorted(keys, key=str)
