"""Hand-worked expectations on made-up incident rows."""

import datetime as dt

from blotter.functions import dates
from blotter.operators.keyed import read_keyed, write_keyed
from blotter.plans import crimes as C
from blotter.plans.ingest import year_summary
from blotter.plans.loads import keyed_crimes
from tests.edge_rows import EDGE_CSV, edge_crimes


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_plain_counts(spark):
    c = edge_crimes(spark)
    assert as_dict(C.crimes_by_year(c), "year") == {"2013": 2, "2014": 5}
    assert as_dict(C.arrests_by_year(c), "year") == {"2013": 1, "2014": 2}
    assert as_dict(C.crimes_by_community(c), "community") == {None: 1, "025": 1, "25": 2, "8": 3}
    assert as_dict(C.crimes_by_location(c), "location_desc") == {None: 0, "ALLEY": 2, "STREET": 4}
    assert "CRIMINAL DAMAGE_null" in as_dict(C.crimes_by_type_description(c), "type_description")


def test_month_year_and_invalid_month(spark):
    rows = {(r["month"], r["year"]): r["n"] for r in C.crimes_by_month_year(edge_crimes(spark)).collect()}
    assert rows == {("Jul", "2013"): 1, ("Dec", "2013"): 1, ("Jan", "2014"): 2, ("Feb", "2014"): 1,
                    ("Invalid month", "2014"): 1}


def test_hour_labels(spark):
    assert as_dict(C.crimes_by_hour(edge_crimes(spark)), "hour_bucket") == {
        "0-1": 1, "5-6": 1, "09-10": 1, "9-10": 2, "23-24": 1}


def test_hour_labels_with_meridiem(spark):
    df = spark.createDataFrame([("01/05/2014 09:15:00 PM",), ("01/05/2014 12:30:00 AM",),
                                ("01/05/2014 12:10:00 PM",), ("01/05/2014 09:15:00 AM",), ("3/5/14",)], "d string")
    got = [r[0] for r in df.select(dates.hour_bucket("d")).collect()]
    assert got == ["21-22", "0-1", "12-13", "9-10", None]


def test_weekdays_roll_over(spark):
    assert as_dict(C.crimes_by_weekday(edge_crimes(spark)), "weekday") == {"Sun": 2, "Mon": 1, "Tue": 1, "Thu": 2}


def test_incident_day_reading(spark):
    df = spark.createDataFrame([("2/30/14 1:00",), ("13/1/14",), ("00/00/00 0:00",), ("01/05/2014 09:15:00 PM",),
                                ("unknown",), ("",), (None,), ("N/A",), ("1/2/3/4",)], "d string")
    got = [r[0] for r in df.select(dates.incident_day("d")).collect()]
    assert got == [dt.date(2014, 3, 2), dt.date(2015, 1, 1), dt.date(1999, 11, 30), dt.date(2014, 1, 5),
                   None, None, None, None, None]


def test_processing_days(spark):
    c = edge_crimes(spark)
    assert as_dict(C.processing_days_by_case(c), "case_number", "days") == {"HX1": 11, "HX3": 10, "HX7": 2}
    assert as_dict(C.avg_processing_days_by_type(c), "primary_type", "avg_days") == {
        "THEFT": 5, "CRIMINAL DAMAGE": 10, "MOTOR VEHICLE THEFT": -3, "HOMICIDE": 2}


def test_ties_break_by_key(spark):
    rows = C.lowest_blocks(edge_crimes(spark), k=1).collect()
    assert [(r["block"], r["n"]) for r in rows] == [("002XX N MAIN ST", 2)]


def test_numeric_community_match_and_order(spark):
    rows = [tuple(r) for r in C.blocks_in_community(edge_crimes(spark)).collect()]
    assert rows == [("25", "100XX W OHARE ST", 2), ("025", "001XX N MAIN ST", 1)]


def test_keyed_year_summary_counts_each_id_once(spark, scratch):
    extra = EDGE_CSV + "5,HX5,7/4/13 9:45,001XX N MAIN ST,0910,MOTOR VEHICLE THEFT,AUTO,STREET,FALSE,FALSE,1,1,1,8,07,1,1,2014,7/4/13 23:00,41.9,-87.6\n"
    c = edge_crimes(spark, extra)
    assert as_dict(C.crimes_by_year(c), "year") == {"2013": 2, "2014": 6}
    write_keyed(spark, keyed_crimes(c), f"{scratch}/keyed")
    summary = year_summary(spark, f"{scratch}/keyed", f"{scratch}/summary")
    assert as_dict(summary, "year") == {"2013": 1, "2014": 6}
    # Upserting the same counts again leaves the summary unchanged.
    again = year_summary(spark, f"{scratch}/keyed", f"{scratch}/summary")
    assert as_dict(again, "year") == {"2013": 1, "2014": 6}
    assert read_keyed(spark, f"{scratch}/keyed").count() == 7


def test_latest_revision_wins(spark):
    # Made-up revisions of one incident: a later update, a tie broken by type, an unreadable date.
    rows = [("9", "THEFT", "2014", "1/1/14 0:40"), ("9", "BATTERY", "2014", "01/02/2014 01:00:00 AM"),
            ("9", "ASSAULT", "2014", "1/2/14 1:00"), ("9", "ARSON", "2015", "junk"),
            ("10", "THEFT", "2014", "1/1/14 1:00 PM"), ("10", "ROBBERY", "2014", "1/1/14 12:59")]
    df = spark.createDataFrame(rows, "id string, primary_type string, year string, last_update string")
    got = {r["id"]: r["primary_type"] for r in keyed_crimes(df).collect()}
    assert got == {"9": "BATTERY", "10": "THEFT"}


def test_no_python_in_plans(spark):
    c = edge_crimes(spark)
    for fn in (C.crimes_by_hour, C.crimes_by_weekday, C.processing_days_by_case, C.top_blocks):
        plan = fn(c)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_top_k_is_planned_as_one_take(spark):
    plan = C.top_blocks(edge_crimes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_parquet_scan(spark, sf01):
    from blotter.sources.tables import read_table
    df = C.block_by_year(read_table(spark, sf01, "crimes"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(block), EqualTo(block,100XX W OHARE ST)]" in plan
    assert "ReadSchema: struct<block:string,year:string>" in plan


def test_date_parts_struct(spark):
    df = spark.createDataFrame([("01/05/2014 09:15:00 PM",), ("3/5/14",), (None,)], "d string")
    got = [r[0] for r in df.select(dates.date_parts("d")).collect()]
    assert tuple(got[0]) == ("01", "05", "2014", "09", "15") and got[1] is None and got[2] is None


def test_split_bad_rows(spark):
    from blotter.sources.crime_lines import split_bad_rows
    from tests.edge_rows import EDGE_CSV as text
    lines = [("f", i + 1, line) for i, line in enumerate(["ID,Case Number"] + text.splitlines() + ["8,HX8", ""])]
    good, bad = split_bad_rows(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert good.count() == 7
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [(9, "short"), (10, "empty")]


def test_generic_named_vectors(spark):
    from blotter.operators.kmeans import named_vectors
    df = spark.createDataFrame([("1", "1", None, "x"), ("2", "3.5", "2", "4")], "c string, a string, b string, d string")
    got = {r["name"]: r["features"] for r in named_vectors(df, "c", ["a", "b", "d"], "Community ").collect()}
    assert got == {"Community 1": [1.0, 0.0, 0.0], "Community 2": [3.5, 2.0, 4.0]}
