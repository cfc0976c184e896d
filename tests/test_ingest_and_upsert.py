"""Extract-line parsing against a brute-force parser, and the upsert of lines into the keyed table."""

import csv

import pytest

from blotter.operators.keyed import read_keyed
from blotter.plans.ingest import crime_updates, ingest_crime_lines, upsert_crime_updates
from blotter.plans.loads import keyed_crimes
from blotter.sources.crime_lines import parse_crime_lines
from blotter.sources.tables import CRIME_COLUMNS, read_table
from tests.conftest import data_root


def brute_force(line: str):
    """Classify one line with Python's csv module: (kind, reason, fields)."""
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False), [])
    if fields and fields[0] == "ID":
        return "header", None, None
    if line.strip() == "":
        return "rejected", "empty", None
    if len(fields) < 21:
        return "rejected", "short", None
    if fields[0] == "":
        return "rejected", "no_id", None
    return "good", None, tuple(f if f != "" else None for f in fields[:21])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, which):
    lines = read_table(spark, f"{data_root()}/{which}", "crime_lines")
    parsed = parse_crime_lines(lines).collect()
    assert len(parsed) == lines.count()
    for row in parsed:
        kind, reason, fields = brute_force(row["line"])
        assert (row["kind"], row["reason"]) == (kind, reason), row["line"]
        if kind == "good":
            assert tuple(row[c] for c in CRIME_COLUMNS) == fields


def test_made_up_lines(spark):
    # Made-up extract lines: quoted commas and quotes, an empty line, a short line,
    # a missing id, trailing extra fields and a header.
    good = '12,HX1,1/5/14 0:30,"001XX ""A"" ST",0820,THEFT,"SIMPLE, SMALL",STREET,TRUE,FALSE,1,1,1,25,06,1,1,2014,1/12/14 0:40,41.9,-87.9'
    rows = [("f1", 1, "ID,Case Number,Date"), ("f1", 2, good), ("f1", 3, "   "), ("f1", 4, "8,HX8"),
            ("f1", 5, "," + good.split(",", 1)[1]), ("f1", 6, good + ",extra,more")]
    parsed = {r["line_no"]: r for r in parse_crime_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert parsed[1]["kind"] == "header"
    assert parsed[2]["block"] == '001XX "A" ST' and parsed[2]["description"] == "SIMPLE, SMALL"
    assert [parsed[i]["reason"] for i in (3, 4, 5)] == ["empty", "short", "no_id"]
    assert parsed[6]["kind"] == "good" and parsed[6]["longitude"] == "-87.9"


def test_outputs_cover_every_line_once(spark, scratch, sf01):
    lines = read_table(spark, sf01, "crime_lines")
    out = ingest_crime_lines(spark, lines, scratch)
    counts = {r["kind"]: r["n"] for r in out["counts"].collect()}
    assert counts["good"] == out["incidents"].count()
    assert counts.get("rejected", 0) == out["quarantine"].count()
    assert sum(counts.values()) == lines.count()
    keys = [(r[0], r[1]) for r in out["incidents"].select("file_name", "line_no").collect()]
    keys += [(r[0], r[1]) for r in out["quarantine"].select("file_name", "line_no").collect()]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upsert_equals_brute_force_and_is_idempotent(spark, scratch, which):
    tables = f"{data_root()}/{which}"
    crimes = read_table(spark, tables, "crimes")
    lines = read_table(spark, tables, "crime_lines")
    result = {r["id"]: (r["primary_type"], r["year"]) for r in
              upsert_crime_updates(spark, crimes, lines, f"{scratch}/k").collect()}
    expected = {r["id"]: (r["primary_type"], r["year"]) for r in keyed_crimes(crimes).collect()}
    ordered = sorted(lines.collect(), key=lambda r: (r["file_name"], r["line_no"]))
    for r in ordered:
        kind, _, fields = brute_force(r["line"])
        if kind == "good":
            expected[fields[0]] = (fields[5], fields[17])
    assert result == expected
    again = {r["id"]: (r["primary_type"], r["year"]) for r in
             upsert_crime_updates(spark, crimes, lines, f"{scratch}/k").collect()}
    assert again == result
    assert read_keyed(spark, f"{scratch}/k").count() == len(expected)


def test_updates_take_last_line_per_id(spark):
    base = "HX,1/1/14 1:00,B,1,{t},D,L,TRUE,FALSE,1,1,1,1,1,1,1,{y},1/1/14 1:00,1,1"
    rows = [("b.csv", 1, "5," + base.format(t="LATE", y="2015")), ("a.csv", 9, "5," + base.format(t="EARLY", y="2014")),
            ("b.csv", 0, "5," + base.format(t="MIDDLE", y="2014"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [(r["id"], r["primary_type"], r["year"]) for r in crime_updates(lines).collect()]
    assert got == [("5", "LATE", "2015")]
