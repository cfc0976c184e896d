"""Incident history, arrest prediction, source files as tables, and web clients."""

import csv
import json
import re
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.functions.dates import moment_key
from blotter.plans.arrests import arrest_prediction, score_arrests
from blotter.plans.history import incident_history
from blotter.plans.ingest import upsert_crime_updates
from blotter.plans.source_files import SOURCES, load_source_files
from blotter.sources.tables import CRIME_COLUMNS, CRIMES_SCHEMA, read_table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_plain_python_and_the_keyed_table(spark, scratch, scale):
    folder = f"{data_root()}/{scale}"
    crimes, lines = read_table(spark, folder, "crimes"), read_table(spark, folder, "crime_lines")

    def low(value):  # nulls first
        return (value is not None, value or "")

    exported = crimes.select("id", moment_key("last_update").alias("at"), "primary_type", "arrest").collect()
    versions = defaultdict(list)
    for r in sorted(exported, key=lambda r: ((r["at"] is not None, r["at"] or 0), low(r["primary_type"]), low(r["arrest"]))):
        versions[r["id"]].append((r["primary_type"], r["arrest"], "export"))
    for r in sorted(set(lines.collect()), key=lambda r: (r["file_name"], r["line_no"])):
        fields = next(csv.reader([r["line"]]), [])
        if len(fields) >= 21 and fields[0] not in ("", "ID"):
            versions[fields[0]].append((fields[5] or None, fields[8] or None, r["file_name"]))
    expected = set()
    for key, rows in versions.items():
        kept = [row for i, row in enumerate(rows) if not i or row[:2] != rows[i - 1][:2]]
        expected |= {(key, i, *row, i == len(kept)) for i, row in enumerate(kept, 1)}
    found = incident_history(crimes, lines)
    assert {tuple(r) for r in found.collect()} == expected
    keyed = upsert_crime_updates(spark, crimes, lines, f"{scratch}/keyed")
    assert sorted(map(tuple, found.where("current").select("id", "primary_type").collect()), key=str) == sorted(
        map(tuple, keyed.select("id", "primary_type").collect()), key=str)


def test_arrests_are_predicted_and_the_model_is_kept(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    scores = arrest_prediction(spark, crimes, f"{scratch}/arrests")
    latest = crimes.where("year = '2015'")
    assert scores.count() == latest.count() and scores.where("probability <= 0 or probability >= 1 or probability is null").count() == 0
    quality = json.loads(next(Path(f"{scratch}/arrests/quality").glob("part-*")).read_text())
    assert quality["log_loss"] < 0.75 * quality["share_log_loss"]
    again = score_arrests(latest, PipelineModel.load(f"{scratch}/arrests/model"), 0.5)
    assert sorted(again.collect()) == sorted(scores.collect())
    # Values that no earlier year had, and nulls.
    odd = spark.createDataFrame([tuple("new" if i % 2 else None for i in range(len(CRIME_COLUMNS)))], CRIMES_SCHEMA)
    assert 0 < score_arrests(odd, PipelineModel.load(f"{scratch}/arrests/model"), 0.5).first()["probability"] < 1


def test_arrests_without_earlier_ones_get_the_share(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes").withColumn("arrest", F.when(F.col("year") == "2015", F.col("arrest")))
    count = crimes.where("year between '2001' and '2014'").count()
    assert {r[0] for r in arrest_prediction(spark, crimes, f"{scratch}/a").select("probability").distinct().collect()} == {1 / (count + 2)}
    assert arrest_prediction(spark, crimes.where("id is null"), f"{scratch}/b").count() == 0


LATER_SESSION = """
import sys
from pyspark.sql import SparkSession
from blotter.plans.source_files import declare_tables
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate()
declare_tables(spark, sys.argv[1], "services")
print("rows", spark.sql("SELECT title FROM services.movies JOIN services.movie_ratings USING (movie_id)").collect()[0].title)
"""


def test_source_files_become_tables_that_last(spark, scratch):
    """Made-up files with awkward fields: line breaks, doubled quotes, white space, leading zeros, the text NULL."""
    incident = ["007", *[""] * 3, " x ", 'say "hi", you\nthere', *["é"] * 15]
    quoted = ",".join('"' + field.replace('"', '""') + '"' if re.search(r'[",\n]', field) else field for field in incident)
    files = {"crimes.csv": quoted + "\n" + ",".join(["8", *["a"] * 20]) + "\n", "movies.dat": "1::It: Part 2 (1990)::Drama\n2::::Comedy\n",
             "movie_users.dat": "5::F::18::3::00501\n", "movie_ratings.dat": "5::1::4::900\n",
             "books.csv": 'book_id;title;author;publication_year;publisher;image_url_s;image_url_m;image_url_l\n000X;"a;b""c";;0;p;;;\n',
             "book_users.csv": "user_id;location;age\n7; rome ;NULL\n", "book_ratings.csv": "user_id;book_id;rating\n"}
    Path(f"{scratch}/files").mkdir()
    for name, text in files.items():
        Path(f"{scratch}/files/{name}").write_text(text)
    found = {r.table_name: (r.n, r.filled, r.characters) for r in load_source_files(spark, f"{scratch}/files", f"{scratch}/tables", "services").collect()}
    assert list(found) == SOURCES
    assert found == {"crimes": (2, 39, sum(map(len, incident)) + 21), "movies": (2, 5, 1 + 17 + 5 + 1 + 6), "movie_users": (1, 5, 1 + 1 + 2 + 1 + 5),
                     "movie_ratings": (1, 4, 6), "books": (1, 4, 4 + 5 + 1 + 1), "book_users": (1, 3, 1 + 6 + 4), "book_ratings": (0, 0, 0)}
    assert spark.sql("SELECT description FROM services.crimes WHERE id = '007'").count() == 1
    load_source_files(spark, f"{scratch}/files", f"{scratch}/again", "services")
    assert "again" in spark.table("services.movies").inputFiles()[0]
    said = subprocess.run([sys.executable, "-c", LATER_SESSION, f"{scratch}/tables", f"{scratch}/warehouse"], capture_output=True, text=True, timeout=300,
                          cwd=Path(__file__).parent.parent)
    assert "rows It: Part 2 (1990)" in said.stdout, said.stderr[-2000:]
