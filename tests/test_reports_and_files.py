"""Report files: formats, rank order and round trips."""

import glob
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans import crimes as C
from blotter.plans import reports
from blotter.plans.clustering import export_feature_matrix
from blotter.sinks.files import overwrite_directory, read_tsv, write_excel_csv, write_single_file, write_tsv
from blotter.sources.tables import read_table
from blotter.sources.text import read_crimes, read_delimited, read_regex, read_semicolon_csv, write_crimes
from tests.conftest import assert_same_rows, duck_over
from tests.edge_rows import EDGE_CSV


def _text(path):
    files = sorted(glob.glob(f"{path}/part-*"))
    return "".join(open(f, encoding="utf-8").read() for f in files), files


def test_block_reports_match_sql_and_ranked_files_are_ordered(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    result = reports.block_reports(spark, crimes, scratch)
    assert_same_rows(result, duck_over(sf01), reports.BLOCK_REPORTS_SQL)
    text, files = _text(f"{scratch}/top20")
    assert len(files) == 1
    counts = [int(line.rsplit(",", 1)[1]) for line in text.splitlines()]
    assert counts == sorted(counts, reverse=True) and len(counts) == 20


def test_location_reports_keep_null_group(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    result = reports.location_reports(spark, crimes, scratch)
    assert_same_rows(result, duck_over(sf01), reports.LOCATION_REPORTS_SQL)
    first = _text(f"{scratch}/bottom11")[0].splitlines()[0]
    assert first == "\\N\t0"


def test_tsv_round_trip_keeps_spaces_quotes_empty_and_null(spark, scratch):
    # Made-up awkward values.
    rows = [(" lead", 1), ("trail ", 2), ('say "hi"', 3), ("", 4), (None, 5), ("tab\there", 6)]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    write_tsv(df, f"{scratch}/t")
    assert sorted(read_tsv(spark, f"{scratch}/t", schema).collect(), key=lambda r: r["n"]) == \
        sorted(df.collect(), key=lambda r: r["n"])
    write_excel_csv(df.filter("n = 3"), f"{scratch}/c")
    assert _text(f"{scratch}/c")[0] == '"say ""hi""",3\n'


def test_single_file_pairs_and_ctrl_a_directory(spark, scratch):
    df = spark.createDataFrame([("2014_TRUE", 3), ("2013_null", 1)], "label string, n long")
    write_single_file(df, f"{scratch}/pairs", "label", style="pairs")
    text, files = _text(f"{scratch}/pairs")
    assert len(files) == 1 and text == "(2013_null,1)\n(2014_TRUE,3)\n"
    overwrite_directory(spark, spark.createDataFrame([("25", 3), (None, 1)], "community string, n long"),
                        f"{scratch}/dir")
    replaced = overwrite_directory(spark, spark.createDataFrame([("8", 2), (None, 1)], "community string, n long"),
                                   f"{scratch}/dir")
    assert sorted(_text(f"{scratch}/dir")[0].splitlines()) == ["8\x012", "\\N\x011"]
    assert sorted(_text(replaced)[0].splitlines()) == ["25\x013", "\\N\x011"]


def test_top_communities_over_csv_files(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    write_crimes(crimes, f"{scratch}/files")
    result = reports.top_communities_from_files(spark, f"{scratch}/files", f"{scratch}/one", f"{scratch}/dir")
    assert_same_rows(result, duck_over(sf01), C.TOP_COMMUNITIES_SQL)
    assert len(_text(f"{scratch}/one")[1]) == 1


def test_incident_csv_round_trip_keeps_nulls_and_quotes(spark, scratch, odd):
    crimes = read_table(spark, odd, "crimes")
    write_crimes(crimes, f"{scratch}/files")
    back = read_crimes(spark, f"{scratch}/files")
    # Empty texts, if any, read back as null: the export has one empty field for both.
    def normalize(df):
        rows = [tuple(None if v == "" else v for v in r) for r in df.collect()]
        return sorted(rows, key=lambda t: tuple((v is None, v or "") for v in t))
    assert normalize(back) == normalize(crimes)
    k = 100
    top = reports.top_communities_from_files(spark, f"{scratch}/files", f"{scratch}/one", f"{scratch}/dir", k=k)
    # Both are in rank order: the written file is one ordered file.
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in C.top_communities(crimes, k=k).collect()]
    assert any(r[0] is None for r in top.collect())


def test_year_arrest_file(spark, scratch):
    from tests.edge_rows import edge_crimes
    counts = reports.year_arrest_file(edge_crimes(spark), f"{scratch}/f")
    text, files = _text(f"{scratch}/f")
    assert len(files) == 1
    assert "(2014_true,1)" in text and "(2013_TRUE,1)" in text
    assert counts.count() == len(text.splitlines())


def test_feature_matrix_csv_has_header_and_alphabetical_types(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    result = export_feature_matrix(spark, crimes, f"{scratch}/m")
    header = _text(f"{scratch}/m")[0].splitlines()[0]
    assert header == "community,arson,crim_sexual_assault,homicide"
    from blotter.plans.clustering import EXPORT_FEATURE_MATRIX_SQL
    assert_same_rows(result, duck_over(sf01), EXPORT_FEATURE_MATRIX_SQL)


def test_text_sources(spark, scratch):
    os.makedirs(f"{scratch}/m")
    with open(f"{scratch}/m/movies.dat", "w") as f:
        f.write("1::Harbor (1995)::Drama\n2::Orbit: Part II (1999)::Sci-Fi\n")
    schema = "movie_id string, title string, genre string"
    assert read_delimited(spark, f"{scratch}/m", T._parse_datatype_string(schema)).count() == 2
    regex = read_regex(spark, f"{scratch}/m", r"^([^:]*)::([^:]*)::([^:]*)$", ["movie_id", "title", "genre"])
    assert [r["title"] for r in regex.collect()] == ["Harbor (1995)"]
    os.makedirs(f"{scratch}/b")
    with open(f"{scratch}/b/books.csv", "w") as f:
        f.write('"id";"title"\n"000000001X";"Salt; &amp; Stone"\n')
    books = read_semicolon_csv(spark, f"{scratch}/b", T._parse_datatype_string("book_id string, title string"))
    assert [tuple(r) for r in books.collect()] == [("000000001X", "Salt; &amp; Stone")]
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/crimes.csv", "w") as f:
        f.write(EDGE_CSV)
    crimes = read_crimes(spark, f"{scratch}/c")
    assert crimes.filter(F.col("id") == "4").first()["description"] == "TRUCK, BUS"


def test_refresh_from_one_scan_equals_the_separate_reports(spark, scratch, odd):
    from blotter.plans.summary import refresh_count_reports
    crimes = read_table(spark, odd, "crimes")
    got = {}
    for r in refresh_count_reports(spark, crimes, f"{scratch}/one").collect():
        got.setdefault((r["family"], r["report"]), set()).add((r["key"], r["n"]))
    blocks = reports.block_reports(spark, crimes, f"{scratch}/blocks").collect()
    locations = reports.location_reports(spark, crimes, f"{scratch}/locations").collect()
    for family, rows, key in (("blocks", blocks, "block"), ("locations", locations, "location_desc")):
        for report in {r["report"] for r in rows}:
            assert got[(family, report)] == {(r[key], r["n"]) for r in rows if r["report"] == report}
    assert got[("communities", "top20")] == {(r["community"], r["n"]) for r in C.top_communities(crimes).collect()}
    assert got[("years", "all")] == {(r["year"], r["n"]) for r in C.crimes_by_year(crimes).collect()}
    assert len([f for f in os.listdir(f"{scratch}/one/years") if f.startswith("part-")]) == 1


def test_year_partitioned_incidents_prune_and_agree(spark, scratch, sf01):
    from blotter.sinks.files import write_partitioned
    crimes = read_table(spark, sf01, "crimes")
    write_partitioned(crimes, f"{scratch}/crimes.parquet", "year", "id", files=8)
    folders = [n for n in os.listdir(f"{scratch}/crimes.parquet") if n.startswith("year=")]
    assert len(folders) == crimes.select("year").distinct().count()
    laid_out = read_table(spark, scratch, "crimes")
    assert sorted(tuple(r) for r in C.types_in_year(laid_out).collect()) == \
        sorted(tuple(r) for r in C.types_in_year(crimes).collect())
    plan = C.types_in_year(laid_out)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    files = sum(len(os.listdir(f"{scratch}/crimes.parquet/{d}")) for d in folders)
    assert files <= 3 * 8 + 2 * len(folders)


def test_paths_with_quotes_reach_sql_intact(spark, scratch):
    from blotter.sources.text import create_external_table
    from blotter.sources.tables import CRIMES_SCHEMA
    folder = f"{scratch}/o'dd files"
    write_crimes(spark.createDataFrame([tuple(["1"] + [None] * 20)], CRIMES_SCHEMA), folder)
    create_external_table(spark, "quoted_path_view", CRIMES_SCHEMA, folder, **{"header": "false"})
    assert spark.sql("SELECT count(*) FROM quoted_path_view").first()[0] == 1
    overwrite_directory(spark, spark.createDataFrame([("a", 1)], "k string, n long"), f"{scratch}/it's")
    assert _text(f"{scratch}/it's")[0] == "a\x011\n"
