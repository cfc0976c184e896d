"""The command-line runner."""

import pytest

from blotter import jobs
from blotter.sources.tables import read_table
from blotter.sources.text import write_crimes
from tests.conftest import data_root


def test_runs_a_batch_and_a_streaming_job(spark, capsys):
    assert jobs.main(["top_arrest_types", f"{data_root()}/sf0.001", "--show", "3"]) == 0
    assert "primary_type" in capsys.readouterr().out
    assert jobs.main(["streaming_requests_by_ip", f"{data_root()}/sf0.001", "--show", "3"]) == 0
    assert "ip_address" in capsys.readouterr().out


def test_rejects_unknown_or_private_names(spark):
    for name in ("no_such_job", "_crimes"):
        with pytest.raises(SystemExit):
            jobs.main([name, f"{data_root()}/sf0.001"])


def test_lists_every_job(capsys):
    assert jobs.main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in listed}
    assert {"crimes_by_year", "streaming_daily_counts", "refresh_count_reports"} <= names
    assert len(names) == len(jobs.available_jobs()) >= 81
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_takes_parameters_and_says_where_it_wrote(spark, capsys, scratch):
    tables = f"{data_root()}/sf0.001"
    assert jobs.main(["types_in_year", tables, "--year", "2015", "--show", "100"]) == 0
    shown = capsys.readouterr().out
    expected = read_table(spark, tables, "crimes").where("year = '2015'").groupBy("primary_type").count().collect()
    assert all(f"|{r['count']}" in shown.replace(" ", "") for r in expected)
    assert jobs.main(["blocks_in_community", tables, "--community", "8", "--out", f"{scratch}/blocks"]) == 0
    assert f"written to {scratch}/blocks" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        jobs.main(["crimes_by_year", tables, "--year", "2015"])


def test_jobs_read_text_files(spark, scratch):
    tables = f"{data_root()}/sf0.001"
    write_crimes(read_table(spark, tables, "crimes"), f"{scratch}/crimes.csv")
    assert sorted(map(tuple, jobs.crimes_by_year(spark, scratch).collect()), key=str) == sorted(
        map(tuple, jobs.crimes_by_year(spark, tables).collect()), key=str)
    # Made-up catalog, ratings, reader and log files; the later row of movie 1 is the current one.
    for name, text in {"movies.dat": "1::Old (1990)::Drama\n1::New (1990)::Drama\n", "movie_ratings.dat": "5::1::4::900\n6::1::2::901\n",
                       "book_users.csv": '"user_id";"location";"age"\n"7";"rome, lazio, italy";"33"\n',
                       "access_log.log": "10.0.0.1 - - x\n10.0.0.1 - - y\n"}.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    assert [tuple(r)[:2] for r in jobs.load_movies(spark, scratch).select("movie_id", "title").collect()] == [(1, "New (1990)")]
    assert jobs.load_book_users(spark, scratch).count() == 1
    assert [tuple(r) for r in jobs.requests_by_ip(spark, scratch).collect()] == [("10.0.0.1", 2)]
