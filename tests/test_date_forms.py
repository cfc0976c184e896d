"""The date readings agree across their three statements: column functions, staged
transforms and the DuckDB fragments used by the reference SQL."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions import dates
from blotter.plans import sql_parts as S

digits = st.text(alphabet="0123456789", min_size=0, max_size=5)
space = st.sampled_from(["", " ", "  ", "\t"])
meridiem = st.sampled_from(["", " AM", " PM", " am", "PM", " XM"])
junk = st.sampled_from(["", "unknown", "N/A", "x", "/", ":"])


@st.composite
def date_texts(draw):
    # Made-up date texts: well-formed, oddly padded, truncated and junk.
    parts = [draw(digits), "/", draw(digits), "/", draw(digits)]
    if draw(st.booleans()):
        parts += [draw(space), draw(digits), ":", draw(digits)]
        if draw(st.booleans()):
            parts += [":", draw(digits)]
        parts.append(draw(meridiem))
    text = draw(junk) + "".join(parts) + draw(junk)
    return None if draw(st.integers(0, 20)) == 0 else text


def _spark_rows(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    columns = df.select("i", dates.month_name("t").alias("month"), dates.full_year("t").alias("year"),
                        dates.hour_bucket("t").alias("hour"), dates.incident_day("t").alias("day"),
                        dates.moment_key("t").alias("moment"))
    staged = dates.with_date_time_fields(df, "t", month="month", full_year="year", hour_bucket="hour",
                                         moment="moment")
    staged = dates.with_incident_day(staged, "t", "day").select("i", "month", "year", "hour", "day", "moment")
    return sorted(tuple(r) for r in columns.collect()), sorted(tuple(r) for r in staged.collect())


def _duck_rows(texts):
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(texts)))
    return sorted(con.execute(
        f"SELECT i, {S.month_name('t')}, {S.full_year('t')}, {S.hour_bucket('t')}, {S.incident_day('t')}, "
        f"{S.moment_key('t')} FROM x").fetchall())


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(date_texts(), min_size=1, max_size=40))
def test_three_statements_agree(spark, texts):
    by_columns, by_stages = _spark_rows(spark, texts)
    assert by_columns == by_stages
    assert by_columns == _duck_rows(texts)


def test_real_values_agree(spark, odd):
    from blotter.sources.tables import read_table
    texts = [r[0] for r in read_table(spark, odd, "crimes").select("crime_date").union(
        read_table(spark, odd, "crimes").select("last_update")).distinct().collect()]
    by_columns, by_stages = _spark_rows(spark, texts)
    assert by_columns == by_stages == _duck_rows(texts)
