"""Streaming jobs: arrival in batches, stop and resume, replay, and equality with the batch results."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans.ingest import upsert_crime_updates
from blotter.sources.crime_lines import good_rows, parse_crime_lines
from blotter.sources.tables import read_table
from blotter.streaming.counts import run_crimes_by_year, run_daily_counts
from blotter.streaming.upsert import run_crime_upsert
from blotter.plans.crimes import crimes_by_year
from blotter.functions.dates import incident_day


def split_in_chunks(src: str, dest: str, chunks: int, upto=None):
    """Copy a table into ``chunks`` Parquet files, the first ``upto`` of them, to simulate arrivals."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // chunks)
    for i in range(chunks)[:upto]:
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:04d}.parquet")


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_crimes_by_year_resumes_without_loss_or_double_count(spark, scratch, sf01):
    src = f"{sf01}/crime_lines.parquet"
    split_in_chunks(src, f"{scratch}/in", 5, upto=2)
    partial = run_crimes_by_year(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out", 1)
    assert partial is not None
    split_in_chunks(src, f"{scratch}/in", 5)
    final = run_crimes_by_year(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out", 1)
    batch = good_rows(parse_crime_lines(read_table(spark, sf01, "crime_lines"))).groupBy("year").count()
    assert as_dict(final, "year") == as_dict(batch, "year", "count")
    assert len([n for n in os.listdir(f"{scratch}/out") if n.startswith("batch=")]) == 5


def test_daily_counts_include_late_rows(spark, scratch, odd):
    # Later chunks hold days far earlier than ones already seen; all must count.
    split_in_chunks(f"{odd}/crimes.parquet", f"{scratch}/in", 3)
    final = run_daily_counts(spark, f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/out", 1)
    crimes = read_table(spark, odd, "crimes")
    batch = crimes.select(incident_day("crime_date").alias("d")).filter("d is not null").groupBy("d").count()
    assert as_dict(final, "incident_date") == as_dict(batch, "d", "count")
    assert sum(as_dict(final, "incident_date").values()) <= crimes.count()
    assert crimes_by_year(crimes).count() > 0


def test_stream_upsert_equals_batch_upsert_whatever_the_batches(spark, scratch, sf01):
    crimes = read_table(spark, sf01, "crimes")
    lines_src = f"{sf01}/crime_lines.parquet"
    # Arrive in reverse order, one chunk per batch, with a stop after each.
    table = pq.read_table(lines_src).sort_by([("file_name", "ascending"), ("line_no", "ascending")])
    os.makedirs(f"{scratch}/in")
    chunks = 4
    step = -(-table.num_rows // chunks)
    for i in range(chunks):
        pq.write_table(table.slice((chunks - 1 - i) * step, step), f"{scratch}/in/part-{i:04d}.parquet")
        run_crime_upsert(spark, crimes, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt",
                         f"{scratch}/quarantine", 1)
    streamed = sorted(tuple(r) for r in run_crime_upsert(
        spark, crimes, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/quarantine", 1).collect())
    batch = sorted(tuple(r) for r in upsert_crime_updates(
        spark, crimes, read_table(spark, sf01, "crime_lines"), f"{scratch}/batch_table").collect())
    assert streamed == batch


def test_readers_skip_unfinished_attempts(spark, scratch):
    from blotter.streaming.publish import latest_per_key, latest_snapshot, write_batch
    out = f"{scratch}/out"
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), out, 0)
    write_batch(spark.createDataFrame([("a", 2)], "k string, n long"), out, 1)
    # A later batch whose only attempt died before committing (no _SUCCESS).
    os.makedirs(f"{out}/batch=000000000002/attempt=dead/_temporary")
    assert sorted(tuple(r) for r in latest_snapshot(spark, out, ["k", "n"]).collect()) == [("a", 2)]
    assert sorted(tuple(r) for r in latest_per_key(spark, out, ["k"], ["n"]).collect()) == [("a", 2), ("b", 1)]


def test_batch_without_good_lines_writes_no_version(spark, scratch, sf01):
    from blotter.operators.keyed import committed_versions
    crimes = read_table(spark, sf01, "crimes")
    os.makedirs(f"{scratch}/in")
    # Made-up extract file holding only a header and a short line.
    pq.write_table(pa.table({"file_name": ["x.csv", "x.csv"], "line_no": [1, 2],
                             "line": ["ID,Case Number,Date", "8,HX8"]}), f"{scratch}/in/part-0.parquet")
    run_crime_upsert(spark, crimes, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/q")
    assert [n for n, _ in committed_versions(spark, f"{scratch}/table")] == [1]


def test_readers_start_from_the_last_snapshot(spark, scratch, monkeypatch):
    from blotter.streaming import publish
    monkeypatch.setattr(publish, "SNAPSHOT_EVERY", 2)
    for batch, n in enumerate([1, 2, 3, 4, 5]):
        publish.publish_changes(spark.createDataFrame([("a", n), (f"only{n}", n)], "k string, n long"), f"{scratch}/out", batch, ["k"], ["n"])
    result = publish.latest_per_key(spark, f"{scratch}/out", ["k"], ["n"])
    assert len(result.inputFiles()) <= 8 and all("batch=000000000004" in f or "snapshot=000000000003" in f for f in result.inputFiles())
    assert as_dict(result, "k") == {"a": 5, **{f"only{n}": n for n in range(1, 6)}}
