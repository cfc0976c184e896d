"""File-system helpers through Hadoop's FileSystem API."""

import os

from blotter import fs
from blotter.sinks.runs import current_run, mark_current, new_run


def test_paths_and_text(spark, scratch):
    assert not fs.exists(spark, f"{scratch}/missing") and fs.list_names(spark, f"{scratch}/missing") == []
    fs.write_text(spark, f"{scratch}/a/b.txt", "hello")
    assert fs.exists(spark, f"{scratch}/a/b.txt") and fs.is_dir(spark, f"{scratch}/a")
    assert not fs.is_dir(spark, f"{scratch}/a/b.txt")
    assert fs.read_text(spark, f"{scratch}/a/b.txt") == "hello"
    # The local file system also keeps a checksum file beside each file.
    assert "b.txt" in fs.list_names(spark, f"{scratch}/a")


def test_stream_source_path(spark, scratch):
    os.makedirs(f"{scratch}/dir")
    assert fs.stream_source_path(spark, f"{scratch}/dir") == f"{scratch}/dir"
    open(f"{scratch}/dir/t.parquet", "w").close()
    assert fs.stream_source_path(spark, f"{scratch}/dir/t.parquet") == f"{scratch}/dir/t.parque[t]"


def test_runs_pointer(spark, scratch):
    assert current_run(spark, f"{scratch}/out") is None
    first, second = new_run(f"{scratch}/out"), new_run(f"{scratch}/out")
    assert first != second
    mark_current(spark, f"{scratch}/out", first)
    assert current_run(spark, f"{scratch}/out") == first
    mark_current(spark, f"{scratch}/out", second)
    assert current_run(spark, f"{scratch}/out") == second
