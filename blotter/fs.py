"""Small file-system helpers that go through Hadoop's FileSystem API.

They work the same on a local disk, HDFS or an object store, because the
path's scheme picks the implementation, as it does for Spark's readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder a new name that isn't taken."""
    fs, hpath = _fs_and_path(spark, path)
    target = _fs_and_path(spark, to)[1]
    if fs.exists(target) or not fs.rename(hpath, target):
        raise OSError(f"can't rename {path} to {to}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest), replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The stream source lists a directory (or a glob) for new files.  A single
    file is turned into a glob that matches only itself.
    """
    if is_dir(spark, path):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"
