"""Continuous merge of incoming extract lines into a keyed incident table.

The keyed table carries, next to ``id``, ``primary_type`` and ``year``, the
arrival position ``(file_name, line_no)`` of the line that last set the row
(null for rows from the initial load).  Each micro-batch keeps the last
good line per id, then for the ids it touches keeps whichever of the stored
row and the new line arrived later.  Because the winner is decided by
position rather than by which batch ran first, a replayed batch changes
nothing and the final table equals the batch upsert over the same lines.

Bad lines of each batch go to a quarantine folder.  Each merge writes only its
own rows beside the keyed table (see ``blotter.operators.keyed``), and the state
before it stays readable until they are complete.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from blotter.operators.aggregate import latest_by_key
from blotter.operators.keyed import read_keyed, table_exists, upsert_keyed, write_keyed
from blotter.plans.loads import keyed_crimes
from blotter.sources.crime_lines import good_rows, parse_crime_lines, rejected_rows
from blotter.sources.tables import CRIME_LINES_SCHEMA
from blotter.streaming.counts import read_stream
from blotter.streaming.publish import write_batch

POSITION_TYPE = "struct<file_name:string,line_no:bigint>"


def ensure_stream_table(spark: SparkSession, crimes: DataFrame, table: str) -> None:
    """Create the keyed table from the incident table (positions null) if it is missing."""
    if not table_exists(spark, table):
        start = keyed_crimes(crimes).withColumn("position", F.lit(None).cast(POSITION_TYPE))
        write_keyed(spark, start, table)


def merge_batch(spark: SparkSession, lines: DataFrame,
                table: str, quarantine_dir: str, batch_id: int) -> None:
    """Merge one micro-batch of raw lines into the keyed table.

    The batch is parsed once and kept (memory, spilling to disk) while its
    quarantine and its merge are written, so the source files are read once.
    A batch without good lines leaves the table as it is.
    """
    parsed = parse_crime_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(rejected_rows(parsed), quarantine_dir, batch_id)
        good = good_rows(parsed).withColumn("position", F.struct("file_name", "line_no"))
        updates = latest_by_key(good, ["id"], ["position"], ["primary_type", "year", "position"])
        upsert_keyed(spark, updates, table, ["id"], order_by=["position"])
    finally:
        parsed.unpersist()


def start_crime_upsert(spark: SparkSession, crimes: DataFrame, lines_path: str, table: str,
                       checkpoint: str, quarantine_dir: str, every: str = "1 minute") -> StreamingQuery:
    """Keep merging extract files into the keyed table as they arrive, every ``every``."""
    ensure_stream_table(spark, crimes, table)
    lines = read_stream(spark, lines_path, CRIME_LINES_SCHEMA)
    return (lines.writeStream.queryName(f"crime_upsert_{uuid.uuid4().hex[:8]}")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, table, quarantine_dir, batch_id))
            .trigger(processingTime=every).start())


def run_crime_upsert(spark: SparkSession, crimes: DataFrame, lines_path: str, table: str,
                     checkpoint: str, quarantine_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every available extract file into the keyed table; return ``(id, primary_type, year)``."""
    ensure_stream_table(spark, crimes, table)
    lines = read_stream(spark, lines_path, CRIME_LINES_SCHEMA, max_files_per_trigger)
    query = (lines.writeStream.queryName(f"crime_upsert_{uuid.uuid4().hex[:8]}")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, table, quarantine_dir, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_keyed(spark, table, ["id", "primary_type", "year"])
