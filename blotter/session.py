"""Session creation and the shared working folder used for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "blotter", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs.

    On a cluster the master and most settings come from the launcher; locally
    ``master`` may be given (``local[8]``).  Adaptive execution re-plans joins
    and coalesces shuffle partitions from runtime sizes, and skew-join
    splitting is left on for the skewed keys these tables carry.  Pass
    ``settings=scale_settings(...)`` to size partitions for a large input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Scans split files into ``target_partition_bytes`` pieces.  Shuffles start
    with enough partitions that none exceeds the target even before any
    aggregation shrinks the data (at least one wave of tasks), and adaptive
    execution then coalesces the small ones and splits skewed join
    partitions.  At 100 TB on 8,000 cores this gives about 410,000 initial
    shuffle partitions, coalesced at run time.
    """
    partitions = max(cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the
    session.  Only a local session (a local run or a test) with the setting
    unset gets a fresh temporary folder; on a cluster an unset setting is an
    error, since a machine-local folder is not shared.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                               "a machine-local folder would not survive losing this machine")
        configured = tempfile.mkdtemp(prefix="blotter-work-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the working folder for one run of a job."""
    return f"{work_dir(spark)}/blotter-runs/{name}/{uuid.uuid4().hex}"


__all__ = ["build_session", "scale_settings", "work_dir", "new_output_dir", "CHECKPOINT_CONF"]
