"""Session settings and the shared work folder.

All time columns are UTC instants and every printed time is UTC, so each job
pins ``spark.sql.session.timeZone`` to UTC before it builds a plan.

Jobs that must write intermediate or result tables put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcasts only sides measured below the threshold) and
# splits skewed shuffle partitions; UTC keeps time arithmetic exact.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "circulation",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings the jobs need (UTC time zone, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder, which is
    then registered as the checkpoint folder. A cluster session without it is
    an error, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    root = tempfile.mkdtemp(prefix="circulation-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Target bytes per task: big enough to amortize task start-up, small enough
# to sort and aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 << 20


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def scale_settings(total_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Partition settings sized to the input.

    Scans split files into ``target_bytes`` pieces. Shuffles start from about
    one partition per ``target_bytes`` of input (adaptive execution then
    merges small ones toward the same advisory size), and a partition several
    times the median and above twice the target counts as skewed and is split.
    """
    partitions = max(200, -(-total_bytes // target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }


def size_for(spark: SparkSession, tables_dir: str) -> dict:
    """Measure a tables folder and apply ``scale_settings`` to the session."""
    settings = scale_settings(input_bytes(spark, tables_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
