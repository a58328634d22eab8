"""Session settings and the shared work folder.

Jobs that write (ledgers, versions of the sent list, stream checkpoints, materialised runs) put
their files under a folder of the shared file system. It is read from ``spark.checkpoint.dir``,
which a cluster points at shared storage; ``ensure_checkpoint_dir`` only fills it in when unset
(local runs and tests).
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rankpulse",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, dynamic overwrite."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def cluster_settings(total_cores: int, shuffle_mb: int = 128) -> dict:
    """Settings for a large cluster: about three shuffle partitions per core to start from
    (adaptive execution coalesces them towards ``shuffle_mb`` each and splits skewed ones),
    128 MB input splits, and broadcasts only below a measured 64 MB."""
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{shuffle_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }


def page_scan_settings(spark: SparkSession, split_mb: int = 32) -> None:
    """Parsing pages costs far more CPU per byte than the other scans; smaller input splits
    give more parallel tasks (splits follow Parquet row groups, so write pages with row
    groups of this size)."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", f"{split_mb}m")


def apply_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on (time zone, overwrite mode) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with setCheckpointDir)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder. Only a local-mode session without one gets a
    fresh local folder; on a cluster an unset folder is an error, never a machine-local path."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        d = tempfile.mkdtemp(prefix="rankpulse-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set("spark.checkpoint.dir", d)
        return d


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables and stream state."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root}/rankpulse/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
