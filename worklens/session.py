"""Session construction and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "worklens", conf: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC and AQE on.

    Instants are rendered in UTC (month labels, dates of instants), so the
    session time zone is pinned. AQE coalesces small shuffle partitions and
    splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle settings sized to the input for a cluster run.

    The initial shuffle partition count gives each partition about
    ``target_partition_bytes`` of input (at least two per core), and AQE
    coalesces partitions that turn out small and splits skewed ones (a large
    tenant) at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and streaming state.

    This is the cluster's ``spark.checkpoint.dir``. On a cluster a job never
    invents a machine-local folder and raises when the session names none;
    a local-mode session (a developer machine or a test) without one gets a
    fresh temporary folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="worklens-"))
        path = sc.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path.rstrip("/")
