"""Spark session settings and the shared work folder.

Jobs that write state (checkpoints, watermarks, outboxes, extract files) put it
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be on shared storage; when it is unset and Spark runs in local mode (tests,
a laptop) a fresh scratch folder is created and registered instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: ANSI arithmetic, UTC, adaptive execution with
#: skew-join splitting and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go once no DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 256 * 1024 ** 2) -> dict:
    """Partition sizing for a run that reads ``input_bytes`` on ``total_cores``.

    Scan splits and shuffle partitions are sized so one task handles about
    ``target_partition_bytes`` (256 MiB by default, which fits an executor
    core's share of memory with room for sort and aggregation buffers).
    Shuffle partitions follow the input too, with at least three waves of cores,
    so a task's share stays the same however large the input.  Adaptive execution then
    coalesces small post-shuffle partitions to the advisory size and splits
    skewed ones; the broadcast threshold stays at a fixed, checked size so a
    side that grows with the data is never broadcast.
    """
    per_task = max(32 * 1024 ** 2, int(target_partition_bytes))
    waves = -(-int(input_bytes) // per_task)
    partitions = max(3 * int(total_cores), waves)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(per_task, 512 * 1024 ** 2)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(per_task // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(per_task),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "closebooks", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    Without ``shuffle_partitions`` a local session has 8; a cluster keeps its own
    setting (see ``cluster_settings``).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for state and outputs: ``spark.checkpoint.dir``.

    The setting is read from the session.  Only when it is unset *and* Spark
    runs in local mode is a scratch folder created and registered; on a cluster
    an unset folder is an error, because a machine-local path would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="closebooks-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random subfolder; keep the folder we created.
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    # Create it through Hadoop's file system so that any scheme the root uses
    # (file:, hdfs:, s3a:, ...) is honoured.
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(jpath)
    return path


def materialize(df):
    """Compute ``df`` once and read it from the shared checkpoint folder.

    Used where several branches of a plan read the same intermediate result.
    Unlike ``persist()``, a reliable checkpoint is tied to the data computed
    now rather than to the query text, so a later run over changed inputs at
    the same paths never reads stale rows; it also cuts the lineage and
    survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, path: str):
    """Write ``df`` as a Parquet table and read it from there.

    For tables that grow with the facts: they take less room than a checkpoint,
    and each later step reads only the columns that it needs.  The table stays
    until its folder is removed.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
