"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# sides, skew-join splitting, partition coalescing) and UTC for the few
# conversions between wall-clock and instants (streaming watermarks).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "cardrisk",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster ``master`` stays ``None`` so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so it must
    be storage every executor can reach (HDFS, object store, shared volume).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        # Without a checkpoint folder, use the session's table warehouse, which a
        # cluster also places on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            root = f"{warehouse.rstrip('/')}/_cardrisk_work"
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cardrisk-{purpose}-{uuid.uuid4().hex[:12]}"


def standard_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder where jobs over ``data_dir`` keep their tables, the same on every run.

    A rerun finds what the last one wrote there: loads replace it, streams go on from it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/cardrisk-{purpose}-{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions used for explicit range repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under a new folder of the shared work root and read it back.

    Used before iterative work (model fitting, repeated passes) so later jobs
    read a compact table instead of recomputing a long lineage; a lost executor
    then recomputes only from the written table.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
