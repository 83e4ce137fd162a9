"""Session construction and shared working folders.

Jobs that must materialise intermediate results (iteration state, merged tables,
job outputs without an explicit path) write them below the folder the cluster names
in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes a needed file with it. A machine-local temporary folder is
never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    ``checkpoint_dir`` is applied only when the session does not already name one,
    so a cluster-wide setting always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when none is set."""
    current = checkpoint_root(spark, required=False)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(default)
    return checkpoint_root(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of this application, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            found = spark.sparkContext.getCheckpointDir()
    if not found and required:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return found


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
