"""Session helpers: a local session for scripts and tests, and the shared
checkpoint folder that jobs use to cut lineage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "sentiframe", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured like a cluster job: AQE on, UTC, no UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (the cluster's shared
    folder for job state).  Every call gets a new sub-folder, so concurrent
    jobs never share state.
    """
    base = checkpoint_root(spark)
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A local session without one uses its warehouse folder; on a cluster that
    may be the driver's own disk, so there ``spark.checkpoint.dir`` is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sentiframe_state"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def python_tasks(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Local workers inherit the driver's environment but not its ``sys.path``;
    the package folder is added to ``PYTHONPATH`` in the context's worker
    environment.  Cluster deployments install the package or ship it with
    ``--py-files``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
