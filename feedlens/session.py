"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "feedlens") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local session
    without either gets a fresh temporary folder; a cluster without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedlens jobs")
    root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    checkpoint_root(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/feedlens-runs/{name}-{uuid.uuid4().hex}"
