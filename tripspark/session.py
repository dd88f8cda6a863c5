"""Session helpers and the shared working folder for written tables.

Jobs that persist tables (models, recommender artefacts, ingested data, stream
sinks and checkpoints) write below one root folder. On a cluster that root must
be shared storage, so it is read from the session: ``spark.tripspark.dir`` when
set, otherwise the checkpoint folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session with neither setting gets a
fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.tripspark.dir"

#: For writes into a few partition folders: each task keeps a file open per folder, up to
#: so many, and does not sort all its rows by folder first.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_session(
    cores: str = "*", shuffle_partitions: int = 8, app: str = "tripspark", driver_memory: str = "12g"
) -> SparkSession:
    """A local session tuned like the cluster profile: AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables this library writes.

    Order: ``spark.tripspark.dir``, then the session's checkpoint folder. A
    local-mode session with neither gets a new folder of its own; a cluster
    session without a shared folder is an error rather than a silent write to
    one machine's disk.
    """
    root = spark.conf.get(WORKDIR_CONF, None)
    if not root:
        ckpt = _checkpoint_dir(spark)
        if ckpt:
            root = ckpt.rstrip("/") + "/tripspark"
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.tripspark.dir) to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="tripspark-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORKDIR_CONF, root)
    if _checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's folder."""
    if _checkpoint_dir(spark) is None:
        workspace(spark)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def run_folder(spark: SparkSession, kind: str, run_id: str | None = None) -> str:
    """A new folder for one run of a job, below ``workspace/kind``."""
    return f"{workspace(spark).rstrip('/')}/{kind}/{run_id or uuid.uuid4().hex}"
