"""Session helpers: the shared work folder and job-level settings."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Board versions, staging tables, quarantines and stream checkpoints are
    written below it so that every executor and a restarted driver see them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/dispatchboard/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run under a name of its own."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def complete_folders(spark: SparkSession, root: str) -> dict[str, datetime]:
    """Names of the folders in ``root`` whose write has committed, with the time it did."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, found = Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), {}
    for status in fs.listStatus(Path(root)) if fs.exists(Path(root)) else []:
        marker = Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            at = fs.getFileStatus(marker).getModificationTime()
            found[status.getPath().getName()] = datetime.fromtimestamp(at / 1000, UTC)
    return found


def raise_conf_floor(spark: SparkSession, key: str, minimum: int) -> None:
    """Raise an integer session setting to at least ``minimum``.

    Used for ``spark.sql.optimizer.windowGroupLimitThreshold``: the narrative
    keeps the first few thousand lines of every event, and the optimizer only
    plans the map-side group limit (which bounds what a hot event sends
    through the shuffle) when the limit is under this threshold.
    """
    current = spark.conf.get(key, None)
    try:
        value = int(current) if current is not None else None
    except ValueError:
        value = None
    if value is None or (0 <= value < minimum):
        spark.conf.set(key, str(minimum))
