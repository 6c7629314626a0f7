"""Shared parameters and session helpers."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Window length in seconds and traveller threshold used when a caller gives none.
DEFAULT_WINDOW_SECONDS = 3
DEFAULT_K = 2


@dataclass(frozen=True)
class GridSpec:
    """A ``width x height`` grid of unit squares; square id = x + width * y."""

    width: int = 10
    height: int = 10

    @property
    def squares(self) -> int:
        return self.width * self.height


DEFAULT_GRID = GridSpec()


def scratch_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and job outputs.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is
    used whenever it is set. Only a local-mode session without it falls back
    to a local temporary folder, because there every task sees the same disk.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="gridflow-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
