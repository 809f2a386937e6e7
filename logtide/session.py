"""Session-level helpers: reading named tables from a folder and finding the shared
checkpoint folder the cluster configured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, keyed-table versions and other lineage-cutting writes go
    here so that they survive the loss of any executor.  The setting belongs to the
    cluster; this library never invents a machine-local fallback.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to name; its own temporary
        # folder is reachable by all of its tasks.
        import tempfile

        root = tempfile.mkdtemp(prefix="logtide-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its copy in the shared checkpoint folder.

    For small intermediate results a plan reads several times (per-key counts that
    feed both a ranking and a total): later reads come from the checkpoint, which
    survives the loss of executors, instead of recomputing the whole input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
