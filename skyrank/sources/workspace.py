"""Where jobs put staged tables, outputs and stream checkpoints.

Jobs that must write (dictionaries, snapshots, model tables, stream state)
and do not get an explicit location use a fresh folder under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``. On a local master with no
such setting, a folder under the local temporary directory is used, since
there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="skyrank-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/skyrank/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage, so later jobs (and retries after a lost executor) read
    the written rows instead of recomputing them, and gives the reread table
    exact size statistics.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)

