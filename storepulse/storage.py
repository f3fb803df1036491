"""Where jobs keep intermediate and state tables.

Jobs that must write before they can read back (checkpoints, state of
incremental and streaming jobs, staged outputs) use folders under the shared
folder the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; this module never sets it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when the session names none: a machine-local temporary folder is
    not visible to every executor of a cluster, so it is never a fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df):
    """Cut the lineage of a frame that iterative jobs read many times: a
    reliable checkpoint in the shared checkpoint folder when the session
    names one, else a persisted copy that Spark recomputes if lost."""
    try:
        work_root(spark)
    except RuntimeError:
        return df.persist()
    return df.checkpoint(eager=True)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A local session that names none
    gets a temporary folder, since all its tasks run on this machine; a
    cluster session must name one."""
    try:
        return work_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return work_root(spark)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path is missing or its
    first write never finished. Any other error is raised, so that a table
    that can't be read just now is never taken for one that isn't there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
