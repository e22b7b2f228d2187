"""Scratch space on storage shared by all executors.

Intermediate results that a job reads more than once are materialized here as Parquet. This
truncates their lineage, tolerates executor loss and gives Spark accurate size statistics.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from acoledger.sources.folders import OwnFolder
from acoledger.sources.tables import create_table, write_files

_workspaces: dict[str, str] = {}
_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="acoledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application exits."""
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _workspaces:
            workspace = OwnFolder(
                spark, f"{checkpoint_dir}/acoledger-{uuid.uuid4().hex}"
            )
            workspace.remove_at_exit()
            _workspaces[checkpoint_dir] = workspace.path
    return f"{_workspaces[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str = "step") -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once."""
    return create_table(df, new_scratch_path(df.sparkSession, prefix))


def materialize_compact(df: DataFrame, prefix: str = "step") -> DataFrame:
    """Like ``materialize``, but with bounded task sizes and compact Parquet encoding.

    Use this for cell-level and monthly data, which is far larger in memory than on disk.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    write_files(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
