"""Intermediate results stored in the shared directory set by ``spark.checkpoint.dir``.

They survive executor loss, so a job can recover from them without recomputation.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nightledger.storage.folders import Folder

_SCOPE = "nightledger.scratchScope"
_SCOPE_PREFIX = "nightledger-run-"
_SHARED_FOLDER_LOCK = threading.Lock()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="nightledger-")
            )
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what :func:`materialize_to_parquet` wrote in this scope, including from child threads."""
    sc = spark.sparkContext
    shared_dir = Folder(spark, _shared_folder(spark))
    outer_scope = sc.getLocalProperty(_SCOPE)
    scope_name = f"{_SCOPE_PREFIX}{uuid.uuid4().hex}"
    shared_dir.make_own(scope_name)
    sc.setLocalProperty(_SCOPE, f"{scope_name}/")
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, outer_scope)
        shared_dir.remove_own(scope_name)


def list_orphaned_scratch_folders(spark: SparkSession) -> list[str]:
    """List the directories of unclosed scopes. If no job is running, they were left behind by killed runs."""
    shared_dir = Folder(spark, _shared_folder(spark))
    return [
        f"{shared_dir.uri}/{name}" for name in shared_dir.matching(f"{_SCOPE_PREFIX}*")
    ]


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, truncating lineage like :func:`checkpointed`.

    This gives Spark accurate size statistics, so a later join broadcasts the result only if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = scratch_path(
        df.sparkSession,
        f"{df.sparkSession.sparkContext.getLocalProperty(_SCOPE) or ''}rows",
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
