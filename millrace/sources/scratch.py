"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import JobError
from millrace.sources.files import SharedPath

_scoped_paths: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    folder = SharedPath(
        spark,
        f"{_get_scratch_root(spark).rstrip('/')}/millrace-{purpose}-{uuid.uuid4().hex}",
    )
    folder.create_until_exit()
    _scoped_paths.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't accumulate in streams or long sessions.

    Can also decorate functions whose results are all stored outside the scratch folders.
    """
    created_paths: list[SharedPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within this context. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `target_session` if given.

    This truncates the lineage like a checkpoint, and later passes benefit from column pruning.
    """
    spark = target_session or rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
