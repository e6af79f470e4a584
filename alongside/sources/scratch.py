"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than to executor-local disks, so they survive executor loss.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from alongside.session import setting
from alongside.sources.files import TemporaryFolder

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="alongside-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory for output that outlives the application."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back. The copy lasts until the `scratch_scope` or the application exits.

    This truncates the lineage like `checkpoint()`. Parquet also enables column pruning and gives Spark accurate
    size statistics for choosing broadcast joins. A stronger compression `codec` than the session default is
    worthwhile for large text columns.
    """
    spark = spark or rows.sparkSession
    return _store(rows, _current_folder(spark), spark, codec)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs and streams do not accumulate files."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def keeps_only_result[**P](operator: Callable[Concatenate[DataFrame, P], DataFrame]):
    """Decorate an operator to materialize its result and delete its intermediate data."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = rows.sparkSession
        outer_folder = _current_folder(spark)
        with scratch_scope(spark):
            return _store(operator(rows, *args, **kwargs), outer_folder, spark)

    return wrapper


class IterationState:
    """Materialized state of an iterative algorithm. Storing an iteration's result deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _current_folder(spark).path
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, TemporaryFolder(
            self._spark, self._parent
        )
        materialized_df = _store(rows, self._latest, self._spark)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _store(
    rows: DataFrame,
    folder: TemporaryFolder,
    spark: SparkSession,
    codec: str | None = None,
) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    # Shuffle files are not reused after the write, but Spark would otherwise keep them until garbage collection.
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or _application_folder(get_checkpoint_dir(spark))


@functools.cache
def _application_folder(parent: str) -> TemporaryFolder:
    return TemporaryFolder(SparkSession.active(), parent)
