"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory, preserving row order and supporting any column name or type."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(df.sparkSession))
    checkpointed = df.checkpoint()
    directory = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_cleanup(df.sparkSession, directory, _temporary_folders.get())
    return checkpointed


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics for planning broadcast joins and supports column
    pruning. It is deleted when the enclosing `temporary_results` block exits, or otherwise when the application does.
    """
    return _materialize(df, _temporary_folders.get())


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's intermediate results on exit, so that long-running jobs do not leak storage.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    parent_dirs = _temporary_folders.get()
    cleanup_dirs = []
    token = _temporary_folders.set(cleanup_dirs)
    try:
        yield lambda df: _materialize(df, parent_dirs)
    finally:
        _temporary_folders.reset(token)
        for directory in cleanup_dirs:
            file_system, path = _resolve_hadoop_path(spark, directory)
            file_system.delete(path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


def _materialize(df: DataFrame, cleanup_dirs: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    try:
        with dropping_shuffles(spark):
            # Dictionary encoding slows the write and would understate the size of repeated values.
            df.write.option("parquet.enable.dictionary", False).parquet(path)
    finally:
        _register_cleanup(spark, path, cleanup_dirs)
    return spark.read.schema(df.schema).parquet(path)


def _register_cleanup(
    spark: SparkSession, directory: str, cleanup_dirs: list[str] | None
) -> None:
    if cleanup_dirs is None:
        file_system, path = _resolve_hadoop_path(spark, directory)
        file_system.deleteOnExit(path)
    else:
        cleanup_dirs.append(directory)


def _resolve_hadoop_path(spark: SparkSession, directory: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
