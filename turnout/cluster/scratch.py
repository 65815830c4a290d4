"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from turnout.cluster import filesystem

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/turnout/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder, deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = new_scratch_path(spark, prefix)
    fs, hadoop_path = filesystem.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write finishes, without waiting for garbage collection.

    An explicit session setting is left unchanged. Otherwise, cleanup is enabled temporarily and
    unset when the last active writer finishes.
    """
    with _writers_lock:
        owns_conf = (
            spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if owns_conf:
            with _writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in this application's scratch storage and read it back.

    Use this for results that are reused or must not be recomputed. Unlike a cache, the output
    survives executor loss and gives downstream steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "scratch")
    with releasing_shuffles(spark):
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not leak storage."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = filesystem.get_fs_and_path(spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
