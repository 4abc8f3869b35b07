"""Fault-tolerant materialisation of intermediate results, so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import TopicloomError
from topicloom.sources.files import COMPRESSION_OPTIONS, HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise TopicloomError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topicloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/topicloom-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def stage_to_parquet(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike a checkpoint, this allows column pruning and predicate pushdown in downstream plans. The
    files are retained as long as the result may be read; use ``Staging`` for tables that should be
    deleted once the job no longer needs them.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession), compact)


class Staging:
    """Context manager for a job's intermediate Parquet tables, which are deleted on exit.

    Each table is written to a new, randomly named directory, and only those directories are ever
    deleted. ``compact`` reduces disk usage at a small cost in run time.
    """

    def __init__(self, compact: bool = False):
        self._compact = compact
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._tables.values())

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as Parquet and return a DataFrame backed by the files."""
        path = new_scratch_path(rows.sparkSession)
        self._tables[path] = rows
        self._tables[path] = _write_and_read_back(rows, path, self._compact)
        return self._tables[path]

    def free(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed, ignoring any not staged by this instance."""
        for path, staged_df in list(self._tables.items()):
            if any(staged_df is table for table in tables):
                HadoopFileSystem(staged_df.sparkSession, path).remove(path)
                del self._tables[path]


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of at garbage collection.

    Peak shuffle disk usage for a chain of staged steps is then that of the largest step rather
    than the sum of all steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read_back(rows: DataFrame, path: str, compact: bool) -> DataFrame:
    rows.write.options(**(COMPRESSION_OPTIONS if compact else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
