"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing a DataFrame as Parquet truncates its lineage, survives executor loss, and gives the optimiser its actual size.
Tables are stored in an application-specific folder that is deleted when the application or a ``scratch_scope`` ends.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corate.errors import OptionError
from corate.session import is_local
from corate.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_tables: WeakSet[DataFrame] = WeakSet()
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the system temporary folder."""
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local(spark):
        raise OptionError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new folder, and delete that folder on exit.

    Use it around a job or micro-batch. Published results remain readable afterwards; DataFrames that operators created
    inside the block do not.
    """
    folder = filesystem.OwnedFolder(spark, get_checkpoint_folder(spark), "corate")
    token = _scratch_scope.set(folder.uri)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the current scratch folder."""
    return filesystem.join_uri(_current_folder(spark), uuid.uuid4().hex)


def write_table(
    frame: DataFrame, path: str, append: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as Parquet, and have Spark delete its shuffle files, which are no longer needed.

    Otherwise they remain until the driver runs garbage collection, and a job needs disk for all its steps at once.
    """
    with _shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(
            path,
            mode="append" if append else "error",
            partitionBy=list(partition_by) or None,
        )


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame to the scratch folder and read it back, using ``spark`` instead of its own session if given."""
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    write_table(frame, path, partition_by=partition_by)
    return read_materialized(spark, path, frame.schema)


def rolling_store() -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for one loop's state. Each call writes a table, then deletes the previous one."""
    previous_folder: filesystem.OwnedFolder | None = None

    def checkpoint(frame: DataFrame) -> DataFrame:
        nonlocal previous_folder
        spark = frame.sparkSession
        folder = filesystem.OwnedFolder(spark, _current_folder(spark), "state")
        write_table(frame, folder.uri)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        return read_materialized(spark, folder.uri, frame.schema)

    return checkpoint


def read_materialized(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table and track it so that ``ensure_materialized`` does not write it again."""
    table = spark.read.schema(schema).parquet(filesystem.escape_glob(path))
    _tables.add(table)
    return table


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame so it is cheap to reread, unless it is already a plain scan of a materialized table."""
    return frame if frame in _tables else materialize(frame)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is writing, unless the session already configures it.

    The setting is unset afterwards, because a DataFrame that the caller collects twice rereads its shuffle files.
    """
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _current_folder(spark: SparkSession) -> str:
    return _scratch_scope.get() or _application_folder(
        spark, get_checkpoint_folder(spark)
    )


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = filesystem.OwnedFolder(spark, parent, "corate")
    folder.remove_at_exit()
    return folder.uri
