"""Scratch tables stored in the cluster's shared folder, so they survive executor loss.

A table is deleted when it is released, when its scope ends, or otherwise at process exit.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from offerloom.session import temporary_defaults
from offerloom.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _ScratchTable:
    """A randomly named folder written by :func:`materialize`. Cleanup deletes only these folders."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark)
        # These handles remain valid after the session has been stopped.
        self._file_system, self._resolved = Location(spark, self.path).resolve()
        _existing_tables.add(self)

    def delete(self) -> None:
        self._file_system.delete(self._resolved, True)
        _existing_tables.discard(self)


_existing_tables: set[_ScratchTable] = set()
_scoped_tables: ContextVar[list[_ScratchTable] | None] = ContextVar(
    "scoped_tables", default=None
)
_backing_tables: WeakKeyDictionary[DataFrame, _ScratchTable] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, the context's checkpoint folder serves. Only a session on a single
    machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerloom-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return (get_shared_folder(spark) / f"offerloom-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back (using ``spark``, if given).

    This truncates lineage and lets several steps reuse an expensive input. Unlike a checkpoint, a
    Parquet table gives Spark an accurate size for broadcast decisions and supports column pruning.
    """
    spark = spark or rows.sparkSession
    table = _ScratchTable(spark)
    with temporary_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(table.path, mode="errorifexists")
    if (tables := _scoped_tables.get()) is not None:
        tables.append(table)
    materialized_df = spark.read.schema(rows.schema).parquet(table.path)
    _backing_tables[materialized_df] = table
    return materialized_df


def read_materialized_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Read :func:`materialize` results that share a schema in one scan instead of a union."""
    paths = (_backing_tables[part].path for part in parts)
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(*paths)


def release(*dfs: DataFrame) -> None:
    """Delete the tables backing :func:`materialize` results that are no longer needed.

    Other DataFrames are ignored, so a loop can release its input without knowing its origin.
    """
    for df in dfs:
        if (table := _backing_tables.pop(df, None)) is not None:
            table.delete()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written inside the ``with`` block when it exits."""
    tables: list[_ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.delete()


@atexit.register
def _delete_remaining_tables() -> None:
    # The JVM may have already shut down, in which case the tables are not deleted.
    with suppress(Py4JError, ConnectionError):
        for table in list(_existing_tables):
            table.delete()
