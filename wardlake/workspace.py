"""Working files, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from wardlake.session import is_local, get_unset_settings, overridden

# Upstream shuffle files aren't needed once a table is written. By default, Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_dir", default=None)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a small directory, such as a table's versions, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so Spark and ``pyarrow.fs`` resolve it the same way."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def shared_dir(spark: SparkSession) -> str:
    """Return the fully qualified path of the directory shared by all executors.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it then falls back to a temporary directory
    that is deleted when the application exits.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not directory:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            _register_cleanup_at_exit(spark, tempfile.mkdtemp(prefix="wardlake-"))
        )
        directory = sc.getCheckpointDir()
    return qualify_path(spark, directory)


def unique_dir_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique directory path in shared storage and delete the directory on exit."""
    directory = unique_dir_path(spark, purpose)
    try:
        yield directory
    finally:
        filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
        filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that, on exit, deletes every table written by ``materialize`` within it.

    Yields a function that materializes a result in the enclosing scope, so the result outlives this one.
    """
    materialize_in_parent = partial(_materialize_to_parquet, _scratch_dir.get())
    with temporary_dir(spark, "scratch") as directory:
        token = _scratch_dir.set(directory)
        try:
            yield materialize_in_parent
        finally:
            _scratch_dir.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and read them back.

    This truncates the lineage, so losing an executor never reruns a completed download or write. Unlike a
    checkpoint, a Parquet table also gives the optimizer accurate size statistics for choosing a broadcast side.
    ``spark`` is the session to read with and defaults to that of ``rows``. The table is deleted when the
    enclosing ``scratch_scope`` exits or, if there is none, when the application exits.
    """
    return _materialize_to_parquet(_scratch_dir.get(), rows, spark)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage for task output, with the same lifetime as a materialized table."""
    scope = _scratch_dir.get()
    directory = unique_dir_path(spark, purpose, scope)
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(hadoop_path)
    return directory if scope else _register_cleanup_at_exit(spark, directory)


def _materialize_to_parquet(
    scope: str | None, rows: DataFrame, spark: SparkSession | None = None
) -> DataFrame:
    spark = spark or rows.sparkSession
    path = unique_dir_path(spark, "rows", scope)
    with overridden(
        rows.sparkSession,
        get_unset_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS),
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(
        path if scope else _register_cleanup_at_exit(spark, path)
    )


def _register_cleanup_at_exit(spark: SparkSession, directory: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    filesystem.deleteOnExit(hadoop_path)
    return directory
