"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hashmark.toolkit import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hashmark-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/hashmark-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    path = scratch_path(spark, label)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if scope := _scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch Parquet and read it back, giving later plans column pruning and accurate size stats."""
    path = create_scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a dedicated `scratch_scope`, for recurring steps such as streaming micro-batches."""
    with scratch_scope():
        yield materialize(rows, label)


@contextmanager
def superseding(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop state while keeping disk usage bounded across iterations.

    Each table is deleted once the next is written or the block exits. Its shuffle files are released when the next
    write starts.
    """
    with ExitStack() as current_scope:

        def materialize_state(rows: DataFrame) -> DataFrame:
            release_shuffles(rows.sparkSession)
            with current_scope.pop_all() as previous_scope:
                previous_scope.callback(_scope.reset, _scope.set(current_scope))
                return materialize(rows, label)

        yield materialize_state


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark deletes unreferenced shuffle files now instead of up to 30 minutes later."""
    spark._jvm.System.gc()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()
