"""Temporary storage in the shared checkpoint directory, so data survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trialmill.errors import TrialmillError
from trialmill.sources import files

_scoped_folders: ContextVar[list[files.ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise TrialmillError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trialmill-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder, deleted when its `scratch_scope` or the application ends."""
    folder = files.ManagedFolder(spark, get_checkpoint_dir(spark), f"trialmill-{label}")
    folder.remove_at_exit()
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Results must be persisted elsewhere by then."""
    created_folders: list[files.ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    Like `checkpoint()`, this truncates the lineage. Using Parquet also enables column pruning
    downstream and gives the join planner accurate size statistics.
    """
    return materialize_steps(rows.sparkSession, label, lambda: rows)


def materialize_steps(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch tables."""
    path = create_scratch_folder(spark, label)
    with scratch_scope():
        df = build()
        df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)
