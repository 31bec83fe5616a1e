"""Helpers for reading and writing many small files, such as collector output."""

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialmill.operators.joins import get_shuffle_partitions
from trialmill.sources import files

_BYTES_PER_TASK = 64 << 20


def write_partitioned_files(
    df: DataFrame, partition_cols: Sequence[str], folder: str
) -> None:
    """Write the single non-partition column as text files, partitioned by `partition_cols`."""
    # The cost is per file rather than per byte, so small partitions must not be coalesced.
    repartitioned = df.repartition(get_shuffle_partitions(df), *partition_cols)
    repartitioned.write.partitionBy(*partition_cols).mode("append").text(folder)


def write_named_files(df: DataFrame, folder: str) -> None:
    """Write each row's `content` to its relative `path` in a new folder mounted on all executors.

    Spark's writer would create a folder and a checksum file per row, all moved by the driver.
    Task retries are idempotent: they rewrite the same bytes in place without truncating the file.
    """

    def write_files(batches):
        created_dirs: set[str] = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = os.path.join(folder, path)
                if (parent := os.path.dirname(target)) not in created_dirs:
                    os.makedirs(parent, exist_ok=True)
                    created_dirs.add(parent)
                with open(
                    os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["path"])

    files.make_folder(df.sparkSession, f"file:{folder}")
    encoded = df.select("path", col("content").cast("binary"))
    encoded.mapInArrow(write_files, "path string").write.save(
        format="noop", mode="append"
    )


def estimate_task_count(spark: SparkSession, folder: str) -> int:
    """Estimate the task count by folder size. Spark would use one per 32 files, however small."""
    tasks_by_size = files.size_in_bytes(spark, folder) // _BYTES_PER_TASK
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)


def find_skipped_files(scan_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the `file_path` of each input file of `scan_df` that is missing from `loaded_df`.

    Spark lists zero-byte files but silently skips them when reading.
    """
    paths = pa.table({"file_path": pa.array(scan_df.inputFiles(), pa.string())})
    # The listing and the scan differ in how many slashes follow the URI scheme.
    normalized_path = "regexp_replace(file_path, ':///', ':/') AS file_path"
    listed_df = scan_df.sparkSession.createDataFrame(paths).selectExpr(normalized_path)
    return listed_df.join(loaded_df.selectExpr(normalized_path), "file_path", "anti")
