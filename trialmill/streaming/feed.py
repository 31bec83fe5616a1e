"""Sources, triggers and sinks shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trialmill.operators.joins import lookup_join
from trialmill.schemas import API_RESPONSES, STUDY_UPDATES
from trialmill.sources import files
from trialmill.sources.exchange import validate_overwrite_path
from trialmill.sources.parquet import read_stream
from trialmill.sources.scratch import scratch_scope
from trialmill.sources.slots import BUCKET_COL, build_bucket_filter, build_bucket_writer
from trialmill.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamSource:
    """A streaming Parquet file source with its batch size and trigger settings.

    Without an `interval`, such as "5 minutes", a job processes the available files and then stops.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def updates(self) -> DataFrame:
        """Read the source as a stream of study versions."""
        return read_stream(self.spark, self.path, STUDY_UPDATES, self.files_per_batch)

    def responses(self) -> DataFrame:
        """Read the source as a stream of API responses."""
        return read_stream(self.spark, self.path, API_RESPONSES, self.files_per_batch)

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start a query with this source's trigger, checkpointing to `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _default_state_partitions(self.spark):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch and its id. It must be idempotent under replay."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_fn(batch_df, batch_id)

        return self.start(
            stream.writeStream.foreachBatch(process_with_cleanup), checkpoint_dir
        )

    def publish(self, aggregates: DataFrame, output: str) -> StreamingQuery:
        """Overwrite `published(output)` with a small streaming aggregate after each micro-batch."""
        table = StoredTable(self.spark, result_path(output))
        table.create_if_absent(aggregates.schema)
        writer = aggregates.writeStream.foreachBatch(
            lambda batch_df, _: table.replace(batch_df)
        )
        return self.start(writer.outputMode("complete"), checkpoint_path(output))


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by batch for idempotent replays and bucketed by `key` for lookups."""

    spark: SparkSession
    folder: str
    schema: StructType
    key: str

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and return a DataFrame that reads it back."""
        path = files.join(self.folder, f"batch={batch_id}")
        validate_overwrite_path(self.spark, path, "part-*")
        build_bucket_writer(batch_df, self.key).parquet(path, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        return self.spark.read.schema(self.schema).parquet(self.folder).drop("batch")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in `keys_df`, with their `batch`, using bucket pruning."""
        schema = (
            StructType(list(self.schema))
            .add(BUCKET_COL, "integer")
            .add("batch", "long")
        )
        df = self.spark.read.schema(schema).parquet(self.folder)
        pruned = df.filter(build_bucket_filter(keys_df, self.key)).drop(BUCKET_COL)
        return lookup_join(
            pruned, keys_df.select(self.key).distinct(), [self.key], "left_semi"
        )


def result_path(output: str) -> str:
    """Return the result table path under a job's output folder."""
    return files.join(output, "result")


def checkpoint_path(output: str) -> str:
    """Return the checkpoint path under a job's output folder."""
    return files.join(output, "progress")


def published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest aggregates written by `StreamSource.publish`."""
    return StoredTable(spark, result_path(output)).read()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], n_salts: int = 64
) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. State holds only the keys.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would go to
    one task. A first pass, salted by source partition, reduces them to at most `n_salts` rows.
    """
    salted = stream.withColumn("_salt", spark_partition_id() % n_salts)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the default parallelism, unless already configured.

    A query captures the setting at startup, and adaptive execution can't resize state partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
