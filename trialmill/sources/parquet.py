"""Read Parquet inputs with their declared schemas, as a batch or as a stream."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.schemas import Schema, to_ddl
from trialmill.sources import files


def read_with_schema(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a file or folder assumed to match the schema, without triggering a Spark job."""
    files.require(spark, path, "parquet input")
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive in a folder, or replay a single file."""
    files.require(spark, path, "stream source")
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = files.join(folder, "{" + file_name + "}")
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
