"""Read and write Parquet or CSV tables exchanged between jobs or with external tools.

Multiline CSV files are not splittable, so each is read by a single task. Use Parquet between jobs
and CSV where an external tool requires it.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from trialmill.errors import InvalidInputError, MissingInputError, OutputConflictError
from trialmill.schemas import Schema, to_ddl
from trialmill.sources import files, parquet

FileFormat = Literal["parquet", "csv"]

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark skips names that start with an underscore or a dot, such as marker and temporary files.
_DATA_FILE_GLOB = "[^_.]*"

# With a sentinel that matches no real value, an empty field reads as null and `""` as an empty
# string.
_NULL_SENTINEL = f"{chr(0xFFFF)}null"


def validate_overwrite_path(spark: SparkSession, path: str, output_glob: str) -> None:
    """Reject a path with data files not matching `output_glob`, to prevent accidental data loss."""
    if files.count_entries(spark, path, _DATA_FILE_GLOB) > files.count_entries(
        spark, path, output_glob
    ):
        raise OutputConflictError(f"{path} holds files that are not earlier output")


def write_table(df: DataFrame, path: str, file_format: FileFormat = "parquet") -> None:
    """Write the DataFrame to a folder, overwriting previous output. CSV files include a header."""
    validate_overwrite_path(df.sparkSession, path, "part-*")
    options = {"header": True, **CSV_DIALECT} if file_format == "csv" else {}
    df.write.save(path, file_format, mode="overwrite", **options)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting previous output, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read a job's input, raising if it is missing, incomplete or lacks a required column."""
    files.require(spark, path, f"{file_format} input")
    if files.count_entries(spark, path, "_temporary"):
        raise MissingInputError(f"the job that writes {path} has not finished")
    if not files.count_entries(spark, path, _DATA_FILE_GLOB):
        raise MissingInputError(f"no {file_format} files at {path}")
    options = (
        {"header": True, "multiLine": True, **CSV_DIALECT}
        if file_format == "csv"
        else {}
    )
    actual_columns = spark.read.load(path, file_format, **options).columns
    if missing_columns := [name for name in schema if name not in actual_columns]:
        raise InvalidInputError(
            f"{path} lacks the columns: {', '.join(missing_columns)}"
        )
    return scan_table(spark, path, schema, file_format)


def scan_table(
    spark: SparkSession, path: str, schema: Schema, file_format: FileFormat = "parquet"
) -> DataFrame:
    """Read `write_table` output. A mismatched CSV header or malformed record fails the scan."""
    if file_format == "parquet":
        return parquet.read_with_schema(spark, path, schema)
    return spark.read.csv(
        path,
        to_ddl(schema),
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL,
        **CSV_DIALECT,
    )
