"""Read and validate untrusted raw CSV extracts from other collection runs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_csv,
    when,
)

from trialmill.operators.joins import lookup_join
from trialmill.schemas import RAW_TRIALS, to_ddl
from trialmill.sources import files, small_files
from trialmill.sources.exchange import CSV_DIALECT
from trialmill.sources.scratch import materialize


class ParsedExtracts(NamedTuple):
    """Accepted `records` with their file_id, and `rejects` with their file, reason and raw text."""

    records: DataFrame
    rejects: DataFrame


def land_extracts(extracts_df: DataFrame, folder: str) -> None:
    """Write each row's `content` to a file, partitioned by `file_id`."""
    small_files.write_partitioned_files(
        extracts_df.select("file_id", "content"), ["file_id"], folder
    )


def read_extracts(spark: SparkSession, folder: str) -> ParsedExtracts:
    """Read a folder of CSV files as raw string columns.

    A file is accepted if its first record exactly matches the `RAW_TRIALS` header. Records with too
    few fields are padded with nulls and those with too many are rejected. `file_id` is the
    partition value written by `land_extracts`, falling back to the last number in the file name.
    """
    files.require(spark, folder, "folder of CSV extracts")
    n_tasks = small_files.estimate_task_count(spark, folder)
    lines_df = _read_lines(spark, folder)
    parsed_df = materialize(
        _parse_records(lines_df).coalesce(n_tasks), "extract-records"
    )
    headers_df = parsed_df.groupBy("file").agg(
        F.min("line_no").alias("header_no"),
        min_by("is_header", "line_no").alias("accepted"),
    )
    records_df = lookup_join(
        parsed_df, headers_df.filter("accepted").select("*", _file_id()), ["file"]
    )
    records_df = records_df.filter(col("line_no") > col("header_no"))

    empty_files_df = small_files.find_skipped_files(
        lines_df, headers_df.selectExpr("file AS file_path")
    )
    bad_files_df = (
        headers_df.filter(~col("accepted").eqNullSafe(True))
        .selectExpr("file", "'wrong_header' AS reason")
        .union(empty_files_df.selectExpr("file_path", "'empty_file'"))
        .select(_file_id(), "file", "reason")
    )
    bad_records_df = records_df.filter(col("overlong").isNotNull()).selectExpr(
        "file_id", "file", "'too_many_fields' AS reason", "overlong AS record"
    )
    return ParsedExtracts(
        records=records_df.filter(col("overlong").isNull()).selectExpr(
            "file_id", *RAW_TRIALS
        ),
        rejects=bad_records_df.unionByName(bad_files_df, allowMissingColumns=True),
    )


def _file_id() -> Column:
    id_from_partition = regexp_extract("file", r"/file_id=(-?\d+)", 1).try_cast("long")
    id_from_file_name = regexp_extract("file", r"(?<!\d)(\d+)[^\d/]*$", 1).try_cast(
        "long"
    )
    return coalesce(id_from_partition, id_from_file_name).alias("file_id")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's fields, with its raw text in the corrupt record column `misfit`.

    Spark only exposes the raw text of records with the wrong field count, so the schema declares
    one extra field. By default it also detects one line ending per file and normalizes those inside
    quotes. Splitting on LF preserves them and supports mixed line endings, but leaves the CR of a
    CRLF to be stripped from the last field.
    """
    return spark.read.option("inputBufferSize", 1 << 16).csv(
        folder,
        to_ddl({**RAW_TRIALS, "surplus": "STRING", "misfit": "STRING"}),
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="misfit",
        recursiveFileLookup=True,
        **CSV_DIALECT,
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Return each record with its `file` and a `line_no` that increases within that file.

    `overlong` holds the text of records with too many fields.
    """
    n_delimiters = length(regexp_replace("misfit", '"[^"]*+"|[^,"]++', ""))
    ends_with_quote = col("misfit").rlike(r'"\r?\z').eqNullSafe(True)
    n_fields = col("n_fields")
    n_expected_fields = len(RAW_TRIALS)
    last_field = get(array(*RAW_TRIALS), n_fields - 1)
    ends_with_cr = last_field.endswith("\r") & ~ends_with_quote
    fields = [
        expr(f"if(cr_field = {position}, without_cr, {name}) AS {name}")
        for position, name in enumerate(RAW_TRIALS, start=1)
    ]
    record_text = coalesce(
        "misfit", to_csv(struct(*RAW_TRIALS, "surplus"), CSV_DIALECT)
    )
    overlong_record = when(n_fields > n_expected_fields, record_text).alias("overlong")
    is_header = isnull("overlong") & (array(*RAW_TRIALS) == lit(list(RAW_TRIALS)))
    return (
        lines_df.withColumns(
            {
                "file": col("_metadata.file_path"),
                "line_no": monotonically_increasing_id(),
                "n_fields": coalesce(n_delimiters, lit(n_expected_fields)) + 1,
            }
        )
        .withColumns(
            {
                "cr_field": when(ends_with_cr, n_fields).otherwise(0),
                "without_cr": nullif(regexp_replace(last_field, r"\r\z", ""), lit("")),
            }
        )
        # Drop empty CRLF-terminated lines, which parse as single-field records.
        .filter("cr_field != 1 OR without_cr IS NOT NULL")
        .select("file", "line_no", overlong_record, *fields)
        .withColumn("is_header", is_header)
    )
