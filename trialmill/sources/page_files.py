"""Read and write the landing folder of JSON pages: one file per page, partitioned by area.

A page is either the file `area=<area>/pull_id=<id>,page_no=<n>.json` or any file in
`area=<area>/pull_id=<id>/page_no=<n>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    format_string,
    is_valid_utf8,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
)

from trialmill.errors import InvalidInputError
from trialmill.functions.json_text import (
    parse_wrapped_json,
    unwrap_object,
    is_single_json_object,
)
from trialmill.operators.rows import with_column_evaluated_once
from trialmill.schemas import PAGE_BODY
from trialmill.sources import files, small_files
from trialmill.sources.scratch import materialize

_PARTITION_SCHEMA = {"area": "STRING", "pull_id": "BIGINT", "page_no": "INT"}
# The placeholder Spark writes in a folder name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_page_files(pages_df: DataFrame, folder: str) -> None:
    """Write each page's raw `body` to a new landing folder, as a collector would.

    Spark's writer can't set file names, so non-local file systems get one folder per page.
    """
    if (local_path := files.get_local_path(pages_df.sparkSession, folder)) is None:
        small_files.write_partitioned_files(
            pages_df.select(*_PARTITION_SCHEMA, "body"), list(_PARTITION_SCHEMA), folder
        )
        return
    path = format_string(
        "area=%s/pull_id=%s,page_no=%s.json",
        *map(_escape_partition_value, _PARTITION_SCHEMA),
    )
    content = array_join(collect_list("body"), "\n").alias("content")
    # Grouping by area first would make all tasks contend for the same folder at once.
    contents_df = pages_df.groupBy("pull_id", "page_no", "area").agg(content)
    small_files.write_named_files(contents_df.withColumn("path", path), local_path)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's pull_id, area, page_no, studies and next_page_token.

    To avoid silently losing studies, raise `InvalidInputError` with the path of a file that is not
    exactly one UTF-8 JSON object or is outside the expected partition layout.
    """
    files.require(spark, folder, "landing folder")
    n_tasks = small_files.estimate_task_count(spark, folder)
    # The text source can decompress files, but has more per-file overhead than binaryFile.
    json_files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    pages_df = _parse_page_files(json_files_df, col("content").cast("string"), n_tasks)
    invalid_files_df = pages_df.filter("NOT is_page").select("file_path")
    if pages_df.count() != files.count_files(spark, folder):
        all_files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        other_files_df = all_files_df.filter(
            "NOT endswith(_metadata.file_name, '.json')"
        )
        pages_df = pages_df.union(
            _parse_page_files(other_files_df, col("value"), n_tasks)
        )
        skipped_files_df = small_files.find_skipped_files(
            all_files_df, pages_df.select("file_path")
        )
        invalid_files_df = (
            pages_df.filter("NOT is_page").select("file_path").union(skipped_files_df)
        )
    if invalid_file := invalid_files_df.first():
        raise InvalidInputError(
            f"{invalid_file.file_path} is not one JSON page in its page's folder"
        )
    return pages_df.drop("file_path", "is_page")


def _parse_page_files(files_df: DataFrame, content: Column, n_tasks: int) -> DataFrame:
    """Parse and materialize one row per file, with `file_path` and an `is_page` validity flag."""
    bodies_df = files_df.select(content.alias("value"), "_metadata.file_path").coalesce(
        n_tasks
    )
    file_name_pattern = r"/(pull_id=[^/,]*),(page_no=[^/,]*)\.json$"
    bodies_df = with_column_evaluated_once(
        bodies_df, "place", regexp_replace("file_path", file_name_pattern, "/$1/$2/")
    )
    bodies_df = bodies_df.select(
        *map(_extract_partition_value, _PARTITION_SCHEMA), "value", "file_path"
    )

    body, parsed = col("value"), col("parsed")
    has_partition_values = array_size(
        array_compact(array(*map(length, _PARTITION_SCHEMA)))
    ) == len(_PARTITION_SCHEMA)
    pages_df = with_column_evaluated_once(
        bodies_df, "parsed", parse_wrapped_json(body, PAGE_BODY)
    ).select(
        "pull_id",
        "area",
        "page_no",
        unwrap_object(parsed)["studies"].alias("studies"),
        unwrap_object(parsed)["nextPageToken"].alias("next_page_token"),
        "file_path",
        (
            has_partition_values
            & is_valid_utf8(body)
            & is_single_json_object(body, parsed)
        ).alias("is_page"),
    )
    return materialize(pages_df, "pages")


def _escape_partition_value(name: str) -> Column:
    value = coalesce(
        nullif(col(name).cast("string"), lit("")), lit(_HIVE_DEFAULT_PARTITION)
    )
    return replace(url_encode(value), lit("+"), lit("%20"))


def _extract_partition_value(name: str) -> Column:
    """Extract a partition value from the file path, decoding both URI and partition escaping."""
    value = nullif(regexp_extract("place", f".*/{name}=([^/]*)/", 1), lit(""))
    for _ in range(2):
        value = try_url_decode(replace(value, lit("+"), lit("%2B")))
    return value.try_cast(_PARTITION_SCHEMA[name]).alias(name)
