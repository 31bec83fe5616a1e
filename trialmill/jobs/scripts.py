"""Run a SQL script against the trials table and save the full result of each statement."""

import json
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
)

from trialmill.errors import InvalidInputError
from trialmill.jobs.views import create_analyst_session
from trialmill.operators.joins import lookup_join
from trialmill.sources import files
from trialmill.sources.exchange import FileFormat, write_table
from trialmill.sources.scratch import materialize, scratch_scope
from trialmill.sources.trials_table import TrialsTable

# Lists the statements whose results were saved by the latest run.
MANIFEST = "statements.json"

_QUOTED_PATTERN = (
    r"""(?<!\w)[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
)
_TOKEN_PATTERN = re.compile(
    rf"(?P<comment>--[^\r\n]*|/\*)|{_QUOTED_PATTERN}|\S", re.DOTALL
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping empty statements."""
    statements = []
    start = 0
    position = 0
    has_code = False
    while token := _TOKEN_PATTERN.search(script, position):
        position = (
            _find_comment_end(script, token.start())
            if token[0] == "/*"
            else token.end()
        )
        if token[0] == ";":
            statements += [script[start : token.start()].strip()] * has_code
            start, has_code = position, False
        elif not token["comment"]:
            has_code = True
    return statements + [script[start:].strip()] * has_code


def run_script(
    spark: SparkSession,
    script_path: str,
    table_path: str,
    output: str,
    file_format: FileFormat = "parquet",
) -> None:
    """Run a script's statements in order, exposing the table at `table_path` as `trials`.

    Each result overwrites its statement's numbered subdirectory, preserving its columns and its
    row order across files. Statements with no result set, such as CREATE VIEW, get no directory.
    A failing statement aborts the job without saving a partial result.
    """
    files.require(spark, script_path, "SQL file")
    session = create_analyst_session(TrialsTable(spark, table_path))
    manifest: dict[int, str] = {}
    for statement_no, statement in enumerate(
        split_statements(files.read_text(spark, script_path)), start=1
    ):
        try:
            if (result_df := session.sql(statement)).columns:
                _save_in_order(
                    result_df, result_path(output, statement_no), file_format
                )
                manifest[statement_no] = statement
        except (PySparkException, Py4JJavaError) as error:
            reason = (
                str(getattr(error, "java_exception", error)).strip().splitlines()[0]
            )
            raise InvalidInputError(
                f"statement {statement_no} failed: {reason}"
            ) from error
        finally:
            files.write_text(
                spark, files.join(output, MANIFEST), json.dumps(manifest, indent=1)
            )


def result_path(output: str, statement_no: int) -> str:
    """Return the output path for a statement's result."""
    return files.join(output, f"statement_{statement_no}")


def read_saved_results(spark: SparkSession, output: str) -> dict[int, DataFrame]:
    """Read the latest run's Parquet results, keyed by statement number.

    Each DataFrame has a 1-based `row_no` and a `row` struct holding the result's columns.
    """
    files.require(spark, files.join(output, MANIFEST), "results of a SQL file")
    statement_numbers = map(
        int, json.loads(files.read_text(spark, files.join(output, MANIFEST)))
    )
    return {
        n: _add_row_numbers(spark.read.parquet(result_path(output, n)))
        for n in statement_numbers
    }


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise InvalidInputError("the SQL file has a comment that is never closed")


def _save_in_order(df: DataFrame, path: str, file_format: FileFormat) -> None:
    """Write rows in order, staging in scratch space so a query failure leaves `path` untouched."""
    indexed_df = df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("at")
    )
    with scratch_scope():
        write_table(
            materialize(indexed_df, "result").orderBy("at").select("row.*"),
            path,
            file_format,
        )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    file_indices = regexp_extract_all(
        "_metadata.file_name", lit(r"(?:^part-|-c)(\d+)(?=[-.])")
    )
    file_key = struct(
        get(file_indices, 0).cast("long"), element_at(file_indices, -1).cast("long")
    )
    rows_df = df.select(
        struct("*").alias("row"), file_key.alias("part"), "_metadata.row_index"
    )
    row_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        rows_df.groupBy("part").count().select("part", row_offset.alias("before"))
    )
    joined_df = lookup_join(rows_df, offsets_df, ["part"], "left")
    return joined_df.selectExpr("before + row_index + 1 AS row_no", "row")
