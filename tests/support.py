"""Test data builders and result comparison helpers. All records are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmill.domain import AREA
from trialmill.plans.cleaning import clean_trials
from trialmill.queries.dataset import TABLES
from trialmill.queries.statements import statement
from trialmill.schemas import RAW_TRIALS, to_ddl

BASE_TIMESTAMP = datetime(2026, 1, 1)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def raw_row(nct_id="NCT1", area="oncology", **overrides):
    defaults = {
        "overall_status": "COMPLETED",
        "phase": "PHASE2",
        "study_type": "INTERVENTIONAL",
    }
    return (
        dict.fromkeys(RAW_TRIALS)
        | defaults
        | {"nct_id": nct_id, AREA: area}
        | overrides
    )


def make_update_row(
    update_id, nct_id, day, pulled_day=None, is_removed=False, **overrides
):
    """Build a study update posted (and, by default, pulled) `day` days after BASE_TIMESTAMP."""
    return raw_row(nct_id, **overrides) | {
        "update_id": update_id,
        "changed_at": BASE_TIMESTAMP + timedelta(day),
        "pulled_at": BASE_TIMESTAMP
        + timedelta(day if pulled_day is None else pulled_day),
        "is_removed": is_removed,
    }


def make_nested_study(nct_id, title=None, status="COMPLETED"):
    return {
        "protocolSection": {
            "identificationModule": {"nctId": nct_id, "briefTitle": title},
            "statusModule": {"overallStatus": status},
            "designModule": {"studyType": "INTERVENTIONAL", "phases": ["PHASE2"]},
        }
    }


def make_response_row(response_id, page_no=1, studies=(), next_token=None, **overrides):
    return {
        "response_id": response_id,
        "pull_id": 1,
        "area": "oncology",
        "page_no": page_no,
        "page_token": None,
        "requested_at": BASE_TIMESTAMP,
        "http_status": 200,
        "body": json.dumps({"studies": list(studies), "nextPageToken": next_token}),
    } | overrides


def create_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def create_input_df(spark, name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def create_trials_df(spark, rows):
    return clean_trials(create_input_df(spark, "trials_raw", rows))


def write_file(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), path)
    return str(path)


def write_dataset(folder, **tables):
    """Write every input table to `folder` as Parquet, leaving unspecified tables empty."""
    for name in TABLES:
        write_file(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def run_reference_sql(folder, query_name):
    """Run the query's reference SQL in DuckDB and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(statement(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def column(df, name):
    return [row[name] for row in df.collect()]


def collect_as_dict(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in df.collect()}


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def is_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_scanned(spark, action):
    """Run the action and return the number of rows its tasks read from files."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def measure_shuffle_bytes(spark, action):
    """Run the action and return its total shuffle write bytes."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def _sum_stage_metric(spark, action, get_metric):
    context = spark.sparkContext._jsc.sc()

    def iter_stage_metrics():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), get_metric(stage)

    last_stage_id, _ = next(iter_stage_metrics(), (-1, 0))
    action()
    return sum(
        value
        for _, value in takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_metrics()
        )
    )


@contextmanager
def failing_once(target, func_name):
    """Inject a failure after the first call to `func_name` completes; expect the block to raise."""
    original = getattr(target, func_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(target, func_name, call_then_fail)
        yield
