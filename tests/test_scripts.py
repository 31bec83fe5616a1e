"""Tests for splitting and running SQL scripts."""

import pyarrow.csv
import pytest

from tests.support import raw_row, create_trials_df
from trialmill.errors import InvalidInputError, MissingInputError
from trialmill.jobs.scripts import run_script, read_saved_results, split_statements
from trialmill.sources.trials_table import TrialsTable


@pytest.fixture
def run(spark, tmp_path):
    table = TrialsTable(spark, str(tmp_path / "trials"))
    table.load(
        create_trials_df(spark, [raw_row("A", brief_title=' "x"\n'), raw_row("B")])
    )

    def run_sql(script, file_format="parquet"):
        (tmp_path / "script.sql").write_text(script)
        run_script(
            spark,
            str(tmp_path / "script.sql"),
            table.location,
            str(tmp_path),
            file_format,
        )

    return run_sql


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"""SELECT 'a;\';', "b;", `c;`, r'\' -- it's; here""" + "\nFROM t",
        "SELECT /* a; /* 'nested; */ comment; */ 'it''s;'",
        "-- leading\nSELECT '--'",
    ]
    assert (
        split_statements("; ;\n".join(statements) + "; /* ; */; -- the end;")
        == statements
    )


def test_saves_complete_results_in_order(spark, settings, run, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.files.maxRecordsPerFile": "400"})
    view_sql = (
        "CREATE TEMP VIEW titled AS SELECT nct_id AS `the id`, brief_title FROM trials"
    )
    run(
        f"{view_sql}; SELECT * FROM titled ORDER BY 1 DESC; SELECT id FROM range(5000) ORDER BY -id"
    )
    saved = {
        n: sorted(df.collect())
        for n, df in read_saved_results(spark, str(tmp_path)).items()
    }
    assert (
        saved[2] == [(1, ("B", None)), (2, ("A", ' "x"\n'))]
        and saved[2][0].row["the id"] == "B"
    )
    assert saved[3] == [(n, (5000 - n,)) for n in range(1, 5001)]
    assert list(saved) == [2, 3] and not spark.catalog.tableExists("titled")

    run("SELECT count(*) AS n FROM trials", "csv")
    (part_file,) = (tmp_path / "statement_1").glob("*.csv")
    assert pyarrow.csv.read_csv(part_file).to_pylist() == [{"n": 2}]


@pytest.mark.parametrize(
    "failing", ["SELEC 1", "SELECT 1 / (id - 900) FROM range(1000)"]
)
def test_failed_statement_is_reported_and_writes_no_output(
    spark, run, tmp_path, failing
):
    with pytest.raises(InvalidInputError, match="statement 2 failed"):
        run(f"SELECT 1; {failing}; SELECT 3")
    assert list(read_saved_results(spark, str(tmp_path))) == [1]
    assert [path.name for path in tmp_path.glob("statement_*")] == ["statement_1"]


def test_missing_script_or_table_error_includes_path(spark, tmp_path):
    script_path = tmp_path / "script.sql"
    missing_path = str(tmp_path / "absent")
    script_path.write_text("SELECT 1")
    for source in (missing_path, str(script_path)):
        with pytest.raises(MissingInputError, match="absent"):
            run_script(spark, source, missing_path, str(tmp_path))
