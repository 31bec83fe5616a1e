"""Test the CLI, from raw response ingestion through exports and maintenance jobs."""

import shlex

import pytest
from trialmill.cli import main


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    """Return a CLI runner that expands `@name` to an input table path and `~` to `tmp_path`."""

    def expand_arg(arg):
        if arg.startswith("@"):
            return f"{awkward_folder}/{arg[1:]}.parquet"
        return arg.replace("~", str(tmp_path))

    return lambda command: main(
        [expand_arg(arg) for arg in shlex.split(command)], spark
    )


@pytest.mark.parametrize(
    "line",
    [
        "collect --input ~/absent --output ~",
        "capture-changes --input ~/absent --raw @trials_raw --input-format parquet --output ~",
        "sql-file --input ~/absent --table ~ --output ~",
        "rescore --table ~/absent --model-folder ~ --output ~",
        "validate --input ~/absent --output ~",
        "restart-points --input ~/absent --output ~",
        "clean --input ~/absent --output ~",
        "clean-extracts --input ~/absent --output ~",
        "issue-log --input ~/absent --output ~",
        "load --input ~/absent --table ~",
        "export --table ~/absent --output ~",
        "cube --table ~/absent --output ~",
        "refresh --input ~/absent --output ~",
        "upsert --input @study_updates --table ~/absent",
        "add-areas --input @study_pages --raw @trials_raw --input-format parquet --table ~/absent",
        "summary --input @study_updates --table ~/absent --output ~",
        "query --query stop_reasons --data ~/absent",
        "stream-collect --input ~/absent --output ~",
        "stream-clean --input ~/absent --output ~",
        "stream-headline --input @study_updates --table ~/absent --output ~",
        "stream-alerts --input @study_updates --watchlists @watchlists --raw ~/absent --output ~",
        "stream-suspensions --input ~/absent --output ~",
        "stream-reasons --input ~/absent --output ~",
        "stream-quality --input ~/absent --output ~",
        "stream-health --input ~/absent --output ~",
    ],
)
def test_missing_input_fails_and_reports_path(run, capsys, line):
    assert run(line) == 1
    assert "/absent" in capsys.readouterr().err


def test_audit_fails_when_no_studies_are_collected(run, capsys):
    assert run("audit --input @api_responses") == 0
    assert run("audit --input @api_responses --areas podiatry") == 1
    assert "no area collected a study" in capsys.readouterr().err


def test_named_query_prints_or_saves_result(run, awkward_folder, tmp_path, capsys):
    assert run(f"query --query stop_reasons --data {awkward_folder}") == 0
    assert "Safety concern" in capsys.readouterr().out
    assert run(f"query --query stop_reasons --data {awkward_folder} --save ~") == 0
    (csv_path,) = (tmp_path / "stop_reasons").glob("*.csv")
    assert csv_path.read_text().startswith("stop_reason_category,n_trials,row_no\n")


def test_loaded_table_supports_sql_and_model_commands(spark, run, tmp_path, capsys):
    assert run("clean --input @trials_raw --input-format parquet --output ~") == 0
    assert run("load --input ~/clean --table ~/trials") == 0
    sql_args = ["sql", "--table", f"{tmp_path}/trials", "--statement"]
    session = spark.newSession()
    assert (
        main([*sql_args, "SELECT nope FROM trials"], session)
        == main([*sql_args, "SELEC"], session)
        == 1
    )
    multi_view_sql = (
        "SELECT max(n_trials) < (SELECT count(*) FROM trials) FROM stop_reasons"
    )
    assert main([*sql_args, multi_view_sql], session) == 0
    assert "true" in capsys.readouterr().out

    model_args = "--model reason --table ~/trials --model-folder ~/model"
    assert run(f"score {model_args} --output ~") == run(f"train {model_args}") == 1
    assert run(f"train {model_args} --labels @reason_labels") == 0
    assert run(f"score {model_args} --output ~ --format parquet") == 0
    assert (
        "predicted_category"
        in spark.read.parquet(str(tmp_path / "reason_scores")).columns
    )
