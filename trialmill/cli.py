"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialmill import domain, schemas
from trialmill.errors import InvalidInputError, MissingInputError, TrialmillError
from trialmill.jobs import (
    clean,
    collect,
    export,
    load,
    refresh,
    scripts,
    summary,
    views,
)
from trialmill.models import classifiers, forecasts
from trialmill.queries.catalog import get_named_queries
from trialmill.session import build_session
from trialmill.sources import files
from trialmill.sources.exchange import read_table, write_table
from trialmill.sources.trials_table import TrialsTable
from trialmill.streaming import alerts, collection, monitors, suspensions, trials
from trialmill.streaming.feed import StreamSource

_FORMAT = {"choices": ["csv", "parquet"], "default": "csv"}
_MAX_DISPLAY_ROWS = 200

# Maps each model name to its (train, score) functions.
_MODELS = {
    "risk": (forecasts.train_risk_model, forecasts.score_risk),
    "duration": (forecasts.train_duration_model, forecasts.forecast_duration),
    "area": (classifiers.train_area_classifier, classifiers.classify_areas),
    "reason": (classifiers.train_reason_classifier, classifiers.classify_reasons),
}

_OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "the folder to write below"},
    "table": {"required": True, "help": "the location of the stored trials table"},
    "raw": {
        "required": True,
        "help": "the raw table that the stored trials were made from",
    },
    "watchlists": {"required": True, "help": "the watchlists, as Parquet"},
    "progress": {"required": True, "help": "the folder for the stream's checkpoint"},
    "data": {"required": True, "help": "a folder with the tables as <name>.parquet"},
    "input-format": _FORMAT
    | {"help": "the format of raw or clean input (default: csv)"},
    "format": _FORMAT | {"help": "the format to write (default: csv)"},
    "areas": {
        "nargs": "+",
        "default": domain.AREAS,
        "help": "search terms in priority order",
    },
    "new-areas": {
        "nargs": "+",
        "default": domain.ADDITIONAL_AREAS,
        "help": "search terms to add",
    },
    "page-cap": {"type": int, "help": "the most pages per search (default: no cap)"},
    "page-files": {
        "action": "store_true",
        "help": "the input is a folder of JSON pages",
    },
    "model": {"required": True, "choices": list(_MODELS)},
    "model-folder": {
        "required": True,
        "help": "where the model and its report are kept",
    },
    "labels": {"help": "labelled stop reasons as Parquet, for the reason model"},
    "statement": {"required": True, "help": "a query in Spark SQL"},
    "name": {"default": "trials", "help": "the table's name in SQL (default: trials)"},
    "stage": {"choices": refresh.STAGES, "help": "run only this stage"},
    "interval": {
        "help": 'keep running, a batch every "5 minutes" or so (default: drain and end)'
    },
    "files-per-batch": {
        "type": int,
        "default": StreamSource.files_per_batch,
        "help": "the batch size",
    },
    "save": {"help": "write the result below this folder instead of showing it"},
    "query": {
        "required": True,
        "choices": list(get_named_queries()),
        "metavar": "NAME",
    },
}
_FEED_OPTIONS = ("input", "interval", "files-per-batch")


class _Command(NamedTuple):
    purpose: str
    options: Sequence[str]
    run: Callable[[SparkSession, argparse.Namespace], object]


def _read_stored_trials(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return TrialsTable(spark, args.table).trials()


def _read_raw_trials(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.raw, schemas.RAW_TRIALS, args.input_format)


def _read_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.input, schemas.STUDY_UPDATES)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    collect.collect_studies(
        spark,
        args.input,
        args.output,
        args.areas,
        args.page_cap,
        args.format,
        args.page_files,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.full_refresh(
        spark, args.input, args.output, args.stage, args.areas, args.page_cap, args.name
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    try:
        result_df = views.create_analyst_session(TrialsTable(spark, args.table)).sql(
            args.statement
        )
    except AnalysisException as error:
        raise InvalidInputError(str(error).strip().splitlines()[0]) from error
    _show_or_save(result_df, "statement", args)


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    versioned_df = TrialsTable(spark, args.table).trials_with_version()
    forecasts.rescore_updated(versioned_df, args.model_folder, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = [_read_stored_trials(spark, args)]
    if args.model == "reason":
        if not args.labels:
            raise MissingInputError("the reason model needs --labels")
        inputs.append(read_table(spark, args.labels, schemas.REASON_LABELS))
    train, _ = _MODELS[args.model]
    train(*inputs, args.model_folder)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    _, score = _MODELS[args.model]
    scores_df = score(_read_stored_trials(spark, args), args.model_folder)
    write_table(scores_df, files.join(args.output, f"{args.model}_scores"), args.format)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    load.upsert_updates(TrialsTable(spark, args.table), _read_updates(spark, args))


def _add_areas(spark: SparkSession, args: argparse.Namespace) -> None:
    pages_df = read_table(spark, args.input, schemas.STUDY_PAGES)
    load.add_areas(
        TrialsTable(spark, args.table),
        pages_df,
        _read_raw_trials(spark, args),
        args.new_areas,
    ).show()


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    summary.update_monthly_summary(
        _read_stored_trials(spark, args), _read_updates(spark, args), args.output
    ).show()


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in TrialsTable(spark, args.table).unused_folders():
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(get_named_queries()[args.query](spark, args.data), args.query, args)


def _show_or_save(df: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.save:
        write_table(df, files.join(args.save, name), args.format)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_stream_command(
    purpose: str, options: Sequence[str], start_query: Callable
) -> _Command:
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        start_query(
            StreamSource(spark, args.input, args.files_per_batch, args.interval), args
        ).awaitTermination()

    return _Command(purpose, (*_FEED_OPTIONS, *options), run)


def _start_alerts(feed: StreamSource, args: argparse.Namespace) -> StreamingQuery:
    watchlists_df = read_table(feed.spark, args.watchlists, schemas.WATCHLISTS)
    return alerts.start_stop_alert_stream(
        feed, watchlists_df, _read_raw_trials(feed.spark, args), args.output
    )


_COMMANDS = {
    "collect": _Command(
        "turn landed API responses into the raw table",
        ("input", "output", "areas", "page-cap", "format", "page-files"),
        _collect,
    ),
    "audit": _Command(
        "count what a collection would hold, and fail if that is nothing",
        ("input", "areas", "page-cap"),
        lambda spark, args: collect.require_studies(
            collect.build_collection_audit(spark, args.input, args.areas, args.page_cap)
        ),
    ),
    "validate": _Command(
        "store good responses as typed pages and quarantine the others",
        ("input", "output"),
        lambda spark, args: collect.validate_responses(spark, args.input, args.output),
    ),
    "restart-points": _Command(
        "tell the collector where each unfinished search must go on",
        ("input", "output"),
        lambda spark, args: collect.write_restart_points(
            spark, args.input, args.output
        ),
    ),
    "capture-changes": _Command(
        "turn repeated pulls into a feed of new and changed studies",
        ("input", "raw", "input-format", "output", "areas"),
        lambda spark, args: collect.capture_changes(
            spark, args.input, _read_raw_trials(spark, args), args.output, args.areas
        ),
    ),
    "clean": _Command(
        "clean a raw table and summarize its quality",
        ("input", "output", "input-format", "format"),
        lambda spark, args: clean.clean_raw_table(
            spark, args.input, args.output, args.input_format, args.format
        ),
    ),
    "clean-extracts": _Command(
        "clean a folder of untrusted CSV extracts",
        ("input", "output", "format"),
        lambda spark, args: clean.clean_extracts(
            spark, args.input, args.output, args.format
        ),
    ),
    "issue-log": _Command(
        "list the raw values that cleaning corrects",
        ("input", "output", "input-format"),
        lambda spark, args: clean.write_issue_log(
            spark, args.input, args.output, args.input_format
        ),
    ),
    "load": _Command(
        "replace the stored table with clean trials",
        ("input", "table", "name", "input-format"),
        lambda spark, args: load.load_trials(
            spark, args.input, args.table, args.name, args.input_format
        ),
    ),
    "export": _Command(
        "export the eight standard reports",
        ("table", "output", "format"),
        lambda spark, args: export.export_reports(
            _read_stored_trials(spark, args), args.output, args.format
        ),
    ),
    "cube": _Command(
        "precompute the dashboard's figures for all filters",
        ("table", "output"),
        lambda spark, args: export.write_risk_cube(
            _read_stored_trials(spark, args), args.output
        ),
    ),
    "refresh": _Command(
        "collect, clean, load and export as one restartable job",
        ("input", "output", "stage", "areas", "page-cap", "name"),
        _refresh,
    ),
    "upsert": _Command(
        "merge study updates into the stored table", ("input", "table"), _upsert
    ),
    "add-areas": _Command(
        "extend the stored table with further areas, from decoded pages",
        ("input", "table", "raw", "input-format", "new-areas"),
        _add_areas,
    ),
    "register": _Command(
        "give the stored table a name in SQL",
        ("table", "name"),
        lambda spark, args: TrialsTable(spark, args.table).register(args.name),
    ),
    "compact": _Command(
        "merge a table's pending changes into its files",
        ("table",),
        lambda spark, args: TrialsTable(spark, args.table).compact(),
    ),
    "unused": _Command(
        "list the folders that a table no longer needs", ("table",), _list_unused
    ),
    "summary": _Command(
        "bring the monthly area-by-phase summary up to date from study updates",
        ("input", "table", "output"),
        _summarize,
    ),
    "history": _Command(
        "store every study's past statuses, from the raw table and study updates",
        ("input", "raw", "input-format", "output"),
        lambda spark, args: export.write_status_history(
            _read_raw_trials(spark, args), _read_updates(spark, args), args.output
        ),
    ),
    "train": _Command(
        "train a model", ("model", "table", "model-folder", "labels"), _train
    ),
    "score": _Command(
        "apply a saved model",
        ("model", "table", "model-folder", "output", "format"),
        _score,
    ),
    "rescore": _Command(
        "apply the saved risk model to new and updated trials",
        ("table", "model-folder", "output"),
        _rescore,
    ),
    "sql": _Command(
        "run a SQL statement on trials and the standard reports",
        ("table", "statement", "save", "format"),
        _run_sql,
    ),
    "sql-file": _Command(
        "run a file of SQL statements and save every result",
        ("input", "table", "output", "format"),
        lambda spark, args: scripts.run_script(
            spark, args.input, args.table, args.output, args.format
        ),
    ),
    "query": _Command(
        "run any named query", ("query", "data", "save", "format"), _run_query
    ),
    "stream-collect": _build_stream_command(
        "keep the raw table current as responses land",
        ("output", "areas"),
        lambda feed, args: collection.collect_continuously(
            feed, args.output, args.areas
        ),
    ),
    "stream-clean": _build_stream_command(
        "append cleaned updates to a change log",
        ("output",),
        lambda feed, args: trials.log_clean_updates(feed, args.output),
    ),
    "stream-upsert": _build_stream_command(
        "keep the stored table current from the update feed",
        ("table", "progress"),
        lambda feed, args: trials.start_upsert_stream(feed, args.table, args.progress),
    ),
    "stream-headline": _build_stream_command(
        "keep the termination rate by area current",
        ("table", "output"),
        lambda feed, args: trials.start_headline_rates_stream(
            feed, _read_stored_trials(feed.spark, args), args.output
        ),
    ),
    "stream-alerts": _build_stream_command(
        "alert watchlists to newly stopped trials",
        ("watchlists", "raw", "input-format", "output"),
        _start_alerts,
    ),
    "stream-suspensions": _build_stream_command(
        "follow suspended studies to their outcome",
        ("output",),
        lambda feed, args: suspensions.follow_suspensions(feed, args.output),
    ),
    "stream-reasons": _build_stream_command(
        "count stop reasons per week",
        ("output",),
        lambda feed, args: monitors.weekly_stop_reasons(feed, args.output),
    ),
    "stream-quality": _build_stream_command(
        "audit the update feed per day",
        ("output",),
        lambda feed, args: monitors.daily_feed_quality(feed, args.output),
    ),
    "stream-health": _build_stream_command(
        "watch the collector's failures",
        ("output",),
        lambda feed, args: monitors.request_health(feed, args.output),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trialmill", description="Clinical-trial analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.purpose, description=command.purpose
        )
        for option in command.options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trialmill").setLevel(logging.INFO)
    try:
        _COMMANDS[args.command].run(
            spark or build_session(f"trialmill {args.command}"), args
        )
    except TrialmillError as error:
        print(f"trialmill {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
