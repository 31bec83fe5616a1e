"""Restartable full refresh pipeline, from API responses to exported reports."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trialmill.domain import AREAS
from trialmill.errors import EmptyCollectionError, MissingInputError
from trialmill.jobs import clean, collect, export, load
from trialmill.sources import files
from trialmill.sources.trials_table import TrialsTable

log = logging.getLogger(__name__)

STAGES = ("collect", "clean", "load", "export")

# Output paths, relative to the output directory shared with the collect and clean stages.
TABLE = "trials"
EXPORTS = "exports"
PROGRESS = "progress.json"


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    stage: str | None = None,
    areas: Sequence[str] = AREAS,
    page_cap: int | None = None,
    table_name: str = "trials",
) -> list[str]:
    """Run all stages, or only `stage` if given, and return the stages that ran.

    Rerunning an interrupted job with the same arguments resumes at the first incomplete stage;
    rerunning a completed job starts over. Before a stage writes anything, it and all downstream
    stages are marked incomplete, so partial output is never read. Intermediate data is Parquet.
    """
    raw_path, clean_path, table_path = (
        files.join(output, subdir) for subdir in (collect.RAW, clean.CLEAN, TABLE)
    )
    stage_runners = {
        "collect": lambda: collect.collect_studies(
            spark, source, output, areas, page_cap, "parquet"
        ),
        "clean": lambda: clean.clean_raw_table(
            spark, raw_path, output, "parquet", "parquet"
        ),
        "load": lambda: load.load_trials(
            spark, clean_path, table_path, table_name, "parquet"
        ),
        "export": lambda: export.export_reports(
            TrialsTable(spark, table_path).trials(), files.join(output, EXPORTS)
        ),
    }
    settings = {"source": source, "areas": list(areas), "page_cap": page_cap}
    previous_progress = _read_progress(spark, output)
    pending = _pending_stages(previous_progress, settings, stage)
    collect_settings = (
        settings if "collect" in pending else previous_progress["settings"]
    )
    if pending == ["export"] and not spark.catalog.tableExists(table_name):
        # The load stage ran in another session, whose catalog may not have been persisted.
        TrialsTable(spark, table_path).register(table_name)

    def write_progress(progress: dict) -> None:
        files.write_text(spark, files.join(output, PROGRESS), json.dumps(progress))

    try:
        for current_stage in pending:
            log.info("running the stage %s", current_stage)
            write_progress(
                {
                    "settings": collect_settings,
                    "finished": STAGES[: STAGES.index(current_stage)],
                }
            )
            stage_runners[current_stage]()
    except EmptyCollectionError:
        write_progress(previous_progress)
        raise
    write_progress(
        {
            "settings": collect_settings,
            "finished": STAGES[: STAGES.index(pending[-1]) + 1],
        }
    )
    return pending


def _read_progress(spark: SparkSession, output: str) -> dict:
    path = files.join(output, PROGRESS)
    if files.exists(spark, path):
        try:
            return json.loads(files.read_text(spark, path))
        except json.JSONDecodeError:
            log.warning("%s was cut short, so no stage counts as finished", path)
    return {"settings": None, "finished": []}


def _pending_stages(progress: dict, settings: dict, stage: str | None) -> list[str]:
    n_finished = len(progress["finished"])
    if stage is None:
        can_resume = progress["settings"] == settings and n_finished < len(STAGES)
        return list(STAGES[n_finished if can_resume else 0 :])
    if stage not in STAGES:
        raise ValueError(f"the stage must be one of {', '.join(STAGES)}, not {stage!r}")
    if STAGES.index(stage) > n_finished:
        incomplete_stage = STAGES[n_finished]
        raise MissingInputError(
            f"the stage {stage} has no input: {incomplete_stage} has not finished"
        )
    return [stage]
