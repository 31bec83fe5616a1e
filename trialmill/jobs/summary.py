"""Incrementally maintain trial termination counts from updates, without a full recompute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from trialmill.domain import AREA
from trialmill.functions.trials import summed_counts, termination_rate, trial_counts
from trialmill.operators.rows import last_per_key
from trialmill.plans.history import VERSION_ORDER, clean_versions
from trialmill.sources import files
from trialmill.sources.scratch import materialize, scratch_scope
from trialmill.sources.stored import KeyedTable, StoredTable
from trialmill.sources.trials_table import add_initial_version

# Batch ID of the initial snapshot.
_INITIAL_BATCH_ID = -1

_DELTA_COLUMNS = {
    "total_trials": "trials_change",
    "terminated_trials": "terminated_change",
}


class IncrementalSummary:
    """Total and terminated trial counts per group, maintained from numbered batches of updates.

    A narrow state table stores each study's contribution to the counts, so a newer version can
    retract it and a replayed version is a no-op. Each step persists its changes first, and the
    counts and studies tables both record their last committed step. If a run fails at any point,
    the next run completes that step exactly once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], keep_history: bool
    ):
        self.keys = list(keys)
        self._keep_history = keep_history
        self._counts = StoredTable(spark, files.join(folder, "counts"))
        self._step = StoredTable(spark, files.join(folder, "step"))
        self._studies = KeyedTable(spark, files.join(folder, "studies"), ["nct_id"])
        self._contribution = [*VERSION_ORDER, "is_trial", *keys, "terminated_flag"]

    def start(self, trials: DataFrame) -> None:
        """Initialize the summary from cleaned trials. Do nothing if it is already initialized."""
        if self._counts.exists():
            return
        initial_versions = add_initial_version(trials).select(
            "nct_id", *self._contribution
        )
        self._studies.replace(initial_versions, step=0)
        counts = self._studies.read().groupBy(*self.keys).agg(*trial_counts())
        zero_deltas = [f"0L AS {name}" for name in _DELTA_COLUMNS.values()]
        counts = counts.selectExpr(
            f"{_INITIAL_BATCH_ID} AS batch", "*", *zero_deltas, "0 AS step"
        )
        self._counts.replace(counts, step=0, batch=_INITIAL_BATCH_ID)

    def history(self) -> DataFrame:
        """Return counts as of each retained `batch`, with `trials_change` and `terminated_change`."""
        is_latest = col("step") == F.max("step").over(Window.partitionBy("batch"))
        counts = self._counts.read().filter(col("batch") != _INITIAL_BATCH_ID)
        return (
            counts.withColumn("is_latest", is_latest)
            .filter("is_latest")
            .drop("step", "is_latest")
        )

    def current(self) -> DataFrame:
        """Return the latest counts and termination rate for each non-empty group."""
        counts = self._newest_counts().filter(col("total_trials") > 0)
        return counts.select(
            *self.keys, "total_trials", "terminated_trials", termination_rate()
        )

    def apply(self, updates: DataFrame, batch: Column) -> None:
        """Apply the updates in `batch` order.

        The latest batch stays open: its late-arriving rows are attributed to it, as are previously
        unseen rows from earlier batches. Catching up on several batches scans the updates once and
        reads only the affected studies.
        """
        self._finish_step()
        effective_batch = greatest(batch.cast("int"), lit(self._counts.notes["batch"]))
        versions = clean_versions(
            updates.withColumn("batch", effective_batch), ["batch"]
        )
        versions = versions.select("nct_id", "batch", *self._contribution)
        versions = last_per_key(versions, ["nct_id", "batch"], VERSION_ORDER)
        with scratch_scope():
            versions = materialize(versions, "versions")
            if batch_ids := [
                batch_id
                for (batch_id,) in versions.select("batch").distinct().collect()
            ]:
                step = self._counts.notes["step"] + 1
                self._step.replace(
                    self._changes(versions), step=step, batches=batch_ids
                )
        self._finish_step()

    def _finish_step(self) -> None:
        if not self._step.exists():
            return
        step = self._step.notes["step"]
        batch_ids = self._step.notes["batches"]
        if self._counts.notes["step"] < step:
            commit = self._counts.append if self._keep_history else self._counts.replace
            counts = self._counts_after(batch_ids, self._step.read())
            commit(
                counts.withColumn("step", lit(step)), step=step, batch=max(batch_ids)
            )
        if self._studies.notes["step"] < step:
            latest = self._step.read().drop("before")
            latest = (
                last_per_key(latest, ["nct_id"], ["batch"])
                if len(batch_ids) > 1
                else latest
            )
            self._studies.put(latest.drop("batch"), step=step)

    def _newest_counts(self) -> DataFrame:
        step = self._counts.notes["step"]
        batch_id = self._counts.notes["batch"]
        return self._counts.read().filter(
            (col("step") == step) & (col("batch") == batch_id)
        )

    def _changes(self, versions: DataFrame) -> DataFrame:
        """Return any superseding version per study and batch, with its predecessor as `before`."""
        version = struct(*self._contribution)
        before = col("before")
        study_window = Window.partitionBy("nct_id").orderBy("batch")
        preceding_rows = study_window.rowsBetween(Window.unboundedPreceding, -1)
        stored = self._studies.read_keys(versions)
        return (
            versions.unionByName(stored.withColumn("batch", lit(_INITIAL_BATCH_ID)))
            .withColumn("before", F.max(version).over(preceding_rows))
            .filter(
                (col("batch") != _INITIAL_BATCH_ID)
                & (before.isNull() | (version > before))
            )
        )

    def _counts_after(self, batch_ids: list[int], changes: DataFrame) -> DataFrame:
        """Return the stored counts plus the cumulative additions and retractions as of each batch."""
        signed_versions = array(
            struct(lit(1).alias("sign"), struct(*self._contribution).alias("version")),
            struct(lit(-1).alias("sign"), col("before").alias("version")),
        )
        deltas = (
            changes.select("batch", inline(signed_versions))
            .select("batch", "sign", "version.*")
            .filter("is_trial")
            .groupBy("batch", *self.keys)
            .agg(
                F.sum("sign").alias("total_trials"),
                F.sum(col("sign") * col("terminated_flag")).alias("terminated_trials"),
            )
            .withColumns(
                {change: col(count) for count, change in _DELTA_COLUMNS.items()}
            )
        )
        batch_delta_aggs = [
            F.sum(when(col("since") == col("batch"), col(name)).otherwise(0)).alias(
                name
            )
            for name in _DELTA_COLUMNS.values()
        ]
        return (
            deltas.unionByName(self._newest_counts().drop("step"))
            .withColumnRenamed("batch", "since")
            .withColumn("batch", explode(lit(batch_ids)))
            .filter(col("since") <= col("batch"))
            .groupBy("batch", *self.keys)
            .agg(*summed_counts(), *batch_delta_aggs)
        )


def update_monthly_summary(
    trials: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update the area-by-phase summary in `folder`, batching by `pulled_at` month.

    `trials` is the initial snapshot for a new summary. The job can run on any day, on either the
    full feed or only its new rows. Returns the summary as of the end of each month.
    """
    summary = IncrementalSummary(
        trials.sparkSession, folder, [AREA, "phase_clean"], keep_history=True
    )
    summary.start(trials)
    summary.apply(updates, year("pulled_at") * 100 + month("pulled_at"))
    had_trials = (col("total_trials") > 0) | (col("trials_change") != 0)
    return (
        summary.history()
        .filter(had_trials)
        .select(
            expr("make_date(batch div 100, batch % 100, 1) AS batch_month"),
            *summary.keys,
            "total_trials",
            "terminated_trials",
            termination_rate(),
            "trials_change",
            "terminated_change",
        )
    )
