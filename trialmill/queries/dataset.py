"""Access to a data folder that stores each registry table as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialmill import schemas
from trialmill.plans.cleaning import clean_trials
from trialmill.sources import files
from trialmill.sources.parquet import read_with_schema
from trialmill.sources.scratch import create_scratch_folder
from trialmill.sources.trials_table import TrialsTable

TABLES = {
    "trials_raw": schemas.RAW_TRIALS,
    "study_updates": schemas.STUDY_UPDATES,
    "api_responses": schemas.API_RESPONSES,
    "study_pages": schemas.STUDY_PAGES,
    "csv_extracts": schemas.CSV_EXTRACTS,
    "reason_labels": schemas.REASON_LABELS,
    "watchlists": schemas.WATCHLISTS,
    "reason_rules": schemas.REASON_RULES,
}


@dataclass(frozen=True)
class Dataset:
    """The tables in one data folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return files.join(str(self.folder), f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_with_schema(self.spark, self.path(name), TABLES[name])

    def trials(self) -> DataFrame:
        """Return the cleaned trials, computed lazily from the raw snapshot."""
        return clean_trials(self.table("trials_raw"))

    def stored_trials(self, name: str | None = None) -> TrialsTable:
        """Load the cleaned trials into a new scratch table, with an optional SQL `name`."""
        table = TrialsTable(self.spark, create_scratch_folder(self.spark, "trials"))
        table.load(self.trials(), name)
        return table
