"""The stored `trials` table, optimized for selective reads by id, area and phase."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from trialmill.domain import AREA
from trialmill.errors import OutputConflictError
from trialmill.schemas import TRIALS
from trialmill.sources import files
from trialmill.sources.stored import KeyedTable, Scan


class TrialsTable(KeyedTable):
    """Cleaned trials, partitioned by area and phase, sorted by id and with a Bloom filter on id.

    In addition to the cleaned columns, each row has its source version's `changed_at` and
    `update_id`, plus an `is_trial` flag. A study that no longer qualifies is kept as a tombstone
    with `is_trial` false, so a late-arriving older version can't restore it.
    """

    # Readers broadcast the ids of uncompacted changes, so keep them in a single small change set.
    max_changed_rows = 2_000_000
    max_change_sets = 1

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, ["nct_id"])

    def load(self, trials: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with cleaned trials and register it as `name`, if given.

        A failure leaves the old table in place.
        """
        self.replace(add_initial_version(trials))
        if name:
            self.register(name)

    def add(self, trials: DataFrame) -> None:
        """Append cleaned trials, whose ids must not already be in the table."""
        self.append(add_initial_version(trials))

    def trials(self) -> DataFrame:
        """Return the current trials with the 14 cleaned columns."""
        return self.read().filter("is_trial").selectExpr(*TRIALS)

    def trials_with_version(self) -> DataFrame:
        """Return the current trials with `last_update_id`, which is null for bulk-loaded rows."""
        return (
            self.read()
            .filter("is_trial")
            .selectExpr(*TRIALS, "update_id AS last_update_id")
        )

    def slice(self, area: str, phase: str) -> DataFrame:
        """Return the trials for one area and phase, using partition pruning."""
        return self.trials().filter((col(AREA) == area) & (col("phase_clean") == phase))

    def find(self, *nct_ids: str) -> DataFrame:
        """Look up a few trials by id, using statistics and Bloom filters to skip row groups."""
        return self.trials().filter(col("nct_id").isin(*nct_ids))

    def register(self, name: str = "trials") -> None:
        """Register the current trials as the catalog view `name`, for SQL and BI tools.

        Every later write refreshes the view. Replacing an existing catalog entry must not delete
        data, so `name` can't refer to a managed table.
        """
        catalog = self.spark.catalog
        view_names = self._current().get("names", [])
        catalog.dropTempView(name)
        table_type = (
            catalog.getTable(name).tableType if catalog.tableExists(name) else "VIEW"
        )
        if table_type == "MANAGED":
            raise OutputConflictError(f"{name} is a managed table; choose another name")
        if table_type != "VIEW":
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
        if name not in view_names:
            super()._publish(names=[*view_names, name])
        self._point(name)

    def _publish(self, **fields) -> None:
        super()._publish(**fields)
        catalog = self.spark.catalog
        for name in self._commit.get("names", []):
            # The name may have been reassigned to another table since it was registered.
            if (
                not catalog.tableExists(name)
                or catalog.getTable(name).description == self._mark()
            ):
                self._point(name)

    def _mark(self) -> str:
        return f"The trials at {quote(files.qualify_path(self.spark, self.location), safe=':/')}"

    def _point(self, name: str) -> None:
        """Create or replace the view over the current commit's folders. The SQL mirrors `_rows`."""

        def build_selects(
            commit_field: str, columns: str, condition: str = "true"
        ) -> list[str]:
            data_path = files.qualify_path(self.spark, self._data_path())
            return [
                f"SELECT {columns} FROM parquet.{_quote_identifier(path)} WHERE {condition}"
                for path in (
                    files.join(data_path, folder)
                    for folder in self._commit[commit_field]
                )
                if files.count_entries(self.spark, path, "is_trial=*")
            ]

        casts = ", ".join(
            f"CAST({field} AS {dtype}) AS {field}" for field, dtype in TRIALS.items()
        )
        subqueries = build_selects("parts", casts, "is_trial = 'true'")
        for changed_ids_query in build_selects("changes", "nct_id AS changed_id"):
            subqueries = [
                f"SELECT /*+ BROADCAST(changed) */ * FROM ({subquery})"
                f" LEFT ANTI JOIN ({changed_ids_query}) changed ON nct_id <=> changed_id"
                for subquery in subqueries
            ]
        subqueries += build_selects("changes", casts, "is_trial = 'true'")
        nulls = ", ".join(f"NULL AS {column}" for column in TRIALS)
        query = (
            " UNION ALL ".join(subqueries)
            or f"SELECT {casts} FROM (SELECT {nulls}) LIMIT 0"
        )
        view = ".".join(map(_quote_identifier, name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{self._mark()}' AS {query}"
        )

    def _is_worth_merging(self, n_changed: int, n_base: int) -> bool:
        return n_changed > self.max_changed_rows or super()._is_worth_merging(
            n_changed, n_base
        )

    def _rows(
        self, commit: dict, scan: Scan | None = None, few_changes: bool = True
    ) -> DataFrame:
        return super()._rows(commit, scan, few_changes)

    def _scan_for(self, keys_df: DataFrame) -> Scan:
        return self._scan

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = ["is_trial", AREA, "phase_clean"]
        # Rebalancing writes each small partition from one task and splits large ones across tasks.
        sorted_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, "nct_id"
        )
        writer = sorted_df.write.partitionBy(*partition_cols)
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        return writer.option("parquet.bloom.filter.enabled#nct_id", True)

    def _scan(self, folders: Sequence[str], commit: dict) -> DataFrame:
        # Partition discovery only works under a single root path.
        scan = super()._scan
        return reduce(
            DataFrame.unionByName, [scan([folder], commit) for folder in folders]
        )


def add_initial_version(trials: DataFrame) -> DataFrame:
    """Add `is_trial` and null version columns to cleaned trials, so any update supersedes them."""
    return trials.selectExpr(
        "CAST(NULL AS BIGINT) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "true AS is_trial",
        *TRIALS,
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
