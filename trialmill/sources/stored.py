"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves no readable data
and a table can't be rebuilt from itself. Here every write goes to a new folder, and a small
commit file then lists the folders that make up the table. Tables support one writer at a time;
a write fails if another writer commits first.
"""

import json
import operator
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.types import StructType

from trialmill.errors import ConcurrentWriteError, MissingInputError
from trialmill.operators.joins import lookup_join
from trialmill.operators.rows import first_per_key, last_per_key
from trialmill.sources import files
from trialmill.sources.scratch import materialize, scratch_scope
from trialmill.sources.slots import BUCKET_COL, build_bucket_filter, build_bucket_writer

# A function that reads a subset of a commit's data folders.
Scan = Callable[[Sequence[str], dict], DataFrame]


class StoredTable:
    """A table that supports atomic overwrite and append.

    Keyword arguments to a write are stored as commit metadata in `notes`. They are committed
    atomically with the data, which lets a job track the last batch it applied.
    """

    # Folders written in this run are deleted after going unreferenced for this many commits.
    commits_of_grace = 10

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._commit: dict | None = None
        self._last_used: dict[files.ManagedFolder, int] = {}

    def exists(self) -> bool:
        """Return whether a write has ever been committed at this location."""
        return self._catch_up() is not None

    def require(self) -> None:
        """Raise `MissingInputError` unless the table exists."""
        if not self.exists():
            raise MissingInputError(f"no finished table at {self.location}")

    @property
    def notes(self) -> dict:
        """The commit metadata accumulated since the table was last replaced."""
        return self._current()["notes"]

    def read(self) -> DataFrame:
        """Return the current snapshot; later writes don't affect the returned DataFrame."""
        return self._rows(self._current())

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._publish(schema=schema.jsonValue(), parts=[], changes=[], notes={})

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._catch_up()
        part = self._write_folder(self._writer(df))
        self._publish(
            schema=df.schema.jsonValue(), parts=[part], changes=[], notes=notes
        )

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows without rewriting existing files."""
        commit = self._current()
        parts = [*commit["parts"], self._write_folder(self._writer(df))]
        self._publish(parts=parts, notes=commit["notes"] | notes)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and aborted writes. Delete only when no job is writing."""
        self.require()
        unused = set(files.list_names(self.spark, self._data_path())) - self._in_use()
        return [self._data_path(name) for name in sorted(unused)]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return the writer that defines a data folder's file layout."""
        return df.write

    def _rows(self, commit: dict) -> DataFrame:
        return self._scan(commit["parts"], commit)

    def _scan(self, folders: Sequence[str], commit: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*map(self._data_path, folders))

    def _write_folder(self, writer: DataFrameWriter) -> str:
        folder = files.ManagedFolder(self.spark, self._data_path(), "rows")
        writer.parquet(folder.path)
        self._last_used[folder] = self._version()
        return folder.name

    def _data_path(self, *names: str) -> str:
        return files.join(self.location, "data", *names)

    def _commit_path(self, name: object) -> str:
        return files.join(self.location, "commits", name)

    def _version(self) -> int:
        return self._commit["version"] if self._commit else 0

    def _catch_up(self) -> dict | None:
        """Load and return the latest commit, or None if there are no commits."""
        if files.exists(self.spark, self._commit_path(self._version() + 1)):
            names = files.list_names(self.spark, self._commit_path(""))
            latest = max(int(name) for name in names if name.isdigit())
            self._commit = json.loads(
                files.read_text(self.spark, self._commit_path(latest))
            )
        return self._commit

    def _current(self) -> dict:
        self.require()
        return self._commit

    def _in_use(self) -> set[str]:
        return {*self._commit["parts"], *self._commit["changes"]}

    def _publish(self, **fields) -> None:
        """Commit a new version on top of the last loaded version."""
        version = self._version() + 1
        if files.exists(self.spark, self._commit_path(version)):
            raise ConcurrentWriteError(
                f"another job changed {self.location} during this write"
            )
        commit = (self._commit or {}) | fields | {"version": version}
        temp_path = self._commit_path(f"draft-{uuid.uuid4().hex}")
        files.write_text(self.spark, temp_path, json.dumps(commit))
        files.rename(self.spark, temp_path, self._commit_path(version))
        self._commit = commit
        in_use = self._in_use()
        for folder, last_used in list(self._last_used.items()):
            if folder.name in in_use:
                self._last_used[folder] = version
            elif version - last_used > self.commits_of_grace:
                folder.remove()
                del self._last_used[folder]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts without a full rewrite.

    A small upsert writes only the changed rows, which are merged with the base data on read. The
    write that pushes the changes over a threshold also compacts them. Use `append` only for rows
    whose keys are known to be new.
    """

    # Change sets are compacted into the base data above this fraction of its row count, and into
    # a single change set above this many sets.
    max_change_share = 0.25
    max_change_sets = 8

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, location)
        self.keys = list(keys)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching `keys_df` on the first key column. Small lookups skip most data."""
        key, commit = self.keys[0], self._current()
        candidates = self._rows(commit, self._scan_for(keys_df))
        return lookup_join(
            candidates, keys_df.select(key).distinct(), [key], "left_semi"
        )

    def put(self, df: DataFrame, **notes) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        commit = self._current()
        cached_counts = dict(commit.get("sizes", {}))

        def count_rows(*folders: str) -> int:
            for uncached_folder in set(folders) - set(cached_counts):
                cached_counts[uncached_folder] = self._scan(
                    [uncached_folder], commit
                ).count()
            return sum(cached_counts[folder] for folder in folders)

        parts, changes = commit["parts"], [*commit["changes"], self._store(df)]
        pending_commit = commit | {"changes": changes}
        if not parts and len(changes) == 1:
            parts, changes = changes, []
        elif self._is_worth_merging(count_rows(*changes), count_rows(*parts)):
            parts, changes = [
                self._store(self._rows(pending_commit, few_changes=False))
            ], []
        elif len(changes) > self.max_change_sets:
            changes = [self._store(self._changed_rows(pending_commit, self._scan))]
        counts = {folder: count_rows(folder) for folder in parts + changes}
        self._publish(
            parts=parts, changes=changes, sizes=counts, notes=commit["notes"] | notes
        )

    def merge_latest(self, df: DataFrame, order_by: Sequence[str], **notes) -> None:
        """Merge `df` into the table, keeping the latest version of each key by `order_by`.

        A stored row with nulls in `order_by` is treated as older than any incoming version.
        Merges are idempotent and can be applied in any order.
        """
        self._put_unbeaten(
            last_per_key(df, self.keys, order_by), order_by, operator.ge, notes
        )

    def merge_earliest(self, df: DataFrame, order_by: Sequence[str], **notes) -> None:
        """Like `merge_latest`, but keep the earliest version of each key."""
        self._put_unbeaten(
            first_per_key(df, self.keys, order_by), order_by, operator.le, notes
        )

    def compact(self) -> None:
        """Rewrite the table as a single folder, unless it is already compacted."""
        commit = self._current()
        if commit["changes"] or len(commit["parts"]) != 1:
            self._publish(parts=[self._store(self._rows(commit))], changes=[])

    def _put_unbeaten(
        self,
        incoming: DataFrame,
        order_by: Sequence[str],
        supersedes: Callable[[Column, Column], Column],
        notes: dict,
    ) -> None:
        """Upsert each `incoming` row unless the existing row for its key supersedes it."""
        with scratch_scope():
            incoming = materialize(incoming, "versions")
            existing = self.read_keys(incoming).filter(col(order_by[0]).isNotNull())
            existing = existing.select(*self.keys, struct(*order_by).alias("_stored"))
            is_superseded = supersedes(col("_stored"), struct(*order_by)).eqNullSafe(
                True
            )
            upserts = lookup_join(incoming, existing, self.keys, "left").filter(
                ~is_superseded
            )
            self.put(upserts.drop("_stored"), **notes)

    def _is_worth_merging(self, n_changed: int, n_base: int) -> bool:
        return n_changed > self.max_change_share * n_base

    def _store(self, df: DataFrame) -> str:
        return self._write_folder(self._writer(df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return build_bucket_writer(df, self.keys[0])

    def _scan_for(self, keys_df: DataFrame) -> Scan:
        """Return a scan that may skip rows not matching `keys_df` on the first key column."""
        bucket_filter = build_bucket_filter(keys_df, self.keys[0])

        def scan_buckets(folders: Sequence[str], commit: dict) -> DataFrame:
            schema = (
                StructType.fromJson(commit["schema"])
                .add(BUCKET_COL, "integer")
                .jsonValue()
            )
            return (
                self._scan(folders, {"schema": schema})
                .filter(bucket_filter)
                .drop(BUCKET_COL)
            )

        return scan_buckets

    def _rows(
        self, commit: dict, scan: Scan | None = None, few_changes: bool = False
    ) -> DataFrame:
        scan = scan or self._scan
        base_df = scan(commit["parts"], commit)
        if not commit["changes"]:
            return base_df
        changed_keys = scan(commit["changes"], commit).select(*self.keys)
        changed_keys = broadcast(changed_keys) if few_changes else changed_keys
        unchanged_df = lookup_join(base_df, changed_keys, self.keys, "left_anti")
        return unchanged_df.unionByName(self._changed_rows(commit, scan))

    def _changed_rows(self, commit: dict, scan: Scan) -> DataFrame:
        change_sets = [scan([part], commit) for part in commit["changes"]]
        if len(change_sets) == 1:
            return change_sets[0]
        indexed_sets = [
            df.withColumn("_set", lit(i)) for i, df in enumerate(change_sets)
        ]
        all_changes = reduce(DataFrame.unionByName, indexed_sets)
        return last_per_key(all_changes, self.keys, ["_set"]).drop("_set")
