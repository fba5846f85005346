"""Merge-on-read Parquet tables whose upsert cost scales with the size of the change, not of the table.

Each upsert writes a numbered change folder, which readers merge with the latest snapshot. Periodic compaction
writes the merged result as the next snapshot. Snapshots alternate between two folders, and a folder is visible
only once its commit marker exists, so a failed write leaves the table unchanged. One job may upsert while one
other job rewrites the snapshot.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from relayscope import files
from relayscope.sinks.tables import create_empty_df

_COMMIT_MARKER = "_complete.json"


class Version(NamedTuple):
    snapshots: int
    """Number of snapshots written."""
    merged: int
    """ID of the last change included in the latest snapshot."""
    changes: int
    """ID of the last committed change."""


class UpsertTable:
    """A keyed table with last-write-wins semantics. Keys must not be null.

    Rows hold full values rather than increments, so writing a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int | None = 60,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._change_schema = schema
        self._made: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._version())

    def is_new(self) -> bool:
        """Return whether nothing has been committed yet."""
        return not any(self._version())

    def upsert(self, df: DataFrame) -> None:
        """Commit ``df`` as a new change, and compact the table once ``compact_after`` changes are pending."""
        version = self._version()
        change_id = version.changes + 1
        self._write(df, self._change_folder(change_id), change_id)
        if self.compact_after and change_id - version.merged >= self.compact_after:
            self.compact()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically replace the rows with the result of ``transform``. Concurrent upserts are preserved."""
        version = self._version()
        df = transform(self._read(version))
        snapshot_id = version.snapshots + 1
        self._write(
            df.select(*self.columns),
            self._snapshot_folder(snapshot_id),
            [snapshot_id, version.changes],
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.rewrite(lambda _: df)

    def compact(self) -> None:
        """Merge all changes into a new snapshot. Folders it supersedes remain for readers until the next vacuum."""
        self.vacuum()
        self.rewrite(lambda df: df)

    def superseded_folders(self) -> list[str]:
        """List the snapshot and change folders that the table no longer needs."""
        version = self._version()
        old_snapshots = (
            [self._snapshot_folder(version.snapshots - 1)]
            if version.snapshots > 1
            else []
        )
        return [
            folder for folder in old_snapshots if files.exists(self.spark, folder)
        ] + self._merged_changes(version)

    def vacuum(self) -> None:
        """Delete superseded folders written by this instance. Folders from other runs need manual cleanup."""
        for folder in self._made.intersection(self.superseded_folders()):
            fs, folder_path = files.hadoop_path(self.spark, folder)
            fs.delete(folder_path, True)
            self._made.remove(folder)

    def _read(self, version: Version) -> DataFrame:
        snapshot_df = create_empty_df(self.spark, self.schema)
        if version.snapshots:
            snapshot_df = self.spark.read.schema(self.schema).parquet(
                self._snapshot_folder(version.snapshots)
            )
        if version.changes == version.merged:
            return snapshot_df
        return self._merge(
            self._pending(version).unionByName(
                snapshot_df.withColumn("change", lit(version.merged))
            )
        )

    def _pending(self, version: Version) -> DataFrame:
        """Read the changes not yet in the latest snapshot, with each row's change ID in the ``change`` column."""
        schema = f"{self._change_schema}, change bigint"
        if version.changes == version.merged:
            return create_empty_df(self.spark, schema)
        folders = map(
            self._change_folder, range(version.merged + 1, version.changes + 1)
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/changes")
            .parquet(*folders)
        )

    def _merged_changes(self, version: Version) -> list[str]:
        change_ids = (
            int(name.removeprefix("change="))
            for name in files.list_directory(self.spark, f"{self.path}/changes")
        )
        return [
            self._change_folder(change_id)
            for change_id in sorted(change_ids)
            if change_id <= version.merged
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(max_by(values, "change").alias("latest"))
        return latest_df.select(*self.key, "latest.*").select(*self.columns)

    def _write(self, df: DataFrame, folder: str, marker) -> None:
        df.write.mode("overwrite").parquet(folder)
        self._made.add(folder)
        self._mark(folder, marker)

    def _mark(self, folder: str, marker) -> None:
        files.write_json(self.spark, f"{folder}/{_COMMIT_MARKER}", marker)

    def _marker(self, folder: str):
        return files.read_json(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _version(self) -> Version:
        snapshot_count, last_merged_id, *_ = max(
            self._marker(self._snapshot_folder(slot)) or [0, 0] for slot in (0, 1)
        )

        def is_uncommitted(change_id: int) -> bool:
            return self._marker(self._change_folder(change_id)) is None

        # Change IDs are contiguous, so an exponential search finds the last one without listing them all.
        search_bound = 1
        while not is_uncommitted(last_merged_id + search_bound):
            search_bound *= 2
        pending_count = bisect_left(
            range(last_merged_id + 1, last_merged_id + search_bound),
            True,
            key=is_uncommitted,
        )
        return Version(snapshot_count, last_merged_id, last_merged_id + pending_count)

    def _snapshot_folder(self, snapshot_id: int) -> str:
        return f"{self.path}/snapshot-{snapshot_id % 2}"

    def _change_folder(self, change_id: int) -> str:
        return f"{self.path}/changes/change={change_id}"
