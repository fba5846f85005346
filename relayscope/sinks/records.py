"""The joined records table, partitioned by day, with cell-level upserts.

Processing is incremental. Reads merge only the keys with pending changes, compaction rewrites only the partitions
containing those keys, and retention just removes expired partitions from the snapshot metadata.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, date_from_unix_date, expr, lit

from relayscope import files
from relayscope.functions.clock import batch_minute, utc_day
from relayscope.operators.skew import (
    BROADCAST_KEYS,
    broadcast_if_small,
    repartition_by_row_count,
)
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import create_empty_df
from relayscope.sinks.upserts import UpsertTable, Version
from relayscope.sources.layouts import RECORD_FIELDS
from relayscope.sources.tables import RECORD_SCHEMA

_CELL_COLUMNS = ("written_at", *RECORD_FIELDS)

# Each row stores its write minute, or one per cell if they differ. Imported rows have neither.
_STORED_SCHEMA = f"{RECORD_SCHEMA}, minute bigint, cell_minutes array<bigint>"

# A write's ordering key packs the change number into the low bits and the minute into the high bits.
_CHANGE_BITS = 30
_MIN_MINUTE_SENTINEL = -(1 << 32)


def _partition_day() -> Column:
    return coalesce(utc_day("written_at"), date_from_unix_date(lit(0)))


class RecordTable(UpsertTable):
    """Joined records keyed by ``row_key``. A null in an upsert leaves the stored cell unchanged.

    Writes are applied in ``written_at`` minute order, even if they arrive late, and always after the rows loaded by
    ``replace``. The table is too large to compact within a trigger, so compaction runs only on demand, alongside
    the streaming job.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RECORD_SCHEMA, ["row_key"], compact_after=None)
        self._change_schema = f"{_STORED_SCHEMA}, forced array<string>"

    def upsert(self, df: DataFrame) -> None:
        """Append one change batch, which must have at most one row per key and minute."""
        super().upsert(df.withColumn("minute", batch_minute("written_at")))

    def set_cells(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Overwrite ``columns`` in existing rows, even with nulls, after all prior writes. Preserves ``written_at``."""
        version = self._version()
        minutes_df = (
            self._stored(version)
            .select("minute")
            .union(self._pending(version).select("minute"))
        )
        latest_minute = lit(minutes_df.agg(F.max("minute")).first()[0]).cast("bigint")
        super().upsert(
            df.select(
                "row_key",
                *columns,
                latest_minute.alias("minute"),
                lit(list(columns)).alias("forced"),
            )
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        version = self._version()
        self._write_days(
            transform(self._read(version)).select(*self.columns), version, kept={}
        )

    def compact(self, from_day: date | None = None) -> None:
        """Merge pending changes into the affected partitions and expire rows written before ``from_day``."""
        self.vacuum()
        version = self._version()
        day_col = _partition_day()
        stored_df = self._stored(version)
        keys_df = self._changed_keys(version)
        write_days_df = (
            stored_df.join(keys_df, "row_key", "left_semi")
            .select(day_col)
            .union(self._pending(version).select(day_col))
        )
        affected_days = {str(row[0]) for row in write_days_df.distinct().collect()}
        partitions = {
            day: snapshot_id
            for day, snapshot_id in self._days(version).items()
            if day >= str(from_day or "")
        }
        affected_df = self._read_days(
            {
                day: snapshot_id
                for day, snapshot_id in partitions.items()
                if day in affected_days
            }
        )
        merged_df = self._with_changes(affected_df, keys_df, version)
        if from_day:
            merged_df = merged_df.filter(day_col >= from_day)
        self._write_days(
            merged_df,
            version,
            kept={
                day: snapshot_id
                for day, snapshot_id in partitions.items()
                if day not in affected_days
            },
        )

    def superseded_folders(self) -> list[str]:
        version = self._version()
        snapshot_ids = [
            int(name) for name in files.list_directory(self.spark, f"{self.path}/days")
        ]
        written_partitions = {
            partition
            for snapshot_id in snapshot_ids
            if snapshot_id <= version.snapshots
            for partition in self._written(snapshot_id).items()
        }
        unreferenced_partitions = sorted(
            written_partitions - self._days(version).items()
        )
        return [
            self._day_folder(*partition) for partition in unreferenced_partitions
        ] + self._merged_changes(version)

    def _read(self, version: Version) -> DataFrame:
        df = self._stored(version)
        if version.changes > version.merged:
            df = self._with_changes(df, self._changed_keys(version), version)
        return df.select(*self.columns)

    def _changed_keys(self, version: Version) -> DataFrame:
        """Return a superset of the keys present in both the pending changes and the stored rows.

        When there are too many pending keys to broadcast, nearly all are inserts. A key-only semi join finds the
        few that are updates, which still avoids shuffling the wide stored rows.
        """
        keys_df = self._pending(version).select("row_key")
        if (num_keys := keys_df.count()) > BROADCAST_KEYS:
            # Spark greatly underestimates the size of one column of a wide table and would broadcast all these keys.
            matched_keys_df = (
                self._stored(version)
                .select("row_key")
                .join(keys_df.hint("merge"), "row_key", "left_semi")
            )
            keys_df, metrics = materialize_measuring(matched_keys_df, keys=count("*"))
            num_keys = metrics["keys"]
        return broadcast_if_small(keys_df, num_keys)

    def _with_changes(
        self, stored_df: DataFrame, keys_df: DataFrame, version: Version
    ) -> DataFrame:
        matched_df = stored_df.join(keys_df, "row_key", "left_semi").withColumn(
            "change", lit(version.merged)
        )
        pending_df = self._pending(version)
        writes_df = pending_df.unionByName(matched_df, allowMissingColumns=True)
        # Each pending row overwrites at most one stored row, so twice the pending count is an upper bound.
        merged_df = self._merge(
            repartition_by_row_count(writes_df, 2 * pending_df.count(), "row_key")
        )
        return merged_df.unionByName(stored_df.join(keys_df, "row_key", "left_anti"))

    def _merge(self, df: DataFrame) -> DataFrame:
        def cell_minute_sql(column: str) -> str:
            minute_sql = f"coalesce(get(cell_minutes, {_CELL_COLUMNS.index(column)}), minute, {_MIN_MINUTE_SENTINEL})"
            return f"CASE WHEN {column} IS NOT NULL OR array_contains(forced, '{column}') THEN {minute_sql} END"

        def latest_value(column: str) -> Column:
            return expr(
                f"max_by({column}, shiftleft({cell_minute_sql(column)}, {_CHANGE_BITS}) + change) AS {column}"
            )

        # A key has one row per write minute. Most keys have a single row and skip the expensive aggregation.
        # ``change`` is never null. Using it in the count makes both branches read the same columns and reuse one shuffle.
        write_count = count(coalesce(expr(cell_minute_sql("written_at")), "change"))
        df = df.withColumn(
            "contested", write_count.over(Window.partitionBy("row_key")) > 1
        )
        cell_minutes = expr(
            f"array({', '.join(f'max({cell_minute_sql(column)})' for column in _CELL_COLUMNS)}) AS cell_minutes"
        )
        aggregates = (
            *map(latest_value, _CELL_COLUMNS),
            F.max("minute").alias("minute"),
            cell_minutes,
        )
        merged_df = df.filter("contested").groupBy("row_key").agg(*aggregates)
        return merged_df.unionByName(
            df.filter("NOT contested").select(*merged_df.columns)
        )

    def _days(self, version: Version) -> dict[str, int]:
        """Map each day partition to the ID of the snapshot that wrote it."""
        return (
            self._marker(self._snapshot_folder(version.snapshots))[2]
            if version.snapshots
            else {}
        )

    def _stored(self, version: Version) -> DataFrame:
        return self._read_days(self._days(version))

    def _read_days(self, partitions: dict[str, int]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, _STORED_SCHEMA)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(
            *(self._day_folder(*partition) for partition in partitions.items())
        )

    def _write_days(
        self, df: DataFrame, version: Version, kept: dict[str, int]
    ) -> None:
        snapshot_id = version.snapshots + 1
        # The writer sorts each task's rows by day. Range partitioning limits the days per task, and so the file count.
        partitioned_df = repartition_by_row_count(
            df.withColumn("utc_day", _partition_day()),
            df.count(),
            "utc_day",
            "row_key",
            by_range=True,
        )
        partitioned_df.write.partitionBy("utc_day").mode("overwrite").parquet(
            f"{self.path}/days/{snapshot_id}"
        )
        written_partitions = self._written(snapshot_id)
        self._made.update(
            self._day_folder(*partition) for partition in written_partitions.items()
        )
        self._mark(
            self._snapshot_folder(snapshot_id),
            [snapshot_id, version.changes, kept | written_partitions],
        )

    def _written(self, snapshot_id: int) -> dict[str, int]:
        names = files.list_directory(self.spark, f"{self.path}/days/{snapshot_id}")
        return {
            name.removeprefix("utc_day="): snapshot_id
            for name in names
            if name.startswith("utc_day=")
        }

    def _day_folder(self, day: str, snapshot_id: int) -> str:
        return f"{self.path}/days/{snapshot_id}/utc_day={day}"
