"""Streaming job state, persisted between micro-batches as plain tables.

A batch never overwrites the state left by the previous batch, so a retry starts from the same state. Directories
that are no longer needed are reused, so stale state does not accumulate.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from relayscope import files
from relayscope.sinks.tables import create_empty_df, replace_table


def _metadata_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/{batch_id % 2}/notes.json"


def read_last_batch_metadata(spark: SparkSession, state_dir: str) -> dict:
    """Return the metadata of the last committed batch, or an empty dict if there is none."""
    candidates = (
        files.read_json(spark, _metadata_path(state_dir, slot)) for slot in (0, 1)
    )
    return max(
        filter(None, candidates), key=lambda metadata: metadata["batch"], default={}
    )


class MicroBatch:
    """The messages of one micro-batch and the state persisted by earlier batches.

    Use ``carry`` for state that changes with every batch. Use ``remember`` for immutable rows with a TTL, so they
    are written once rather than once a minute.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, batch_id: int, messages: DataFrame
    ):
        self.spark = spark
        self.state_dir = state_dir
        self.id = batch_id
        self.messages = messages
        self.notes: dict = {}
        """Small metadata values persisted alongside the state tables, such as watermarks and counters."""
        if batch_id > 0:
            self.notes = (
                files.read_json(spark, _metadata_path(state_dir, batch_id - 1)) or {}
            )
            if self.notes.get("batch") != batch_id - 1:
                raise RuntimeError(
                    f"{state_dir} does not hold the state of batch {batch_id - 1} of this checkpoint."
                )

    def carry(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next batch and read it back. Rows that are not saved again are dropped."""
        return replace_table(df, f"{self.state_dir}/{self.id % 2}/{name}")

    def carried(self, name: str, schema: str) -> DataFrame:
        """Read the state that the previous batch saved under ``name``."""
        return self._read(
            [f"{self.state_dir}/{(self.id - 1) % 2}/{name}"] if self.id else [], schema
        )

    def remember(self, name: str, df: DataFrame, now: int, lifetime: int) -> DataFrame:
        """Append ``df`` under ``name`` and read it back. Rows added more than ``lifetime`` before ``now`` expire."""
        added_at_by_slot = self.notes.get(name, {})
        free_slot = next(
            slot for slot in map(str, count()) if slot not in added_at_by_slot
        )
        self.notes[name] = {
            slot: added_at
            for slot, added_at in added_at_by_slot.items()
            if now - added_at <= lifetime
        } | {free_slot: now}
        return replace_table(df, f"{self.state_dir}/{name}/{free_slot}")

    def remembered(self, name: str, schema: str) -> DataFrame:
        """Read all unexpired rows appended under ``name``."""
        return self._read(
            [f"{self.state_dir}/{name}/{slot}" for slot in self.notes.get(name, {})],
            schema,
        )

    def advance(self, name: str, value: int | None) -> int | None:
        """Advance the watermark ``name`` to ``value`` and return its current value. It never decreases."""
        self.notes[name] = max(
            (
                candidate
                for candidate in (self.notes.get(name), value)
                if candidate is not None
            ),
            default=None,
        )
        return self.notes[name]

    def add(self, counter: str, amount: int | None) -> int:
        """Increment a counter and return the new total. A retried batch is counted only once."""
        self.notes[counter] = self.notes.get(counter, 0) + (amount or 0)
        return self.notes[counter]

    def commit(self) -> None:
        files.write_json(
            self.spark,
            _metadata_path(self.state_dir, self.id),
            {**self.notes, "batch": self.id},
        )

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
