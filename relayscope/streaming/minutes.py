"""Per-minute recomputation that is independent of micro-batch boundaries.

A report is joined with relays that arrived in the same minute, but a trigger or restart can occur mid-minute, and
one topic can lag behind the other. Jobs built on this module therefore parse each micro-batch once, archive the
parsed messages, and recompute only the affected minutes. Late messages are never dropped, and each one triggers
recomputation of its own minute only, not of later ones.
"""

from abc import abstractmethod
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from relayscope import files
from relayscope.functions.clock import batch_minute
from relayscope.functions.window_sets import BLOCK_SIZE, pack_minutes
from relayscope.sinks.tables import BatchLog, read_if_exists
from relayscope.sources.messages import SPLIT_MESSAGE_SCHEMA, Logs, split_messages
from relayscope.sources.servers import RELOAD_SLOT, ServerList
from relayscope.sources.tables import EDITION_SCHEMA
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.state import MicroBatch


@dataclass(frozen=True)
class ServerSource:
    """A streaming job's server list source: the lines of an initial list and an optional table of later editions."""

    first_list: DataFrame
    editions_path: str | None = None
    reload_slot: tuple[time, time] = RELOAD_SLOT

    def load(self, minutes: Collection[int]) -> ServerList:
        """Load the editions in effect for ``minutes``. Each call rereads the table, so new ones need no restart."""
        if self.editions_path is None:
            return ServerList.fixed(self.first_list)
        editions = read_if_exists(
            self.first_list.sparkSession, self.editions_path, EDITION_SCHEMA
        )
        return ServerList.reloading(
            self.first_list, editions, minutes, self.reload_slot
        )


def expand_minutes(
    minutes: Collection[int], before: int = 0, after: int = 0
) -> set[int]:
    return {
        minute + offset for minute in minutes for offset in range(-before, after + 1)
    }


@dataclass(frozen=True)
class MinuteIndex:
    """An index of the minutes affected by each of a job's micro-batches, up to and including ``last_batch``.

    Each hour has a directory with an empty marker file per batch that affected it, named ``<batch ID>-<minute bitmask>``.
    """

    spark: SparkSession
    output_dir: str
    last_batch: int

    def note(self, minutes: Collection[int]) -> None:
        """Record that ``last_batch`` affected the given minutes."""
        for hour, mask in pack_minutes(minutes).items():
            files.write_bytes(
                self.spark, f"{self._folder(hour)}/{self.last_batch}-{mask}", b""
            )

    def all_rows(self, log: BatchLog, minutes: Collection[int]) -> DataFrame:
        """Read the rows that all batches wrote to ``log`` for the given minutes."""
        return log.read_parts("minute", self._touches(minutes))

    def latest_rows(self, log: BatchLog, minutes: Collection[int]) -> DataFrame:
        """For each given minute, read the rows written to ``log`` by the latest batch that affected it."""
        latest_batch_ids = {
            minute: batch_id for batch_id, minute in sorted(self._touches(minutes))
        }
        return log.read_parts(
            "minute",
            ((batch_id, minute) for minute, batch_id in latest_batch_ids.items()),
        )

    def _touches(self, minutes: Collection[int]) -> Iterator[tuple[int, int]]:
        for hour, requested_mask in pack_minutes(minutes).items():
            for filename in files.list_directory(self.spark, self._folder(hour)):
                batch_id, mask = map(int, filename.split("-"))
                overlap = mask & requested_mask if batch_id <= self.last_batch else 0
                yield from (
                    (batch_id, hour * BLOCK_SIZE + bit)
                    for bit in range(BLOCK_SIZE)
                    if overlap >> bit & 1
                )

    def _folder(self, hour: int) -> str:
        return f"{self.output_dir}/minute_index/{hour}"


@dataclass(frozen=True)
class AffectedMinutes:
    """Inputs for recomputing a micro-batch's affected minutes (``touched``). ``newest`` is the latest seen so far."""

    batch_id: int
    touched: Collection[int]
    newest: int
    messages: DataFrame
    """All parsed messages for the affected minutes, including those from earlier micro-batches."""
    new_messages: DataFrame
    servers: ServerList
    index: MinuteIndex

    @property
    def logs(self) -> Logs:
        return Logs.split(self.messages)


class MinuteRecomputeJob(MicroBatchJob):
    """A job whose result is independent of micro-batch boundaries and message delivery order.

    Parsed messages are archived in the ``messages`` table.
    """

    def __init__(self, spark: SparkSession, output_dir: str, servers: ServerSource):
        super().__init__(spark, output_dir)
        self.servers = servers
        self.archive = BatchLog(
            spark, f"{output_dir}/messages", f"{SPLIT_MESSAGE_SCHEMA}, minute bigint"
        )

    @abstractmethod
    def update(self, affected: AffectedMinutes) -> None:
        """Write the results for the affected minutes, superseding any earlier results for them."""

    def process(self, batch: MicroBatch) -> None:
        observation = Observation()
        messages = split_messages(batch.messages).withColumn(
            "minute", batch_minute("arrived_at")
        )
        new_messages = self.archive.write(
            messages.observe(observation, collect_set("minute").alias("minutes")),
            batch.id,
        )
        if not (minutes := sorted(observation.get["minutes"])):
            return
        index = MinuteIndex(self.spark, self.output_dir, batch.id)
        index.note(minutes)
        latest_minute = batch.advance("newest_minute", minutes[-1])
        messages = index.all_rows(self.archive, minutes)
        self.update(
            AffectedMinutes(
                batch.id,
                minutes,
                latest_minute,
                messages,
                new_messages,
                self.servers.load(minutes),
                index,
            )
        )
