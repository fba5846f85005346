"""Base classes for streaming jobs: startup, micro-batch processing and finalization."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from relayscope import files
from relayscope.scratch import scratch_scope
from relayscope.session import SHUFFLE_PARTITIONS, STREAMING_SETTINGS, using_settings
from relayscope.sinks.tables import create_empty_df
from relayscope.sources.layouts import PUBLISH, RELAY, LogLayout
from relayscope.sources.messages import TAGGED_MESSAGE_SCHEMA
from relayscope.streaming.state import MicroBatch, read_last_batch_metadata

TRIGGER_INTERVAL = "60 seconds"


class LiveJob(ABC):
    """A job that consumes a stream of tagged messages and writes its tables under ``output_dir``."""

    logs: Sequence[LogLayout] = (PUBLISH, RELAY)
    """The logs that the job reads."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self.checkpoint_dir = f"{output_dir}/checkpoint"

    def start(
        self,
        messages: DataFrame,
        checkpoint_dir: str | None = None,
        catch_up: bool = False,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint, which is stored in the output directory by default.

        The job triggers every minute. With ``catch_up`` it processes all available data and then stops. Spark fixes
        the number of state store partitions on the first run, defaulting to the number of shuffle partitions.
        """
        self.checkpoint_dir = checkpoint_dir or self.checkpoint_dir
        trigger = (
            {"availableNow": True} if catch_up else {"processingTime": TRIGGER_INTERVAL}
        )
        writer = (
            self.writer(messages)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
        )
        settings = {SHUFFLE_PARTITIONS: state_partitions} if state_partitions else {}
        with using_settings(self.spark, settings, STREAMING_SETTINGS):
            return writer.start()

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def finish(self) -> None:
        """Flush rows still waiting for future messages, once the stream has ended and the job has stopped."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""


class MicroBatchJob(LiveJob):
    """A streaming job that runs batch DataFrame code on each micro-batch.

    This allows operations that a single streaming plan does not support, such as the blame rule's anti-joins and
    distinct counts, or splitting a hot key across tasks. Spark retries a failed batch with the same ID, so every
    write must be idempotent.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        if self.notes() and not files.exists(
            self.spark, f"{self.checkpoint_dir}/offsets"
        ):
            raise RuntimeError(
                f"{self.output_dir} was written under another checkpoint than {self.checkpoint_dir}."
            )
        return messages.writeStream.foreachBatch(self.run_batch)

    def run_batch(self, messages: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(self.spark, self.state_dir, batch_id, messages)
        with scratch_scope(self.spark):
            self.process(batch)
        batch.commit()

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Update the job's tables with one micro-batch."""

    def finish(self) -> None:
        """Flush state under the next batch ID, so that batch overwrites the flushed rows if the stream resumes."""
        if metadata := self.notes():
            empty_df = create_empty_df(self.spark, TAGGED_MESSAGE_SCHEMA)
            with scratch_scope(self.spark):
                self.flush(
                    MicroBatch(
                        self.spark, self.state_dir, metadata["batch"] + 1, empty_df
                    )
                )

    def flush(self, batch: MicroBatch) -> None:
        """Write any rows still buffered in state. This is a no-op for most jobs."""

    @property
    def state_dir(self) -> str:
        return f"{self.output_dir}/state"

    def notes(self) -> dict:
        """Return the high-water marks and counters of the last committed batch, with its ID under "batch"."""
        return read_last_batch_metadata(self.spark, self.state_dir)

    def concurrently(self, *writes: Callable[[], object]) -> None:
        """Run independent writes concurrently. If one fails, the batch fails after all of them have finished."""
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(writes)) as pool:
            futures = [
                pool.submit(copy_context().run, inherit_properties(write))
                for write in writes
            ]
        for future in futures:
            future.result()
