"""Parquet tables that are overwritten in full, by partition or by micro-batch."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, replace

from relayscope import files
from relayscope.functions.clock import utc_day
from relayscope.scratch import materialize, create_scratch_folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a scratch folder that is removed when the application ends."""
    return output_dir or create_scratch_folder(spark)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT cast(NULL AS struct<{schema}>) AS nothing) WHERE false"
    )


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``df``, even if ``df`` is empty, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(messages: DataFrame, path: str) -> None:
    """Overwrite a folder of text files with one line per non-null ``payload``, stripping embedded line breaks."""
    single_line = replace(replace("payload", lit("\r")), lit("\n"))
    messages.filter(col("payload").isNotNull()).select(single_line).write.mode(
        "overwrite"
    ).text(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and read the whole table back."""
    # Rebalancing avoids small files while still splitting partitions that are too large for one task.
    _overwrite_partitions(df.hint("rebalance", partition_col), path, partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)


def replace_period(
    df: DataFrame, path: str, time_col: str, start: datetime, end: datetime
) -> None:
    """Replace rows with ``time_col`` from ``start`` to ``end`` (inclusive) in a table partitioned by ``utc_day``."""
    spark = df.sparkSession
    df = df.withColumn("utc_day", utc_day(time_col))
    start_day, end_day = (
        timestamp.astimezone(timezone.utc).date() for timestamp in (start, end)
    )
    should_retain = col("utc_day").isin(start_day, end_day) & ~col(time_col).between(
        start, end
    )
    retained_df = read_if_exists(spark, path, df.schema.toDDL()).filter(should_retain)
    # Observe the days after the shuffle, because AQE prunes the plan upstream of an empty shuffle.
    observation = Observation()
    merged_df = df.unionByName(retained_df).hint("rebalance", "utc_day")
    _overwrite_partitions(
        merged_df.observe(observation, collect_set("utc_day").alias("days")),
        path,
        "utc_day",
    )

    # Dynamic partition overwrite skips days with no remaining rows, so clear those explicitly.
    partition_folders = (
        name
        for name in files.list_directory(spark, path)
        if name.startswith("utc_day=")
    )
    for day in (
        date.fromisoformat(name.removeprefix("utc_day=")) for name in partition_folders
    ):
        if start_day <= day <= end_day and day not in observation.get["days"]:
            replace_table(df.drop("utc_day").limit(0), f"{path}/utc_day={day}")


def _build_in_predicate(column: str, sorted_values: Sequence[int]) -> str:
    """Build a SQL predicate matching ``sorted_values``: a range for row group skipping, plus IN if there are gaps."""
    in_range = f"{column} >= {sorted_values[0]} AND {column} <= {sorted_values[-1]}"
    has_gaps = sorted_values[-1] - sorted_values[0] >= len(sorted_values)
    return (
        f"{in_range} AND {column} IN ({', '.join(f'{value}L' for value in sorted_values)})"
        if has_gaps
        else in_range
    )


class BatchLog:
    """An append-only table with one partition per micro-batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of one batch and read them back."""
        return replace_table(df, self.folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read all batches, or only ``batch_ids`` without listing the other partitions."""
        return self._read_numbered(batch_ids).drop("batch")

    def read_parts(
        self, period_col: str, parts: Iterable[tuple[int, int]]
    ) -> DataFrame:
        """Read the rows matching the given (batch ID, period) pairs. ``period_col`` must be an integer column."""
        periods_by_batch = defaultdict(list)
        for batch_id, period in sorted(parts):
            periods_by_batch[batch_id].append(period)
        predicate = " OR ".join(
            f"batch = {batch} AND {_build_in_predicate(period_col, periods)}"
            for batch, periods in periods_by_batch.items()
        )
        return (
            self._read_numbered(list(periods_by_batch))
            .filter(predicate or "false")
            .drop("batch")
        )

    def read_latest(self, period_col: str) -> DataFrame:
        """Read only the rows from the latest batch for each value of ``period_col``."""
        df = self._read_numbered(None)
        # Materialize so that Spark knows this side is small, which avoids shuffling ``df``.
        latest_batches_df = materialize(
            df.groupBy(period_col).agg(F.max("batch").alias("batch"))
        )
        return (
            df.join(latest_batches_df, [period_col, "batch"], "left_semi")
            .select(*df.columns)
            .drop("batch")
        )

    def _read_numbered(self, batch_ids: Sequence[int] | None) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if batch_ids is None:
            return read_if_exists(self.spark, self.path, schema)
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, batch_ids))
        )
