"""An LSM-style index of line hashes, stored as levelled sorted runs for incremental deduplication.

For each hash, a run stores its document count and its ``owner``, the largest id among those documents. Runs are
Parquet tables, bucketed and sorted by hash, so joining a batch with them shuffles only the batch. Each batch adds a
run to level 0. Once level n holds ``fanout ** (n + 1)`` batches, it is compacted into the single run of the next
level, which keeps the number of runs logarithmic.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, zeroifnull

from relayscope.files import list_directory, read_json, write_json
from relayscope.session import get_shuffle_partitions

HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high long, hash_low long, documents long, owner long"


class LineIndex:
    """A line hash index stored in ``folder``. The other settings apply only when creating a new index.

    Changes are committed by writing a manifest, so a failed job leaves the index unchanged. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2.")
        self._spark, self._folder = spark, folder
        manifest_names = sorted(
            list_directory(spark, f"{folder}/manifests"), reverse=True
        )
        manifests = (
            read_json(spark, f"{folder}/manifests/{name}") for name in manifest_names
        )
        config = {
            "min_documents": min_documents,
            "fanout": fanout,
            "buckets": buckets or get_shuffle_partitions(spark),
        }
        self._manifest = next(
            filter(None, manifests), {**config, "batches": [], "runs": []}
        )

    @property
    def levels(self) -> list[int]:
        """The level of each active run."""
        return sorted(run["level"] for run in self._manifest["runs"])

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction, which can be deleted once no job is reading them."""
        unused = set(list_directory(self._spark, f"{self._folder}/runs")) - {
            run["name"] for run in self._manifest["runs"]
        }
        return [self._path(name) for name in sorted(unused)]

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Index a batch of (hash, ``doc_id``) rows, unless ``batch_name`` is already indexed.

        A document must not appear in more than one batch. Hashes that a run already records as repeated, with a
        larger owner id, are skipped, so common boilerplate is stored once rather than once per batch.
        """
        if batch_name in self._manifest["batches"]:
            return
        aggregates = count_distinct("doc_id").alias("documents"), F.max("doc_id").alias(
            "owner"
        )
        new_entries = (
            lines.groupBy(*HASH_COLUMNS)
            .agg(*aggregates)
            .repartition(self._manifest["buckets"], *HASH_COLUMNS)
            .alias("batch")
        )
        join_conditions = [
            col(f"run.{column}") == col(f"batch.{column}") for column in HASH_COLUMNS
        ]
        join_conditions.append(col("run.owner") > col("batch.owner"))
        for run in self._manifest["runs"]:
            new_entries = new_entries.join(
                self._only_repeated(self._read(run)).alias("run").hint("merge"),
                join_conditions,
                "left_anti",
            )
        runs = self._compacted(
            [*self._manifest["runs"], self._write(new_entries, level=0, batches=1)]
        )
        manifest = {
            **self._manifest,
            "batches": [*self._manifest["batches"], batch_name],
            "runs": runs,
        }
        write_json(
            self._spark,
            f"{self._folder}/manifests/{len(manifest['batches']):012d}.json",
            manifest,
        )
        self._manifest = manifest

    def repeated(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in ``lines`` that occur in at least ``min_documents`` documents, with their ``owner``."""
        hashes = (
            lines.select(*HASH_COLUMNS)
            .distinct()
            .repartition(self._manifest["buckets"], *HASH_COLUMNS)
        )
        entries = hashes.withColumns(
            {"documents": lit(0), "owner": lit(None).cast("long")}
        )
        for run in self._manifest["runs"]:
            run_entries = self._read(run).toDF(
                *HASH_COLUMNS, "run_documents", "run_owner"
            )
            entries = entries.join(
                run_entries.hint("merge"), HASH_COLUMNS, "left"
            ).select(
                *HASH_COLUMNS,
                (col("documents") + zeroifnull("run_documents")).alias("documents"),
                greatest("owner", "run_owner").alias("owner"),
            )
        return self._only_repeated(entries).drop("documents")

    def _only_repeated(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("documents") >= self._manifest["min_documents"])

    def _merged(self, runs: list[dict]) -> DataFrame:
        """Merge the entries of ``runs`` by hash.

        Reads the Parquet files directly because Spark 4.1 incorrectly treats a union of bucketed scans as bucketed.
        """
        entries = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(self._path(run["name"]) for run in runs)
        )
        return entries.groupBy(*HASH_COLUMNS).agg(
            F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        )

    def _path(self, run_name: str) -> str:
        return f"{self._folder}/runs/{run_name}"

    def _compacted(self, runs: list[dict]) -> list[dict]:
        level = 0
        while sum(
            run["batches"] for run in runs if run["level"] == level
        ) >= self._manifest["fanout"] ** (level + 1):
            level += 1
            source_runs = [run for run in runs if run["level"] <= level]
            entries = self._merged(source_runs).repartition(
                self._manifest["buckets"], *HASH_COLUMNS
            )
            merged_run = self._write(
                entries, level, batches=sum(run["batches"] for run in source_runs)
            )
            runs = [*(run for run in runs if run["level"] > level), merged_run]
        return runs

    def _write(self, entries: DataFrame, level: int, batches: int) -> dict:
        """Write a bucketed run and return its manifest entry.

        Spark only buckets catalog tables, so this uses a short-lived external table. Dropping it keeps the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(
            self._manifest["buckets"], *HASH_COLUMNS
        ).sortBy(*HASH_COLUMNS)
        writer.saveAsTable(name, format="parquet", path=self._path(name))
        self._spark.sql(f"DROP TABLE {name}")
        return {"name": name, "level": level, "batches": batches}

    def _read(self, run: dict) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        columns = ", ".join(HASH_COLUMNS)
        location = self._path(run["name"]).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({columns}) SORTED BY ({columns}) "
            f"INTO {self._manifest['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")
