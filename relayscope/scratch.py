"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage and lets it survive executor loss. It also gives Spark an accurate
size for deciding whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from relayscope.files import hadoop_path

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a unique folder that is deleted when the enclosing ``scratch_scope`` or the application exits.

    If ``lasting`` is true, the folder is always kept until the application exits.
    """
    folder = f"{_get_scratch_root(spark)}/relayscope-{uuid.uuid4().hex}"
    fs, path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    _register_cleanup(spark, folder, None if lasting else _scope.get())
    return folder


def _register_cleanup(
    spark: SparkSession, folder: str, scope_folders: list[str] | None
) -> None:
    if scope_folders is None:
        fs, path = hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    else:
        scope_folders.append(folder)


def _delete_folders(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        fs, path = hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def _track_folders(made: list[str]) -> Iterator[None]:
    token = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a long-running application."""
    created_folders: list[str] = []
    try:
        with _track_folders(created_folders):
            yield
    finally:
        _delete_folders(spark, created_folders)


class ScratchPasses:
    """Manages scratch folders for a loop in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark, self._latest = spark, []

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Delete the previous iteration's folders on success. New ones are kept for the next iteration or the caller."""
        previous_folders, self._latest = self._latest, []
        try:
            with _track_folders(self._latest):
                yield
        finally:
            for folder in self._latest:
                _register_cleanup(self._spark, folder, _scope.get())
        _delete_folders(self._spark, previous_folders)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        rows = build_df()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
