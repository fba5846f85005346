"""Helpers for running jobs and comparing their results."""

import os
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from relayscope.session import get_session
from relayscope.sources.tables import TABLE_SCHEMAS, table_path
from relayscope.specs import build_spec_sql, with_definitions

# Hadoop spawns a process for each local file that it writes, and vfork is the cheapest launch mechanism.
_JVM_OPTIONS = "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"


def start_session(base_dir: Path) -> SparkSession:
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.crossJoin.enabled": "false",
            # Day and hour boundaries differ from UTC here, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def new_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a new session in the same Spark application and apply the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's distinct values across the module's selected tests that use the requesting fixture."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_items = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    return list(
        dict.fromkeys(item.callspec.params[param_name] for item in dependent_items)
    )


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool, since a job on tiny data leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        Counter(
            row[-1] for row in df.select("*", spark_partition_id()).collect()
        ).values()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its physical plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_spec(query: str, data_dir: str) -> pa.Table:
    """Run self-contained DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def get_expected_result(job_name: str, data_dir: str) -> pa.Table:
    """Return a job's expected result by running its SQL spec."""
    return run_spec(build_spec_sql(job_name), data_dir)


def query_with_specs(query: str, data_dir: str) -> pd.DataFrame:
    """Run SQL that may reference the named queries and macros in ``relayscope.specs``."""
    return as_pandas(run_spec(with_definitions(query), data_dir))


def as_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert Spark or Arrow data to pandas, with naive UTC timestamps, arrays as tuples and lossless integers."""
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    pdf = table.to_pandas(integer_object_nulls=True)
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            pdf[field.name] = table[field.name].cast(pa.timestamp("us")).to_pandas()
        elif pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple)
    return pdf


def assert_same_rows(actual, expected) -> None:
    """Assert equal columns and rows, ignoring row order; doubles use a tolerance since summation order varies."""
    actual, expected = as_pandas(actual), as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_columns = sorted(
        expected.columns, key=lambda name: expected[name].dtype == np.float64
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    for name in expected.columns:
        if expected[name].dtype == np.float64:
            equal = np.isclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, equal_nan=True
            )
        else:
            equal = (actual[name] == expected[name]) | (
                actual[name].isna() & expected[name].isna()
            )
        assert (
            equal.all()
        ), f"{name} differs:\n{actual[~equal].head(3).T}\ninstead of\n{expected[~equal].head(3).T}"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )
