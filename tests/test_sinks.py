from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from relayscope import files
from relayscope.plans.maintenance import export_store_cells
from relayscope.scratch import (
    ScratchPasses,
    materialize,
    materialize_measuring,
    materialize_result,
    scratch_scope,
)
from relayscope.sinks.cells import records_from_cells, write_cells
from relayscope.sinks.records import RecordTable
from relayscope.sinks.tables import BatchLog, replace_period
from relayscope.sinks.upserts import UpsertTable
from relayscope.sources.layouts import RECORD_FIELDS
from relayscope.sources.tables import RECORD_SCHEMA, read_table
from tests.builders import at, make_df, make_record
from tests.support import (
    assert_same_rows,
    max_partition_size,
    collect_sorted_rows,
    new_session_with_settings,
    count_shuffled_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"
CELL_DUMP_SCHEMA = "row_key string, family string, qualifier string, cell_value string, written_at timestamp"


def pairs(spark, **values):
    return make_df(spark, KEY_VALUE_SCHEMA, list(values.items()))


def make_failing_df(spark):
    return spark.range(1).select(
        lit("a").alias("key"), raise_error("disk full").cast("int").alias("value")
    )


def test_latest_upsert_per_key_is_preserved_across_compactions(spark, output):
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    assert table.is_new() and collect_sorted_rows(table.read()) == []
    expected = {}
    for i, key in enumerate("abacbda"):
        updates = {key: i, "latest": i if i % 2 else None}
        table.upsert(pairs(spark, **updates))
        expected |= updates
        assert (
            dict(
                collect_sorted_rows(
                    UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"]).read()
                )
            )
            == expected
        )
    assert sorted(files.list_directory(spark, f"{output}/changes")) == [
        f"change={i}" for i in (4, 5, 6, 7)
    ]


def test_failed_write_leaves_table_unchanged(spark, output):
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs(spark, a=1))
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write(make_failing_df(spark))
        assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(pairs(spark, b=2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_rewrite_preserves_concurrent_upsert(spark, output):
    live_table, maintenance_table = (
        UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    live_table.upsert(pairs(spark, a=1, b=2))

    def drop_b_with_concurrent_upsert(df):
        live_table.upsert(pairs(spark, a=3, c=4))
        return df.filter("key <> 'b'")

    maintenance_table.rewrite(drop_b_with_concurrent_upsert)
    assert collect_sorted_rows(live_table.read()) == [("a", 3), ("c", 4)]


def test_vacuum_preserves_files_from_other_runs(spark, output):
    UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"]).upsert(pairs(spark, a=1))
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(spark, a=2))
    table.compact()
    table.vacuum()
    assert table.superseded_folders() == [f"{output}/changes/change=1"]
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_records_are_upserted_cell_by_cell(spark, output):
    table = RecordTable(spark, output)
    table.replace(
        make_df(
            spark,
            RECORD_SCHEMA,
            [make_record("k", at(500), tags="old", host="old", ip="old", port="old")],
        )
    )
    updates = [
        make_record("k", at(2), tags="null"),
        make_record("k", at(1), tags="first", host=""),
    ]
    table.upsert(make_df(spark, RECORD_SCHEMA, updates))
    table.set_cells(
        make_df(spark, "row_key string, port string", [("k", None)]), ["port"]
    )
    assert collect_sorted_rows(
        table.read(), "written_at", "tags", "host", "ip", "port"
    ) == [(at(2), "null", "", "old", None)]


def test_late_write_is_merged_in_timestamp_order_after_compaction(spark, output):
    table = RecordTable(spark, output)
    table.replace(
        make_df(
            spark,
            RECORD_SCHEMA,
            [
                make_record("k", at(5000), port="imported"),
                make_record("other", at(-5000)),
            ],
        )
    )
    original_files = table.read().inputFiles()
    table.upsert(
        make_df(
            spark,
            RECORD_SCHEMA,
            [
                make_record("k", at(1), tags="1", host="1"),
                make_record("k", at(3), tags="3"),
            ],
        )
    )
    table.compact()
    assert len(set(table.read().inputFiles()) & set(original_files)) == 1
    table.upsert(
        make_df(
            spark,
            RECORD_SCHEMA,
            [make_record("k", at(2), tags="2", host="2", port="2")],
        )
    )
    actual = collect_sorted_rows(
        table.read(), "row_key", "written_at", "tags", "host", "port"
    )
    assert actual == [
        ("k", at(3), "3", "2", "2"),
        ("other", at(-5000), None, None, None),
    ]


def test_upsert_merges_records_above_broadcast_limit(spark, output, monkeypatch):
    monkeypatch.setattr("relayscope.sinks.records.BROADCAST_KEYS", 1)
    table = RecordTable(spark, output)
    table.replace(
        make_df(
            spark, RECORD_SCHEMA, [make_record(key, at(0), tags="old") for key in "ab"]
        )
    )
    table.upsert(
        make_df(
            spark, RECORD_SCHEMA, [make_record(key, at(1), host="new") for key in "bc"]
        )
    )
    assert collect_sorted_rows(table.read(), "tags", "host") == [
        (None, "new"),
        ("old", None),
        ("old", "new"),
    ]


def test_keys_are_not_broadcast_when_count_exceeds_limit(
    spark, output, monkeypatch, capsys
):
    def explain_and_materialize(df, **aggregates):
        df.explain()
        return materialize_measuring(df, **aggregates)

    monkeypatch.setattr("relayscope.sinks.records.BROADCAST_KEYS", 1)
    monkeypatch.setattr(
        "relayscope.sinks.records.materialize_measuring", explain_and_materialize
    )
    table = RecordTable(spark, output)
    for write in (table.replace, table.upsert):
        write(make_df(spark, RECORD_SCHEMA, [make_record(key, at(0)) for key in "ab"]))
    table.read()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "Broadcast" not in plan


def test_records_are_stored_and_merged_in_bounded_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr("relayscope.operators.skew.ROWS_PER_TASK", 100)
    table = RecordTable(spark, output)
    table.replace(
        make_df(
            spark,
            RECORD_SCHEMA,
            [make_record(str(key), at(0), tags="old") for key in range(1000)],
        ).coalesce(1)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet"))
        < 150
    )
    table.upsert(
        make_df(
            spark,
            RECORD_SCHEMA,
            [make_record(str(key), at(1), host="new") for key in range(1200)],
        )
    )
    assert (
        collect_sorted_rows(table.read(), "tags", "host")
        == [(None, "new")] * 200 + [("old", "new")] * 1000
    )
    assert max_partition_size(table.read()) < 150
    assert count_shuffled_rows(table.read()) == 2200


def test_replayed_batch_overwrites_its_own_rows(spark, output):
    log = BatchLog(spark, output, KEY_VALUE_SCHEMA)
    for batch_id, values in ((0, {"a": 1, "b": 1}), (1, {"c": 9}), (1, {"b": 2})):
        log.write(pairs(spark, **values), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 1), ("b", 1), ("b", 2)]
    assert collect_sorted_rows(log.read_latest("key")) == [("a", 1), ("b", 2)]


def test_replace_period_preserves_other_rows_and_clears_empty_days(spark, output):
    def load_period(start_minute, end_minute, value, minutes):
        df = make_df(
            spark,
            "time timestamp, value int",
            [(at(minute), value) for minute in minutes],
        )
        replace_period(df, output, "time", at(start_minute), at(end_minute))

    load_period(0, 5000, 1, [0, 10, 1440, 2880, 2890, 5000])
    load_period(10, 2880, 2, [11])
    actual = collect_sorted_rows(spark.read.parquet(output), "time", "value")
    assert actual == [(at(0), 1), (at(11), 2), (at(2890), 1), (at(5000), 1)]
    load_period(5000, 5000, 3, [])
    assert (
        collect_sorted_rows(spark.read.parquet(output), "time", "value") == actual[:-1]
    )


def test_cell_files_are_sorted_disjoint_and_round_trip(spark, messy_dir, output):
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    cells_df = export_store_cells(session, messy_dir, output)
    key_ranges = []
    for path in Path(output, "cells").glob("*.parquet"):
        keys = [
            (cell["row_key"].encode(), cell["qualifier"].encode())
            for cell in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)
        key_ranges.append((keys[0][0], keys[-1][0]))
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(sorted(key_ranges))
    )
    expected_df = read_table(session, messy_dir, "record_store").filter(
        "row_key <> 'nothing'"
    )
    assert_same_rows(records_from_cells(cells_df), expected_df)


def test_cell_import_keeps_latest_version_of_known_columns(spark):
    cells = [
        ("k", "cf", "session", "equally new", at(2)),
        ("k", "cf", "session", "new", at(2)),
        ("k", "cf", "session", "just as new", at(2)),
        ("k", "cf", "session", "old", at(1)),
        ("k", "cf", "tags", "", at(0)),
        ("k", "cf", "unknown", "x", at(8)),
        ("k", "other", "host", "x", at(9)),
    ]
    records_df = records_from_cells(make_df(spark, CELL_DUMP_SCHEMA, cells))
    assert collect_sorted_rows(
        records_df, "written_at", "session_id", "tags", "host"
    ) == [(at(2), "new", "", None)]


def test_colocated_cells_are_imported_with_minimal_shuffle(spark, output):
    field_exprs = (f"concat('{field}', id) AS {field}" for field in RECORD_FIELDS)
    records_df = spark.range(2000).selectExpr(
        "string(id) AS row_key", "timestamp_seconds(id) AS written_at", *field_exprs
    )
    imported_df = records_from_cells(write_cells(records_df, output))
    assert count_shuffled_rows(imported_df) < 100
    assert_same_rows(imported_df, records_df)


@pytest.mark.parametrize("batch_size", [1, 4, 1000])
def test_unordered_cell_import_is_independent_of_arrow_batch_size(spark, batch_size):
    versions = [
        ("host", "old", at(1)),
        ("host", None, at(3)),
        ("tags", "z", at(2)),
        ("tags", "é", at(2)),
        ("tags", None, at(2)),
        ("ip", "undated", None),
        ("ip", "dated", at(0)),
        ("port", "undated", None),
    ]
    cells = [
        (key, "cf", *version) for key in (None, "", "k", "k") for version in versions
    ]
    cells.append(("lone", "cf", "port", "1", None))
    Random(0).shuffle(cells)
    session = new_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    )
    records_df = records_from_cells(
        make_df(session, CELL_DUMP_SCHEMA, cells).coalesce(1)
    )
    assert collect_sorted_rows(
        records_df, "row_key", "written_at", "host", "tags", "ip", "port"
    ) == [
        *((key, at(3), None, "é", "dated", "undated") for key in (None, "", "k")),
        ("lone", None, None, None, None, "1"),
    ]


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        path = materialize(pairs(spark, a=1)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path and files.exists(
            spark, path
        )
    assert not files.exists(spark, path)


def test_scratch_passes_and_materialize_result_delete_intermediate_files(spark):
    paths = []

    def run_passes():
        df = pairs(spark, a=1)
        scratch = ScratchPasses(spark)
        for _ in range(3):
            with scratch.next_pass():
                df = materialize(df)
            paths.append(df.inputFiles()[0])
        assert [files.exists(spark, path) for path in paths] == [False, False, True]
        return df

    assert collect_sorted_rows(materialize_result(spark, run_passes)) == [("a", 1)]
    assert not files.exists(spark, paths[-1])
