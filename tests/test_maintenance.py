"""Test that jobs that modify stored tables preserve unrelated data and are safe to rerun."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from relayscope.plans.backfill import backfill, summarize_backfill, rebuild_log_files
from relayscope.plans.fleet import (
    merge_editions,
    read_all_editions,
    suggest_server_rooms,
)
from relayscope.plans.ingest import minute_counts, quarantine_messages
from relayscope.plans.maintenance import (
    expire_records,
    expire_old_records,
    repair_late_relays,
    repair_server_cells,
)
from relayscope.sinks.records import RecordTable
from relayscope.sinks.tables import write_lines
from relayscope.sources.layouts import PUBLISH, RELAY, RELAY_FIELDS, SERVER_FIELDS
from relayscope.sources.tables import read_table
from tests.builders import NOON, Tables, at
from tests.support import (
    as_pandas,
    query_with_specs,
    assert_same_rows,
    get_expected_result,
    collect_sorted_rows,
)


def read_stored_records(spark, output):
    return as_pandas(RecordTable(spark, f"{output}/records").read())


def assert_only_changed(after, before, row_keys, columns):
    assert_same_rows(
        after.drop(columns=list(columns)), before.drop(columns=list(columns))
    )
    assert_same_rows(
        after[~after.row_key.isin(row_keys)], before[~before.row_key.isin(row_keys)]
    )


def test_repair_server_cells_preserves_other_data_and_is_idempotent(
    spark, messy_dir, output
):
    candidates = as_pandas(repair_server_cells(spark, messy_dir, output))
    before = as_pandas(read_table(spark, messy_dir, "record_store"))
    after = read_stored_records(spark, output)
    assert candidates.repaired.any()
    assert_only_changed(
        after, before, candidates.row_key[candidates.repaired], SERVER_FIELDS
    )
    assert_same_rows(
        repair_server_cells(spark, messy_dir, output), candidates[~candidates.repaired]
    )
    assert_same_rows(read_stored_records(spark, output), after)


def test_repair_late_relays_preserves_other_data_and_is_idempotent(
    spark, messy_dir, output
):
    repaired = as_pandas(repair_late_relays(spark, messy_dir, output))
    before = as_pandas(get_expected_result("ingest_records_stream", messy_dir))
    after = read_stored_records(spark, output)
    assert_only_changed(after, before, repaired.row_key, RELAY_FIELDS + SERVER_FIELDS)
    assert repair_late_relays(spark, messy_dir, output).isEmpty()
    assert_same_rows(read_stored_records(spark, output), after)


def test_expiry_recovers_from_interruption_and_is_idempotent(
    spark, messy_dir, output, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    records_df = read_table(spark, messy_dir, "record_store")
    RecordTable(spark, f"{output}/records").replace(records_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RecordTable, "compact", raise_interrupted)
        expire_old_records(spark, messy_dir, output)
    for _ in range(2):
        assert_same_rows(
            expire_old_records(spark, messy_dir, output),
            get_expected_result("expire_old_records", messy_dir),
        )
    assert_same_rows(
        read_stored_records(spark, output),
        records_df.where("written_at >= TIMESTAMP '2031-05-02 00:00:00Z'"),
    )


@pytest.mark.parametrize("by_another_run", [False, True])
def test_expiry_drops_old_partitions_without_rewriting_retained_files(
    spark, output, by_another_run
):
    tables = Tables()
    table = RecordTable(spark, f"{output}/records")
    for day in range(4):
        tables.store(at(1440 * day), peer_id="d1")
    table.replace(tables.table(spark, "record_store"))
    files_before = set(Path(table.path).rglob("*.parquet"))
    (oldest_file,) = (path for path in files_before if "2031-05-05" in str(path))
    expire_records(
        RecordTable(spark, table.path) if by_another_run else table,
        f"{output}/summary",
        keep_days=3,
    )
    assert table.read().count() == 3
    assert set(Path(table.path).rglob("*.parquet")) == (
        files_before if by_another_run else files_before - {oldest_file}
    )
    assert table.superseded_folders() == (
        [str(oldest_file.parent)] if by_another_run else []
    )


def test_merge_editions_handles_late_and_duplicate_input(spark, messy_dir, output):
    editions_df = read_all_editions(spark, messy_dir)
    is_late = col("edition_at").eqNullSafe(at(157.5))
    for batch_df in (
        editions_df.where(~is_late),
        editions_df.where(is_late),
        editions_df.where(is_late | col("edition_at").isNull()),
    ):
        history_df = merge_editions(batch_df, output)
    assert_same_rows(history_df, get_expected_result("server_history", messy_dir))


def test_room_suggestions_prefer_history_over_subnet(spark, tmp_path):
    tables = Tables().list_servers(
        {"192.0.2.1": "A", "192.0.2.2": "B", "192.0.2.3": "B", "192.0.2.4": "null"}
    )
    for server in ("192.0.2.1", "192.0.2.4", "192.0.2.5", "198.51.100.1"):
        tables.report(0, "d1", "0.1", server)
    for minute, room in enumerate(["old", "C", ""]):
        tables.store(at(minute), relay_ip="192.0.2.5", server_machine_room=room)
    assert collect_sorted_rows(suggest_server_rooms(spark, tables.write(tmp_path))) == [
        ("192.0.2.4", 1, "B", "subnet"),
        ("192.0.2.5", 1, "C", "history"),
        ("198.51.100.1", 1, None, None),
    ]


def test_quarantine_accounts_for_every_message(spark, messy_dir, output):
    quarantine_messages(spark, messy_dir, output)
    expected_sql = """
        SELECT log_name, reason, count(*) AS messages FROM quarantine_messages GROUP BY ALL
        UNION ALL SELECT 'publish', 'valid', count(*) FROM parse_publish
        UNION ALL SELECT 'relay', 'valid', count(*) FROM parse_relay
    """
    assert_same_rows(
        spark.read.parquet(f"{output}/message_counts"),
        query_with_specs(expected_sql, messy_dir),
    )


def test_reloading_minute_counts_overwrites_only_reloaded_range(
    spark, tmp_path, output
):
    def load_minute_counts(name, minutes):
        tables = Tables().list_servers({"a1": "A"})
        for minute in minutes:
            tables.report(minute, name, "0.1", "a1")
        return collect_sorted_rows(
            minute_counts(spark, tables.write(tmp_path / name), output),
            "batch_end",
            "peer_id",
        )

    load_minute_counts("first", [0, 5, 6, 9])
    assert load_minute_counts("second", [5.5, 7]) == [
        (at(1), "first"),
        (at(6), "second"),
        (at(8), "second"),
        (at(10), "first"),
    ]


def run_backfill(spark, tables, input_dir, output):
    table_names = ("publish_log", "relay_log", "server_info")
    for name in table_names:
        write_lines(tables.table(spark, name), f"{input_dir}/{name}")
    return backfill(spark, *(f"{input_dir}/{name}" for name in table_names), output)


def test_backfill_overwrites_only_affected_hourly_partitions(spark, tmp_path, output):
    first = Tables().list_servers({"a1": "A"})
    second = Tables()
    first.report(0, "d1", "0.9", "a1")
    first.report(60, "d1", "0.9", "a1")
    first.report(0, "d2", "0.1", time_ms="0")
    first.send(PUBLISH, NOON, "earlier junk")
    second.report(61, "d3", "0.1", "unlisted")
    second.report(61, "d3", "0.1", "unlisted")
    second.send(RELAY, NOON, "junk")
    for _ in range(2):
        run_backfill(spark, first, tmp_path / "first", output)
    assert collect_sorted_rows(
        summarize_backfill(run_backfill(spark, second, tmp_path / "second", output))
    ) == [
        ("2031-05-05-12", 1, 1, 1, 1, 1),
        ("2031-05-05-13", 4, 1, 4, 0, 0),
        ("unknown", 1, 1, 0, 0, 0),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine").drop("source")
    )
    assert quarantined == [
        ("publish", "short", 1, "earlier junk"),
        ("relay", "short", 1, "junk"),
    ]


def test_records_round_trip_through_rebuilt_log_files(spark, tmp_path, output):
    tables = Tables()
    fields = PUBLISH.fields + RELAY_FIELDS
    tables.store(NOON, **{field: f"{field} 🎥" for field in fields})
    tables.store(
        NOON,
        **{
            **dict.fromkeys(PUBLISH.fields, ""),
            "peer_id": "d1",
            "time_ms": "0",
            "tags": "null",
        },
    )
    for _ in range(2):
        rebuild_log_files(spark, tables.write(tmp_path / "tables"), output)
    write_lines(tables.table(spark, "server_info"), f"{output}/servers")
    loaded_df = backfill(
        spark,
        *(
            f"{output}/{name}"
            for name in (PUBLISH.topic, RELAY.topic, "servers", "loaded")
        ),
    )
    assert collect_sorted_rows(loaded_df, *fields) == collect_sorted_rows(
        tables.table(spark, "record_store"), *fields
    )
