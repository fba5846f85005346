"""Tests for physical plan properties that only matter at data volumes too large to test directly."""

import re

import pytest

from relayscope.catalog import JOBS
from relayscope.sinks.records import RecordTable
from relayscope.sources.tables import read_table
from tests.support import new_session_with_settings

# HotSpot does not JIT-compile a method with more bytecode than this.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, messy_dir, capsys):
    def get_plan(name, mode="formatted", **settings):
        session = new_session_with_settings(
            spark, {"spark.sql.adaptive.enabled": "false", **settings}
        )
        JOBS[name](session, messy_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name, logs", [("parse_publish", 1), ("bad_records", 2), ("join_coverage", 2)]
)
def test_payload_is_split_once(explain, name, logs):
    server_list_count = logs - 1
    assert explain(name).count("split(payload") == logs + server_list_count


@pytest.mark.parametrize("name", ["parse_publish", "parse_relay", "join_publish_relay"])
def test_generated_code_stays_under_jit_limit(explain, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))))
        < JIT_LIMIT
    )


def test_report_uses_column_pruning_and_predicate_pushdown(explain):
    plan = explain("room_hourly_trend")
    assert (
        "ReadSchema: struct<written_at:timestamp,send_rate:string,server_machine_room:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(server_machine_room,null\)\)", plan
    )


def test_server_list_is_broadcast_only_within_size_threshold(explain, monkeypatch):
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    assert "BroadcastHashJoin" in explain("enrich_relay", **no_auto_broadcast)
    monkeypatch.setattr("relayscope.sources.servers.BROADCAST_BYTES", 100)
    assert "Broadcast" not in explain("enrich_relay", **no_auto_broadcast)


@pytest.mark.parametrize(
    "name", ["sample_evidence", "repeat_offenders", "server_outliers"]
)
def test_rankings_apply_window_group_limit_before_shuffle(explain, name):
    assert re.search(r"WindowGroupLimit .*Partial", explain(name, "simple"))


def test_small_upsert_does_not_shuffle_unchanged_records(
    spark, messy_dir, output, capsys
):
    session = new_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    table = RecordTable(session, output)
    records_df = read_table(session, messy_dir, "record_store")
    table.replace(records_df)
    table.upsert(records_df.limit(1))
    table.read().explain()
    unchanged_rows_plan = capsys.readouterr().out.split("\n   +- ")[-1]
    assert (
        "BroadcastHashJoin" in unchanged_rows_plan
        and "LeftAnti" in unchanged_rows_plan
        and "hashpartitioning" not in unchanged_rows_plan
    )


def test_row_key_filter_is_pushed_down_to_every_scan(spark, messy_dir, output, capsys):
    table = RecordTable(spark, output)
    records_df = read_table(spark, messy_dir, "record_store")
    table.replace(records_df)
    table.upsert(records_df)
    table.read().filter("row_key = 'wanted'").explain("formatted")
    pushed_filters = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert pushed_filters and all(
        "EqualTo(row_key,wanted)" in scan_filters for scan_filters in pushed_filters
    )
