"""Tests for streaming jobs: consistency across batch splits, restarts and retries, output timing, and state eviction."""

from collections import Counter
from pathlib import Path
from random import Random
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from relayscope.plans.fleet import publish_edition
from relayscope.plans.ingest import parse_publish
from relayscope.sources.messages import TAGGED_MESSAGE_SCHEMA
from relayscope.sources.streams import (
    TopicLists,
    read_folder_stream,
    from_kafka_records,
)
from relayscope.sources.tables import read_table, table_path
from relayscope.streaming.dedupe import KEY_SCHEMA, DedupeReports
from relayscope.streaming.devices import DeviceSpells, DeviceState, TopBadSenders
from relayscope.streaming.ingest import JoinedRecordLog, count_records_per_edition
from relayscope.streaming.live_sql import StandingQuery
from relayscope.streaming.minutes import ServerSource
from relayscope.streaming.monitor import SendRateMonitor
from relayscope.streaming.pairing import PairAcrossBatches
from relayscope.streaming.replay import (
    read_archived_messages,
    cut,
    deliver_messages,
    replay,
)
from relayscope.streaming.room_traffic import RoomTraffic
from relayscope.streaming.settled_blame import BlameAlerts, EventTimeBlame
from relayscope.streaming.silences import SilentServers
from relayscope.streaming.state import MicroBatch
from relayscope.streaming.streaks import BadStreaks
from tests.builders import NOON, Tables, at, make_df, format_epoch_millis
from tests.support import (
    query_with_specs,
    assert_same_rows,
    get_expected_result,
    collect_sorted_rows,
    get_selected_param_values,
    new_session_with_settings,
    run_concurrently,
)

JOBS_WITH_SERVER_SOURCE = {
    "monitor_send_rate_stream": SendRateMonitor,
    "blame_alerts_stream": BlameAlerts,
    "localize_event_time_stream": EventTimeBlame,
    "room_traffic_stream": RoomTraffic,
    "refresh_servers_stream": JoinedRecordLog,
}
JOBS_WITHOUT_SERVER_SOURCE = {
    "join_across_batches_stream": PairAcrossBatches,
    "dedupe_publish_stream": DedupeReports,
    "bad_streaks_stream": BadStreaks,
    "silent_servers_stream": SilentServers,
    "device_state_stream": DeviceState,
    "device_spells_stream": DeviceSpells,
}

# The first two boundaries isolate a batch of only invalid messages within one minute of the reload slot.
BATCH_BOUNDARIES_MICROS = [
    int(format_epoch_millis(at(minute))) * 1000
    for minute in (157.25, 157.35, 170, 260.5, 1610.25)
]


def create_job(spark, name, data_dir, output):
    if name in JOBS_WITHOUT_SERVER_SOURCE:
        return JOBS_WITHOUT_SERVER_SOURCE[name](spark, output)
    editions_path = (
        table_path(data_dir, "server_editions")
        if name == "refresh_servers_stream"
        else None
    )
    return JOBS_WITH_SERVER_SOURCE[name](
        spark,
        output,
        ServerSource(read_table(spark, data_dir, "server_info"), editions_path),
    )


def remove_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash after the batch's writes, so Spark reruns that batch."""
    commits_dir = Path(job.checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_results(request, spark, messy_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("interrupted")
    messages_df = read_archived_messages(spark, messy_dir)
    # Add a batch boundary within the latest timestamp that has a duplicate report, delivering the higher IDs first.
    report_counts_df = (
        parse_publish(spark, messy_dir)
        .groupBy("arrived_at", "row_key")
        .agg(count("*"), F.min("msg_id"))
    )
    split_time, _, _, min_msg_id = collect_sorted_rows(
        report_counts_df.filter(col("count(1)") > 1)
    )[-1]
    before_split = (col("arrived_at") < split_time) | (
        (col("arrived_at") == split_time) & (col("msg_id") > min_msg_id)
    )
    batch_dfs = [
        batch_df
        for condition in (before_split, ~before_split)
        for batch_df in cut(messages_df.filter(condition), BATCH_BOUNDARIES_MICROS)
        if not batch_df.isEmpty()
    ]

    def run_with_restarts(name):
        for batch_id, batch_df in enumerate(batch_dfs):
            job = create_job(spark, name, messy_dir, str(output_dir / name))
            deliver_messages(job, batch_id, batch_df)
            if batch_id == 2:
                remove_last_commit(job)
        job.finish()
        return (
            count_records_per_edition(job.result())
            if isinstance(job, JoinedRecordLog)
            else job.result()
        ).toArrow()

    return run_concurrently(
        run_with_restarts, get_selected_param_values(request, "name")
    )


@pytest.mark.parametrize(
    "name", [*JOBS_WITH_SERVER_SOURCE, *JOBS_WITHOUT_SERVER_SOURCE]
)
def test_results_are_unaffected_by_batch_splits_restarts_and_retries(
    name, interrupted_results, messy_dir
):
    assert_same_rows(
        interrupted_results[name].result(), get_expected_result(name, messy_dir)
    )


def test_monitor_handles_out_of_order_messages_and_retries_failed_write(
    spark, messy_dir, output, monkeypatch
):
    def fail_write(_):
        raise OSError("disk full")

    job = create_job(spark, "monitor_send_rate_stream", messy_dir, output)
    messages_df = read_archived_messages(spark, messy_dir)
    job.records.replace(read_table(spark, messy_dir, "record_store"))
    is_delayed = (col("msg_id") % 3 == 0) & col("arrived_at").between(at(170), at(730))
    deliver_messages(job, 0, messages_df.filter(~is_delayed))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(job.progress, "upsert", fail_write)
        deliver_messages(job, 1, messages_df.filter(is_delayed))
    deliver_messages(job, 1, messages_df.filter(is_delayed))

    assert_same_rows(
        job.result(), get_expected_result("monitor_send_rate_stream", messy_dir)
    )
    assert_same_rows(
        job.progress.read(), get_expected_result("monitor_restart_stream", messy_dir)
    )
    assert_same_rows(
        job.records.read(), get_expected_result("ingest_records_stream", messy_dir)
    )
    invalid_counts_sql = "SELECT log_name, reason, count(*) AS messages FROM quarantine_messages GROUP BY ALL"
    assert_same_rows(
        job.invalid_counts(), query_with_specs(invalid_counts_sql, messy_dir)
    )


@pytest.fixture
def tables():
    return Tables().list_servers({"a1": "A", "a2": "A"})


@pytest.fixture
def servers(spark, tables):
    return ServerSource(tables.table(spark, "server_info"))


def run_micro_batch(job, tables, msg_id=None):
    """Run the job's next micro-batch on the messages added since the last one, optionally overriding their msg_id."""
    messages_df = tables.take_messages(job.spark)
    if msg_id is not None:
        messages_df = messages_df.withColumn("msg_id", lit(msg_id).cast("bigint"))
    job.run_batch(messages_df, job.notes().get("batch", -1) + 1)


def read_state_rows(job, name, *columns):
    return collect_sorted_rows(
        job.spark.read.parquet(f"{job.state_dir}/{job.notes()['batch'] % 2}/{name}"),
        *columns,
    )


def test_all_blame_lists_are_overwritten_even_when_empty(
    spark, output, tables, servers, capsys
):
    job = SendRateMonitor(spark, output, servers, print_lists=True)
    tables.report(0, "d1", "0.9", "a1")
    tables.report(0, "d2", "0.1", "a2")
    run_micro_batch(job, tables)
    blamed_servers = collect_sorted_rows(
        spark.read.parquet(f"{output}/blamed_servers"), "ip_server", "row_key", "parent"
    )
    assert blamed_servers == [("a1", "2031-05-05 12:01:00a1", "A")]
    assert "2031-05-05 12:01:00a1" in capsys.readouterr().out

    tables.report(60, "d2", "0.1", "a2")
    run_micro_batch(job, tables)
    for name, column in {
        "servers": "ip_server",
        "rooms": "room",
        "devices": "cid",
        "isps": "isp",
    }.items():
        assert (
            collect_sorted_rows(spark.read.parquet(f"{output}/blamed_{name}"), column)
            == []
        )


def test_empty_batches_leave_no_gaps_in_windows(spark, output, tables, servers):
    job = RoomTraffic(spark, output, servers)
    for minute in (0, 0.5):
        run_micro_batch(job, tables)
        tables.report(minute, "d1", "0.9", "a1")
        run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result(), "window_end", "records") == [
        (at(end), 2) for end in range(1, 61)
    ]


def test_new_server_list_edition_takes_effect_at_next_reload(
    spark, tmp_path, output, tables
):
    editions_path = str(tmp_path / "editions")
    job = JoinedRecordLog(
        spark, output, ServerSource(tables.table(spark, "server_info"), editions_path)
    )
    tables.report(0, "d1", "0.1", "a1")
    run_micro_batch(job, tables)
    publish_edition(
        Tables().list_servers({"a1": "B"}).table(spark, "server_info"),
        editions_path,
        at(10),
    )
    for minute in (154, 155):
        tables.report(minute, "d1", "0.1", "a1")
    run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result(), "arrived_at", "server_machine_room") == [
        (at(0), "A"),
        (at(154), "A"),
        (at(155), "B"),
    ]


def test_alert_is_raised_when_minute_closes_and_cleared_in_idle_minute(
    spark, output, tables, servers
):
    job = BlameAlerts(spark, output, servers)
    tables.report(0, "d1", "0.9", "a1")
    tables.report(1.5, "d2", "0.1", "unlisted")
    run_micro_batch(job, tables)
    raised_alert = (at(1), "room", "A", "raised", None)
    assert collect_sorted_rows(job.result()) == [raised_alert]
    tables.report(100, "d2", "0.1", "unlisted")
    run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result()) == [
        raised_alert,
        (at(61), "room", "A", "cleared", 60),
    ]


def test_event_time_windows_are_final_and_late_or_undated_messages_are_quarantined(
    spark, output, tables, servers
):
    job = EventTimeBlame(spark, output, servers)
    tables.report(9, "d1", "0.9", "a1", time_ms=format_epoch_millis(NOON))
    tables.report(12.5, "d1", "0.1", "a1", time_ms=format_epoch_millis(at(1)))
    run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result(), "window_end", "entity") == [
        (at(1), "A"),
        (at(2), "A"),
    ]
    tables.report(0, "d2", "0.1")
    tables.report(12.5, "d2", "0.1", time_ms="0")
    run_micro_batch(job, tables)
    assert job.result().count() == 2
    assert collect_sorted_rows(job.set_aside.read(), "reason") == [
        ("late",),
        ("late",),
        ("no_event_time",),
        ("overtaken",),
    ]


def test_duplicates_refresh_key_ttl_and_idle_keys_expire(spark, output, tables):
    job = DedupeReports(spark, output)
    tables.report(0, "d2", "0.1")
    for minute in (0, 60, 120, 181):
        tables.report(minute, "d1", "0.1", time_ms="0")
        run_micro_batch(job, tables)
    job.finish()
    assert collect_sorted_rows(
        job.result().filter("row_key = 'd1-0'"), "arrived_at"
    ) == [(at(0),), (at(181),)]
    assert job.notes()["repeats"] == 2
    next_batch = MicroBatch(spark, job.state_dir, 4, tables.take_messages(spark))
    assert collect_sorted_rows(
        next_batch.remembered("keys", KEY_SCHEMA), "row_key"
    ) == [("d1-0",)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{job.state_dir}/keys/*"), "row_key")
        == [("d1-0",)] * 3
    )


def test_streak_is_emitted_on_third_report_and_then_extended(spark, output, tables):
    job, snapshots = BadStreaks(spark, output), []
    for minute in range(4):
        tables.report(10 * minute, "d1", "0.9")
        run_micro_batch(job, tables)
        snapshots.append(collect_sorted_rows(job.result(), "alert_at", "reports"))
    assert snapshots == [[], [], [(at(20), 3)], [(at(20), 4)]]
    tables.report(41, "d2", "0.1")
    run_micro_batch(job, tables)
    assert read_state_rows(job, "runs") == []


def test_deduplication_breaks_timestamp_ties_by_lowest_id_across_batches(
    spark, output, tables
):
    job = DedupeReports(spark, output)
    for msg_id in (9, 3):
        tables.report(0, "d1", "0.1")
        run_micro_batch(job, tables, msg_id)
    job.finish()
    assert (collect_sorted_rows(job.result(), "msg_id"), job.notes()["repeats"]) == (
        [(3,)],
        1,
    )


def test_streak_is_retracted_when_late_good_report_precedes_third_bad_report(
    spark, output, tables
):
    job = BadStreaks(spark, output)
    for minute, rate, msg_id in (
        (0, "0.9", 1),
        (1, "0.9", 2),
        (2, "0.9", 9),
        (2, "0.1", 3),
    ):
        tables.report(minute, "d1", rate)
        run_micro_batch(job, tables, msg_id)
    assert job.result().isEmpty()


def test_silent_server_is_reported_before_it_recovers(spark, output, tables):
    job, snapshots = SilentServers(spark, output), []
    for minute, server in ((0, "a1"), (60, "a2"), (61, "a2"), (70, "a1")):
        tables.report(minute, "d1", "0.1", server)
        run_micro_batch(job, tables)
        snapshots.append(collect_sorted_rows(job.result()))
    assert snapshots == [
        [],
        [],
        [("a1", at(0), None, 3660)],
        [("a1", at(0), at(70), 4200)],
    ]


def test_activity_period_stays_open_while_late_report_can_merge_it_with_next(
    spark, output, tables
):
    job = DeviceSpells(spark, output)
    tables.report(0, "d1", "0.1")
    tables.report(10, "d1", "0.1", session_id="2")
    tables.report(15, "d1", "0.1", time_ms="0")
    run_micro_batch(job, tables)
    assert job.result().isEmpty()
    tables.report(15, "d1", "0.9", time_ms=format_epoch_millis(at(5)))
    tables.report(26, "d2", "0.1")
    run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result()) == [("d1", at(0), at(10), 3, 1, 2)]
    assert read_state_rows(job, "spells", "peer_id") == [("d2",)]
    assert job.notes()["left_out"] == 1


def test_unmatched_report_is_emitted_and_evicted_after_join_window_closes(
    spark, output, tables
):
    job = PairAcrossBatches(spark, output)
    tables.report(0, "d1", "0.1", time_ms="0")
    tables.report(30, "d2", "0.1", "a1", time_ms="0")
    deliver_messages(job, 0, tables.take_messages(spark))
    assert collect_sorted_rows(job.result(), "row_key", "relay_ip") == [
        ("d1-0", None),
        ("d2-0", "a1"),
    ]
    assert read_state_rows(job, "waiting") == []
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{job.state_dir}/messages/*"), "row_key"
        )
        == [("d2-0",)] * 2
    )


def test_late_messages_are_joined_or_quarantined(spark, output, tables):
    job = PairAcrossBatches(spark, output)
    tables.report(30, "on time", "0.1", "a1", time_ms="0")
    run_micro_batch(job, tables)
    tables.report(28, "behind", "0.1", "a1", time_ms="0")
    tables.report(10, "far behind", "0.1", "a1", time_ms="0")
    run_micro_batch(job, tables)
    assert collect_sorted_rows(job.result(), "row_key", "relay_ip") == [
        ("behind-0", "a1"),
        ("on time-0", "a1"),
    ]
    assert (
        collect_sorted_rows(job.set_aside.read(), "row_key"),
        job.notes()["late"],
    ) == ([("far behind-0",)] * 2, 2)


def test_day_old_message_rewrites_only_its_own_minute(spark, output, tables, servers):
    job = StandingQuery(
        spark, output, servers, "SELECT peer_id FROM live_window WHERE bad_records > 0"
    )
    for minute in (0, 1, 100, 1440):
        tables.report(minute, "d1", "0.9", "a1")
    run_micro_batch(job, tables)
    tables.report(0.5, "d2", "0.1", "a1")
    run_micro_batch(job, tables)
    rewritten_df = spark.read.parquet(f"{output}/records/changes/change=2")
    assert collect_sorted_rows(rewritten_df, "written_at", "peer_id") == [
        (at(1), "d1"),
        (at(1), "d2"),
    ]
    recomputed_df = spark.read.parquet(f"{output}/progress/changes/change=2")
    assert collect_sorted_rows(recomputed_df, "batch_end", "rooms") == [
        (at(1), 0),
        (at(2), 0),
    ]
    assert collect_sorted_rows(job.blame_list("room"), "room") == [
        ("A",)
    ] and collect_sorted_rows(job.result()) == [("d1",)]
    tables.report(1500, "d1", "0.1", "a1")
    run_micro_batch(job, tables)
    assert job.result().isEmpty()


def test_long_running_job_processes_batch_then_waits_for_next_trigger(
    spark, tmp_path, output, tables
):
    tables.report(0, "d1", "0.1", "a1")
    tables.table(spark, "relay_log").write.parquet(str(tmp_path / "relay"))
    job = SilentServers(spark, output)
    query = job.start(read_folder_stream(spark, relay=str(tmp_path / "relay")))
    try:
        while query.isActive and not query.lastProgress:
            sleep(0.1)
        assert query.isActive and job.notes()["batch"] == 0
    finally:
        query.stop()


def test_small_replay_uses_few_state_partitions_and_preserves_session_config(
    spark, output, tables
):
    session = new_session_with_settings(spark, {"spark.sql.shuffle.partitions": "5000"})
    job = DeviceState(session, output)
    tables.report(0, "d1", "0.1")
    deliver_messages(job, 0, tables.take_messages(session))
    state_metadata_df = session.read.format("state-metadata").load(job.checkpoint_dir)
    assert collect_sorted_rows(state_metadata_df, "numPartitions") == [
        (spark.sparkContext.defaultParallelism,)
    ]
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert "RocksDB" in Path(job.checkpoint_dir, "offsets", "0").read_text()
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_top_senders_stay_within_error_bound_with_far_fewer_counters_than_devices(
    spark, output, tables
):
    job = TopBadSenders(spark, output, places=3, counters=19)
    rng = Random(1)
    exact_counts = Counter()
    for minute in range(4):
        senders = [f"d{int(rng.paretovariate(0.5))}" for _ in range(400)]
        exact_counts.update(senders)
        for device in senders:
            tables.report(minute, device, "0.9")
        run_micro_batch(job, tables)
    assert len(read_state_rows(job, "counters")) <= 19 < len(exact_counts) / 4
    top_senders = collect_sorted_rows(job.result())
    assert [(rank, total) for rank, _, _, total in top_senders] == [
        (1, 1600),
        (2, 1600),
        (3, 1600),
    ]
    assert all(
        0 <= exact_counts[device] - estimate <= 1600 / 20
        for _, device, estimate, _ in top_senders
    )
    top_counts = [exact_counts.pop(device) for _, device, _, _ in top_senders]
    assert max(exact_counts.values()) - min(top_counts) <= 1600 / 20


def test_replay_resumes_after_failure(spark, messy_dir, output, monkeypatch):
    job = DedupeReports(spark, output)
    processed_batch_ids = []

    def fail_once(batch):
        processed_batch_ids.append(batch.id)
        DedupeReports.process(job, batch)
        if processed_batch_ids == [0, 1]:
            raise OSError("disk full")

    monkeypatch.setattr(job, "process", fail_once)
    with pytest.raises(StreamingQueryException, match="disk full"):
        replay(job, messy_dir, parts=3)
    for _ in range(2):
        assert_same_rows(
            replay(job, messy_dir, parts=3),
            get_expected_result("dedupe_publish_stream", messy_dir),
        )
    assert processed_batch_ids == [0, 1, 1, 2]


def test_job_rejects_reusing_output_with_different_input_or_checkpoint(
    spark, messy_dir, tmp_path, output, tables
):
    job = SilentServers(spark, output)
    tables.report(0, "d1", "0.1", "a1")
    replay(job, tables.write(tmp_path / "tables"))
    with pytest.raises(FileExistsError):
        replay(job, messy_dir)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        job.start(
            read_folder_stream(spark, relay=f"{output}/inbox/1/log_name=relay"),
            str(tmp_path / "other"),
        )


def test_kafka_records_are_converted_to_tagged_messages(spark):
    records = [
        ("rtmp_publish", 0, 5, NOON, "d1\x01🎥".encode()),
        ("rtmp_publish", 1, 5, NOON, None),
        ("request_relay", 0, 6, NOON, b"\xff"),
    ]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    expected = [
        ("publish", 5, NOON, "d1\x01🎥"),
        ("publish", 2**48 + 5, NOON, None),
        ("relay", 6, NOON, "\ufffd"),
    ]
    records = make_df(spark, schema, records)
    assert_same_rows(
        from_kafka_records(records).drop("topic"),
        make_df(spark, TAGGED_MESSAGE_SCHEMA, expected),
    )
    remapped_df = from_kafka_records(
        records, TopicLists(publish="a,request_relay,a", relay="RTMP_PUBLISH")
    )
    assert collect_sorted_rows(remapped_df, "log_name") == [
        ("publish",),
        ("unlisted",),
        ("unlisted",),
    ]
