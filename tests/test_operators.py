"""Tests for the core operators, chiefly that splitting a hot key does not change results."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    spark_partition_id,
    timestamp_add,
    timestamp_micros,
    when,
    xxhash64,
)

from relayscope.operators.blame import DEVICE_STAGE, judge
from relayscope.operators.components import find_connected_components
from relayscope.operators.evidence import rollup, verdicts_with_evidence
from relayscope.operators.joins import join_records, join_upserts, count_paths_from_logs
from relayscope.operators.lanes import salted_lookup_join, with_group_totals
from relayscope.operators.sequences import (
    merge_runs,
    with_lag_columns,
    with_running_totals,
)
from relayscope.operators.skew import (
    BROADCAST_KEYS,
    HotKeys,
    arrival_slot,
    sample_for_skew,
)
from relayscope.operators.sliding import (
    between,
    explode_windows,
    assign_nested_windows,
    assign_sliding_windows,
)
from relayscope.plans.sql_access import group_sizes_sql
from relayscope.sources.layouts import PUBLISH, RELAY
from relayscope.sources.messages import Logs
from relayscope.sources.servers import ServerList
from relayscope.sources.tables import read_logs, read_servers, table_path
from tests.builders import NOON, Tables, make_df, make_payload
from tests.support import (
    max_partition_size,
    collect_sorted_rows,
    new_session_with_settings,
)

SLOT_SIZES = [1, 7, 1000]
MINUTES = [-61, -1, 0, 1, 30, 59, 60, 119]


@pytest.fixture(scope="module")
def series():
    """Map each key to its (position, value) rows, sorted by position."""
    rng = Random(3)
    sizes = {"hot": 200, "sparse": 12, "single": 1}
    return {
        key: [
            (position, rng.choice([0, 1, 1, 1]))
            for position in sorted(rng.sample(range(300), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def shuffled(spark, series):
    rows = [(key, *row) for key, key_rows in series.items() for row in key_rows]
    return make_df(
        spark,
        "key string, place bigint, value bigint",
        Random(4).sample(rows, len(rows)),
    )


@pytest.mark.parametrize("slot_size", SLOT_SIZES)
def test_lag_columns_span_slot_boundaries(series, shuffled, slot_size):
    result_df = with_lag_columns(
        shuffled,
        ["key"],
        ["place"],
        floor(col("place") / slot_size),
        col("place"),
        depth=3,
    )
    expected = {
        (
            key,
            *key_rows[i],
            *(key_rows[i - lag][0] if i >= lag else None for lag in (1, 2, 3)),
        )
        for key, key_rows in series.items()
        for i in range(len(key_rows))
    }
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


@pytest.mark.parametrize("slot_size", SLOT_SIZES)
def test_runs_are_merged_across_slots(series, shuffled, slot_size):
    result_df = merge_runs(
        shuffled.withColumn("size", lit(1)),
        ["key"],
        ["place"],
        floor(col("place") / slot_size),
        continues=lambda previous: previous("value") == col("value"),
        aggregates=[
            F.min("place").alias("place"),
            F.min("value").alias("value"),
            F.sum("size").alias("size"),
        ],
    )
    runs = [
        (key, list(run))
        for key, key_rows in series.items()
        for _, run in groupby(key_rows, key=lambda row: row[1])
    ]
    assert collect_sorted_rows(result_df) == sorted(
        (key, *run[0], len(run)) for key, run in runs
    )


@pytest.mark.parametrize("slot_size", SLOT_SIZES)
def test_running_totals_accumulate_across_slots(series, shuffled, slot_size):
    result_df = with_running_totals(
        shuffled, ["key"], "place", floor(col("place") / slot_size), ["value"]
    )
    expected = []
    for key, key_rows in series.items():
        totals = list(accumulate(value for _, value in key_rows))
        expected += [
            (key, *row, running_total, totals[-1])
            for row, running_total in zip(key_rows, totals)
        ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.fixture
def batches(spark):
    return make_df(
        spark, "batch bigint, minute bigint", [(minute, minute) for minute in MINUTES]
    )


@pytest.mark.parametrize("length", [1, 15, 60, 61, 150])
def test_window_count_per_batch_equals_window_length(batches, length):
    actual = collect_sorted_rows(
        explode_windows(assign_sliding_windows(batches, length)), "batch", "minute"
    )
    assert actual == [
        (batch, batch + offset) for batch in MINUTES for offset in range(length)
    ]


def test_between_restricts_windows_to_time_range(batches):
    actual = collect_sorted_rows(
        explode_windows(between(assign_sliding_windows(batches), 58, 61)),
        "batch",
        "minute",
    )
    assert actual == [
        (batch, end)
        for batch in MINUTES
        for end in range(58, 62)
        if 0 <= end - batch < 60
    ]


def test_nested_windows_look_back_119_minutes(batches):
    actual = collect_sorted_rows(
        explode_windows(assign_nested_windows(assign_sliding_windows(batches))),
        "batch",
        "minute",
    )
    assert set(actual) == {
        (batch, batch + offset) for batch in MINUTES for offset in range(119)
    }


def test_connected_components_span_long_chains_and_stay_within_scope(spark):
    chain = Random(5).sample(range(60), 60)
    edges = [("chain", *endpoints) for endpoints in zip(chain, chain[1:])]
    edges += [("hub", 99, leaf) for leaf in range(10, 50)] + [
        ("hub", 1, 2),
        ("hub", 2, 1),
        ("hub", 3, 3),
    ]
    result_df = find_connected_components(
        make_df(spark, "graph string, a int, b int", edges), ["graph"], "a", "b"
    )
    expected = [("chain", node, 0) for node in range(1, 60)] + [("hub", 2, 1)]
    assert collect_sorted_rows(result_df) == expected + [
        ("hub", node, 10) for node in (*range(11, 50), 99)
    ]


@pytest.fixture
def shuffling(spark):
    """Return a session with 16 shuffle partitions and with auto-broadcast joins and AQE disabled."""
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "16",
    }
    return new_session_with_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )


def largest_task_share(df):
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "hot_left, hot_right, broadcast_keys",
    [
        ([], ["hot"], BROADCAST_KEYS),
        (["hot", "alone"], [], BROADCAST_KEYS),
        (["hot", "alone"], ["hot", "rare"], 0),
    ],
)
def test_hot_key_join_matches_plain_left_join(
    shuffling, monkeypatch, hot_left, hot_right, broadcast_keys
):
    monkeypatch.setattr("relayscope.operators.skew.BROADCAST_KEYS", broadcast_keys)
    left_df = make_df(
        shuffling,
        "key string, a int",
        [("hot", 1), ("hot", 1), ("rare", 2), ("alone", 3), (None, 4)],
    )
    right_df = make_df(
        shuffling,
        "key string, b int",
        [("hot", i % 70) for i in range(100)] + [("rare", None)],
    )
    salted_dfs = left_df.withColumn("salt", F.hash("a")), right_df.withColumn(
        "salt", F.hash("b")
    )
    samples = (
        make_df(shuffling, "key string", [(key,) for key in keys] * 9)
        for keys in (hot_left, hot_right)
    )
    assert collect_sorted_rows(
        HotKeys(*samples, ["key"]).join(*salted_dfs, "left")
    ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_df(
        spark,
        "key string, id int",
        [("hot", i) for i in range(200)] + [("alone", 1), (None, 2)],
    )
    lookup_df = make_df(
        spark,
        "key string, fact int",
        [("hot", 1), ("hot", 2), ("unasked", 3), (None, 4)],
    )
    assert collect_sorted_rows(
        salted_lookup_join(df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_group_totals_keep_hot_key_distributed_across_partitions(shuffling):
    df = shuffling.range(2000).withColumn("key", greatest("id", lit(999)))
    result_df = with_group_totals(
        df, ["key"], "id", having=col("size") > 1, size=F.count("*")
    )
    assert collect_sorted_rows(result_df, "id", "size") == [
        (i, 1000) for i in range(1000)
    ]
    assert largest_task_share(result_df) < 0.25


@pytest.mark.parametrize("step", [rollup, verdicts_with_evidence, judge])
def test_skewed_isp_label_is_distributed_across_partitions(shuffling, step):
    counts_df = shuffling.range(2000).selectExpr(
        "0L AS minute",
        "string(id) AS peer_id",
        "string(greatest(id, 999)) AS isp_label",
        "1 records",
        "1 bad_records",
    )
    result_df = step(assign_sliding_windows(counts_df), DEVICE_STAGE)
    # Using every column keeps Catalyst from pruning the joins that are under test.
    assert (
        largest_task_share(result_df.filter(xxhash64(*result_df.columns) != 0)) < 0.25
    )


def test_hot_timestamp_is_split_into_order_preserving_slots(shuffling):
    is_hot = col("id").between(20_000, 80_000)
    arrived_at = timestamp_micros(when(is_hot, 20_000).otherwise(col("id")) * 100)
    messages_df = shuffling.range(100_000).select(
        col("id").alias("msg_id"), arrived_at.alias("arrived_at")
    )
    slot = arrival_slot(messages_df)
    assert messages_df.groupBy(slot).count().agg(F.max("count")).first()[0] <= 2**14
    result_df = with_lag_columns(
        messages_df, [], ["arrived_at", "msg_id"], slot, col("msg_id")
    )
    assert collect_sorted_rows(
        result_df.filter("NOT previous_1 <=> msg_id - 1"), "msg_id", "previous_1"
    ) == [(0, None)]


def make_duplicate_logs(
    spark, data_dir, reports: int, relays: int
) -> tuple[Logs, ServerList]:
    """Build logs that repeat one bad report and its relay message at the same timestamp, plus a server list."""
    fields = {"peer_id": "d1", "time_ms": "0", "relay_ip": "a1", "send_rate": "0.9"}
    logs = (
        spark.range(size)
        .toDF("msg_id")
        .withColumns({"arrived_at": lit(NOON), "payload": lit(payload)})
        for payload, size in (
            (make_payload(PUBLISH, **fields), reports),
            (make_payload(RELAY, **fields), relays),
        )
    )
    return Logs(*logs), read_servers(
        spark, Tables().list_servers({"a1": "A"}).write(data_dir)
    )


@pytest.mark.parametrize("reports, relays", [(2, 8000), (8000, 2)])
def test_hot_key_in_either_log_is_joined_across_partitions(
    shuffling, tmp_path, reports, relays
):
    joined_df = join_records(*make_duplicate_logs(shuffling, tmp_path, reports, relays))
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert partition_sizes.total() == 16_000
    assert max(partition_sizes.values()) < 16_000 / 3


def test_sustained_hot_key_is_distributed_in_every_minute(shuffling, tmp_path):
    logs, servers = make_duplicate_logs(
        shuffling, tmp_path, reports=110 * 2500, relays=110
    )
    arrived_at = timestamp_add("MINUTE", col("msg_id") % 110, "arrived_at")
    joined_df = join_records(
        Logs(*(log.withColumn("arrived_at", arrived_at) for log in logs)), servers
    )
    partition_counts_df = (
        joined_df.select("batch_end", spark_partition_id().alias("task"))
        .distinct()
        .groupBy("batch_end")
        .count()
    )
    assert [count > 1 for _, count in collect_sorted_rows(partition_counts_df)] == [
        True
    ] * 110


def test_group_sizes_avoid_join_explosion_on_duplicate_keys(spark, tmp_path):
    logs, _ = make_duplicate_logs(
        spark, tmp_path / "list", reports=60_000, relays=50_000
    )
    servers_df = Tables().list_servers({"a1": "A"}).table(spark, "server_info")
    for name, df in {
        "publish_log": logs.publish,
        "relay_log": logs.relay,
        "server_info": servers_df,
    }.items():
        df.write.parquet(table_path(str(tmp_path), name))
    sizes = collect_sorted_rows(
        group_sizes_sql(spark, str(tmp_path)), "group_name", "members", "bad_members"
    )
    assert Counter(sizes) == {("--", 1, 1): 60, ("A", 1, 1): 60}


def test_key_duplicated_in_both_logs_is_counted_without_join_explosion(
    shuffling, tmp_path
):
    logs, servers = make_duplicate_logs(
        shuffling, tmp_path, reports=60_000, relays=50_000
    )
    assert collect_sorted_rows(
        count_paths_from_logs(logs, servers), "room", "records", "bad_records"
    ) == [("A", 3 * 10**9, 3 * 10**9)]
    assert collect_sorted_rows(
        join_upserts(logs, servers), "row_key", "server_machine_room"
    ) == [("d1-0", "A")]


def test_join_upserts_bounds_partition_size(spark, tmp_path, monkeypatch):
    tables = Tables().list_servers({"a1": "A", "a2": "B"})
    for i in range(2000):
        tables.report(i % 2, f"d{i}", "0.1", "a1" if i % 3 else None)
        tables.report(i / 4000, "resent", str(i), f"a{i % 3}", time_ms="0")
    data_dir = tables.write(tmp_path)
    logs = read_logs(spark, data_dir)
    servers = read_servers(spark, data_dir)
    expected = collect_sorted_rows(join_upserts(logs, servers))
    monkeypatch.setattr("relayscope.operators.skew.ROWS_PER_TASK", 500)
    upserts_df = join_upserts(logs, servers)
    assert collect_sorted_rows(upserts_df) == expected
    assert max_partition_size(upserts_df) <= 500


def test_hot_key_is_isolated_and_split_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("relayscope.operators.skew.ROWS_PER_TASK", 1000)
    df = spark.range(10_000).selectExpr("greatest(id, 5999) AS key", "hash(id) AS salt")
    regular_df, hot_df = HotKeys(
        sample_for_skew(df), sample_for_skew(df), ["key"]
    ).deal(df, 10_000)
    assert (regular_df.count(), hot_df.count()) == (4000, 6000)
    assert max(max_partition_size(regular_df), max_partition_size(hot_df)) <= 1000
