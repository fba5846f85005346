"""Test the blame rule on hand-computed cases, and its iterative variants against a pure Python reference."""

import pandas as pd
import pytest

from relayscope.plans.ingest import minute_counts
from relayscope.plans.localization import compute_blame_between, localize_faults
from relayscope.plans.stored_blame import (
    greedy_top_causes,
    localize_from_store,
    localize_to_fixpoint,
)
from tests import brute_force
from tests.builders import NOON, TICK, Tables, at
from tests.support import (
    query_with_specs,
    assert_same_rows,
    collect_sorted_rows,
    get_shared_data_dir,
)

ROOMS = {"a1": "A", "a2": "A", "b1": "B", "c1": "C"}
BAD, GOOD = "0.6", "0.1"

# Each case pairs input records (device, ISP, server, rate) with the expected blame (kind, entity, suspect count).
CASES = {
    "all devices of an ISP are bad": (
        [
            ("d1", "x", "b1", BAD),
            ("d2", "x", "b1", BAD),
            ("d3", "x", "b1", BAD),
            ("d4", "y", "b1", GOOD),
        ],
        [("isp", "x--", 3)],
    ),
    "one device is bad": (
        [("d1", "x", "b1", BAD), ("d2", "x", "b1", GOOD)],
        [("cid", "d1", 1)],
    ),
    "all servers of a room are bad": (
        [("d1", "x", "a1", BAD), ("d2", "x", "a2", BAD), ("d4", "y", "c1", GOOD)],
        [("room", "A", 2)],
    ),
    "one server is bad": (
        [("d1", "x", "a1", BAD), ("d2", "x", "a2", GOOD)],
        [("ip", "a1", 1)],
    ),
    "some bad record on the other server is enough for the room": (
        [("d1", "x", "a1", BAD), ("d2", "x", "a2", BAD), ("d4", "y", "a2", GOOD)],
        [("room", "A", 1)],
    ),
    "a device is judged on what rooms leave": (
        [("d1", "x", "a1", BAD), ("d1", "x", "b1", BAD), ("d2", "x", "b1", GOOD)],
        [("cid", "d1", 1), ("room", "A", 1)],
    ),
    "a good record in a blamed room does not clear a device": (
        [("d2", "x", "a1", BAD), ("d2", "x", "a2", BAD), ("d1", "x", "a2", GOOD)]
        + [("d1", "x", "b1", BAD), ("d3", "x", "b1", GOOD)],
        [("cid", "d1", 1), ("room", "A", 1)],
    ),
    "a roaming device is judged under its smallest label": (
        [("d1", "y", "b1", BAD), ("d1", "x", "b1", BAD), ("d2", "y", "b1", GOOD)],
        [("isp", "x--", 1)],
    ),
    "the limit itself is not bad": (
        [("d1", "x", "b1", "0.5"), ("d2", "y", "c1", "0.50000001")],
        [],
    ),
    "an unreadable rate clears a suspect": (
        [("d1", "x", "b1", BAD), ("d1", "x", "b1", "null")],
        [],
    ),
    "records without a relay or a room are not judged": (
        [("d1", "x", None, BAD), ("d2", "x", "unlisted", BAD)],
        [],
    ),
}
CASE_START_MINUTES = {name: 180 * index for index, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    tables = Tables().list_servers(ROOMS)
    for name, (records, _) in CASES.items():
        for second, (device, isp, server, rate) in enumerate(records):
            minute = CASE_START_MINUTES[name] + second / 60
            tables.report(minute, device, rate, server, public_ip_isp=isp)
            server_fields = {
                "relay_ip": server,
                "server_machine_room": ROOMS.get(server),
            }
            tables.store(
                at(minute),
                peer_id=device,
                public_ip_isp=isp,
                send_rate=rate,
                **server_fields,
            )
    return tables.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def sliding(spark, cases_dir):
    return collect_sorted_rows(localize_faults(spark, cases_dir))


@pytest.fixture(scope="module")
def hourly(spark, cases_dir):
    return collect_sorted_rows(
        localize_from_store(spark, cases_dir), "hour_start", "kind", "entity"
    )


@pytest.mark.parametrize("name", CASES)
def test_blame_appears_in_exactly_sixty_sliding_windows(name, sliding):
    start, (_, expected_blame) = CASE_START_MINUTES[name], CASES[name]
    actual = [row for row in sliding if at(start) <= row[0] < at(start + 180)]
    assert actual == [
        (at(start + minute), *blame)
        for minute in range(1, 61)
        for blame in expected_blame
    ]


@pytest.mark.parametrize("name", CASES)
def test_stored_records_produce_same_blame(name, hourly):
    actual = [
        (kind, entity)
        for hour, kind, entity in hourly
        if hour == at(CASE_START_MINUTES[name])
    ]
    assert actual == [(kind, entity) for kind, entity, _ in CASES[name][1]]


def test_rerun_with_different_settings_overwrites_history(spark, tmp_path, output):
    tables = Tables().list_servers(ROOMS)
    tables.report(58, "d1", "0.3", "a1")
    tables.report(58, "d2", BAD, "a2")
    data_dir = tables.write(tmp_path)
    assert localize_faults(spark, data_dir, output).count() == 60
    localize_faults(spark, data_dir, output, threshold=0.25, window_minutes=3)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/blame_history")) == [
        (at(end), "room", "A", 2) for end in (59, 60, 61)
    ]


def test_computes_blame_for_time_range_from_stored_minute_counts(
    spark, messy_dir, output
):
    minute_counts(spark, messy_dir, output)
    actual = compute_blame_between(
        spark.read.parquet(f"{output}/minute_counts"), at(724) + TICK, at(790)
    )
    expected_sql = "SELECT * FROM localize_faults WHERE window_end BETWEEN '2031-05-06 00:05' AND '2031-05-06 01:10'"
    assert_same_rows(actual, query_with_specs(expected_sql, messy_dir))


@pytest.mark.parametrize("tables", ["messy", "shared"])
@pytest.mark.parametrize(
    "job, by_hand",
    [
        (localize_to_fixpoint, brute_force.blame_to_fixpoint),
        (greedy_top_causes, brute_force.greedy_picks),
    ],
)
def test_iterative_jobs_match_brute_force(spark, messy_dir, tables, job, by_hand):
    data_dir = messy_dir if tables == "messy" else get_shared_data_dir("sf0.01")
    actual = job(spark, data_dir)
    expected_rows = [
        (hour, *row)
        for hour, records in brute_force.load_records_by_hour(data_dir).items()
        for row in by_hand(records)
    ]
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns))


def test_second_iteration_finds_server_masked_by_blamed_isp(spark, tmp_path):
    tables = Tables()
    records = [("d1", "x", "b1", BAD), ("d2", "x", "b1", BAD), ("d2", "x", "a1", GOOD)]
    records += [
        ("d3", "y", "a1", BAD),
        ("d3", "y", "a2", GOOD),
        ("d3", "y", "b1", GOOD),
    ]
    for device, isp, server, rate in records:
        server_fields = {"relay_ip": server, "server_machine_room": ROOMS[server]}
        tables.store(
            NOON, peer_id=device, public_ip_isp=isp, send_rate=rate, **server_fields
        )
    actual = localize_to_fixpoint(spark, tables.write(tmp_path))
    assert collect_sorted_rows(actual, "round_no", "kind", "entity") == [
        (1, "isp", "x--"),
        (2, "ip", "a1"),
    ]
