"""Small scenarios with hand-computed expected results, independent of any SQL query.

In the main scenario, room A has servers a1, a2 and a3, and room B has only b1. Device d1 has a bad send rate through a1
and b1 and a good one through a3. On a2, d2 is bad and d3 is good. Faults are therefore attributed to server a1, room B
and device d2.
"""

import pytest
from pyspark.sql.functions import col

from relayscope.catalog import JOBS
from relayscope.plans.data_quality import (
    device_clock_faults,
    resend_inflation,
    send_rate_consistency,
)
from relayscope.plans.incidents import server_outages
from relayscope.plans.localization import nested_window_differences
from tests.builders import NOON, Tables, at, format_epoch_millis
from tests.support import (
    collect_sorted_rows,
    get_selected_param_values,
    run_concurrently,
)

ROOM_BY_SERVER = {"a1": "A", "a2": "A", "a3": "A", "b1": "B"}
TRAFFIC = [
    ("d1", "0.9", "a1"),
    ("d1", "0.9", "b1"),
    ("d1", "0.1", "a3"),
    ("d2", "0.9", "a2"),
    ("d3", "0.1", "a2"),
]
NET = "net--"

# Columns to check and expected rows per job. For sliding windows, only the window ending an hour after noon is checked.
EXPECTED_OUTPUTS = {
    "server_rollup": (
        "subset relay_ip records room room_servers",
        [
            ("all", "a1", 1, "A", 3),
            ("all", "a2", 2, "A", 3),
            ("all", "a3", 1, "A", 3),
            ("all", "b1", 1, "B", 1),
            ("bad", "a1", 1, "A", 2),
            ("bad", "a2", 1, "A", 2),
            ("bad", "b1", 1, "B", 1),
        ],
    ),
    "server_verdicts": (
        "relay_ip records bad_records room_servers verdict",
        [("a1", 1, 1, 3, "ip"), ("a2", 2, 1, 3, None), ("b1", 1, 1, 1, "room")],
    ),
    "residual_records": (
        "peer_id relay_ip bad",
        [("d1", "a3", False), ("d2", "a2", True), ("d3", "a2", False)],
    ),
    "device_rollup": (
        "subset peer_id records isp_label isp_devices",
        [
            ("all", "d1", 1, NET, 3),
            ("all", "d2", 1, NET, 3),
            ("all", "d3", 1, NET, 3),
            ("bad", "d2", 1, NET, 1),
        ],
    ),
    "device_verdicts": (
        "peer_id records bad_records isp_devices verdict",
        [("d2", 1, 1, 3, "cid")],
    ),
    "blame_witnesses": (
        "kind entity witnesses sound_witnesses",
        [("cid", "d2", 1, 1), ("ip", "a1", 1, 1), ("room", "B", 1, 1)],
    ),
    # A d1 failure is misattributed to the servers only it uses, and a failure of the only ISP to both rooms.
    "fault_drill": (
        "kind drills found silent wrong_rooms wrong_servers blame_precision",
        [
            ("cid", 3, 2, 0, 1, 2, 0.4),
            ("ip", 4, 3, 0, 1, 0, 0.75),
            ("isp", 1, 0, 0, 2, 0, 0.0),
            ("room", 2, 2, 0, 0, 0, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    tables = Tables().list_servers(ROOM_BY_SERVER)
    for index, (device, rate, server) in enumerate(TRAFFIC):
        tables.report(index / 10, device, rate, server)
        fields = {
            "peer_id": device,
            "send_rate": rate,
            "relay_ip": server,
            "server_machine_room": ROOM_BY_SERVER[server],
        }
        tables.store(NOON, public_ip_isp="net", **fields)
    data_dir = tables.write(tmp_path_factory.mktemp("story"))

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        df = (
            df.filter(col("window_end") == at(60)) if "window_end" in df.columns else df
        )
        return collect_sorted_rows(df, *EXPECTED_OUTPUTS[name][0].split())

    return run_concurrently(run_job, get_selected_param_values(request, "name"))


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_main_scenario_matches_expected_output(results, name):
    assert results[name].result() == EXPECTED_OUTPUTS[name][1]


def test_single_bad_record_counts_as_outage(spark, tmp_path):
    tables = Tables().list_servers(ROOM_BY_SERVER)
    tables.report(0, "d1", "0.9", "a1")
    for minute, rate in (
        (0, "0.1"),
        (10, "0.9"),
        (20, "0.1"),
        (30, "0.9"),
        (40, "0.9"),
    ):
        tables.report(minute, "d2", rate, "a2")
    assert collect_sorted_rows(server_outages(spark, tables.write(tmp_path))) == [
        ("a1", at(1), at(1), 1, at(1), 0),
        ("a2", at(11), at(11), 1, None, None),
        ("a2", at(31), at(41), 2, at(81), 50),
    ]


def test_nested_windows_delay_and_extend_fault_attribution(spark, tmp_path):
    """The single window attributes the fault to the room from minute 71 to 130, and nested windows from 120 to 189.

    Nested windows leave the bad record unattributed until minute 119. Once the good record has left the window, that
    residual is attributed to the ISP, from 120 to 178.
    """
    tables = Tables().list_servers(ROOM_BY_SERVER)
    tables.report(0, "d1", "0.1", "b1")
    tables.report(70, "d1", "0.9", "b1")
    actual = collect_sorted_rows(
        nested_window_differences(spark, tables.write(tmp_path))
    )
    assert actual == [("isp", NET, 0, 0, 59), ("room", "B", 11, 49, 59)]


def test_resends_relays_and_duplicate_listings_inflate_row_count(spark, tmp_path):
    tables = Tables().list_servers(ROOM_BY_SERVER).list_servers({"a1": "B"})
    for device, server in (("d1", "a1"), ("d1", "a1"), ("d2", None)):
        tables.report(0, device, "0.1", server)
    assert collect_sorted_rows(resend_inflation(spark, tables.write(tmp_path))) == [
        (NOON, 2, 1, 2, 4, 9, 4.5)
    ]


def test_classifies_device_clock_faults(spark, tmp_path):
    tables = Tables()
    for device, offset_minutes in (
        ("right", 0),
        ("slow", -60),
        ("slow", -61),
        ("fast", 60),
        ("jumpy", 0),
        ("jumpy", -60),
    ):
        tables.report(0, device, "0.1", time_ms=format_epoch_millis(at(offset_minutes)))
    tables.report(0, "blank", "0.1", time_ms="0")
    assert collect_sorted_rows(
        device_clock_faults(spark, tables.write(tmp_path)),
        "peer_id",
        "offset_ms",
        "diagnosis",
    ) == [
        ("blank", None, "unset"),
        ("fast", 3_600_000, "ahead"),
        ("jumpy", 0, "occasional"),
        ("slow", -3_600_000, "behind"),
    ]


def test_validates_send_rates_against_timings(spark, tmp_path):
    tables = Tables()
    for rate, send_time, total_time in (
        ("0.2", 2, 10),
        ("0.2", 9, 10),
        ("NaN", 8, 10),
        ("0.9", 1, 10),
        ("0.9", 1, 0),
    ):
        tables.store(
            NOON,
            app_id="cam",
            send_rate=rate,
            send_time=str(send_time),
            time_toal=str(total_time),
        )
    assert collect_sorted_rows(
        send_rate_consistency(spark, tables.write(tmp_path))
    ) == [("cam", "", 5, 4, 2, 1, 2, 1)]
