"""Generate small test tables with many edge-case rows. All data, including the corrupted text, is synthetic.

Device and server keys have low cardinality, one skewed device accounts for a third of the rows, and timestamps
are coarse-grained, so ties and exact boundary values are frequent.
"""

from datetime import datetime, timedelta
from random import Random

from relayscope.sources.layouts import (
    PUBLISH,
    RECORD_FIELDS,
    RELAY,
    RELAY_FIELDS,
    SEPARATOR,
    SERVER_FIELDS,
    LogLayout,
)
from tests.builders import (
    TICK,
    Tables,
    at,
    make_line,
    format_epoch_millis,
    make_payload,
    make_record,
)

# U+FF5A sorts before U+1F3A5 by code point, but after it in UTF-16.
EDGE_CASE_DEVICES = ["Cam1", "cam1 ", "cam-1", "cam", "s1", "\uff5a", "🎥"]
DEVICES = (
    ["factory"] * 6 + [f"cam{number}" for number in range(1, 6)] + EDGE_CASE_DEVICES
)
ISP_LABELS = [
    ("Aster", "North", "Oak"),
    ("Aster", "North", "Elm"),
    ("aster ", "North", "Oak"),
    ("Birch-Net", "South", "Ash"),
    ("Birch", "Net-South", "Ash"),
    ("\uff5a", "null", ""),
    ("🎥", "", "Yew"),
]
ROOMS = {
    "s1": "A",
    "s2": "A",
    "s3": "A",
    "s4": "B",
    "s5": "B",
    "s6": "b",
    "s7": "🎥",
    "s8": "\uff5a",
}
SERVERS = [*ROOMS, "s1", "s1", "s4", "roomless", "unlisted", "short", " s2"]
EDGE_CASE_LISTINGS = [
    make_line("s2", "A", "Vale", "Ford", "Aster"),
    make_line("s5", "A", "null"),
    make_line("s7", "\uff5a", "Vale", "", "Birch", "extra"),
    make_line("s3", "", "Dale", "Mill", "Birch"),
    make_line("roomless", "null", "Vale", "Ford", "Aster"),
    make_line("null", "A"),
    make_line("", "B"),
    "short",
    "",
]

GOOD_RATES = [
    "0.1",
    "0.1",
    "0.25",
    "0.3",
    "0.375",
    "0.45",
    "0.5",
    "0.50000001",
    "-0.2",
    ".2",
    "0",
]
BAD_RATES = [
    "0.6",
    "0.625",
    "0.75",
    "0.9",
    "0.5000001",
    "6.4E-1",
    " 0.73 ",
    "+1.5",
    "1.",
]
EDGE_CASE_NUMBERS = [
    "",
    "null",
    "NaN",
    "Infinity",
    "0,62",
    "1e99",
    "0.7f",
    "7\n",
    "\t7",
    "٣",
    "2147483648",
    " +7 ",
    "-3",
]
DATES = [
    "2031-05-05 12:00:00",
    "2032-02-29 23:59:59",
    "2031-02-29 00:00:00",
    "2031-5-5 1:2:3",
    "2031-05-05 24:00:00",
]

_MINUTE = timedelta(minutes=1)
_MILLI = timedelta(milliseconds=1)
_NONE = timedelta(0)
INTRA_MINUTE_OFFSETS = [
    _NONE,
    _NONE,
    _NONE,
    TICK,
    _MINUTE / 2,
    _MINUTE / 2,
    _MINUTE - TICK,
]
CLOCK_LAGS = [
    _MINUTE,
    _MINUTE + _MILLI,
    5 * _MINUTE,
    10 * _MINUTE,
    10 * _MINUTE + _MILLI,
    timedelta(days=365),
]
RELAY_DELAYS = [TICK, _MINUTE, 10 * _MINUTE, 10 * _MINUTE + TICK, 90 * _MINUTE]
RESEND_DELAYS = [
    _NONE,
    _NONE,
    TICK,
    2 * _MINUTE,
    60 * _MINUTE,
    60 * _MINUTE + TICK,
    120 * _MINUTE,
]

# Ranges are minutes after noon. They cover the first reload slot, midnight and the next day's reload slot.
FAULT_BURSTS = [
    (range(140, 185), {"s2", "cam3"}),
    (range(245, 275), {"B", "s5", "Birch-Net", "Birch"}),
    (range(705, 735), {"A", "s5", "factory"}),
    (range(1585, 1620), {"s4", "cam2", "🎥"}),
]
INVALID_ONLY_BATCH_AT = at(157.3)
LOGS_END = at(1620)


def generate_messy_tables(seed: int = 7) -> Tables:
    rng, tables = Random(seed), Tables()
    _add_server_lists(tables)
    for minutes, faulty_entities in FAULT_BURSTS:
        for minute in minutes:
            for _ in range(rng.choice([0, 2, 4, 6, 9])):
                _add_report(
                    tables,
                    rng,
                    at(minute) + rng.choice(INTRA_MINUTE_OFFSETS),
                    faulty_entities,
                )
    for layout in (PUBLISH, RELAY):
        tables.send(layout, INVALID_ONLY_BATCH_AT, "junk")
    tables.send(RELAY, LOGS_END + 2 * _MINUTE, "junk")
    _add_record_store(tables, rng)
    return tables


def _add_server_lists(tables: Tables) -> None:
    def make_server_lines(rooms: dict[str, str]) -> list[str]:
        return [
            make_line(server, room, "Vale", "Ford", "Aster")
            for server, room in rooms.items()
            if room
        ] + EDGE_CASE_LISTINGS

    tables.server_info = [(line,) for line in make_server_lines(ROOMS)]
    snapshots = {
        at(30): make_server_lines({**ROOMS, "s1": "never used"}),
        at(155): make_server_lines({**ROOMS, "s1": "B", "s4": ""}),
        at(157.5): ["", make_line("null", "A")],
        at(160): make_server_lines({**ROOMS, "unlisted": "C"}),
        at(160) + TICK: make_server_lines({**ROOMS, "unlisted": "C", "roomless": "D"}),
        at(1598): make_server_lines({**ROOMS, "s6": "B"}),
    }
    tables.server_editions = [
        (timestamp, line) for timestamp, lines in snapshots.items() for line in lines
    ]


def _generate_fields(
    rng: Random, timestamp: datetime, faulty_entities: set[str]
) -> dict[str, str]:
    def maybe_replace(value, *alternatives, probability: float = 0.1):
        return rng.choice(alternatives) if rng.random() < probability else value

    device = rng.choice(DEVICES)
    device_index = DEVICES.index(device)
    isp, province, city = maybe_replace(
        ISP_LABELS[device_index % len(ISP_LABELS)],
        *ISP_LABELS,
        probability=0.5 if device == "factory" else 0.05,
    )
    server = maybe_replace(
        SERVERS[device_index % len(SERVERS)], *SERVERS, probability=0.7
    )
    degraded = (
        faulty_entities & {device, isp, server, ROOMS.get(server)}
        or rng.random() < 0.12
    )
    clock_skew = maybe_replace(_NONE, *CLOCK_LAGS, probability=0.25) * rng.choice(
        [1, -1]
    )
    numeric_fields = [
        name
        for name, data_type in PUBLISH.types.items()
        if data_type in ("int", "double")
    ]
    return {
        **{
            name: maybe_replace(str(rng.randrange(40)), *EDGE_CASE_NUMBERS)
            for name in numeric_fields
        },
        "peer_id": device,
        "time_ms": maybe_replace(
            format_epoch_millis(timestamp - clock_skew),
            "0",
            "1-0",
            format_epoch_millis(timestamp) + " ",
            probability=0.06,
        ),
        "app_id": maybe_replace("vidi" if degraded else "looky", "vidi", "null", ""),
        "client_type": maybe_replace("1", "2", "null", " 1", probability=0.4),
        "create_at": rng.choice(DATES),
        "ip": maybe_replace(f"192.0.2.{device_index}", "192.0.2.99", "null"),
        "session_id": maybe_replace("1", "2", "3", "null", "", probability=0.2),
        "tags": maybe_replace(
            "null", "🎥" * 300, "x" * 20_000, "a\r\nb", probability=0.02
        ),
        "send_rate": maybe_replace(
            rng.choice(BAD_RATES if degraded else GOOD_RATES),
            *EDGE_CASE_NUMBERS,
            probability=0.03,
        ),
        "public_ip_isp": isp,
        "public_ip_prov": province,
        "public_ip_city": city,
        "relay_ip": server,
        "relay_port": maybe_replace("4100", "4200", ""),
        "returnvalue": maybe_replace("0", "4", "null", "", probability=0.3),
    }


def _send_message(
    tables: Tables,
    rng: Random,
    layout: LogLayout,
    timestamp: datetime,
    fields: dict[str, str],
) -> None:
    payload = make_payload(layout, **fields)
    parts = payload.split(SEPARATOR)
    corrupted_payloads = [
        None,
        "",
        "junk",
        payload.replace(SEPARATOR, "\t"),
        payload + make_line("more", "pieces"),
        payload[:-1] + "\r\n",
        *(make_line(*parts[: layout.min_pieces + delta]) for delta in (-1, 0, 0, 1)),
        *(
            make_payload(layout, **{**fields, name: missing})
            for name in layout.required
            for missing in ("", "null")
        ),
    ]
    if timestamp < LOGS_END:
        tables.send(
            layout,
            timestamp,
            rng.choice(corrupted_payloads) if rng.random() < 0.1 else payload,
        )


def _add_report(
    tables: Tables, rng: Random, timestamp: datetime, faulty_entities: set[str]
) -> None:
    fields = _generate_fields(rng, timestamp, faulty_entities)

    def make_conflicting_fields() -> dict[str, str]:
        return {
            **_generate_fields(rng, timestamp, faulty_entities),
            "peer_id": fields["peer_id"],
            "time_ms": fields["time_ms"],
        }

    _send_message(tables, rng, PUBLISH, timestamp, fields)
    while rng.random() < 0.12:
        _send_message(
            tables,
            rng,
            PUBLISH,
            timestamp + rng.choice(RESEND_DELAYS),
            rng.choice([fields, make_conflicting_fields()]),
        )
    for copy_index in range(rng.choices([0, 1, 2, 3], [1, 12, 2, 1])[0]):
        delay = (
            rng.choice(RELAY_DELAYS) * rng.choice([1, -1])
            if rng.random() < 0.15
            else _NONE
        )
        _send_message(
            tables,
            rng,
            RELAY,
            timestamp + delay,
            rng.choice([fields, make_conflicting_fields()]) if copy_index else fields,
        )


def _add_record_store(tables: Tables, rng: Random) -> None:
    records_by_key = {"nothing": make_record("nothing", at(-2000))}
    entities = sorted(
        {*DEVICES, *ROOMS, *ROOMS.values(), *(isp for isp, _, _ in ISP_LABELS)}
    )
    for hours_ago in rng.sample(range(13, 24 * 9), 50):
        faulty_entities = set(rng.sample(entities, 3))
        for _ in range(rng.choice([3, 12, 25, 60])):
            timestamp = at(
                -60 * hours_ago + rng.choice([0, 10, 20, 21, 59])
            ) + rng.choice(INTRA_MINUTE_OFFSETS)
            fields: dict[str, str | None] = dict(
                _generate_fields(rng, timestamp, faulty_entities)
            )
            row_key = f"{fields['peer_id']}-{fields['time_ms']}"
            room = (
                ROOMS.get(fields["relay_ip"])
                if rng.random() < 0.92
                else rng.choice(["A", "B", "", "null"])
            )
            fields |= dict(
                zip(
                    SERVER_FIELDS,
                    (room, "Vale", "null", rng.choice(["Aster", "Birch", ""])),
                )
            )
            if rng.random() < 0.06:
                fields |= dict.fromkeys(RELAY_FIELDS + SERVER_FIELDS)
            fields[rng.choice(RECORD_FIELDS)] = None
            records_by_key[row_key] = make_record(row_key, timestamp, **fields)
    tables.record_store = list(records_by_key.values())
