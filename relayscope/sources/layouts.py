"""Wire formats that define the position and type of each message field."""

from collections.abc import Mapping
from dataclasses import dataclass

SEPARATOR = "\x01"


@dataclass(frozen=True)
class LogLayout:
    """The wire format of one log."""

    name: str
    topic: str
    types: Mapping[str, str]
    """Field names, in wire order, mapped to their types."""
    required: Mapping[str, str]
    """Fields required to key a message, mapped to the rejection reason used when they are missing."""

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def min_pieces(self) -> int:
        """The minimum number of delimited fields in a valid message."""
        return max(self.fields.index(field) for field in self.required) + 1


# Send metrics reported by a device. The misspelling "time_toal" matches what devices send.
PUBLISH = LogLayout(
    name="publish",
    topic="rtmp_publish",
    types={
        "peer_id": "string",
        "app_id": "string",
        "beat": "int",
        "bitrate": "int",
        "broker": "string",
        "client_type": "int",
        "create_at": "timestamp",
        "framerate": "int",
        "geoip": "string",
        "host": "string",
        "input_type": "string",
        "ip": "string",
        "log_len": "int",
        "log_type": "string",
        "msg_cmd": "int",
        "port": "int",
        "public_ip_area": "string",
        "public_ip_cc": "string",
        "public_ip_city": "string",
        "public_ip_code": "string",
        "public_ip_continent": "string",
        "public_ip_country": "string",
        "public_ip_en": "string",
        "public_ip_isp": "string",
        "public_ip_latitude": "double",
        "public_ip_longitude": "double",
        "public_ip_prov": "string",
        "send_rate": "float",
        "send_time": "int",
        "session_id": "string",
        "tags": "string",
        "time_toal": "int",
        "time_ms": "string",
        "viewers": "int",
        "wait_time": "int",
    },
    required={"peer_id": "no_device", "time_ms": "no_time"},
)

# A relay server's log entry for the same report. Only these of its 26 positions have a known meaning.
_RELAY_FIELDS_BY_POSITION = {
    0: "peer_id",
    9: "returnvalue",
    12: "time_ms",
    22: "relay_ip",
    23: "relay_port",
}

RELAY = LogLayout(
    name="relay",
    topic="request_relay",
    types={
        _RELAY_FIELDS_BY_POSITION.get(position, f"relay_f{position}"): "string"
        for position in range(26)
    },
    required={"peer_id": "no_device", "time_ms": "no_time", "relay_ip": "no_server"},
)

# Each line of the server list contains the server's address followed by these fields.
SERVER_FIELDS = (
    "server_machine_room",
    "server_ip_prov",
    "server_ip_city",
    "server_ip_isp",
)

# The 42 fields of a joined record.
RELAY_FIELDS = ("relay_ip", "relay_port", "returnvalue")
RECORD_FIELDS = PUBLISH.fields + RELAY_FIELDS + SERVER_FIELDS
