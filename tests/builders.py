"""Builders for test input tables. All devices, addresses and locations in the tests are synthetic."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from relayscope.sources.layouts import (
    PUBLISH,
    RECORD_FIELDS,
    RELAY,
    SEPARATOR,
    LogLayout,
)
from relayscope.sources.messages import TAGGED_MESSAGE_SCHEMA
from relayscope.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2031, 5, 5, 12, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``NOON``."""
    return NOON + timedelta(minutes=minutes)


def format_epoch_millis(timestamp: datetime) -> str:
    return str(
        (timestamp - datetime.fromtimestamp(0, timezone.utc))
        // timedelta(milliseconds=1)
    )


def make_line(*values: str) -> str:
    return SEPARATOR.join(values)


def make_payload(layout: LogLayout, **fields: str | None) -> str:
    return make_line(*(fields.get(name) or "" for name in layout.fields), "")


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_record(row_key: str, written_at: datetime, **fields: str | None) -> tuple:
    return (row_key, written_at, *(fields.get(name) for name in RECORD_FIELDS))


@dataclass
class Tables:
    publish_log: list[tuple] = field(default_factory=list)
    relay_log: list[tuple] = field(default_factory=list)
    server_info: list[tuple] = field(default_factory=list)
    server_editions: list[tuple] = field(default_factory=list)
    record_store: list[tuple] = field(default_factory=list)
    sent: int = 0

    def send(
        self, layout: LogLayout, arrived_at: datetime, payload: str | None
    ) -> None:
        """Add a message. IDs are unique but, as on a partitioned topic, do not reflect arrival order."""
        self.sent += 1
        getattr(self, f"{layout.name}_log").append(
            (self.sent * 48_271 % 100_003, arrived_at, payload)
        )

    def report(
        self,
        minute: float,
        device: str,
        rate: str,
        server: str | None = None,
        **fields: str,
    ) -> None:
        """Add a report and, if ``server`` is given, the matching relay message."""
        defaults = {
            "time_ms": format_epoch_millis(at(minute)),
            "session_id": "1",
            "public_ip_isp": "net",
        }
        fields = {
            **defaults,
            "peer_id": device,
            "send_rate": rate,
            "relay_ip": server,
            **fields,
        }
        self.send(PUBLISH, at(minute), make_payload(PUBLISH, **fields))
        if server:
            self.send(RELAY, at(minute), make_payload(RELAY, **fields))

    def list_servers(self, room_by_server: dict[str, str]) -> "Tables":
        self.server_info += [
            (make_line(server, room, "Vale", "Ford", "net"),)
            for server, room in room_by_server.items()
        ]
        return self

    def store(self, written_at: datetime, **fields: str | None) -> None:
        self.record_store.append(
            make_record(f"key-{len(self.record_store)}", written_at, **fields)
        )

    def take_messages(self, spark: SparkSession) -> DataFrame:
        """Return the messages added since the last call, tagged with ``log_name``, and clear both logs."""
        rows = [("publish", *row) for row in self.publish_log] + [
            ("relay", *row) for row in self.relay_log
        ]
        self.publish_log, self.relay_log = [], []
        return make_df(spark, TAGGED_MESSAGE_SCHEMA, rows)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return make_df(spark, TABLE_SCHEMAS[name], getattr(self, name))

    def write(self, data_dir: Path) -> str:
        data_dir.mkdir(parents=True, exist_ok=True)
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, getattr(self, name)),
                table_path(str(data_dir), name),
            )
        return str(data_dir)
