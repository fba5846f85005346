"""Synthetic traffic at any scale with configurable fault injection, for load tests and incident drills.

Devices are named ``device-0`` and so on, servers ``server-0``, rooms ``room-0`` and ISP labels
``isp0-province-city``. Device ``n`` belongs to ISP ``n % isps``, and server ``n`` is in room ``n % rooms``.
Every value is derived from the row ID, so task retries produce identical rows.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from relayscope.functions.clock import MINUTE, utc_text
from relayscope.functions.fields import isp_label
from relayscope.sources.layouts import PUBLISH, RELAY, SEPARATOR
from relayscope.sources.messages import Logs, serialize_payload

# Send rates for healthy and faulty network paths.
GOOD_SEND_RATE = 0.1
FAULTY_SEND_RATE = 0.6


def _prefixed_id(prefix: str, number: Column) -> Column:
    return concat(lit(prefix), number.cast("string"))


@dataclass(frozen=True)
class Traffic:
    """A traffic generator in which each device reports at a fixed interval and picks servers round-robin."""

    devices: int = 1000
    isps: int = 10
    servers: int = 48
    rooms: int = 8
    minutes: int = 60
    report_seconds: int = 20
    start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)
    faulty: Collection[str] = ()
    """Faulty rooms, servers, ISP labels and devices. Any report involving one gets ``FAULTY_SEND_RATE``."""

    def server_list(self, spark: SparkSession) -> DataFrame:
        server_id = col("id")
        location_fields = map(lit, ("province", "city", "backbone"))
        line = concat_ws(
            SEPARATOR,
            _prefixed_id("server-", server_id),
            _prefixed_id("room-", server_id % self.rooms),
            *location_fields
        )
        return spark.range(self.servers).select(line.alias("payload"))

    def logs(self, spark: SparkSession) -> Logs:
        """Generate both logs. Each report has one relay message with the same arrival time."""
        events_df = self._events(spark)
        logs = (
            (events_df.withColumn("log_type", lit(layout.topic)), layout)
            for layout in (PUBLISH, RELAY)
        )
        return Logs(
            *(
                df.select("msg_id", "arrived_at", serialize_payload(df, layout))
                for df, layout in logs
            )
        )

    def _events(self, spark: SparkSession) -> DataFrame:
        row_id = col("id")
        period_ms = self.report_seconds * 1000
        device_id = row_id % self.devices
        report_index = floor(row_id / self.devices)
        server_id = (floor(device_id / self.isps) + report_index) % self.servers
        time_ms = unix_millis(lit(self.start)) + floor(
            row_id * period_ms / self.devices
        )
        events_df = spark.range(
            self.devices * self.minutes * MINUTE // self.report_seconds
        ).select(
            row_id.alias("msg_id"),
            timestamp_millis(time_ms).alias("arrived_at"),
            time_ms.alias("time_ms"),
            _prefixed_id("device-", device_id).alias("peer_id"),
            _prefixed_id("isp", device_id % self.isps).alias("public_ip_isp"),
            lit("province").alias("public_ip_prov"),
            lit("city").alias("public_ip_city"),
            _prefixed_id("server-", server_id).alias("relay_ip"),
            _prefixed_id("room-", server_id % self.rooms).alias("room"),
        )
        faulty_ids = lit(list(self.faulty)).cast("array<string>")
        is_faulty = arrays_overlap(
            array("room", "relay_ip", isp_label(), "peer_id"), faulty_ids
        )
        send_rate = when(is_faulty, FAULTY_SEND_RATE).otherwise(GOOD_SEND_RATE)
        send_time = F.round(send_rate * period_ms).cast("int")
        return events_df.withColumns(
            {
                "app_id": lit("synthetic"),
                "session_id": lit(1),
                "create_at": utc_text("arrived_at"),
                "send_rate": send_rate,
                "send_time": send_time,
                "wait_time": period_ms - send_time,
                "time_toal": lit(period_ms),
            }
        )
