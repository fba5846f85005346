"""The manually maintained server list and its later versions (editions)."""

from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from relayscope.files import estimate_source_bytes
from relayscope.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    minute_to_timestamp,
)
from relayscope.functions.fields import is_present, text
from relayscope.sources.layouts import SERVER_FIELDS
from relayscope.sources.messages import with_fields

# Streaming jobs reload the list at every whole minute of this daily window (UTC, inclusive).
RELOAD_SLOT = (time(14, 35), time(14, 40))

# Maximum source file size for broadcasting the list. Larger lists are joined without a broadcast hint.
BROADCAST_BYTES = 4 << 20


def parse_server_lines(lines: DataFrame) -> DataFrame:
    """Split lines into ``relay_ip`` and the four raw server fields, dropping lines without an address."""
    return (
        with_fields(lines, ("relay_ip", *SERVER_FIELDS))
        .filter(is_present("relay_ip"))
        .drop("pieces")
    )


def deduplicate_servers(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate to one row per ``relay_ip`` within each list identified by ``group_cols``.

    Fields come from the server's lexicographically smallest line, preferring lines that have a machine room.
    ``listings`` counts the server's lines and ``rooms`` its distinct rooms.
    """
    details = struct(*(text(field).alias(field) for field in SERVER_FIELDS))
    sort_key = struct((~is_present("server_machine_room")).alias("roomless"), "payload")
    servers_df = (
        parse_server_lines(lines)
        .groupBy(*group_cols, "relay_ip")
        .agg(
            min_by(details, sort_key).alias("details"),
            count("*").alias("listings"),
            count_distinct(text("server_machine_room")).alias("rooms"),
        )
    )
    return servers_df.select(*group_cols, "relay_ip", "details.*", "listings", "rooms")


def union_editions(initial_df: DataFrame, editions_df: DataFrame) -> DataFrame:
    """Union the initial list with all editions. Lines from the initial list have a null ``edition_at``."""
    return editions_df.unionByName(initial_df, allowMissingColumns=True)


def collect_edition_times(editions_df: DataFrame) -> list[int]:
    """Collect the distinct edition timestamps as sorted epoch microseconds."""
    times_df = editions_df.select(unix_micros("edition_at")).dropna().distinct()
    return sorted(row[0] for row in times_df.collect())


def edition_as_of(timestamp: Column, edition_times: Sequence[int]) -> Column:
    """Return the latest of the sorted ``edition_times`` at or before ``timestamp``, or null for the initial list."""
    timestamp_us = unix_micros(timestamp)

    def build_binary_search(candidates: Sequence[int | None]) -> Column:
        if len(candidates) == 1:
            return lit(candidates[0]).cast("bigint")
        middle = len(candidates) // 2
        earlier = candidates[:middle]
        later = candidates[middle:]
        return when(timestamp_us >= later[0], build_binary_search(later)).otherwise(
            build_binary_search(earlier)
        )

    return timestamp_micros(build_binary_search([None, *edition_times]))


def get_last_reload_minute(
    minute: int, reload_slot: tuple[time, time] = RELOAD_SLOT
) -> int:
    """Return the epoch minute of the last reload at or before the start of the batch ``minute``."""
    minutes_per_day = DAY // MINUTE
    slot_start, slot_end = (60 * bound.hour + bound.minute for bound in reload_slot)
    batch_start = minute - 1
    minutes_since_slot_end = (batch_start - slot_start) % minutes_per_day - (
        slot_end - slot_start
    ) % minutes_per_day
    return batch_start - max(minutes_since_slot_end, 0)


@dataclass(frozen=True)
class ServerList:
    """A server lookup table: either a static list, or an initial list plus editions that take effect on reload."""

    listings: DataFrame
    """Lookup rows, joined on ``relay_ip`` and, if there are editions, ``edition_at``."""
    is_small: bool
    """Whether the source files are known to be small enough to broadcast."""
    serving_edition: Column | None = None
    """An expression that maps a row's ``minute`` to the edition in effect."""

    @classmethod
    def fixed(cls, lines: DataFrame) -> "ServerList":
        return cls(
            parse_server_lines(lines).select("relay_ip", *SERVER_FIELDS),
            estimate_source_bytes(lines) <= BROADCAST_BYTES,
        )

    @classmethod
    def reloading(
        cls,
        initial_df: DataFrame,
        editions_df: DataFrame,
        minutes: Collection[int],
        reload_slot: tuple[time, time] = RELOAD_SLOT,
    ) -> "ServerList":
        """Load only the editions in effect during ``minutes``, so that join cost does not grow with the history.

        The effective edition depends only on the minute, so it is deterministic across restarts and replays.
        """
        reload_times = sorted(
            {
                get_last_reload_minute(minute, reload_slot) * MINUTE * MICROS_PER_SECOND
                for minute in minutes
            }
        )
        edition_us = unix_micros("edition_at")
        sizes_df = editions_df.groupBy(edition_us.alias("at")).agg(
            zeroifnull(F.sum(octet_length("payload"))).alias("bytes")
        )
        # Of the editions available at the first reload, collect only the latest.
        grouped_editions = sizes_df.filter(f"at <= {reload_times[-1]}").groupBy(
            greatest("at", lit(reload_times[0]))
        )
        candidates = (
            grouped_editions.agg(F.max(struct("at", "bytes")).alias("newest"))
            .select("newest.*")
            .collect()
        )
        edition_by_reload = {
            reload_times[bisect_left(reload_times, candidate["at"])]: candidate
            for candidate in sorted(candidates)
        }

        serving_edition = lit(None).cast("timestamp")
        batch_end_us = unix_micros(minute_to_timestamp("minute"))
        for reload_us, edition in edition_by_reload.items():
            serving_edition = when(
                batch_end_us > reload_us, timestamp_micros(lit(edition["at"]))
            ).otherwise(serving_edition)
        lines = union_editions(
            initial_df,
            editions_df.filter(
                edition_us.isin(
                    [edition["at"] for edition in edition_by_reload.values()]
                )
            ),
        )
        is_small = (
            estimate_source_bytes(initial_df)
            + sum(edition["bytes"] for edition in edition_by_reload.values())
            <= BROADCAST_BYTES
        )
        return cls(
            parse_server_lines(lines).select("edition_at", "relay_ip", *SERVER_FIELDS),
            is_small,
            serving_edition,
        )

    def aggregated(
        self, *aggregates: Column, by: Sequence[Column] = ()
    ) -> "ServerList":
        """Return a copy with the listings aggregated per server, edition and any additional ``by`` columns."""
        keys = (
            ["relay_ip"] if self.serving_edition is None else ["edition_at", "relay_ip"]
        )
        return replace(
            self, listings=self.listings.groupBy(*keys, *by).agg(*aggregates)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the listings on ``relay_ip``, giving one row per match and nulls for unlisted servers."""
        lookup_df = self.listings.withColumn("listed", lit(True))
        if self.is_small:
            lookup_df = broadcast(lookup_df)
        if self.serving_edition is None:
            joined_df = df.join(lookup_df, "relay_ip", "left")
        else:
            lookup_df = lookup_df.withColumnsRenamed(
                {"relay_ip": "listed_ip", "edition_at": "listed_in"}
            )
            join_condition = expr("relay_ip = listed_ip AND edition_at <=> listed_in")
            with_edition_df = df.withColumn("edition_at", self.serving_edition)
            joined_df = with_edition_df.join(lookup_df, join_condition, "left").drop(
                "listed_ip", "listed_in"
            )
        return joined_df.withColumn("listed", col("listed").isNotNull())
