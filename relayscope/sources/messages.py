"""Split, validate and parse publish and relay log messages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from relayscope.functions.clock import batch_minute
from relayscope.functions.fields import (
    event_time,
    is_present,
    isp_label,
    row_key,
    text,
    parse_field,
)
from relayscope.sources.layouts import PUBLISH, RELAY, SEPARATOR, LogLayout

MESSAGE_SCHEMA = "msg_id bigint, arrived_at timestamp, payload string"
TAGGED_MESSAGE_SCHEMA = f"log_name string, {MESSAGE_SCHEMA}"
INVALID_MESSAGE_SCHEMA = "log_name string, msg_id bigint, arrived_at timestamp, reason string, pieces int, payload string"

_PIECE_COLUMNS = [
    f"piece_{position}"
    for position in range(max(len(PUBLISH.fields), len(RELAY.fields)))
]
SPLIT_MESSAGE_SCHEMA = f"{INVALID_MESSAGE_SCHEMA}, topic string, " + ", ".join(
    f"{name} string" for name in _PIECE_COLUMNS
)

# The ``log_name`` of messages whose topic is not configured for either log.
UNLISTED = "unlisted"

ARRIVAL_ORDER = ["arrived_at", "msg_id"]

# Session IDs are unique only within a device.
SESSION_KEYS = ["peer_id", "session_id"]


class Logs(NamedTuple):
    """Publish and relay messages, either raw (``MESSAGE_SCHEMA``) or as returned by ``split_messages``."""

    publish: DataFrame
    relay: DataFrame

    @classmethod
    def split(cls, messages: DataFrame) -> "Logs":
        """Separate messages by their ``log_name``."""
        return cls(
            *(
                messages.filter(col("log_name") == layout.name).drop("log_name")
                for layout in (PUBLISH, RELAY)
            )
        )

    def invalid(self) -> DataFrame:
        """Return the messages from both logs that are missing required fields."""
        return get_invalid_messages(self.publish, PUBLISH).unionByName(
            get_invalid_messages(self.relay, RELAY)
        )


def with_log_name(messages: DataFrame, layout: LogLayout) -> DataFrame:
    """Prepend a ``log_name`` column containing the layout's name."""
    return messages.select(lit(layout.name).alias("log_name"), "*")


def with_pieces(lines: DataFrame) -> DataFrame:
    """Add a ``pieces`` array column by splitting the payload on the separator.

    The split is wrapped in a single-element explode. With a plain projection, Catalyst would inline it into
    every downstream filter and evaluate it several times per row.
    """
    return lines.withColumn("pieces", explode(array(F.split("payload", SEPARATOR))))


def with_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add one raw string column per field, null if the line is too short. Unsplit input also gets ``pieces``."""
    if _PIECE_COLUMNS[0] in lines.columns:
        return lines.withColumnsRenamed(dict(zip(_PIECE_COLUMNS, fields)))
    field_exprs = [
        f"get(pieces, {position}) AS {field}" for position, field in enumerate(fields)
    ]
    return with_pieces(lines).selectExpr("*", *field_exprs)


def valid_messages(messages: DataFrame, layout: LogLayout) -> DataFrame:
    """Return the messages that have all required fields, with ``row_key`` and their raw field values."""
    valid_df = with_fields(messages, layout.fields).filter(is_present(*layout.required))
    return valid_df.drop("pieces").withColumn("row_key", row_key())


def batched_messages(messages: DataFrame, layout: LogLayout) -> DataFrame:
    """Return the valid messages, each with the ``minute`` of the batch in which it arrived."""
    return valid_messages(messages, layout).withColumn(
        "minute", batch_minute("arrived_at")
    )


def _piece_count() -> Column:
    return when(col("payload") != "", size("pieces")).otherwise(0)


def _invalid_reason(layout: LogLayout) -> Column:
    """Return the first applicable rejection reason, or null for a valid message. Requires the ``pieces`` column."""
    reason = when(_piece_count() == 0, "empty").when(
        _piece_count() < layout.min_pieces, "short"
    )
    for field, missing_reason in layout.required.items():
        reason = reason.when(
            ~is_present(f"get(pieces, {layout.fields.index(field)})"), missing_reason
        )
    return reason


def get_invalid_messages(messages: DataFrame, layout: LogLayout) -> DataFrame:
    """Return the raw messages that ``valid_messages`` rejects, each with the first applicable reason."""
    metadata_cols = [name for name in messages.columns if name != "payload"]
    validated_df = with_pieces(messages).withColumns(
        {"reason": _invalid_reason(layout), "pieces": _piece_count()}
    )
    return with_log_name(
        validated_df.filter(col("reason").isNotNull()).select(
            *metadata_cols, "reason", "pieces", "payload"
        ),
        layout,
    )


def split_messages(messages: DataFrame) -> DataFrame:
    """Split tagged messages into one column per position, so that readers of the stored table can prune columns.

    Only invalid messages get a ``reason`` and keep their ``payload``.
    """
    log_name = col("log_name")
    reason = when(log_name == PUBLISH.name, _invalid_reason(PUBLISH)).when(
        log_name == RELAY.name, _invalid_reason(RELAY)
    )
    validated_df = with_fields(messages, _PIECE_COLUMNS).withColumn(
        "reason", reason.otherwise("unlisted_topic")
    )
    invalid_payload = when(col("reason").isNotNull(), col("payload"))
    return validated_df.withColumns(
        {"pieces": _piece_count(), "payload": invalid_payload}
    )


def parse_messages(
    messages: DataFrame, layout: LogLayout, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``fields`` (default: all) of valid messages into typed columns. Missing or malformed values become null."""
    field_types = {field: layout.types[field] for field in fields or layout.fields}
    label_cols = [isp_label().alias("isp_label")] if layout is PUBLISH else []
    df = valid_messages(messages, layout).select(
        "msg_id",
        "arrived_at",
        "row_key",
        event_time().alias("event_time"),
        *label_cols,
        *(
            text(field).alias(field) if dtype == "string" else field
            for field, dtype in field_types.items()
        ),
    )
    parsed_cols = {
        field: parse_field(field, dtype).alias(field)
        for field, dtype in field_types.items()
        if dtype != "string"
    }
    if not parsed_cols:
        return df
    # The generator makes codegen start a new method. A single method for all fields would be too large to JIT-compile.
    passthrough_cols = (name for name in df.columns if name not in parsed_cols)
    return df.select(
        *passthrough_cols, inline(array(struct(*parsed_cols.values())))
    ).select(*df.columns)


def select_report_summary(publish_df: DataFrame) -> DataFrame:
    """Parse only the session keys, IP address and send rate from the fields of device reports."""
    return parse_messages(publish_df, PUBLISH, [*SESSION_KEYS, "ip", "send_rate"])


def serialize_payload(df: DataFrame, layout: LogLayout) -> Column:
    """Serialize a row's fields into a delimited payload. Missing or null fields are written as empty strings."""
    available_cols, empty = df.columns, lit("")
    field_values = [
        coalesce(col(name).cast("string"), empty) if name in available_cols else empty
        for name in layout.fields
    ]
    return concat_ws(SEPARATOR, *field_values, empty).alias("payload")
