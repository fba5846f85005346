"""Data quality reports for the logs: unmatched messages, malformed fields, arrival lag and inconsistent labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from relayscope.functions.aggregates import sum_if
from relayscope.functions.clock import (
    batch_hour_start,
    hour_start,
    micros_between,
    utc_day,
)
from relayscope.functions.fields import (
    BAD_RATE,
    event_time_error,
    event_time,
    is_present,
    isp_label,
    text,
    text_or_empty,
    parse_field,
)
from relayscope.operators.joins import BATCH_JOIN_KEYS
from relayscope.operators.sequences import with_lag_columns, with_running_totals
from relayscope.operators.skew import arrival_slot
from relayscope.scratch import materialize
from relayscope.sources.layouts import PUBLISH, RELAY
from relayscope.sources.messages import (
    ARRIVAL_ORDER,
    batched_messages,
    with_log_name,
    parse_messages,
    valid_messages,
    with_pieces,
)
from relayscope.sources.tables import read_history, read_logs, read_servers, read_table

# Lags are ranked in buckets of this many milliseconds, which limits the distinct values that one task sorts.
_LAG_SLICE_MS = 1 << 20
_LAG_TOLERANCE_MS = 60_000


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, the device reports that reach the blame rule, and break down the rest by reason.

    Each report counts once: as ``located`` if a same-minute relay has a room, ``no_room`` if none of them does,
    ``other_minute`` if all its relays arrived in other minutes, and otherwise ``no_relay``.
    """
    logs = read_logs(spark, data_dir)
    rooms = read_servers(spark, data_dir).aggregated(
        bool_or(is_present("server_machine_room")).alias("has_room")
    )
    reports = batched_messages(logs.publish, PUBLISH).select(
        *BATCH_JOIN_KEYS, lit(True).alias("is_report")
    )
    relays = rooms.attach(batched_messages(logs.relay, RELAY)).select(
        *BATCH_JOIN_KEYS, lit(False).alias("is_report"), "has_room"
    )
    batches = (
        reports.unionByName(relays, allowMissingColumns=True)
        .groupBy(*BATCH_JOIN_KEYS)
        .agg(
            count_if("is_report").alias("reports"),
            bool_or(~col("is_report")).alias("has_relay"),
            bool_or("has_room").alias("has_room"),
        )
    )
    outcome = (
        when(col("has_room"), "located")
        .when(col("has_relay"), "no_room")
        .when(bool_or("has_relay").over(Window.partitionBy("row_key")), "other_minute")
        .otherwise("no_relay")
    )
    outcomes = ("located", "no_room", "other_minute", "no_relay")
    return (
        batches.withColumn("outcome", outcome)
        .filter(col("reports") > 0)
        .groupBy(batch_hour_start("minute").alias("hour_start"))
        .agg(
            F.sum("reports").alias("messages"),
            *(
                sum_if(col("outcome") == name, "reports").alias(name)
                for name in outcomes
            ),
        )
        .withColumn("located_share", col("located") / col("messages"))
    )


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per hour and source of duplication, how much duplicates inflate the blame rule's joined records.

    ``reports`` counts each key once per minute. Resent reports, duplicate relays and duplicate server listings each
    add further rows in turn, and all four sum to ``joined_rows``.
    """
    logs = read_logs(spark, data_dir)
    listings = read_servers(spark, data_dir).aggregated(count("*").alias("listings"))
    reports = batched_messages(logs.publish, PUBLISH).select(*BATCH_JOIN_KEYS)
    relays = listings.attach(batched_messages(logs.relay, RELAY)).select(
        *BATCH_JOIN_KEYS, "relay_ip", "listings"
    )
    row_count_exprs = {
        "reports": "1",
        "from_resent_reports": "copies - 1",
        "from_repeated_relays": "copies * greatest(relays - 1, 0)",
        "from_double_listings": "copies * extra_listings",
    }
    return (
        reports.unionByName(relays, allowMissingColumns=True)
        .groupBy(*BATCH_JOIN_KEYS)
        .agg(
            count_if(col("relay_ip").isNull()).alias("copies"),
            count("relay_ip").alias("relays"),
            sum_if(col("listings") > 1, col("listings") - 1).alias("extra_listings"),
        )
        .filter(col("copies") > 0)
        .groupBy(batch_hour_start("minute").alias("hour_start"))
        .agg(
            *(F.sum(F.expr(expr)).alias(name) for name, expr in row_count_exprs.items())
        )
        .withColumn("joined_rows", sum(map(col, row_count_exprs)))
        .withColumn("inflation", col("joined_rows") / col("reports"))
    )


def orphan_relays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relay messages dropped by the same-minute join, each with the nearest report for its key.

    The nearest report is the last one of an earlier minute or the first of a later one, so the lookup runs on
    one row per key and minute and avoids a message-to-message join.
    """
    logs = read_logs(spark, data_dir)
    report = struct("arrived_at", "msg_id")
    reports = batched_messages(logs.publish, PUBLISH).select(
        *BATCH_JOIN_KEYS, report.alias("report")
    )
    relays = batched_messages(logs.relay, RELAY)
    latest_first = struct(-unix_micros("report.arrived_at"), "report.msg_id")
    key_window = Window.partitionBy("row_key").orderBy("minute")
    unmatched_batches = (
        reports.unionByName(relays.select(*BATCH_JOIN_KEYS), allowMissingColumns=True)
        .groupBy(*BATCH_JOIN_KEYS)
        .agg(
            F.min("report").alias("first"),
            min_by("report", when(col("report").isNotNull(), latest_first)).alias(
                "last"
            ),
        )
        .withColumns(
            {
                "before": F.expr("lag(last) IGNORE NULLS").over(key_window),
                "after": F.expr("lead(first) IGNORE NULLS").over(key_window),
            }
        )
        .filter(col("first").isNull())
    )
    gap_before = micros_between("before.arrived_at", "arrived_at")
    gap_after = micros_between("arrived_at", "after.arrived_at")
    nearest = when(gap_after < gap_before, col("after")).otherwise(
        coalesce("before", "after")
    )
    return relays.join(unmatched_batches, BATCH_JOIN_KEYS).select(
        col("msg_id").alias("relay_msg_id"),
        "arrived_at",
        "row_key",
        "relay_ip",
        nearest["msg_id"].alias("publish_msg_id"),
        micros_between(nearest["arrived_at"], "arrived_at").alias("gap_us"),
    )


def publish_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each report field per day, to detect firmware that sends missing, malformed or oversized values.

    Values are grouped and counted first, so each distinct value is validated only once.
    """
    value_counts = (
        with_pieces(read_table(spark, data_dir, "publish_log"))
        .select(utc_day("arrived_at").alias("utc_day"), "pieces")
        .withColumn("piece", explode(sequence(lit(0), lit(len(PUBLISH.fields) - 1))))
        .groupBy("utc_day", "piece", get("pieces", col("piece")).alias("value"))
        .agg(count("*").alias("messages"))
    )
    value = col("value")
    state = (
        when(value.isNull(), "absent")
        .when(value == "", "blank")
        .when(value == "null", "null_text")
    )
    for data_type in ("int", "float", "double"):
        field_indices = [
            index
            for index, field in enumerate(PUBLISH.fields)
            if PUBLISH.types[field] == data_type
        ]
        state = state.when(
            col("piece").isin(field_indices) & parse_field("value", data_type).isNull(),
            "unreadable",
        )
    states = ("absent", "blank", "null_text", "unreadable", "usable")
    is_usable = col("state") == "usable"
    return (
        value_counts.withColumn("state", state.otherwise("usable"))
        .groupBy(
            "utc_day",
            "piece",
            get(lit(list(PUBLISH.fields)), col("piece")).alias("field_name"),
        )
        .agg(
            *(sum_if(col("state") == name, "messages").alias(name) for name in states),
            count_if(is_usable).alias("distinct_values"),
            F.max(when(is_usable, length(value))).alias("longest"),
        )
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival lag percentiles per log and hour, and count late and future-dated messages.

    The lag is arrival time minus event time. ``late`` and ``ahead`` count lags of over a minute in either direction.
    Use the percentiles to choose how long a join should wait for late data.
    """
    logs = read_logs(spark, data_dir)
    lag_ms = unix_millis("arrived_at") - unix_millis(event_time())
    timing_columns = hour_start("arrived_at").alias("hour_start"), lag_ms.alias("lag")
    reports, relays = (
        with_log_name(valid_messages(log, layout).select(*timing_columns), layout)
        for log, layout in ((logs.publish, PUBLISH), (logs.relay, RELAY))
    )
    keys = ["log_name", "hour_start"]
    histogram = materialize(
        reports.unionByName(relays)
        .groupBy(*keys, "lag")
        .agg(count("*").alias("messages"), count("lag").alias("lags"))
    )
    lag_bucket = coalesce(floor(col("lag") / _LAG_SLICE_MS), lit(0))

    def percentile(percent: int):
        reaches_percentile = col("lags_so_far") * 100 >= col("lags_in_all") * percent
        return F.min(when(reaches_percentile, col("lag"))).alias(f"p{percent}_ms")

    return (
        with_running_totals(histogram, keys, "lag", lag_bucket, ["lags"])
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(col("lag").isNull(), "messages").alias("no_event_time"),
            sum_if(col("lag") < -_LAG_TOLERANCE_MS, "messages").alias("ahead"),
            sum_if(col("lag") > _LAG_TOLERANCE_MS, "messages").alias("late"),
            *map(percentile, (50, 95, 99)),
            F.max("lag").alias("max_ms"),
        )
    )


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose reports are excluded by the event-time jobs, and classify their clock faults.

    ``offset_ms`` is how far the clock runs ahead, estimated from the report with the lowest lag. The ``diagnosis``
    is "unset", "behind" or "ahead" if all of a device's reports have the same fault, and "occasional" otherwise.
    """
    diagnoses = {"no_event_time": "unset", "late": "behind", "ahead": "ahead"}
    diagnosis_cases = (
        when(col(fault) == col("reports"), diagnosis)
        for fault, diagnosis in diagnoses.items()
    )
    return (
        parse_messages(read_table(spark, data_dir, "publish_log"), PUBLISH, ["peer_id"])
        .withColumn("fault", event_time_error(col("event_time")))
        .groupBy("peer_id")
        .agg(
            count("*").alias("reports"),
            *(count_if(col("fault") == fault).alias(fault) for fault in diagnoses),
            F.max(unix_millis("event_time") - unix_millis("arrived_at")).alias(
                "offset_ms"
            ),
        )
        .filter(sum(map(col, diagnoses)) > 0)
        .withColumn("diagnosis", coalesce(*diagnosis_cases, lit("occasional")))
    )


def send_rate_consistency(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compare stored send rates with rates recomputed from the timing fields, per app and client type.

    An unparseable rate never counts as bad, so it clears a suspect of blame. ``missed_bad`` counts records that are bad
    by the recomputed rate but not by the stored rate, and ``false_bad`` the reverse.
    """
    total_time = parse_field("time_toal", "int")
    rate_expr = when(total_time > 0, parse_field("send_time", "int") / total_time)
    computed_rate = col("timed_rate")
    is_bad_by_timings = col("timed_rate") > BAD_RATE
    return (
        read_history(spark, data_dir)
        .withColumn("timed_rate", rate_expr)
        .groupBy(
            *(text_or_empty(name).alias(name) for name in ("app_id", "client_type"))
        )
        .agg(
            count("*").alias("records"),
            count(computed_rate).alias("timed"),
            count_if(F.abs(col("rate") - computed_rate) > tolerance).alias(
                "contradicted"
            ),
            count_if(col("rate").isNull() & computed_rate.isNotNull()).alias(
                "recoverable"
            ),
            count_if(is_bad_by_timings & ~col("bad")).alias("missed_bad"),
            count_if(~is_bad_by_timings & col("bad")).alias("false_bad"),
        )
    )


def roaming_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with multiple ISP labels in an hour (roaming or cloned), for which the wrong ISP may be blamed.

    ``main_label`` is the most frequent label, and ``switches`` counts label changes between consecutive reports.
    """
    keys = ["hour_start", "peer_id"]
    messages = read_table(spark, data_dir, "publish_log")
    reports = valid_messages(messages, PUBLISH).select(
        hour_start("arrived_at").alias("hour_start"),
        "peer_id",
        "arrived_at",
        "msg_id",
        isp_label().alias("label"),
        text("ip").alias("ip"),
    )
    # Each device gets one row per label and one per IP address; the label is null in the per-IP rows.
    counts = (
        with_lag_columns(
            reports, keys, ARRIVAL_ORDER, arrival_slot(messages), col("label")
        )
        .withColumn("switched", col("label") != col("previous_1"))
        .groupingSets([[*keys, "label"], [*keys, "ip"]], *keys, "label", "ip")
        .agg(count("*").alias("reports"), count_if("switched").alias("switches"))
    )
    is_label_row = col("label").isNotNull()
    return (
        counts.groupBy(*keys)
        .agg(
            sum_if(is_label_row, "reports").alias("messages"),
            sort_array(collect_list("label")).alias("isp_labels"),
            min_by("label", when(is_label_row, struct(-col("reports"), "label"))).alias(
                "main_label"
            ),
            sum_if(is_label_row, "switches").alias("switches"),
            count("ip").alias("device_ips"),
        )
        .filter(size("isp_labels") > 1)
    )
