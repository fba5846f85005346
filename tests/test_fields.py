from datetime import date, datetime, time, timezone

import pytest
from pyspark.sql.functions import lit

from relayscope.functions.clock import (
    batch_minute,
    hour_start,
    minute_to_timestamp,
    utc_day,
    utc_text,
)
from relayscope.functions.fields import (
    event_time_error,
    event_time,
    is_bad,
    isp_label,
    parse_field,
)
from relayscope.sources.servers import get_last_reload_minute
from tests.builders import NOON, TICK, at, make_df, format_epoch_millis
from tests.support import new_session_with_settings

VALID_PARSE_CASES = {
    "string": {"x": "x", " null": " null", "NULL": "NULL", " ": " "},
    "int": {"7": 7, " +07 ": 7, "-2147483648": -(2**31), "2147483647": 2**31 - 1},
    "float": {"0.5": 0.5, ".25": 0.25, "2.": 2.0, " -5E-1 ": -0.5, "1e-99": 0.0},
    "double": {"37.857": 37.857, "1e99": 1e99},
    "timestamp": {
        "2032-02-29 23:59:59": datetime(2032, 2, 29, 23, 59, 59, tzinfo=timezone.utc)
    },
}
# Synthetic examples of malformed values.
UNPARSEABLE_VALUES = {
    "string": [],
    "int": ["2147483648", "1.0", "1e3", "7\n", "\t7", "1 2", "+", "٣", "0x10"],
    "float": [
        "NaN",
        "Infinity",
        "inf",
        "0,62",
        "1e99",
        "0.7f",
        "1d",
        ".",
        "e5",
        "0.6\n",
        "0x1p3",
    ],
    "double": ["NaN", "1e999", "--1"],
    "timestamp": [
        "2031-02-29 00:00:00",
        "2031-5-5 1:2:3",
        "2031-05-05 24:00:00",
        "2031-05-05T12:00:00",
        "2031-05-05",
    ],
}


def evaluate_column(spark, column, schema, values):
    return (
        make_df(spark, schema, [(value,) for value in values])
        .select(column)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", VALID_PARSE_CASES)
def test_parse_field_is_strict_and_never_raises(spark, kind, ansi):
    expected = {
        **VALID_PARSE_CASES[kind],
        **dict.fromkeys([None, "", "null", *UNPARSEABLE_VALUES[kind]]),
    }
    session = new_session_with_settings(spark, {"spark.sql.ansi.enabled": ansi})
    assert (
        dict(
            zip(
                expected,
                evaluate_column(
                    session, parse_field("field", kind), "field string", expected
                ),
            )
        )
        == expected
    )


def test_is_bad_requires_float32_rate_above_one_half(spark):
    rates = [
        "0.5",
        "0.50000001",
        "NaN",
        "null",
        None,
        "0.5000001",
        "6.4E-1",
        " 0.73 ",
        "3",
    ]
    assert (
        evaluate_column(spark, is_bad(), "send_rate string", rates)
        == [False] * 5 + [True] * 4
    )


def test_event_time_requires_exactly_13_digits(spark):
    noon_ms = format_epoch_millis(NOON)
    raw_values = [
        noon_ms,
        noon_ms[1:],
        noon_ms + "0",
        noon_ms + "\n",
        " " + noon_ms,
        "+" + noon_ms[1:],
        None,
    ]
    assert (
        evaluate_column(spark, event_time(), "time_ms string", raw_values)
        == [NOON] + [None] * 6
    )


def test_isp_label_keeps_three_parts(spark):
    schema = "public_ip_isp string, public_ip_prov string, public_ip_city string"
    assert (
        make_df(spark, schema, [("null", None, "Oak ")]).select(isp_label()).first()[0]
        == "null--Oak "
    )


def test_clock_skew_is_tolerated_up_to_ten_minutes_in_either_direction(spark):
    arrival_times = [at(-10) - TICK, at(-10), at(10), at(10) + TICK]
    errors = evaluate_column(
        spark, event_time_error(lit(NOON)), "arrived_at timestamp", arrival_times
    )
    assert errors == ["ahead", None, None, "late"]


@pytest.mark.parametrize(
    "expression, before, after",
    [
        (lambda ts: minute_to_timestamp(batch_minute(ts)), at(720), at(721)),
        (hour_start, at(660), at(720)),
        (utc_day, date(2031, 5, 5), date(2031, 5, 6)),
        (utc_text, "2031-05-05 23:59:59", "2031-05-06 00:00:00"),
    ],
)
def test_time_functions_roll_over_at_utc_midnight(spark, expression, before, after):
    assert evaluate_column(
        spark, expression("instant"), "instant timestamp", [at(720) - TICK, at(720)]
    ) == [before, after]


def get_last_reload_times(arrival_times, *reload_window):
    batch_minutes = (
        int(arrival_time.timestamp()) // 60 + 1 for arrival_time in arrival_times
    )
    return [
        datetime.fromtimestamp(
            60 * get_last_reload_minute(minute, *reload_window), timezone.utc
        )
        for minute in batch_minutes
    ]


def test_reloads_occur_every_minute_of_daily_reload_window():
    reload_times = get_last_reload_times(
        [at(155) - TICK, at(155), at(157.5), at(160), at(161), at(800)]
    )
    assert reload_times == [at(160 - 1440), at(155), at(157), at(160), at(160), at(160)]


def test_reload_window_can_span_midnight():
    reload_times = get_last_reload_times(
        [at(717), at(719), at(721), at(730)], (time(23, 58), time(0, 2))
    )
    assert reload_times == [at(722 - 1440), at(719), at(721), at(722)]
