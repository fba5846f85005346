"""Test that sketches and samples match exact results within their documented error bounds."""

from datetime import date

import numpy as np
import pytest

from relayscope.plans.estimates import (
    approx_isp_devices,
    approx_rate_quantiles,
    approx_room_reach,
    estimate_devices_per_room,
    sample_evidence,
    write_room_sketches,
)
from relayscope.sources.tables import read_table, table_path
from relayscope.streaming.devices import approx_top_bad_senders_stream
from tests.support import (
    as_pandas,
    query_with_specs,
    assert_same_rows,
    collect_sorted_rows,
    get_shared_data_dir,
)


@pytest.fixture(params=["messy", "shared"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else get_shared_data_dir("sf0.01")


def assert_estimates_within_tolerance(actual, exact, keys, approx_columns):
    actual, exact = (
        pdf.sort_values(keys, ignore_index=True) for pdf in (as_pandas(actual), exact)
    )
    assert_same_rows(
        actual.drop(columns=approx_columns), exact.drop(columns=approx_columns)
    )
    for name in approx_columns:
        assert (
            (actual[name] - exact[name]).abs() <= np.maximum(0.05 * exact[name], 1)
        ).all()
        assert ((actual[name] == 0) == (exact[name] == 0)).all()


def test_devices_per_isp_and_window(spark, data_dir):
    exact_sql = """
        SELECT window_end, isp_label, count(*) AS reports, count(DISTINCT peer_id) AS devices,
               count(DISTINCT peer_id) FILTER (bad) AS bad_devices
        FROM (SELECT *, batch_end + to_minutes(unnest(range(60))) AS window_end FROM device_reports) GROUP BY ALL
    """
    actual = approx_isp_devices(spark, data_dir)
    assert_estimates_within_tolerance(
        actual,
        query_with_specs(exact_sql, data_dir),
        ["window_end", "isp_label"],
        ["devices", "bad_devices"],
    )


def test_devices_per_room_and_week(spark, data_dir):
    exact_sql = """
        WITH used AS (SELECT * FROM stored_records WHERE $present(peer_id) AND $present(room))
        SELECT room, utc_day, count(*) AS records, count(DISTINCT peer_id) AS devices,
               (SELECT count(DISTINCT peer_id) FROM used w
                WHERE w.room = d.room AND w.utc_day BETWEEN d.utc_day - 6 AND d.utc_day) AS devices_7d
        FROM used d GROUP BY room, utc_day
    """
    actual = approx_room_reach(spark, data_dir)
    assert_estimates_within_tolerance(
        actual,
        query_with_specs(exact_sql, data_dir),
        ["room", "utc_day"],
        ["devices", "devices_7d"],
    )


def test_room_sketches_stay_small_and_deduplicate_devices_across_days(spark, output):
    history_df = spark.range(300_000).selectExpr(
        "'A' AS room",
        "date_add(DATE '2031-05-01', int(id DIV 100000)) AS utc_day",
        "string(id % 150000) AS peer_id",
    )
    sketches_df = write_room_sketches(history_df, output)
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches_df, "sketch"))
        < 10_000
    )
    device_counts = collect_sorted_rows(
        estimate_devices_per_room(sketches_df, date(2031, 5, 1), date(2031, 5, 2))
    )
    assert device_counts == [("A", pytest.approx(150_000, rel=0.05))]


def test_rate_quantiles_are_within_rank_error_bound(spark, data_dir):
    rates = query_with_specs(
        "SELECT room, utc_day, rate FROM stored_records WHERE $present(room) AND rate IS NOT NULL",
        data_dir,
    )
    groups = dict(list(rates.groupby(["room", "utc_day"]).rate))
    actual = as_pandas(approx_rate_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual.itertuples():
        values = groups[row.room, row.utc_day]
        assert (row.rates, row.max_rate) == (len(values), values.max())
        assert row.p50 <= row.p90 <= row.p99 <= row.max_rate
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_top_bad_senders_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT row_number() OVER (ORDER BY count(*) DESC, peer_id) AS place, peer_id, count(*) AS bad_reports,
               (sum(count(*)) OVER ())::bigint AS total_bad
        FROM device_reports WHERE bad GROUP BY peer_id QUALIFY place <= 20
    """
    assert_same_rows(
        approx_top_bad_senders_stream(spark, data_dir),
        query_with_specs(exact_sql, data_dir),
    )


def test_stratified_sample_is_uniform_and_weights_sum_to_stratum_size(spark, data_dir):
    stratum_keys = ["utc_day", "room", "bad"]
    population = """
        SELECT utc_day, room, bad, row_key, count(*) OVER stratum AS size,
               cume_dist() OVER (stratum ORDER BY row_key) AS by_key,
               cume_dist() OVER (stratum ORDER BY written_at, row_key) AS by_time
        FROM stored_records WHERE $present(room) WINDOW stratum AS (PARTITION BY utc_day, room, bad)
    """
    population = query_with_specs(population, data_dir)
    sample = as_pandas(sample_evidence(spark, data_dir))
    joined = sample.merge(
        population, on=[*stratum_keys, "row_key"], validate="1:1"
    ).sort_values("row_key")
    assert (
        len(joined) == len(sample)
        and joined.groupby(stratum_keys).ngroups
        == population.groupby(stratum_keys).ngroups
    )
    for _, rows in joined.groupby(stratum_keys):
        stratum_size = rows["size"].iloc[0]
        assert list(rows.draw_no) == list(range(1, min(stratum_size, 20) + 1))
        assert (
            rows.stratum_rows == stratum_size
        ).all() and rows.weight.sum() == pytest.approx(stratum_size)
    large_strata_rows = joined[joined["size"] >= 40]
    for cume_dist in (large_strata_rows.by_key, large_strata_rows.by_time):
        assert abs((cume_dist <= 0.5).mean() - 0.5) < 1.5 / np.sqrt(
            len(large_strata_rows)
        )


def test_sample_is_independent_of_row_order(spark, messy_dir, output):
    read_table(spark, messy_dir, "record_store").repartition(5).write.parquet(
        table_path(output, "record_store")
    )
    assert_same_rows(sample_evidence(spark, output), sample_evidence(spark, messy_dir))
