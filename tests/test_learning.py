"""Evaluate models on holdout data, against exact solutions or on injected faults."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from relayscope.learning.bad_record_risk import predict_bad_records, score_risk
from relayscope.learning.effects import server_device_effects
from relayscope.learning.next_report import NextReportRisk, predict_next_report_stream
from relayscope.learning.rooms import forecast_room_load, recommend_rooms
from relayscope.learning.root_cause import TOLERANCE, probabilistic_root_cause
from relayscope.learning.segments import FEATURES, segment_devices
from relayscope.sources.layouts import RECORD_FIELDS
from relayscope.sources.tables import read_history
from relayscope.streaming.replay import read_archived_messages, cut, deliver_messages
from tests.builders import NOON, Tables, at, format_epoch_millis, make_record
from tests.messy import generate_messy_tables
from tests.support import (
    area_under_roc,
    as_pandas,
    query_with_specs,
    assert_same_rows,
    collect_sorted_rows,
    get_shared_data_dir,
)


@pytest.fixture(scope="module")
def other_last_day_dir(tmp_path_factory):
    """Write the messy tables with modified send rates on the last day, which is the models' holdout set."""
    tables = generate_messy_tables()
    last_day = max(row[1] for row in tables.record_store).date()
    for index, (key, written_at, *values) in enumerate(tables.record_store):
        fields = dict(zip(RECORD_FIELDS, values))
        if written_at.date() == last_day and fields["send_rate"] == "0.1":
            tables.record_store[index] = make_record(
                key, written_at, **{**fields, "send_rate": "0.9"}
            )
    return tables.write(tmp_path_factory.mktemp("other_last_day"))


@pytest.mark.parametrize("tables", ["messy", "shared"])
def test_effects_match_exact_ridge_solution(spark, messy_dir, tables):
    data_dir = messy_dir if tables == "messy" else get_shared_data_dir("sf0.01")
    predicate = "rate IS NOT NULL AND $present(peer_id) AND $present(relay_ip)"
    rows = query_with_specs(
        f"SELECT relay_ip AS server, peer_id AS device, rate FROM stored_records WHERE {predicate}",
        data_dir,
    )
    rates = rows.rate.astype(float).clip(0, 1)
    design = pd.get_dummies(rows[["server", "device"]], dtype=float)
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (rates - rates.mean()),
    )

    actual = as_pandas(server_device_effects(spark, data_dir))
    assert len(actual) == len(exact)
    actual = actual.set_index(actual.node_type + "_" + actual.node).loc[design.columns]
    assert (actual.records == design.sum()).all()
    assert np.allclose(actual.mean_rate, design.T @ rates / design.sum())
    assert np.abs(actual.effect - exact).max() <= 0.002


def test_bad_record_model_meets_auc_threshold_on_holdout(spark):
    predictions = as_pandas(predict_bad_records(spark, get_shared_data_dir("sf0.1")))
    assert area_under_roc(predictions.bad, predictions.risk) >= 0.65


def test_saved_model_reproduces_risk_scores_without_holdout_leakage(
    spark, messy_dir, other_last_day_dir, output
):
    predictions = as_pandas(predict_bad_records(spark, messy_dir))
    holdout_sql = "SELECT row_key, bad FROM stored_records WHERE rate IS NOT NULL QUALIFY utc_day = max(utc_day) OVER ()"
    assert_same_rows(
        predictions[["row_key", "bad"]], query_with_specs(holdout_sql, messy_dir)
    )
    assert predictions.risk.between(0, 1).all()
    assert (
        area_under_roc(predictions.bad, predictions.risk) > 0.8
    ), "one app sends most of the bad records in these tables"

    predict_bad_records(spark, other_last_day_dir, output)
    rescored_df = score_risk(
        read_history(spark, other_last_day_dir), f"{output}/risk_model"
    )
    assert np.allclose(
        predictions.risk,
        predictions.row_key.map(
            dict(collect_sorted_rows(rescored_df, "row_key", "risk"))
        ),
        atol=1e-9,
    )


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    tables = Tables()
    tables.store(NOON, send_rate="0.9")
    assert collect_sorted_rows(
        predict_bad_records(spark, tables.write(tmp_path)), "bad", "risk"
    ) == [(True, pytest.approx(0.5))]


def test_next_report_model_meets_auc_threshold(spark):
    data_dir = get_shared_data_dir("sf0.01")
    labels_sql = """
        SELECT msg_id, lead(bad) OVER (PARTITION BY peer_id, session_id ORDER BY arrived_at, msg_id) AS next_bad
        FROM device_reports WHERE $present(session_id) AND rate IS NOT NULL
    """
    predictions = as_pandas(predict_next_report_stream(spark, data_dir))
    scored = query_with_specs(labels_sql, data_dir).merge(
        predictions, how="left", validate="1:1"
    )
    assert len(predictions) == len(scored) and scored.risk.between(0, 1).all()
    labeled = scored.dropna(subset="next_bad")
    assert area_under_roc(labeled.next_bad.astype(bool), labeled.risk) >= 0.9


def test_streaming_risk_is_independent_of_future_messages_and_batch_boundaries(
    spark, messy_dir, tmp_path, output
):
    full_result = as_pandas(predict_next_report_stream(spark, messy_dir, output))
    job = NextReportRisk(spark, str(tmp_path / "early"), f"{output}/next_report_model")
    *early_batches, _ = cut(
        read_archived_messages(spark, messy_dir),
        [int(format_epoch_millis(at(minute))) * 1000 for minute in (150, 151, 260)],
    )
    for batch_id, batch in enumerate(early_batches):
        deliver_messages(job, batch_id, batch)
    partial_result = as_pandas(job.result())
    assert 0 < len(partial_result) < len(full_result)
    assert_same_rows(
        partial_result, full_result[full_result.msg_id.isin(partial_result.msg_id)]
    )


def test_next_report_model_separates_consistently_bad_and_good_sessions(
    spark, tmp_path
):
    tables = Tables()
    for minute in range(30):
        for device, rate in {
            "weak": "0.8",
            "sound": "0.1",
            "garbled": "NaN",
            "null": "0.8",
        }.items():
            tables.store(
                NOON,
                peer_id=device,
                session_id="1",
                time_ms=format_epoch_millis(at(minute)),
                send_rate=rate,
            )
            tables.report(minute, device, rate, session_id="2")
    risks = collect_sorted_rows(
        predict_next_report_stream(spark, tables.write(tmp_path)), "peer_id", "risk"
    )
    assert [(device, round(risk)) for device, risk in risks] == [("sound", 0)] * 30 + [
        ("weak", 1)
    ] * 30


def test_load_forecast_follows_daily_seasonality_regardless_of_holdout(spark, tmp_path):
    tables = Tables()
    daily_pattern = {("A", 0): 6, ("A", 1): 2, ("a", 0): 3, ("a", 1): 1}
    for day in range(3):
        for (room, hour), record_count in {**daily_pattern, ("null", 5): 9}.items():
            for _ in range(record_count):
                tables.store(at(1440 * day + 60 * hour), server_machine_room=room)
    tables.store(at(1440 * 3 + 300), server_machine_room="new")
    actual = collect_sorted_rows(
        forecast_room_load(spark, tables.write(tmp_path)),
        "room",
        "hour_start",
        "forecast",
    )
    expected = {
        (room, at(1440 * 3 + 60 * hour)): record_count
        for (room, hour), record_count in daily_pattern.items()
    }
    assert {
        (room, hour): forecast for room, hour, forecast in actual if forecast
    } == pytest.approx(expected)


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 1.1), ("sf0.1", 0.9)])
def test_load_forecast_mae_is_competitive_with_previous_day_baseline(
    spark, scale, allowed
):
    result = as_pandas(forecast_room_load(spark, get_shared_data_dir(scale)))
    assert (result.forecast - result.actual).abs().mean() <= allowed * (
        result.day_before - result.actual
    ).abs().mean()


def test_load_forecast_covers_every_known_room_and_hour(spark, messy_dir):
    expected_sql = """
        WITH used AS (SELECT *, max(utc_day) OVER () AS last_day FROM stored_records WHERE $present(room))
        SELECT *, (SELECT count(*) FROM used u WHERE u.room = g.room AND u.hour_start = g.hour_start) AS actual,
               (SELECT count(*) FROM used u
                WHERE u.room = g.room AND u.hour_start = g.hour_start - INTERVAL 1 DAY) AS day_before
        FROM (SELECT DISTINCT room, last_day + to_hours(unnest(range(24))) AS hour_start
              FROM used WHERE utc_day < last_day) g
    """
    result = as_pandas(forecast_room_load(spark, messy_dir))
    assert_same_rows(
        result.drop(columns="forecast"), query_with_specs(expected_sql, messy_dir)
    )
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()


def test_expected_rates_beat_global_mean_baseline_on_holdout(spark):
    data_dir = get_shared_data_dir("sf0.1")
    rows = """
        SELECT isp_label, room, least(greatest(rate, 0), 1)::double AS rate, utc_day = max(utc_day) OVER () AS held_out
        FROM stored_records WHERE $present(room) AND rate IS NOT NULL
    """
    rows = query_with_specs(rows, data_dir)
    holdout = rows[rows.held_out].merge(as_pandas(recommend_rooms(spark, data_dir)))
    train_mean = rows.rate[~rows.held_out].mean()
    assert ((holdout.rate - holdout.expected_rate) ** 2).mean() < (
        (holdout.rate - train_mean) ** 2
    ).mean()


def test_unseen_route_is_estimated_from_same_isp_in_other_cities(spark, tmp_path):
    tables = Tables()
    routes = {
        ("x", "Oak", "A"): "0.1",
        ("x", "Oak", "B"): "7",
        ("y", "Oak", "A"): "0.9",
        ("y", "Oak", "B"): "-1",
    }
    routes |= {
        ("x", "Elm", "C"): "0.5",
        ("y", "Elm", "C"): "0.5",
        ("x", "Elm", "A"): "NaN",
    }
    for (isp, city, room), rate in routes.items():
        for _ in range(100):
            tables.store(
                NOON,
                public_ip_isp=isp,
                public_ip_city=city,
                server_machine_room=room,
                send_rate=rate,
            )
    tables.store(at(1440), server_machine_room="A", send_rate="0.1")
    top_unseen_df = recommend_rooms(spark, tables.write(tmp_path)).where(
        "place = 1 AND train_records = 0"
    )
    assert collect_sorted_rows(top_unseen_df, "isp_label", "room") == [
        ("x--Elm", "A"),
        ("y--Elm", "B"),
    ]


def test_ranks_all_rooms_per_isp_label_without_holdout_leakage(
    spark, messy_dir, other_last_day_dir
):
    train_routes = """
        SELECT isp_label, room FROM stored_records WHERE $present(room) AND rate IS NOT NULL
        QUALIFY utc_day < max(utc_day) OVER ()
    """
    train_routes = query_with_specs(train_routes, messy_dir)
    actual = as_pandas(recommend_rooms(spark, messy_dir))
    expected = (
        pd.crosstab(train_routes.isp_label, train_routes.room)
        .stack()
        .reset_index(name="train_records")
    )
    assert_same_rows(actual[expected.columns], expected)
    ranked = actual.sort_values(["expected_rate", "room"])
    assert ranked.expected_rate.between(0, 1).all()
    assert (ranked.place == ranked.groupby("isp_label").cumcount() + 1).all()
    assert_same_rows(recommend_rooms(spark, other_last_day_dir), actual)


def test_device_segments_have_low_inertia_and_centroids_are_saved(spark, output):
    data_dir = get_shared_data_dir("sf0.01")
    features_sql = """
        SELECT peer_id, count(*) AS records, avg(rate) AS mean_rate, avg(bad::int) AS bad_share,
               avg($int(bitrate)) AS mean_bitrate, avg($int(framerate)) AS mean_framerate
        FROM stored_records WHERE $present(peer_id) AND rate + $int(bitrate) + $int(framerate) IS NOT NULL GROUP BY ALL
    """
    actual = as_pandas(segment_devices(spark, data_dir, output))
    assert_same_rows(
        actual.drop(columns="segment"), query_with_specs(features_sql, data_dir)
    )

    scaled_features = actual[list(FEATURES)].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = scaled_features.groupby(actual.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert (
        squared_distances[actual.index, actual.segment].sum()
        <= 0.35 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert np.allclose(
        json.loads(Path(output, "device_segments.json").read_text())["centres"],
        centroids,
        atol=0.01,
    )


@pytest.mark.parametrize(
    "bitrates, segments", [([5] * 200 + [6, 7, 900], 4), ([5, 5, 6], 2), ([5], 1)]
)
def test_segment_count_matches_distinct_feature_vectors_up_to_k(
    spark, tmp_path, bitrates, segments
):
    tables = Tables()
    for index, bitrate in enumerate(bitrates):
        tables.store(
            NOON,
            peer_id=f"d{index}",
            send_rate="0.1",
            bitrate=str(bitrate),
            framerate="25",
        )
    tables.store(
        NOON, peer_id="garbled", send_rate="0.9", bitrate="1.5", framerate="25"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segment_devices(spark, tables.write(tmp_path)), "segment"
                )
            )
        )
        == segments
    )


def test_root_cause_model_converges_and_detects_injected_faults_in_noisy_data(
    spark, tmp_path
):
    rng, tables = Random(2), Tables()
    injected_faults = [{"room1"}, {"server4", "device7"}, {"isp2--", "room0"}, set()]
    for hour, faulty in enumerate(injected_faults):
        for _ in range(600):
            device = rng.randrange(40)
            server = rng.randrange(12)
            isp = f"isp{device % 5}"
            room = f"room{server % 4}"
            route_fields = {
                "peer_id": f"device{device}",
                "relay_ip": f"server{server}",
                "server_machine_room": room,
            }
            is_bad = rng.random() < (
                0.9 if faulty & {*route_fields.values(), f"{isp}--"} else 0.05
            )
            tables.store(
                at(60 * hour),
                public_ip_isp=isp,
                send_rate="0.9" if is_bad else "0.1",
                **route_fields,
            )
    tables.store(NOON, peer_id="device1", relay_ip="null", send_rate="0.9")
    tables.store(
        NOON,
        peer_id="device1",
        relay_ip="server0",
        server_machine_room="room0",
        send_rate="NaN",
    )

    actual, reference = (
        collect_sorted_rows(
            probabilistic_root_cause(spark, tables.write(tmp_path), **kwargs),
            "hour_start",
            "entity",
            "probability",
        )
        for kwargs in ({}, {"tolerance": TOLERANCE / 100})
    )
    assert (
        max(
            abs(row[2] - reference_row[2])
            for row, reference_row in zip(actual, reference)
        )
        < TOLERANCE
    )
    entities_per_hour = 4 + 12 + 5 + 40
    empty_isp_label_count = 1
    assert (
        len(actual) == len(injected_faults) * entities_per_hour + empty_isp_label_count
    )
    assert all(0 <= probability <= 1 for _, _, probability in actual)
    detected = {
        (hour, entity) for hour, entity, probability in actual if probability > 0.5
    }
    assert detected == {
        (at(60 * hour), entity)
        for hour, faulty in enumerate(injected_faults)
        for entity in faulty
    }
