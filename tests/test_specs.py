"""Tests that every job with an exactly specifiable result matches its reference SQL."""

import pytest

from relayscope.catalog import JOBS
from relayscope.operators import skew
from relayscope.specs import has_spec
from tests.support import (
    assert_same_rows,
    get_expected_result,
    get_selected_param_values,
    new_session_with_settings,
    get_shared_data_dir,
    run_concurrently,
)

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]
SALTED_JOBS = [
    "join_publish_relay",
    "join_across_batches_stream",
    "roaming_devices",
    "bad_streaks_stream",
]


def _run_selected(request, spark, data_dir):
    return run_concurrently(
        lambda name: JOBS[name](spark, data_dir).toArrow(),
        get_selected_param_values(request, "name"),
    )


@pytest.fixture(scope="module")
def messy_results(request, spark, messy_dir):
    """Run the selected jobs with auto-broadcast disabled to mimic large tables; only the server list is broadcast."""
    return _run_selected(
        request,
        new_session_with_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ),
        messy_dir,
    )


@pytest.fixture(scope="module")
def shared_results(request, spark):
    return _run_selected(request, spark, get_shared_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return _run_selected(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_edge_cases(name, messy_results, messy_dir):
    expected = get_expected_result(name, messy_dir)
    assert expected.num_rows, "the messy tables do not exercise this job"
    assert_same_rows(messy_results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_matches_spec_on_shared_tables(name, shared_results):
    assert_same_rows(
        shared_results[name].result(),
        get_expected_result(name, get_shared_data_dir("sf0.001")),
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(name, empty_results):
    expected_row_count = 20 if name == "threshold_sweep" else 0
    assert empty_results[name].result().num_rows == expected_row_count


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_matches_spec_on_edge_cases_with_aggressive_salting(
    name, spark, messy_dir, monkeypatch
):
    settings = {
        "_SAMPLED_SHARE": 0.5,
        "_MIN_HOT_ROWS": 1,
        "_ROWS_PER_LANE": 1,
        "_SLOT_ID_BITS": 1,
    }
    for setting, value in settings.items():
        monkeypatch.setattr(skew, setting, value)
    assert_same_rows(JOBS[name](spark, messy_dir), get_expected_result(name, messy_dir))
