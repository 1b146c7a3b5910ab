"""Hand-computed edge cases for each analysis: ties, boundary values and nulls."""

import math

import pytest

from tests import plant
from tests.compare import assert_rows_equal
from tests.plant import NORMAL_RECORD, timestamp_at
from weirwatch.models.logistic import LogisticModel
from weirwatch.operators import batches, quality, resources, what_if
from weirwatch.plans import logs
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import BATCH_LOGS, RESOURCE_SAMPLES, RUNS

MB = 1 << 20
# Predicts an attack if the last feature, chlorine, is above 1.
CHLORINE_MODEL = LogisticModel(-1.0, (0.0,) * 15 + (1.0,))


def create_scored_df(spark, *cases):
    """Create a scored DataFrame for model 'm' from (label, probability) pairs."""
    rows = [("m", *case) for case in cases]
    return create_small_dataframe(
        spark, rows, "model_name string, label double, probability double"
    )


def create_chlorine_readings_df(spark, *cases):
    """Create a readings DataFrame from (label, chlorine) pairs."""
    return plant.create_readings_df(
        spark,
        [
            NORMAL_RECORD | {"label": label, "dam_chlor_raw": chlorine}
            for label, chlorine in cases
        ],
    )


def log_row(batch_id, latency_ms, rows=10, run_id=1, second=0, normal=None):
    return (
        run_id,
        batch_id,
        timestamp_at(second),
        rows,
        rows if normal is None else normal,
        0,
        latency_ms,
    )


def test_auc_gives_half_credit_for_ties_after_rounding(spark):
    scored_df = create_scored_df(
        spark, (1, 0.9), (1, 0.5000004), (0, 0.5), (0, 0.1), (0, 0.95), (1, None)
    )
    # The attack at 0.9 outranks two normal readings; the other outranks one and ties with one.
    expected = [("m", 2, 3, 1, 3.5 / 6), ("unused", 0, 0, 0, None)]
    assert_rows_equal(quality.roc_auc(scored_df, ["m", "unused"]), expected)


def test_threshold_is_inclusive_and_null_probability_never_alerts(spark):
    scored_df = create_scored_df(spark, (1, 0.5), (0, 0.5), (0, 0.49), (1, None))
    expected = [("m", 45, 1, 2, 1, 1 / 3, 0.5), ("m", 50, 1, 1, 1, 0.5, 0.5)]
    no_alerts_row = ("m", 55, 0, 0, 2, None, 0.0)
    assert_rows_equal(
        quality.sweep_thresholds(scored_df, ["m"], [45, 50, 55]),
        [*expected, no_alerts_row],
    )


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(spark):
    scored_df = create_scored_df(
        spark, (0, 0.0), (1, 0.09), (1, 0.1), (0, 0.9), (1, 1.0), (1, None)
    )
    expected = [("m", 0, 2, 0.045, 0.5), ("m", 1, 1, 0.1, 1.0), ("m", 9, 2, 0.95, 0.5)]
    assert_rows_equal(quality.compute_calibration(scored_df), expected)


def test_detection_delay_ignores_unlabelled_readings(spark):
    cases = (1, 0), (None, 2), (1, 0), (1, 2), (0, 2), (1, 0), (0, 0), (1, 2)
    actual_df = quality.compute_detection_delays(
        create_chlorine_readings_df(spark, *cases), CHLORINE_MODEL
    )
    assert_rows_equal(actual_df, [(0, 3, 3, 1, 2), (5, 5, 1, 0, None), (7, 7, 1, 1, 0)])


def test_any_sensor_outage_suppresses_logistic_model_alerts(spark):
    readings_df = create_chlorine_readings_df(
        spark, (1, 2), (1, 2), (0, 2), (0, 0), (None, 2)
    )
    actual_df = what_if.compute_outage_impact(readings_df, {"m": CHLORINE_MODEL})
    assert_rows_equal(actual_df.drop("feature"), [("m", 0, 3, 0.75, 0.5)] * 16)


def test_overrun_streak_ends_at_on_time_batch_but_not_missing_batch(spark):
    rows = [
        log_row(1, 5001),
        log_row(3, 6000, rows=0),
        log_row(4, 5000),
        log_row(5, 7000),
    ]
    retry_rows = [
        log_row(6, 100, second=0),
        log_row(6, 5500, second=1),
        log_row(6, None, second=2),
    ]
    actual_df = batches.find_overrun_streaks(
        create_small_dataframe(spark, rows + retry_rows, BATCH_LOGS.schema)
    )
    assert_rows_equal(actual_df, [(1, 1, 3, 2, 10, 1001), (1, 5, 6, 2, 20, 2500)])


def test_audit_distinguishes_duplicates_from_retries(spark):
    duplicate_rows = [log_row(1, 50)] * 2
    incomplete_rows = [log_row(2, None)] * 2
    retry_rows = [log_row(5, 50, normal=9), log_row(5, 50, second=1)]
    rows = [*duplicate_rows, *incomplete_rows, *retry_rows, log_row(6, 50, normal=9)]
    actual_df = batches.audit_batch_logs(
        create_small_dataframe(spark, rows, BATCH_LOGS.schema)
    )
    assert_rows_equal(actual_df, [(1, 7, 2, 4, 2, 1, 1, 1)])


def test_latency_cost_fit_requires_two_batch_sizes_and_positive_slope(
    spark, small_dir, tmp_path
):
    def run_row(run_id, model_name, cores=4):
        return run_id, plant.START, model_name, None, None, None, None, None, cores

    positive_slope = [
        log_row(1, 600, 100),
        log_row(2, 800, 300),
        log_row(3, 0, 500),
        log_row(4, 99, 0),
    ]
    negative_slope = [log_row(1, 800, 100, run_id=2), log_row(2, 600, 300, run_id=2)]
    constant_size = [
        log_row(n, 500 + n, run_id=run_id) for n in (1, 2) for run_id in (3, 4)
    ]
    runs = [
        run_row(1, " Forest "),
        run_row(2, "boosted"),
        run_row(3, "network"),
        run_row(4, "network", cores=0),
    ]
    tables = {BATCH_LOGS: positive_slope + negative_slope + constant_size, RUNS: runs}
    assert_rows_equal(
        logs.latency_cost_fit(
            spark, plant.write_tables(spark, tmp_path, small_dir, tables)
        ),
        [
            ("forest", 4, 2, 500.0, 1.0, 900.0),
            ("boosted", 4, 2, 900.0, -1.0, None),
            ("network", 4, 2, None, None, None),
        ],
    )


def test_memory_growth_deduplicates_samples_and_requires_two_timestamps(spark):
    samples = [(1, 0, 100), (1, 30, 104), (1, 30, 104), (1, 30, 108), (1, 99, None)]
    samples += [(2, 0, 50), (2, 60, 50), (3, 5, 10), (3, 5, 20)]
    rows = [
        (run_id, timestamp_at(second), 1.0, mb and mb * MB)
        for run_id, second, mb in samples
    ]
    actual_df = resources.compute_memory_growth(
        create_small_dataframe(spark, rows, RESOURCE_SAMPLES.schema)
    )
    assert_rows_equal(
        actual_df, [(1, 3, 0.5, 12.0), (2, 2, 1.0, 0.0), (3, 2, 0.0, None)]
    )


def test_run_summary_matches_known_load_test_metrics(spark):
    # Row counts and latencies of the 22 non-empty batches in a 50,000-message load test.
    row_counts = [919, 2273, 2375, 2540, 2462, 2566, 2586, 2680, 2689, 2474, 2551]
    row_counts += [2411, 2374, 2153, 2162, 2190, 2363, 2131, 2065, 2239, 2292, 1505]
    latencies = [1856, 914, 806, 735, 683, 602, 628, 775, 659, 543, 682]
    latencies += [594, 1257, 877, 952, 811, 973, 1182, 957, 863, 931, 1294]
    rows = [log_row(0, 544, rows=0), *map(log_row, range(1, 23), latencies, row_counts)]
    non_empty_df = batches.get_non_empty_batches(
        create_small_dataframe(spark, rows, BATCH_LOGS.schema)
    )
    summary = batches.summarize_runs(non_empty_df).first()
    assert (summary.batches, summary.total_rows, summary.median_latency_ms) == (
        22,
        50_000,
        837,
    )
    assert summary.mean_latency_ms == pytest.approx(889.73, abs=0.005)
    assert summary.mean_rows_per_s == pytest.approx(2872.14, abs=0.005)
