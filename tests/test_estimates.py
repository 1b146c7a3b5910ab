"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from tests.compare import collect_sorted_rows, run_sql
from weirwatch.plans import logs, messages, readings, sql
from weirwatch.record import FEATURES
from weirwatch.sources.tables import READINGS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values: np.ndarray, quantile: float, estimate: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_bin_edges(spark, data_dir):
    table = READINGS.read(spark, data_dir).toArrow()
    edges = readings.feature_bin_edges(spark, data_dir).collect()
    assert len(edges) == 31 * len(FEATURES)
    for feature, edge_no, count, edge in edges:
        values = table[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert count == len(values)
        assert_near_quantile(values, edge_no / 32, edge)


def test_latency_percentiles(spark, data_dir):
    statement = "-- uses: run_batches\nSELECT model_name, list(latency_ms) FROM run_batches GROUP BY 1"
    latencies = dict(
        collect_sorted_rows(run_sql(sql.expand_includes(statement), data_dir))
    )
    latencies.pop(None)
    actual = logs.latency_percentiles(spark, data_dir).collect()
    assert {row.model_name: row.batches for row in actual} == {
        k: len(v) for k, v in latencies.items()
    }
    for model_name, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert_near_quantile(np.array(latencies[model_name]), quantile, estimate)


def test_distinct_payloads(spark, data_dir):
    statement = (
        "SELECT sent_at::DATE, count(*), count(DISTINCT payload) "
        "FROM sensor_messages WHERE payload IS NOT NULL GROUP BY 1"
    )
    exact = collect_sorted_rows(run_sql(statement, data_dir))
    actual = collect_sorted_rows(messages.distinct_payloads_daily(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (*_, estimate), (*_, distinct_count) in zip(actual, exact):
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
