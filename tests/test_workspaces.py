"""Rerunning a query in the same workspace resumes from its persisted state."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from weirwatch.models.scaler import Scaler
from weirwatch.models.store import load_scaler
from weirwatch.plans import (
    catalog,
    datasets,
    logs,
    messages,
    readings,
    scoring,
    sql,
    streams,
)
from weirwatch.record import MESSAGE_KEY
from weirwatch.sources.metric_log import MetricLog
from weirwatch.sources.small import read_report
from weirwatch.sources.tables import MESSAGES
from weirwatch.sources.versions import get_current_path
from weirwatch.streaming.sources import append_messages


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")


@pytest.fixture
def growing(spark, awkward_dir, tmp_path):
    """Yield the same data directory twice: first with half of the messages, then with all."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for table_path in Path(awkward_dir).iterdir():
        if table_path.stem != MESSAGES.name:
            (data_dir / table_path.name).symlink_to(table_path)

    def append_in_stages():
        for offset_filter in ("msg_offset < 30", "msg_offset >= 30"):
            append_messages(
                MESSAGES.read(spark, awkward_dir).filter(offset_filter),
                MESSAGES.path(data_dir),
            )
            yield str(data_dir)

    return append_in_stages()


@pytest.mark.parametrize("name", ["stream_detect_forest", "stream_alert_episodes"])
def test_resumed_stream_matches_batch_result(spark, growing, workspace, name):
    for data_dir in growing:
        actual_df = catalog.discover_queries()[name](spark, data_dir, workspace)
        assert_rows_equal(actual_df, run_sql(sql.load_statements()[name], data_dir))
    commits = sorted(
        path.name for path in Path(workspace).glob("checkpoint/commits/[0-9]*")
    )
    assert commits == ["0", "1"]


def test_serving_resumes_without_retraining_or_reprocessing(spark, growing, workspace):
    for data_dir in growing:
        predictions_df = streams.train_then_serve(spark, data_dir, workspace)
    messages_df = MESSAGES.read(spark, data_dir)
    assert_rows_equal(
        predictions_df.select(*MESSAGE_KEY), messages_df.select(*MESSAGE_KEY)
    )
    assert len(list(Path(workspace).glob("model/*"))) == 1
    metrics_df = MetricLog(f"{workspace}/metrics.csv").read(spark)
    assert_rows_equal(
        metrics_df.agg(count("*"), F.sum("total_rows")), [(2, messages_df.count())]
    )


@pytest.mark.parametrize("merge", [logs.batch_log_upsert, messages.rescore_upsert])
def test_upsert_is_idempotent(spark, small_dir, workspace, merge):
    first_df, second_df = (merge(spark, small_dir, workspace) for _ in range(2))
    is_inserted = "action = 'inserted'"
    assert (
        first_df.filter(is_inserted).count()
        > second_df.filter(is_inserted).count()
        == 0
    )
    assert_rows_equal(
        second_df.drop("action", "old_prediction"),
        first_df.drop("action", "old_prediction"),
    )


def test_csv_load_is_idempotent(spark, awkward_dir, workspace):
    initial_rows = collect_sorted_rows(
        datasets.csv_load_validated(spark, awkward_dir, workspace)
    )
    assert_rows_equal(
        datasets.csv_load_validated(spark, awkward_dir, workspace), initial_rows
    )


def test_rerun_on_new_data_overwrites_report(spark, awkward_dir, small_dir, workspace):
    for data_dir in (awkward_dir, small_dir):
        report_df = scoring.classification_report(spark, data_dir, workspace)
        assert_rows_equal(read_report(spark, workspace, "metrics"), report_df)


def test_refit_overwrites_saved_scaler(spark, awkward_dir, small_dir, workspace):
    for data_dir in (awkward_dir, small_dir):
        scaler = Scaler.from_statistics(readings.fit_scaler(spark, data_dir, workspace))
        assert load_scaler(spark, workspace) == scaler


def test_written_payloads_match_returned_payloads(spark, awkward_dir, workspace):
    encoded_df = readings.encode_readings_json(spark, awkward_dir, workspace)
    written_df = spark.read.text(get_current_path(spark, workspace)).toDF("payload")
    assert_rows_equal(written_df, encoded_df.select("payload"))
