"""Streaming metrics are independent of batch boundaries, arrival order, restarts and retries."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests import plant
from tests.compare import assert_rows_equal
from tests.plant import ATTACK_RECORD, NORMAL_RECORD, timestamp_at, payload
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import MESSAGES
from weirwatch.stores.live_table import MergeOnReadTable
from weirwatch.streaming import monitors
from weirwatch.streaming.job import STREAM_SETTINGS
from weirwatch.streaming.sources import FolderSource, append_messages

METRIC_FACTORIES = {
    "rate series": lambda models: monitors.rate_series(models["forest"]),
    "confusion": lambda models: monitors.live_confusion(models["forest"]),
    "shadow": lambda models: monitors.shadow_quality(
        models["forest"], models["network"]
    ),
    "scaler": lambda models: monitors.running_scaler(),
    "status": lambda models: monitors.scenario_status(models["forest"]),
    "episodes": lambda models: monitors.alert_episodes(models["forest"]),
}


class FailBeforeCommitMonitor(monitors.Monitor):
    def _store(self, batch_df, batch_id):
        super()._store(batch_df, batch_id)
        raise OSError("made-up outage")


def create_monitor(base_dir, metric, monitor_cls=monitors.Monitor):
    return monitor_cls(
        source=FolderSource(str(base_dir / "topic")),
        figures=metric,
        location=str(base_dir / "table"),
        checkpoint=str(base_dir / "checkpoint"),
    )


@pytest.mark.parametrize("name", METRIC_FACTORIES)
def test_out_of_order_stream_with_retry_matches_batch_result(
    spark, models, awkward_dir, tmp_path, name
):
    metric = METRIC_FACTORIES[name](models)
    messages_df = MESSAGES.read(spark, awkward_dir)
    monitor = create_monitor(tmp_path, metric)
    failing_monitor = create_monitor(tmp_path, metric, FailBeforeCommitMonitor)
    batch_col = pmod(F.hash("msg_offset"), lit(3))
    for batch_id in range(3):
        append_messages(
            messages_df.filter(batch_col == batch_id).coalesce(2), monitor.source.path
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                failing_monitor.run(spark, drain=True)
            delivered_df = messages_df.filter(batch_col <= batch_id)
            assert_rows_equal(
                monitor.read(spark), metric.present(metric.aggregate(delivered_df))
            )
        else:
            monitor.run(spark, drain=True)
    batch_dirs = sorted(path.name for path in tmp_path.glob("table/*/batch=*"))
    assert batch_dirs == ["batch=0", "batch=1", "batch=2"]
    assert_rows_equal(
        monitor.read(spark), metric.present(metric.aggregate(messages_df))
    )


def test_late_alert_merges_two_episodes(spark, models, tmp_path):
    monitor = create_monitor(tmp_path, monitors.alert_episodes(models["forest"]))

    def process_batch(records, times):
        messages_df = plant.messages(
            spark, list(map(payload, records)), first_offset=len(times), times=times
        )
        append_messages(messages_df, monitor.source.path)
        monitor.run(spark, drain=True)
        return monitor.read(spark).select("first_alert_at", "last_alert_at", "alerts")

    actual_df = process_batch(
        [ATTACK_RECORD, ATTACK_RECORD, NORMAL_RECORD, ATTACK_RECORD],
        [1, 6, 8, 11.000001],
    )
    assert_rows_equal(
        actual_df,
        [
            (timestamp_at(1), timestamp_at(6), 2),
            (timestamp_at(11.000001), timestamp_at(11.000001), 1),
        ],
    )
    assert_rows_equal(
        process_batch([ATTACK_RECORD], [7]),
        [(timestamp_at(1), timestamp_at(11.000001), 4)],
    )


def test_episodes_span_day_boundaries(spark, models):
    # Alerts an hour apart for two days, then two on either side of a later midnight.
    hours = [*range(50), 69.4, 69.6, 72]
    alerts_df = plant.messages(
        spark, [payload(ATTACK_RECORD)] * len(hours), times=[h * 3600 for h in hours]
    )
    metric = monitors.alert_episodes(models["forest"], gap_seconds=3700)
    actual_df = metric.present(metric.aggregate(alerts_df)).select(
        "first_alert_at", "alerts"
    )
    assert_rows_equal(
        actual_df,
        [
            (timestamp_at(0), 50),
            (timestamp_at(69.4 * 3600), 2),
            (timestamp_at(72 * 3600), 1),
        ],
    )


def test_watermark_evicts_old_window_state_and_preserves_results(
    spark, models, tmp_path
):
    monitor = create_monitor(
        tmp_path, monitors.rate_series(models["forest"], max_lateness="1 minute")
    )
    for batch_index, times in enumerate([[1, 1000], [1001], [2, 990]]):
        messages_df = plant.messages(
            spark, [payload(NORMAL_RECORD)] * len(times), 10 * batch_index, times
        )
        append_messages(messages_df.coalesce(1), monitor.source.path)
        query = monitor.start(spark, drain=True)
        query.awaitTermination()
    actual_df = monitor.read(spark).select("window_start", "total_rows")
    assert_rows_equal(
        actual_df,
        [(timestamp_at(0), 1), (timestamp_at(990), 1), (timestamp_at(1000), 2)],
    )
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 2
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


def test_merge_on_read_table_reads_from_latest_snapshot(spark, tmp_path):
    table = MergeOnReadTable(str(tmp_path), ("key",), snapshot_every=3)
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {1: None}, {3: 1}, {2: 2}, {3: None, 4: 1}]
    ):
        changes_df = create_small_dataframe(
            spark, changes.items(), "key int, value int"
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        expected |= changes
        assert_rows_equal(table.read(spark, changes_df.schema), expected.items())
    batch_dirs = {
        file.split("/")[-2]
        for file in table.read(spark, changes_df.schema).inputFiles()
    }
    assert batch_dirs == {"batch=3", "batch=4"}

    # Simulate a crash just before the rename that commits the next snapshot.
    (tmp_path / "since=6").mkdir()
    assert_rows_equal(table.read(spark, changes_df.schema), expected.items())


def test_merge_on_read_table_deletes_only_its_own_stale_snapshots(spark, tmp_path):
    previous, current = (
        MergeOnReadTable(str(tmp_path), ("key",), snapshot_every=1) for _ in range(2)
    )
    for batch_id, table in enumerate([previous, current, current, current, current]):
        table.upsert(
            create_small_dataframe(spark, [(batch_id, 1)], "key int, value int"),
            batch_id,
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "since=0",
        "since=3",
        "since=4",
    ]
    assert current.read(spark, "key int, value int").count() == 5


def test_fail_on_data_loss_raises_on_offset_gap_before_writing_batch(spark, tmp_path):
    monitor = create_monitor(tmp_path, monitors.running_scaler())
    strict_monitor = replace(
        monitor, source=replace(monitor.source, fail_on_data_loss=True)
    )
    append_messages(
        plant.messages(spark, [payload(NORMAL_RECORD)], first_offset=2),
        strict_monitor.source.path,
    )
    with pytest.raises(StreamingQueryException, match="lacks 2 offsets"):
        strict_monitor.run(spark, drain=True)
    assert not strict_monitor.table.exists(spark)
