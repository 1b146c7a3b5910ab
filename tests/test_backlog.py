"""Test that per-batch processing cost does not grow with the size of the backlog."""

from unittest.mock import Mock, create_autospec

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc

from tests import plant
from tests.compare import assert_rows_equal
from weirwatch.operators import lookup
from weirwatch.plans import streams
from weirwatch.sources.metric_log import MetricLog
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import MESSAGES, RUNS
from weirwatch.streaming import backlog, routing, sources
from weirwatch.streaming.sinks import FolderSink


def test_start_offset_join_count_is_independent_of_batch_count(
    spark, models, tmp_path, monkeypatch
):
    payload = plant.payload(plant.NORMAL_RECORD)
    message_rows = [
        (run_id, 0, n, plant.timestamp_at(n), payload)
        for run_id in (1, 2, 3)
        for n in range(150)
    ]
    data_dir = str(tmp_path)
    for table, rows in {
        MESSAGES: message_rows,
        RUNS: [(1, plant.timestamp_at(63)), (3, plant.timestamp_at(1))],
    }.items():
        create_small_dataframe(spark, rows, table.schema).coalesce(1).write.parquet(
            table.path(data_dir)
        )
    transform = routing.by_verdict(models["logistic"])
    join_counts = {}
    for max_messages in (450, 75):
        attach_spy = Mock(wraps=lookup.attach)
        monkeypatch.setattr(sources, "attach", attach_spy)
        source_options = {
            "start": "latest",
            "runs": RUNS.read(spark, data_dir),
            "max_messages": max_messages,
        }
        streams._run_detector(
            spark, data_dir, f"{tmp_path}/{max_messages}", transform, **source_options
        )
        join_counts[max_messages] = attach_spy.call_count
        assert_rows_equal(
            FolderSink(f"{tmp_path}/{max_messages}/records")
            .read(spark)
            .select("run_id", "msg_offset"),
            [(1, n) for n in range(63, 150)] + [(3, n) for n in range(1, 150)],
        )
    metrics_df = MetricLog(f"{tmp_path}/75/metrics.csv").read(spark)
    assert_rows_equal(
        metrics_df.select("batch_id", "total_rows"),
        [*enumerate([12, 75, 0, 0, 74, 75])],
    )
    assert join_counts[75] == join_counts[450]


def test_filtered_rows_are_written_once_and_rebatched_deterministically_without_shuffle(
    spark, tmp_path, monkeypatch, plan_of
):
    write_spy = create_autospec(
        DataFrameWriter.parquet, side_effect=DataFrameWriter.parquet
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(backlog, "ROWS_PER_TASK", 7)
    source = sources.FolderSource(f"{tmp_path}/topic", max_messages=50)
    attempts = []
    for sort_order in (asc("id"), desc("id")):
        filtered_df, ids_by_batch = (
            spark.range(0, 150, numPartitions=2).sortWithinPartitions(sort_order),
            {},
        )
        for batch in source.recut(filtered_df, ["id"], f"{tmp_path}/checkpoint", 0):
            assert "Exchange" not in plan_of(batch.rows)
            ids_by_batch[batch.batch_id] = sorted(
                row.id for row in batch.rows.collect()
            )
        attempts.append(ids_by_batch)
        assert write_spy.call_count == len(attempts)
    assert attempts[0] == attempts[1]
    assert {batch_id: len(ids) for batch_id, ids in ids_by_batch.items()} == {
        0: 50,
        1: 50,
        2: 50,
    }
    assert sorted(sum(ids_by_batch.values(), [])) == list(range(150))


def test_batch_broadcasts_only_matching_lookup_rows(spark, monkeypatch):
    broadcast_spy = Mock(wraps=broadcast)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    lookup_df = spark.range(100_000).selectExpr("id", "-id AS found")
    joined_df = lookup.attach(spark.range(3), lookup_df, ["id"], "left", few_keys=True)
    assert_rows_equal(joined_df, [(0, 0), (1, -1), (2, -2)])
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [3]
