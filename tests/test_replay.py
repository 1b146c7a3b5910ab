"""Tests for cyclic replay and the load test built on it."""

import json
import time
from threading import Event

import pyarrow.parquet as pq
import pytest

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from weirwatch.operators import replay
from weirwatch.operators.messages import decode
from weirwatch.plans import datasets
from weirwatch.record import DECLARED_FIELDS
from weirwatch.sources.small import create_small_dataframe
from weirwatch.streaming.orderly_stop import simulate_graceful_shutdown
from weirwatch.streaming.producer import FolderTarget, run_load_test
from weirwatch.streaming.sources import FolderSource


@pytest.fixture
def dataset(tmp_path):
    lines = [
        plant.HEADER,
        *(plant.csv_line(plant.NORMAL_RECORD, dam_level=level) for level in (0, 1, 2)),
    ]
    (tmp_path / "data.csv").write_text("\n".join(lines))
    return str(tmp_path / "data.csv")


@pytest.mark.parametrize(
    ("size", "total", "producers"),
    [(4, 10, 1), (4, 4, 2), (4, 3, 1), (4, 0, 1), (0, 5, 1), (3, 7001, 2)],
)
def test_replay_cycles_through_rows_in_order(spark, size, total, producers):
    ids = [-7, 0, 5, 2**62][:size]
    numbered_df = replay.number_rows(
        create_small_dataframe(spark, zip(reversed(ids)), "id bigint"), "id"
    )
    expected = [
        (ids[seq % size], seq, producer, seq // size, seq * 1_000_000 // 300)
        for producer in range(1, producers + 1)
        for seq in range(total if size else 0)
    ]
    assert_rows_equal(
        replay.replay(numbered_df, size, total, producers, rate=300), expected
    )


def test_get_first_lines_can_stop_mid_file(spark):
    first_lines_df = replay.get_first_lines(
        plant.create_lines_df(spark, ["a", "b"], ["c", "d", "e"], ["f"]), 4
    )
    assert_rows_equal(first_lines_df.select("position", "line"), enumerate("abcd"))


@pytest.mark.parametrize("count", [0, 700, 9_000, 29_990])
def test_get_first_lines_numbers_skewed_file_across_tasks(spark, settings, count):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 5, id % 100) AS file_id", "xxhash64(id) AS line_no"
    )
    expected = [
        (*line, position)
        for position, line in enumerate(sorted(collect_sorted_rows(lines_df))[:count])
    ]
    assert_rows_equal(replay.get_first_lines(lines_df, count), expected)


def test_load_test_sends_every_record_in_file_order(spark, awkward_dir):
    records = sorted(datasets.csv_read_by_name(spark, awkward_dir).collect())
    messages = datasets.replay_load_test(spark, awkward_dir).toArrow().to_pylist()
    message_keys = {(message["producer_no"], message["seq"]) for message in messages}
    assert len(message_keys) == len(messages) == 200_000
    for message in messages:
        file_id, line_no, *values = records[message["seq"] % len(records)]
        assert (message["file_id"], message["line_no"]) == (file_id, line_no)
        assert message["due_us"] == message["seq"] * 200
        expected_values = [
            value if value is not None and abs(value) < plant.INF else None
            for value in values
        ]
        assert json.loads(message["payload"]) == dict(
            zip(DECLARED_FIELDS, expected_values)
        )


def test_folder_target_writes_decodable_messages(spark, dataset, tmp_path, caplog):
    with caplog.at_level("INFO", "weirwatch"):
        run_load_test(
            spark,
            dataset,
            FolderTarget(str(tmp_path / "topic"), run_id=9),
            total=5,
            wait=False,
        )
    decoded_df = decode(FolderSource(str(tmp_path / "topic")).held(spark))
    expected = [
        (9, partition, offset, float(offset % 3))
        for partition in (0, 1)
        for offset in range(5)
    ]
    assert_rows_equal(
        decoded_df.select("run_id", "partition_no", "msg_offset", "dam_level"), expected
    )
    assert caplog.messages == [
        "Producer 1 is back at the first record after 3 messages.",
        "Producer 2 is back at the first record after 3 messages.",
        "Producer 1 has sent 5 messages.",
        "Producer 2 has sent 5 messages.",
    ]


def test_repeated_load_test_resumes_offsets_per_run(spark, dataset, tmp_path):
    topic = str(tmp_path / "topic")
    for run_id in (9, 4, 9):
        target = FolderTarget.continuing(spark, topic, run_id)
        run_load_test(spark, dataset, target, producers=1, total=2, wait=False)
    offsets_df = FolderSource(topic).held(spark).select("run_id", "msg_offset")
    assert_rows_equal(offsets_df, [(4, 0), (4, 1), (9, 0), (9, 1), (9, 2), (9, 3)])


def test_rate_limited_load_test_sends_batches_on_schedule(spark, dataset):
    send_calls = []

    class RecordingTarget:
        def send(self, messages_df):
            now = time.time()
            rows = collect_sorted_rows(messages_df.select("seq", "sent_at"))
            scheduled_time = (rows[0][1] - plant.EPOCH).total_seconds()
            send_calls.append(([seq for seq, _ in rows], now >= scheduled_time - 0.05))

    run_load_test(spark, dataset, RecordingTarget(), producers=1, total=5, rate=2)
    assert send_calls == [([0, 1], True), ([2, 3], True), ([4], True)]


def test_stopped_load_test_reports_sent_count_and_writes_no_empty_files(
    spark, dataset, tmp_path, caplog
):
    stop_event, topic = Event(), tmp_path / "topic"

    class StopOnSecondSendTarget(FolderTarget):
        def send(self, messages_df):
            if topic.exists():
                stop_event.set()
            super().send(messages_df)

    with caplog.at_level("INFO", "weirwatch"):
        target = StopOnSecondSendTarget(str(topic))
        sent_df = run_load_test(
            spark, dataset, target, producers=1, total=90, rate=3, stop=stop_event
        )
    assert sent_df.count() == 6
    assert [pq.read_metadata(file).num_rows for file in topic.glob("part-*")] == [3, 3]
    assert caplog.messages == [
        "Producer 1 is back at the first record after 3 messages.",
        "Producer 1 was interrupted after sending 6 messages.",
    ]


def test_send_error_is_raised_after_producers_report_status(spark, dataset, tmp_path):
    topic, reports = tmp_path / "topic", []

    class FailOnSecondSendTarget(FolderTarget):
        def send(self, messages_df):
            if topic.exists():
                raise OSError("An outage, made up for the test.")
            super().send(messages_df)

    with pytest.raises(OSError, match="outage"):
        target = FailOnSecondSendTarget(str(topic))
        run_load_test(spark, dataset, target, total=9, rate=2, report=reports.append)
    assert reports == [(1, "failed", 2), (2, "failed", 2)]
    assert FolderSource(str(topic)).held(spark).count() == 4


def test_graceful_shutdown_delivers_all_reported_messages(spark, dataset, tmp_path):
    # Shutdown is requested after the first 1,000 messages. Message 1,399 is record 2, on line 3.
    summary_df = simulate_graceful_shutdown(
        spark, dataset, str(tmp_path / "topic"), rate=700
    )
    assert_rows_equal(
        summary_df,
        [(producer, "interrupted", 1400, 1, 1400, 3, 1, 3) for producer in (1, 2)],
    )


def test_full_plant_dataset_is_sent_before_shutdown(spark, medium_dir):
    record_keys = sorted(
        row[:2] for row in datasets.csv_read_by_name(spark, medium_dir).collect()
    )
    summaries = sorted(datasets.replay_orderly_stop(spark, medium_dir).collect())
    num_sent = summaries[0].sent
    num_records = len(record_keys)
    expected = (
        "interrupted",
        num_sent,
        num_sent // 1_000,
        num_sent,
        num_records,
        *record_keys[(num_sent - 1) % num_records],
    )
    assert summaries == [(1, *expected), (2, *expected)]
