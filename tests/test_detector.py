"""Tests for the detector's exactly-once delivery across restarts and failures."""

import hashlib
import json
import os
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.plant import ATTACK_RECORD, NORMAL_RECORD, payload
from weirwatch.operators import lookup
from weirwatch.operators.messages import decode
from weirwatch.plans import streams
from weirwatch.record import DECLARED_FIELDS, MESSAGE_KEY
from weirwatch.sources.metric_log import HEADER, MetricLog
from weirwatch.sources.tables import MESSAGES, RUNS
from weirwatch.streaming import delivery, routing, saturation
from weirwatch.streaming.backlog import (
    Backlog,
    count_rows_per_file,
    select_file_metadata,
)
from weirwatch.streaming.detector import Detector
from weirwatch.streaming.sinks import FolderSink
from weirwatch.streaming.sources import FolderSource, append_messages

SAMPLE_PAYLOADS = [
    payload(NORMAL_RECORD),
    payload(ATTACK_RECORD),
    payload(NORMAL_RECORD),
]


class PartiallyFailingSink(FolderSink):
    def deliver(self, files, staged, target):
        super().deliver(files, staged, target)
        raise OSError("made-up outage")


class FailAfterWriteLog(MetricLog):
    def append(self, *entry):
        super().append(*entry)
        raise OSError("made-up outage")


@pytest.fixture
def detector(models, tmp_path):
    (tmp_path / "topic").mkdir()
    return Detector(
        source=FolderSource(str(tmp_path / "topic")),
        routing=routing.by_verdict(models["forest"]),
        sink=FolderSink(str(tmp_path / "records")),
        metric_log=MetricLog(str(tmp_path / "metrics.csv")),
        checkpoint=str(tmp_path / "checkpoint"),
    )


def send(spark, detector, payloads, first_offset=0):
    append_messages(
        plant.messages(spark, payloads, first_offset).coalesce(1), detector.source.path
    )


def offsets(spark, detector) -> list[int]:
    return sorted(row.msg_offset for row in detector.sink.read(spark).collect())


def read_batch_log(spark, detector) -> list[tuple]:
    batches_df = detector.metric_log.read(spark)
    return collect_sorted_rows(
        batches_df.select("batch_id", "total_rows", "normal_rows", "anomaly_rows")
    )


def test_writes_json_lines_partitioned_by_route(spark, detector, tmp_path):
    send(spark, detector, SAMPLE_PAYLOADS)
    detector.run(spark, drain=True)
    (file,) = tmp_path.glob("records/route=anomaly/batch=0/part-*")
    record = json.loads(file.read_text())
    assert list(record) == [*MESSAGE_KEY, *DECLARED_FIELDS, "probability", "prediction"]
    assert (record["msg_offset"], record["Dam_Chlor_Raw"], record["prediction"]) == (
        1,
        2.5,
        1.0,
    )
    assert sorted(path.name for path in tmp_path.glob("records/*")) == [
        "route=anomaly",
        "route=normal",
    ]


def test_restart_resumes_from_checkpoint(spark, detector, tmp_path):
    for first_offset in (0, 3):
        send(spark, detector, SAMPLE_PAYLOADS, first_offset)
        detector.run(spark, drain=True)
    detector.run(spark, drain=True)
    delivered_df = delivery.summarize_delivered_offsets(detector.sink.read(spark))
    assert_rows_equal(
        delivered_df, [(1, 0, "normal", 4, 4, 0, 5), (1, 0, "anomaly", 2, 2, 1, 4)]
    )
    assert read_batch_log(spark, detector) == [(0, 3, 2, 1), (1, 3, 2, 1)]
    header, *entries = (tmp_path / "metrics.csv").read_text().splitlines()
    assert (header, len(entries)) == (HEADER, 2)


@pytest.mark.parametrize("part", ["sink", "metric_log"])
def test_failed_batch_is_not_committed_and_retry_is_idempotent(
    spark, detector, tmp_path, part
):
    failing_components = {
        "sink": PartiallyFailingSink(detector.sink.path),
        "metric_log": FailAfterWriteLog(detector.metric_log.file),
    }
    send(spark, detector, SAMPLE_PAYLOADS)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(detector, **{part: failing_components[part]}).run(spark, drain=True)
    assert offsets(spark, detector)
    assert not (tmp_path / "checkpoint/commits/0").exists()

    send(spark, detector, SAMPLE_PAYLOADS, first_offset=3)
    detector.run(spark, drain=True)
    totals_df = delivery.compute_route_totals(
        detector.sink.read(spark), detector.metric_log.read(spark)
    )
    assert_rows_equal(totals_df, [("normal", 4, 4, 4), ("anomaly", 2, 2, 2)])
    assert read_batch_log(spark, detector) == [(0, 3, 2, 1), (1, 3, 2, 1)]


def test_live_detector_runs_until_stopped_and_logs_empty_batches(spark, detector):
    query = replace(detector, trigger_seconds=0.2).start(spark)
    try:
        for payloads in ([], SAMPLE_PAYLOADS):
            send(spark, detector, payloads)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    empty_batch, data_batch = (
        detector.metric_log.read(spark).orderBy("batch_id").collect()
    )
    assert (
        empty_batch.total_rows,
        empty_batch.input_rows_per_s,
        empty_batch.processed_rows_per_s,
    ) == (0, 0.0, 0.0)
    assert (data_batch.total_rows, data_batch.input_rows_per_s) == (3, 15.0)
    assert data_batch.processed_rows_per_s == pytest.approx(
        3000 / data_batch.latency_ms, abs=0.0051
    )


def test_reads_backfilled_file_with_old_modification_time(spark, detector, tmp_path):
    send(spark, detector, SAMPLE_PAYLOADS)
    detector.run(spark, drain=True)
    existing_files = set(tmp_path.glob("topic/part-*"))
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=3)
    (backfilled_file,) = set(tmp_path.glob("topic/part-*")) - existing_files
    os.utime(backfilled_file, (10**9, 10**9))
    detector.run(spark, drain=True)
    assert offsets(spark, detector) == list(range(6))


def test_rejects_sink_reuse_with_new_checkpoint(spark, detector, tmp_path):
    send(spark, detector, SAMPLE_PAYLOADS)
    detector.run(spark, drain=True)
    with pytest.raises(ValueError, match="choose a new output"):
        replace(detector, checkpoint=str(tmp_path / "other")).run(spark, drain=True)


def test_batch_size_limit_applies_on_first_start_restart_and_live_stream(
    spark, detector, tmp_path
):
    capped_detector = replace(
        detector, source=replace(detector.source, max_messages=5), trigger_seconds=0.2
    )
    for payloads, first_offset in ((SAMPLE_PAYLOADS * 4, 0), (SAMPLE_PAYLOADS * 2, 12)):
        send(spark, capped_detector, payloads, first_offset)
        capped_detector.run(spark, drain=True)
    query = capped_detector.start(spark)
    try:
        send(spark, capped_detector, SAMPLE_PAYLOADS * 3, first_offset=18)
        query.processAllAvailable()
    finally:
        query.stop()
    assert [batch[:2] for batch in read_batch_log(spark, capped_detector)] == [
        *enumerate([5, 5, 2, 5, 1, 5, 4])
    ]
    assert offsets(spark, capped_detector) == list(range(27))
    assert not list(tmp_path.glob("checkpoint/**/*.parquet"))


def test_small_files_are_combined_up_to_batch_size_limit(spark, detector, tmp_path):
    source = FolderSource(str(tmp_path / "a topic 100%"), max_messages=25)
    capped_detector = replace(detector, source=source)
    append_messages(
        plant.messages(spark, SAMPLE_PAYLOADS * 20).coalesce(1),
        source.path,
        file_messages=2,
    )
    capped_detector.run(spark, drain=True)
    assert [batch[1] for batch in read_batch_log(spark, capped_detector)] == [
        25,
        25,
        10,
    ]
    assert offsets(spark, capped_detector) == list(range(60))


def test_only_files_exceeding_batch_size_limit_are_copied(spark, detector, tmp_path):
    send(spark, detector, SAMPLE_PAYLOADS)
    send(spark, detector, SAMPLE_PAYLOADS * 3, first_offset=3)
    files = count_rows_per_file(select_file_metadata(detector.source.held(spark)))
    split_backlog = Backlog(spark, MESSAGES.schema, files).in_files_of(
        4, str(tmp_path / "cut")
    )
    assert split_backlog.files[0] == files[0]
    assert spark.read.parquet(str(tmp_path / "cut")).count() == 9
    assert_rows_equal(
        split_backlog.read(10, 38).select("msg_offset"),
        [(n % 12,) for n in range(10, 38)],
    )


@pytest.mark.parametrize("make_step", [routing.by_verdict, routing.first_copies])
def test_backlog_resumes_with_same_batches_after_failure(
    spark, detector, models, make_step
):
    class FailOnThirdBatchSink(FolderSink):
        def deliver(self, files, staged, target):
            super().deliver(files, staged, target)
            if target.endswith("batch=2"):
                raise OSError("made-up outage")

    capped_detector = replace(detector, source=replace(detector.source, max_messages=4))
    capped_detector = replace(capped_detector, routing=make_step(models["forest"]))
    send(
        spark,
        capped_detector,
        [body + b" " * spaces for spaces in range(5) for body in SAMPLE_PAYLOADS[:2]]
        * 2,
    )
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(
            capped_detector, sink=FailOnThirdBatchSink(capped_detector.sink.path)
        ).run(spark, drain=True)
    replace(capped_detector, source=detector.source).run(spark, drain=True)
    batch_sizes = [4] * 5 if make_step is routing.by_verdict else [4, 4, 2]
    assert [batch[:2] for batch in read_batch_log(spark, capped_detector)] == [
        *enumerate(batch_sizes)
    ]
    assert offsets(spark, capped_detector) == list(range(sum(batch_sizes)))


def test_start_at_latest_skips_backlog_only_on_first_start(spark, detector):
    latest_detector = replace(
        detector,
        source=replace(detector.source, start="latest", fail_on_data_loss=True),
    )
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=10)
    latest_detector.run(spark, drain=True)
    assert offsets(spark, detector) == []
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=13)
    latest_detector.run(spark, drain=True)
    assert offsets(spark, detector) == [13, 14, 15]


def test_checkpoint_overrides_changed_start_position(spark, detector):
    send(spark, detector, SAMPLE_PAYLOADS)
    detector.run(spark, drain=True)
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=3)
    replace(detector, source=replace(detector.source, start="latest")).run(
        spark, drain=True
    )
    assert offsets(spark, detector) == list(range(6))


def test_missing_offsets_raise_only_with_fail_on_data_loss(spark, detector):
    send(spark, detector, SAMPLE_PAYLOADS)
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=5)
    strict_detector = replace(
        detector, source=replace(detector.source, fail_on_data_loss=True)
    )
    with pytest.raises(
        StreamingQueryException, match="DataLossError: .* lacks 2 offsets"
    ):
        strict_detector.run(spark, drain=True)
    detector.run(spark, drain=True)
    assert offsets(spark, detector) == [0, 1, 2, 5, 6, 7]


def test_fail_on_data_loss_detects_live_offset_gap_but_ignores_retention(
    spark, detector, tmp_path
):
    source = replace(detector.source, fail_on_data_loss=True)
    strict_detector = replace(detector, source=source, trigger_seconds=0.2)
    send(spark, strict_detector, SAMPLE_PAYLOADS)
    strict_detector.run(spark, drain=True)
    for consumed_file in tmp_path.glob("topic/part-*"):
        consumed_file.unlink()
    query = strict_detector.start(spark)
    try:
        send(spark, strict_detector, SAMPLE_PAYLOADS, first_offset=3)
        query.processAllAvailable()
        send(spark, strict_detector, SAMPLE_PAYLOADS, first_offset=10)
        with pytest.raises(StreamingQueryException, match="lacks 4 offsets"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert offsets(spark, strict_detector) == list(range(6))
    assert not (tmp_path / "checkpoint/commits/2").exists()


def test_deleted_unread_file_raises_unless_skip_missing_files_is_set(
    spark, detector, tmp_path
):
    def failing_step(messages_df):
        raise OSError("made-up outage")

    send(spark, detector, SAMPLE_PAYLOADS)
    (unread_file,) = tmp_path.glob("topic/part-*")
    send(spark, detector, SAMPLE_PAYLOADS, first_offset=3)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(detector, routing=failing_step).run(spark, drain=True)
    unread_file.unlink()
    with pytest.raises(StreamingQueryException, match=unread_file.name):
        detector.run(spark, drain=True)
    tolerant_detector = replace(
        detector, source=replace(detector.source, skip_missing_files=True)
    )
    tolerant_detector.run(spark, drain=True)
    assert offsets(spark, detector) == [3, 4, 5]


@pytest.mark.parametrize(
    "query", [streams.stream_model_per_run, streams.stream_start_at_latest]
)
def test_skewed_run_is_scored_across_tasks_without_broadcast(
    spark, small_dir, tmp_path, monkeypatch, settings, query
):
    monkeypatch.setattr(lookup, "size_in_bytes", lambda df: 2**40)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    message_rows = [
        (1, 0, offset, plant.timestamp_at(1), payload(NORMAL_RECORD))
        for offset in range(3_000)
    ]
    rows_by_table = {MESSAGES: message_rows, RUNS: [(1, plant.START, "forest")]}
    data_dir = plant.write_tables(spark, tmp_path, small_dir, rows_by_table)
    query(spark, data_dir, str(tmp_path / "job"))
    records_df = spark.read.text(str(tmp_path / "job/records"))
    rows_per_task = [
        row["count"]
        for row in records_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == len(message_rows)
    assert max(rows_per_task) < len(message_rows) / 3


def test_quarantine_preserves_raw_payloads(spark, detector, models):
    # Deliberately invalid payloads: non-UTF-8 bytes, truncated JSON and a missing sensor value.
    invalid_payloads = [
        None,
        b"",
        b"\x8f\xc0\xff",
        payload(NORMAL_RECORD)[:30],
        payload(ATTACK_RECORD, dam_level=None),
    ]
    detector = replace(detector, routing=routing.with_quarantine(models["forest"]))
    for first_offset, payloads in (
        (0, invalid_payloads),
        (5, [payload(ATTACK_RECORD, label="?")]),
    ):
        send(spark, detector, payloads, first_offset)
        detector.run(spark, drain=True)
    reasons = ["no_payload", "no_payload", "malformed", "malformed", "bad_feature"]
    expected = [
        ("quarantine", reason, body, None)
        for reason, body in zip(reasons, invalid_payloads)
    ]
    actual_df = detector.sink.read(spark).select(
        "route", "reason", "payload", "prediction"
    )
    assert_rows_equal(actual_df, [*expected, ("anomaly", None, None, 1.0)])


@pytest.mark.parametrize("make_step", [routing.by_verdict, routing.with_quarantine])
def test_custom_threshold_only_reroutes_records_with_probability(
    spark, awkward_dir, models, make_step
):
    step = make_step(models["network"])
    messages_df = MESSAGES.read(spark, awkward_dir)
    baseline_rows = collect_sorted_rows(
        step(messages_df).select(*MESSAGE_KEY, "probability", "route")
    )
    expected = [
        (
            *key,
            (
                route
                if probability is None
                else "anomaly" if probability >= 0.999 else "normal"
            ),
        )
        for *key, probability, route in baseline_rows
    ]
    assert [row[-1] for row in expected] != [row[-1] for row in baseline_rows]
    assert_rows_equal(
        routing.with_alarm_threshold(step, 0.999)(messages_df).select(
            *MESSAGE_KEY, "route"
        ),
        expected,
    )


def test_deduplicates_across_restarts(spark, detector, models):
    detector = replace(detector, routing=routing.first_copies(models["forest"]))
    for first_offset, payloads in (
        (0, SAMPLE_PAYLOADS),
        (3, [*SAMPLE_PAYLOADS, b"junk", payload(NORMAL_RECORD) + b" "]),
    ):
        send(spark, detector, payloads, first_offset)
        detector.run(spark, drain=True)
    assert offsets(spark, detector) == [0, 1, 7]


def test_deduplicates_payloads_per_run(spark, awkward_dir, models):
    well_formed_df = decode(MESSAGES.read(spark, awkward_dir)).filter("NOT malformed")
    scored_df = models["forest"].score(well_formed_df)
    all_rows = {
        (
            row.run_id,
            hashlib.sha256(row.payload).hexdigest(),
            row.prediction,
            row.partition_no,
            row.msg_offset,
        )
        for row in scored_df.collect()
    }
    deduplicated_rows = collect_sorted_rows(
        streams.stream_drop_repeats(spark, awkward_dir)
    )
    assert set(deduplicated_rows) <= all_rows
    assert sorted(row[:2] for row in deduplicated_rows) == sorted(
        {row[:2] for row in all_rows}
    )


def test_per_run_model_routing_matches_batch_result_after_stream_restart(
    spark, detector, models, awkward_dir
):
    step = routing.route_by_run_model(RUNS.read(spark, awkward_dir), models)
    messages_df = MESSAGES.read(spark, awkward_dir)
    for predicate in ("msg_offset < 30", "msg_offset >= 30"):
        append_messages(messages_df.filter(predicate), detector.source.path)
        replace(detector, routing=step).run(spark, drain=True)
    expected_df = step(messages_df)
    assert_rows_equal(
        detector.sink.read(spark).select(expected_df.columns), expected_df
    )


def test_metric_log_counts_all_archived_messages(spark, small_dir, models, tmp_path):
    routed_df = routing.by_verdict(models["forest"])(MESSAGES.read(spark, small_dir))
    counts = dict(collect_sorted_rows(routed_df.groupBy("route").count()))
    streams.stream_detect_forest(spark, small_dir, str(tmp_path))
    log = MetricLog(str(tmp_path / "metrics.csv")).read(spark).groupBy()
    expected = (sum(counts.values()), counts["normal"], counts["anomaly"])
    assert_rows_equal(log.sum("total_rows", "normal_rows", "anomaly_rows"), [expected])


def test_large_archive_replay_ramps_up_then_drains_at_peak_rate():
    ranges = []

    def run_batch(start, end):
        ranges.append((start, end))
        return end - start, 300 + (end - start) // 100

    steps = saturation.replay_steps(run_batch, archived=5_000_000, trigger_seconds=5)
    ramp_steps = [step for step in steps if step.phase == saturation.RAMP]
    assert len(ramp_steps) > 2
    assert all(
        previous.messages < current.messages
        for previous, current in pairwise(ramp_steps)
    )
    assert 4_000 <= ramp_steps[-1].latency_ms <= 5_000
    assert {step.messages for step in steps[len(ramp_steps) : -1]} == {
        ramp_steps[-1].messages
    }
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        5_000_000,
    ]


def test_small_archive_wraps_around_until_latency_nears_trigger_interval(
    spark, small_dir, models, tmp_path
):
    selected_models = {"logistic": models["logistic"]}
    steps_df = saturation.run_ramp_up(
        spark,
        MESSAGES.path(small_dir),
        selected_models,
        str(tmp_path),
        trigger_seconds=2,
    )
    steps = steps_df.collect()
    batch_sizes = [step.messages for step in steps]
    assert batch_sizes == sorted(batch_sizes)
    assert (
        batch_sizes[0]
        == 2 * saturation.INITIAL_ROWS_PER_SECOND
        > MESSAGES.read(spark, small_dir).count()
    )
    (peak,) = saturation.get_max_sustained_throughput(
        steps_df, trigger_seconds=2
    ).collect()
    assert peak.saturated
    assert peak.sustained_rows_per_s == max(
        step.messages / 2 for step in steps if step.latency_ms <= 2000
    )
