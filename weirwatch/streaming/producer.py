"""Load test that replays CSV files as rate-limited JSON messages from parallel producers."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from threading import Event
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from weirwatch.functions.times import from_epoch_micros
from weirwatch.operators import datasets
from weirwatch.operators.messages import encode_portable_json
from weirwatch.operators.replay import (
    MESSAGES_PER_SECOND,
    PRODUCERS,
    get_first_lines,
    replay,
)
from weirwatch.record import LINE_KEY, DEFAULT_SENSORS
from weirwatch.session import truncate_lineage, scratch_tables
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.lines import read_lines
from weirwatch.streaming import progress
from weirwatch.streaming.sources import FolderSource, append_messages

MESSAGES_PER_PRODUCER = 100_000


class Target(Protocol):
    """A destination topic or directory that a detector can read as a stream."""

    def send(self, messages: DataFrame) -> None:
        """Send rows with `producer_no`, `seq`, `sent_at` and a binary `payload`."""


@dataclass(frozen=True)
class FolderTarget:
    """A target that writes messages to a directory, with one partition per producer."""

    path: str
    run_id: int = 0
    first_offset: int = 0

    @classmethod
    def continuing(
        cls, spark: SparkSession, path: str, run_id: int = 0
    ) -> "FolderTarget":
        """Create a target that resumes after the run's highest offset in `path`, like a topic."""
        if not HadoopFileSystem(spark).exists(path):
            return cls(path, run_id)
        existing_df = FolderSource(path).held(spark).filter(col("run_id") == run_id)
        return cls(
            path,
            run_id,
            existing_df.agg(zeroifnull(F.max("msg_offset") + 1)).first()[0],
        )

    def send(self, messages: DataFrame) -> None:
        key_cols = {
            "run_id": lit(self.run_id).cast("bigint"),
            "partition_no": col("producer_no").cast("bigint") - 1,
            "msg_offset": col("seq") + self.first_offset,
        }
        # Rebalance because Spark writes a file for the first partition even when it is empty.
        append_messages(messages.withColumns(key_cols).hint("rebalance"), self.path)


def run_load_test(
    spark: SparkSession,
    dataset: str,
    target: Target,
    producers: int = PRODUCERS,
    total: int = MESSAGES_PER_PRODUCER,
    rate: int = MESSAGES_PER_SECOND,
    wait: bool = True,
    own_columns: bool = False,
    stop: Event | None = None,
    report: Callable[[progress.ProgressEvent], None] = progress.log_report,
    with_origin: bool = False,
) -> DataFrame:
    """Send `total` dataset records per producer in file order, wrapping around at the end.

    With `wait`, messages are sent on schedule in one-second batches until `stop` is set. Otherwise
    they are all sent at once with their scheduled timestamps. With `own_columns`, payload keys come
    from the dataset's first header. `with_origin` adds `file_id` and `line_no` to each payload.
    Return the sent messages, each with its source line key.

    `report` is called for each producer every thousand messages, on each wraparound, and with the
    final status. Each send blocks until its messages are delivered and its writers are closed, so
    neither a stop nor an error leaves messages in flight. Errors are raised after the final status
    is reported. A failed send leaves no data in a directory but may leave partial data in a topic.
    """
    lines = read_lines(spark, dataset)
    sensors = datasets.infer_sensors(lines) if own_columns else DEFAULT_SENSORS
    replay_lines = get_first_lines(
        datasets.get_record_lines(lines, datasets.read_headers(lines, sensors)), total
    )
    records = datasets.bind_by_name(replay_lines, sensors).select(
        *LINE_KEY, "position", *sensors.fields
    )
    payloads = truncate_lineage(
        encode_portable_json(records, sensors, LINE_KEY if with_origin else ())
    )
    record_count = payloads.count()
    schedule_df = replay(payloads, record_count, total, producers, rate)
    schedule_df = schedule_df.select(
        "producer_no", "seq", *LINE_KEY, "due_us", "payload"
    )

    def emit_progress(count: int, event: str) -> None:
        for producer_no in range(1, producers + 1):
            report(progress.ProgressEvent(producer_no, event, count))

    if wait:
        sender = _send_rate_limited(schedule_df, target, total, rate, stop or Event())
    else:
        sender = _send_unthrottled(schedule_df, target, total)
    sent_count, outcome = 0, progress.FAILED
    try:
        for confirmed_count in sender if record_count else ():
            previous_count, sent_count = sent_count, confirmed_count
            for milestone in progress.get_crossed_milestones(
                previous_count, sent_count, record_count
            ):
                emit_progress(*milestone)
        outcome = (
            progress.INTERRUPTED
            if record_count and sent_count < total
            else progress.COMPLETED
        )
    finally:
        sender.close()
        emit_progress(sent_count, outcome)
    return schedule_df.filter(col("seq") < sent_count)


def _send_unthrottled(
    schedule_df: DataFrame, target: Target, total: int
) -> Iterator[int]:
    target.send(_rebase_timestamps(schedule_df))
    yield total


def _send_rate_limited(
    schedule_df: DataFrame, target: Target, total: int, rate: int, stop: Event
) -> Iterator[int]:
    """Send one batch per second, yielding the cumulative message count per producer after each."""
    with scratch_tables(schedule_df.sparkSession) as materialize:
        # Sort by seq so that each batch's read can skip unrelated files and row groups.
        messages = _rebase_timestamps(materialize(schedule_df.orderBy("seq")))
        start_time = time.monotonic()
        for second, start_seq in enumerate(range(0, total, rate)):
            if stop.wait(max(0.0, start_time + second - time.monotonic())):
                return
            target.send(
                messages.filter(col("seq").between(start_seq, start_seq + rate - 1))
            )
            yield min(start_seq + rate, total)


def _rebase_timestamps(schedule_df: DataFrame) -> DataFrame:
    sent_at = from_epoch_micros(time.time_ns() // 1000 + col("due_us"))
    return schedule_df.withColumns(
        {"sent_at": sent_at, "payload": col("payload").cast("binary")}
    )
