"""Load test that finds the maximum input rate a detector can sustain.

Logged throughput only measures processing speed on whatever load the producers happened to send.
To find the limit, the real detector replays the archive in consecutive batches, each holding one
trigger interval of data at an increasing rate, until batch latency approaches the trigger interval.
The replay wraps around if the archive is exhausted first. Otherwise, the remaining messages are
scored at the highest sustained rate.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from weirwatch.defaults import MAX_BATCH_MESSAGES, TRIGGER_SECONDS
from weirwatch.models.base import Model
from weirwatch.session import fallback_settings
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import MESSAGES
from weirwatch.streaming.backlog import (
    Backlog,
    count_rows_per_file,
    select_file_metadata,
)
from weirwatch.streaming.detector import Detector
from weirwatch.streaming.job import STREAM_SETTINGS
from weirwatch.streaming.routing import by_verdict
from weirwatch.streaming.sources import FolderSource

WARM_UP, RAMP, DRAIN = "warm-up", "ramp", "drain"
INITIAL_ROWS_PER_SECOND = 2_000
MAX_GROWTH_FACTOR = 10
# Latency as a fraction of the trigger interval: each step targets AIM, and the ramp-up stops at
# CLOSE_ENOUGH or above.
AIM, CLOSE_ENOUGH = 0.95, 0.8


class Step(NamedTuple):
    """Metrics for one replayed batch."""

    phase: str
    messages: int
    latency_ms: int


def run_ramp_up(
    spark: SparkSession,
    archive_path: str,
    models: Mapping[str, Model],
    work_dir: str,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> DataFrame:
    """Run the load test and return the input rate, latency and `sustained` flag per model and step.

    Models run sequentially so they don't compete for cores, and each scores every message. Output
    written under `work_dir` is deleted after each step.
    """
    source, rows = FolderSource(archive_path), []
    with fallback_settings(spark, STREAM_SETTINGS), HadoopFileSystem(spark).staging(
        work_dir
    ) as staging_dir:
        backlog = Backlog(
            spark,
            MESSAGES.schema,
            count_rows_per_file(select_file_metadata(source.held(spark))),
        )
        backlog = backlog.in_files_of(MAX_BATCH_MESSAGES, f"{staging_dir}/files")
        for model_name, model in models.items():
            run_batch = _make_batch_runner(source, backlog, model, staging_dir)
            steps = replay_steps(run_batch, backlog.rows, trigger_seconds)
            for step_no, step in enumerate(steps, start=1):
                is_sustained = step.latency_ms <= trigger_seconds * 1000
                rows.append(
                    (
                        model_name,
                        step_no,
                        *step,
                        step.messages / trigger_seconds,
                        is_sustained,
                    )
                )
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, step_no int, phase string, messages bigint, latency_ms bigint, "
        "rows_per_s double, sustained boolean",
    )


def get_max_sustained_throughput(
    steps_df: DataFrame, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Return each model's fastest sustained step and whether the ramp-up approached saturation."""
    best_step = F.max(
        when(col("sustained"), struct("rows_per_s", "messages", "latency_ms"))
    )
    return steps_df.groupBy("model_name").agg(
        count("*").alias("steps"),
        F.sum("messages").alias("scored_messages"),
        best_step["rows_per_s"].alias("sustained_rows_per_s"),
        best_step["messages"].alias("batch_messages"),
        best_step["latency_ms"].alias("latency_ms"),
        try_divide(best_step["messages"] * 1000, best_step["latency_ms"]).alias(
            "busy_rows_per_s"
        ),
        (F.max("latency_ms") >= CLOSE_ENOUGH * trigger_seconds * 1000).alias(
            "saturated"
        ),
    )


def replay_steps(
    run_batch: Callable[[int, int], tuple[int, int]],
    archived: int,
    trigger_seconds: float,
) -> list[Step]:
    """Run the warm-up, ramp and drain phases and return the metrics for each batch.

    `run_batch` scores a range of messages and returns the message count and latency in ms.
    """
    steps, offset, trigger_ms = [], 0, trigger_seconds * 1000

    def run_step(phase: str, num_messages: int) -> int:
        nonlocal offset
        steps.append(Step(phase, *run_batch(offset, offset + num_messages)))
        offset += num_messages
        return steps[-1].latency_ms

    batch_size = sustained_size = (
        max(1, round(INITIAL_ROWS_PER_SECOND * trigger_seconds)) if archived else 0
    )
    run_step(WARM_UP, batch_size)
    was_late = False
    while archived:
        latency_ms = run_step(RAMP, batch_size)
        if latency_ms > trigger_ms:
            # A single late batch may be noise, so retry once with the same batch size.
            if was_late:
                break
            was_late = True
            continue
        sustained_size, was_late = batch_size, False
        if latency_ms >= CLOSE_ENOUGH * trigger_ms:
            break
        batch_size = 1 + int(
            batch_size * min(MAX_GROWTH_FACTOR, AIM * trigger_ms / max(latency_ms, 1))
        )
    while offset < archived:
        run_step(DRAIN, min(sustained_size, archived - offset))
    return steps


def _make_batch_runner(
    source: FolderSource, backlog: Backlog, model: Model, work_dir: str
) -> Callable[[int, int], tuple[int, int]]:
    def run_batch(start: int, end: int) -> tuple[int, int]:
        with HadoopFileSystem(backlog.spark).staging(work_dir) as staging_dir:
            detector = Detector.in_folder(staging_dir, source, by_verdict(model))
            counts, latency_ms = detector.deliver(
                detector.routing, backlog.read(start, end), 0
            )
        return counts.total_rows, latency_ms

    return run_batch
