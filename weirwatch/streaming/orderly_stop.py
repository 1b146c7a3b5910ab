"""Simulate a graceful load test shutdown and reconcile reported and delivered message counts."""

import math
from collections import Counter
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, from_json, max_by

from weirwatch.operators.replay import MESSAGES_PER_SECOND, PRODUCERS
from weirwatch.record import LINE_KEY
from weirwatch.sources.lines import read_lines
from weirwatch.sources.small import create_small_dataframe
from weirwatch.sources.tables import MESSAGES
from weirwatch.streaming.producer import FolderTarget, run_load_test
from weirwatch.streaming.progress import (
    COUNTED,
    REPORT_INTERVAL_MESSAGES,
    WRAPPED,
    ProgressEvent,
    log_report,
)
from weirwatch.streaming.sources import FolderSource

# If no rate is given, the default is raised as needed to replay the dataset once within this time.
PASS_SECONDS = 10


class StopAfterFirstPass:
    """A progress callback that simulates a user stopping the load test once records repeat."""

    def __init__(self):
        self.stop = Event()
        self.seen: Counter[tuple[int, str]] = Counter()
        self.closing: list[ProgressEvent] = []

    def __call__(self, report: ProgressEvent) -> None:
        log_report(report)
        self.seen[report.producer_no, report.event] += 1
        if report.event not in (COUNTED, WRAPPED):
            self.closing.append(report)
        if (
            self.seen[report.producer_no, COUNTED]
            and self.seen[report.producer_no, WRAPPED]
        ):
            self.stop.set()


def simulate_graceful_shutdown(
    spark: SparkSession,
    dataset: str,
    output_dir: str,
    producers: int = PRODUCERS,
    rate: int | None = None,
) -> DataFrame:
    """Replay a dataset into `output_dir`, stop after the first pass, and summarize each producer.

    `outcome`, `sent` and `progress_reports` come from progress events. `delivered`,
    `distinct_records` and the last message's source line are read from `output_dir`.
    An empty dataset returns no rows.
    """
    line_count = read_lines(spark, dataset).count()
    rate = rate or max(MESSAGES_PER_SECOND, math.ceil(line_count / PASS_SECONDS))
    total = max(line_count, REPORT_INTERVAL_MESSAGES) + 2 * rate
    target = FolderTarget.continuing(spark, output_dir)
    listener = StopAfterFirstPass()
    load_test_kwargs = {"stop": listener.stop, "report": listener, "with_origin": True}
    run_load_test(spark, dataset, target, producers, total, rate, **load_test_kwargs)

    rows = [
        (*event, listener.seen[event.producer_no, COUNTED])
        for event in listener.closing
        if event.sent
    ]
    schema = "producer_no int, outcome string, sent bigint, progress_reports bigint"
    messages = (
        FolderSource(output_dir).held(spark)
        if rows
        else create_small_dataframe(spark, [], MESSAGES.schema)
    )
    is_new = (col("run_id") == target.run_id) & (
        col("msg_offset") >= target.first_offset
    )
    delivered_df = _summarize_deliveries(messages.filter(is_new))
    return create_small_dataframe(spark, rows, schema).join(
        delivered_df, "producer_no", "left"
    )


def _summarize_deliveries(messages: DataFrame) -> DataFrame:
    origin = from_json(col("payload").cast("string"), "file_id bigint, line_no bigint")
    producer_no = (col("partition_no") + 1).cast("int").alias("producer_no")
    lineage_df = messages.withColumn("origin", origin).select(
        producer_no, "msg_offset", "origin.*"
    )
    return lineage_df.groupBy("producer_no").agg(
        count("*").alias("delivered"),
        count_distinct(*LINE_KEY).alias("distinct_records"),
        *(max_by(name, "msg_offset").alias(f"last_{name}") for name in LINE_KEY),
    )
