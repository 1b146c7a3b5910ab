"""Streaming sources that read messages from a Parquet directory or a topic (see `kafka`).

A source produces (run_id, partition_no, msg_offset, sent_at, payload). Its start position applies
only on the first start; restarts resume from the checkpoint.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
    xxhash64,
)

from weirwatch.defaults import MAX_BATCH_MESSAGES
from weirwatch.operators.lookup import attach
from weirwatch.record import MESSAGE_KEY, PARTITION_KEY
from weirwatch.session import truncate_lineage, scratch_folder
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.tables import MESSAGES, spread
from weirwatch.stores.live_table import MergeOnReadTable
from weirwatch.streaming.backlog import (
    Backlog,
    FileRowCount,
    count_rows_per_file,
    select_file_metadata,
    compute_rows_per_file,
)

# Maximum number of messages this library writes to each file in a source directory.
SEGMENT_MESSAGES = 62_500
# Bounds the file list a trigger holds in memory; remaining files are deferred to the next trigger.
FILES_PER_TRIGGER = 10_000
WATERMARK_SCHEMA = "run_id bigint, partition_no bigint, mark bigint"

type StartPosition = Literal["earliest", "latest"]


class DataLossError(RuntimeError):
    """Raised when expected offsets are missing from the source."""


class Batch(NamedTuple):
    """A batch within the source's size limit. A retry has the same ID and the same messages."""

    batch_id: int
    rows: DataFrame
    is_retry: bool = False


class Source(Protocol):
    """A message source for a streaming job that tracks its progress in `checkpoint`."""

    def open(
        self, spark: SparkSession, checkpoint: str, on_all_cores: bool = False
    ) -> DataFrame:
        """Return the message stream, for jobs that keep state across triggers.

        `on_all_cores` is worth the shuffle if the expensive work precedes the stateful operator.
        """

    def verify(self, spark: SparkSession, checkpoint: str, trigger_id: int) -> None:
        """Fail a trigger of the `open` stream on data loss, if the source is configured to."""

    def recut(
        self, rows: DataFrame, key: Sequence[str], checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        """Split one trigger's output from the `open` stream (one row per key) into batches.

        `rows` must still have the partitioning of the stateful operator.
        """

    def arrivals(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream that identifies new data for `batches` to read."""

    def batches(
        self, arrivals_df: DataFrame, checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        """Yield batches of validated messages for one trigger of the `arrivals` stream."""


@dataclass(frozen=True)
class FolderSource:
    """Streaming source for a Parquet file or a directory that receives new message files.

    Each trigger counts the rows in its new files and splits them into batches of `max_messages`,
    regardless of file size. The last batch may be smaller.

    Starting at 'latest' skips the messages present at the first start. If `runs` (run_id,
    started_at) is given, only those runs are read, and 'latest' is relative to each run's start.

    A file deleted between listing and reading fails the job unless `skip_missing_files` is set.
    With `fail_on_data_loss`, which must be enabled from the first start, a gap in a partition's
    offsets also fails the job. Files that have already been read are always safe to delete.
    """

    path: str
    max_messages: int = MAX_BATCH_MESSAGES
    start: StartPosition = "earliest"
    fail_on_data_loss: bool = False
    skip_missing_files: bool = False
    min_partitions: int | None = None
    runs: DataFrame | None = None
    _marks: dict[str, MergeOnReadTable] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"The start position is 'earliest' or 'latest', not {self.start!r}."
            )
        if self.max_messages < 1:
            raise ValueError("A batch must be able to hold a message.")

    def held(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently at the source path as a static DataFrame."""
        return spark.read.schema(MESSAGES.schema).parquet(self.path)

    def open(
        self, spark: SparkSession, checkpoint: str, on_all_cores: bool = False
    ) -> DataFrame:
        stream_df = self._new_files(spark, checkpoint)
        num_partitions = self.min_partitions
        stream_df = self._wanted(stream_df, checkpoint).drop("next_offset")
        if num_partitions:
            return stream_df.repartition(num_partitions, *MESSAGE_KEY)
        return (
            spread(stream_df, *MESSAGE_KEY, like=self.held(spark))
            if on_all_cores
            else stream_df
        )

    def verify(self, spark: SparkSession, checkpoint: str, trigger_id: int) -> None:
        if self.fail_on_data_loss:
            self._check_offsets(self.held(spark), checkpoint, trigger_id)

    def recut(
        self, rows: DataFrame, key: Sequence[str], checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        spark = rows.sparkSession
        # The checkpoint pins each key to a state partition, so a retry reproduces this order.
        # Sorting by hash first resolves nearly all comparisons, even for keys with a common prefix.
        sorted_df = rows.sortWithinPartitions(xxhash64(*key), *key)
        with scratch_folder(spark) as temp_dir:
            backlog = Backlog.written(
                sorted_df, temp_dir, compute_rows_per_file(spark, self.max_messages)
            )
            row_counts = [FileRowCount(temp_dir, backlog.rows)]
            yield from self._cut(
                backlog,
                self._plan(row_counts, HadoopFileSystem(spark), checkpoint, trigger_id),
            )

    def arrivals(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return select_file_metadata(self._new_files(spark, checkpoint))

    def batches(
        self, arrivals_df: DataFrame, checkpoint: str, trigger_id: int
    ) -> Iterator[Batch]:
        spark = arrivals_df.sparkSession
        plan = self._plan(
            count_rows_per_file(arrivals_df),
            HadoopFileSystem(spark),
            checkpoint,
            trigger_id,
        )
        backlog = Backlog(spark, MESSAGES.schema, plan.files, self.skip_missing_files)
        if self.fail_on_data_loss:
            self._check_offsets(backlog.whole(), checkpoint, trigger_id)
        filter_messages = partial(self._wanted, checkpoint=checkpoint)
        has_filters = self.runs is not None or HadoopFileSystem(spark).exists(
            _get_start_offsets_path(checkpoint)
        )
        with HadoopFileSystem(spark).staging(checkpoint) as staging_dir:
            backlog = backlog.in_files_of(plan.cap, f"{staging_dir}/files")
            if has_filters and len(plan.batch_ids) > 1:
                # Runs and start offsets grow with the backlog, so they are joined once per trigger.
                yield from self._cut(backlog.only(filter_messages, staging_dir), plan)
            else:
                for batch in self._cut(backlog, plan):
                    yield batch._replace(
                        rows=filter_messages(batch.rows).drop("next_offset")
                    )

    def start_offsets(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the starting offsets of the partitions present on the first start at 'latest'.

        `start_offset` is the first offset read at that time, if any; `next_offset` is the lowest
        offset that is ever read; `skipped` is the number of existing messages below it.
        """
        return spark.read.parquet(_get_start_offsets_path(checkpoint))

    def _new_files(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Open the file stream, checkpointing the starting offsets on a first start at 'latest'."""
        if self.start == "latest" and is_first_start(spark, checkpoint):
            HadoopFileSystem(spark).write_once(
                _get_start_offsets_path(checkpoint), self._starts(spark).write.parquet
            )
        reader = spark.readStream.schema(MESSAGES.schema).options(
            ignoreMissingFiles=self.skip_missing_files,
            maxFilesPerTrigger=FILES_PER_TRIGGER,
            # By default, Spark skips files moved in with a timestamp more than a week old.
            maxFileAge="36500d",
        )
        # Spark can only stream a single file if its path is a glob pattern.
        parent_dir, sep, name = self.path.rstrip("/").rpartition("/")
        is_file = HadoopFileSystem(spark).is_file(self.path)
        return reader.parquet(f"{parent_dir}{sep}{{{name}}}" if is_file else self.path)

    def _plan(
        self,
        row_counts: list[FileRowCount],
        fs: HadoopFileSystem,
        checkpoint: str,
        trigger_id: int,
    ) -> "_Plan":
        """Load or create a trigger's batch plan. Retries always reuse the first attempt's plan."""
        plan_path, prev_path = (
            f"{checkpoint}/batches/{plan_id}"
            for plan_id in (trigger_id, trigger_id - 1)
        )
        if fs.exists(plan_path):
            return _Plan.read(fs, plan_path)
        first_id = (
            _Plan.read(fs, prev_path).batch_ids.stop
            if fs.exists(prev_path)
            else trigger_id
        )
        plan = _Plan(first_id, self.max_messages, row_counts, is_retry=False)
        fs.write_once(
            plan_path,
            lambda staging_path: fs.create(staging_path, json.dumps(plan[:3]).encode()),
        )
        return plan

    def _cut(self, backlog: Backlog, plan: "_Plan") -> Iterator[Batch]:
        for index, batch_id in enumerate(plan.batch_ids):
            start = index * plan.cap
            end = min((index + 1) * plan.cap, backlog.rows)
            yield Batch(
                batch_id, backlog.read(start, end, self.min_partitions), plan.is_retry
            )

    def _starts(self, spark: SparkSession) -> DataFrame:
        existing_df = self.held(spark).select(*MESSAGE_KEY, "sent_at")
        offset, is_new = col("msg_offset"), lit(False)
        if self.runs is not None:
            existing_df = attach(
                existing_df, self.runs.select("run_id", "started_at"), ["run_id"]
            )
            is_new = col("sent_at") >= col("started_at")
        first_new_offset = F.min(when(is_new, offset))
        offsets_df = existing_df.groupBy(*PARTITION_KEY).agg(
            first_new_offset.alias("start_offset"),
            coalesce(first_new_offset, F.max(offset) + 1).alias("next_offset"),
        )
        joined_df = attach(
            self.held(spark).select(*MESSAGE_KEY),
            truncate_lineage(offsets_df),
            PARTITION_KEY,
        )
        return joined_df.groupBy(offsets_df.columns).agg(
            count_if(offset < col("next_offset")).alias("skipped")
        )

    def _wanted(self, messages: DataFrame, checkpoint: str) -> DataFrame:
        """Filter to messages of the selected runs at or after their partition's `next_offset`."""
        spark = messages.sparkSession
        if self.runs is not None:
            run_ids_df = self.runs.select("run_id")
            messages = attach(
                messages, run_ids_df, ["run_id"], "left_semi", few_keys=True
            )
        if not HadoopFileSystem(spark).exists(_get_start_offsets_path(checkpoint)):
            return messages.withColumn("next_offset", lit(0))
        offsets_df = self.start_offsets(spark, checkpoint).select(
            *PARTITION_KEY, "next_offset"
        )
        joined_df = attach(messages, offsets_df, PARTITION_KEY, "left", few_keys=True)
        return joined_df.fillna(0, ["next_offset"]).filter(
            col("msg_offset") >= col("next_offset")
        )

    def _check_offsets(
        self, messages: DataFrame, checkpoint: str, trigger_id: int
    ) -> None:
        """Check for offset gaps and advance each partition's watermark (next expected offset)."""
        if checkpoint not in self._marks:
            self._marks[checkpoint] = MergeOnReadTable(
                f"{checkpoint}/marks", PARTITION_KEY
            )
        watermark_table = self._marks[checkpoint]
        offset = col("msg_offset")
        filtered_df = self._wanted(messages.select(*MESSAGE_KEY), checkpoint)
        watermarks_df = watermark_table.read(messages.sparkSession, WATERMARK_SCHEMA)
        expected_offset = coalesce("mark", "next_offset")
        new_df = attach(
            filtered_df, watermarks_df, PARTITION_KEY, "left", few_keys=True
        ).filter(offset >= expected_offset)
        end_offset = F.max(offset) + 1
        missing_count = end_offset - F.min(expected_offset) - count_distinct(offset)
        updates_df = new_df.groupBy(*PARTITION_KEY).agg(
            end_offset.alias("mark"), missing_count.alias("missing")
        )
        if gap := updates_df.filter("missing > 0").first():
            raise DataLossError(
                f"Partition {gap.partition_no} of run {gap.run_id} lacks {gap.missing} offsets."
            )
        watermark_table.upsert(updates_df.drop("missing"), trigger_id)


class _Plan(NamedTuple):
    """Plan for splitting one trigger's files into batches."""

    first_id: int
    cap: int
    files: list[FileRowCount]
    is_retry: bool

    @classmethod
    def read(cls, fs: HadoopFileSystem, location: str) -> "_Plan":
        first_id, max_batch_size, row_counts = json.loads(fs.read(location))
        return cls(
            first_id,
            max_batch_size,
            [FileRowCount(*entry) for entry in row_counts],
            is_retry=True,
        )

    @property
    def batch_ids(self) -> range:
        """The trigger's batch IDs. An empty trigger still gets one, so it appears in the log."""
        num_batches = -(-sum(file.rows for file in self.files) // self.cap)
        return range(self.first_id, self.first_id + max(1, num_batches))


def is_first_start(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no batch has been started with this checkpoint."""
    return not HadoopFileSystem(spark).names(f"{checkpoint}/offsets")


def append_messages(
    messages: DataFrame, path: str, file_messages: int = SEGMENT_MESSAGES
) -> None:
    """Append messages to a directory that detectors stream from."""
    output_df = messages.select(*MESSAGE_KEY, "sent_at", "payload")
    output_df.write.option("maxRecordsPerFile", file_messages).parquet(
        path, mode="append"
    )


def _get_start_offsets_path(checkpoint: str) -> str:
    return f"{checkpoint}/start_offsets"
