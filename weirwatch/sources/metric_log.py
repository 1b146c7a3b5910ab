"""Read and write the CSV metric log: a header followed by one line per micro-batch."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, split, when, xxhash64

from weirwatch.functions.cells import is_blank
from weirwatch.functions.times import iso_text
from weirwatch.operators.columns import with_column_no_pushdown
from weirwatch.session import get_shuffle_partitions
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.versions import publish

HEADER = (
    "timestamp,batchId,totalRows,normalRows,anomalyRows,latencyMs,"
    "inputRowsPerSecond,processedRowsPerSecond"
)
# Column names and types for the eight CSV fields, in order.
COLUMNS = {
    "logged_at": "timestamp_ntz",
    "batch_id": "bigint",
    "total_rows": "bigint",
    "normal_rows": "bigint",
    "anomaly_rows": "bigint",
    "latency_ms": "bigint",
    "input_rows_per_s": "double",
    "processed_rows_per_s": "double",
}
LOG_BUCKETS = 256

# A timestamp with minute, second or up to nanosecond precision, five integers and two decimals.
_LINE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(,\d{1,18}){5}(,\d++\.\d++){2}\z"
_TAIL_BYTES = 1024
# The partition value that Spark reads as null.
_NULL_RUN_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchCounts(NamedTuple):
    """Row counts for a micro-batch: total, sent to the normal sink and sent to the anomaly sink."""

    total_rows: int
    normal_rows: int
    anomaly_rows: int


@dataclass(frozen=True)
class MetricLog:
    """The metric log file of one running detector."""

    file: str

    def append(
        self,
        spark: SparkSession,
        batch_id: int,
        counts: BatchCounts,
        latency_ms: int,
        trigger_ms: int,
    ) -> str:
        """Log a batch, unless a previous attempt already logged it, and return its line."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
        rates = [
            _format_rate(counts.total_rows, millis)
            for millis in (trigger_ms, latency_ms)
        ]
        line = ",".join(map(str, [now, batch_id, *counts, latency_ms, *rates]))

        tail = self._tail(spark)
        if _parse_last_batch_id(tail) != batch_id:
            # Add a trailing comma to a line truncated by a crash, so that it fails validation.
            prefix = f"{HEADER}\n" if not tail else "" if tail.endswith("\n") else ",\n"
            HadoopFileSystem(spark).append(self.file, f"{prefix}{line}\n".encode())
        return line

    def last_batch_id(self, spark: SparkSession) -> int:
        """Return the batch ID of the last complete line, or -1 if there is none."""
        return _parse_last_batch_id(self._tail(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the batches logged so far, skipping invalid lines."""
        if HadoopFileSystem(spark).exists(self.file):
            lines = spark.read.text(self.file).toDF("line")
        else:
            lines = spark.createDataFrame([], "line string")
        return parse_lines(lines).filter("valid").select(*COLUMNS)

    def _tail(self, spark: SparkSession) -> str:
        fs = HadoopFileSystem(spark)
        tail = fs.tail(self.file, _TAIL_BYTES) if fs.exists(self.file) else b""
        return tail.decode(errors="replace")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into a `valid` flag and eight metric columns, dropping blanks and headers.

    If a line is malformed (e.g. truncated or with decimal commas), all its metric columns are null.
    """
    line = col("line")
    cells = when(line.rlike(_LINE_PATTERN), split(line, ","))
    cast_exprs = [
        f"if(valid, try_cast(_cells[{index}] AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(COLUMNS.items())
    ]
    entries = lines.filter(~is_blank(line) & ~line.startswith("timestamp,"))
    return (
        with_column_no_pushdown(entries, "_cells", cells)
        .withColumn("valid", expr("try_cast(_cells[0] AS timestamp_ntz) IS NOT NULL"))
        .selectExpr(*lines.columns, "valid", *cast_exprs)
    )


def export_logs(batches: DataFrame, location: str) -> str:
    """Publish a new log version with a `bucket=<n>/run_id=<id>` folder per run; return its path.

    Runs are hashed into buckets to limit the number of entries per folder. A long run is written
    by several tasks. Its files, concatenated in name order, form one log: the batches are sorted,
    and only the first file has the header.
    """
    spark = batches.sparkSession
    line = concat_ws(",", iso_text("logged_at"), *list(COLUMNS)[1:])
    entries = batches.select("run_id", "batch_id", line.alias("line"))
    headers = batches.select("run_id").distinct().withColumn("line", lit(HEADER))
    sort_columns = ["bucket", "run_id", col("batch_id").asc_nulls_first()]
    # File count dominates the write cost, so Spark must not coalesce small partitions.
    lines = (
        entries.unionByName(headers, allowMissingColumns=True)
        .withColumn("bucket", pmod(xxhash64("run_id"), lit(LOG_BUCKETS)))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_columns)
        .sortWithinPartitions(sort_columns)
        .drop("batch_id")
    )
    return publish(spark, location, partial(_write_logs, lines))


def _write_logs(lines: DataFrame, folder: str) -> None:
    """Write sorted lines to a new folder, with one file per run and task.

    On a mounted file system, tasks write the files directly. Hadoop would add a checksum file to
    each log and, without its native library, spawn a process for every file and folder.
    """
    target_uri = urlsplit(HadoopFileSystem(lines.sparkSession).uri(folder))
    if target_uri.scheme != "file":
        lines.write.partitionBy("bucket", "run_id").text(folder)
        return
    root = Path(unquote(target_uri.path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (bucket, run_id), entries in groupby(rows, itemgetter(0, 1)):
            run_path = (
                root
                / f"bucket={bucket}"
                / f"run_id={_NULL_RUN_PARTITION if run_id is None else run_id}"
            )
            run_path.mkdir(parents=True, exist_ok=True)
            # Readers ignore the hidden temp file, and a retry replaces the part file atomically.
            temp_path = run_path / f".attempt-{task_context.taskAttemptId()}"
            with temp_path.open("wb") as file:
                file.writelines(f"{line}\n".encode() for _, _, line in entries)
            temp_path.replace(run_path / f"part-{task_context.partitionId():05d}.txt")
        yield from ()

    write_df = lines.select("bucket", "run_id", "line").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.format("noop").mode("append").save()
    HadoopFileSystem(lines.sparkSession).create(f"{folder}/_SUCCESS", b"")


def _parse_last_batch_id(tail: str) -> int:
    match = re.search(r"\n[^,\n]*,(\d+),.*\n.*\Z", tail)
    return int(match[1]) if match else -1


def _format_rate(row_count: int, duration_ms: int) -> str:
    """Format rows per second, rounded half up to two decimals; 0.00 for a non-positive duration."""
    hundredths = (
        (200_000 * row_count + duration_ms) // (2 * duration_ms)
        if duration_ms > 0
        else 0
    )
    return f"{hundredths // 100}.{hundredths % 100:02d}"
