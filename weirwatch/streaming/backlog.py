"""Treat Parquet files as an ordered row sequence that can be read in batches of any size."""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import cycle
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from weirwatch.record import MESSAGE_KEY
from weirwatch.session import stored_in
from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.small import create_small_dataframe

# Target rows per task. Limits parallelism so that small batches don't produce tiny tasks.
ROWS_PER_TASK = 5_000
# Several files per task keep the tasks balanced regardless of the batch's start offset.
FILES_PER_TASK = 4

# Row selections are stored as bitmaps: one bit per row, one word per 64 rows of a file.
_BITMAP_WORD_EXPR = "_row DIV 64"
_BITMAP_MASK_EXPR = "shiftleft(1L, int(_row % 64))"


class FileRowCount(NamedTuple):
    """A file's URI and row count."""

    uri: str
    rows: int


def select_file_metadata(df: DataFrame) -> DataFrame:
    """Select each row's source file `uri` and `modified` time without reading data columns."""
    return df.select("_metadata.file_path", "_metadata.file_modification_time").toDF(
        "uri", "modified"
    )


def count_rows_per_file(rows: DataFrame) -> list[FileRowCount]:
    """Count rows per file in the output of `select_file_metadata`, oldest file first."""
    file_counts = rows.groupBy(unix_micros("modified"), "uri").count().collect()
    return [FileRowCount(uri, count) for _, uri, count in sorted(file_counts)]


def compute_rows_per_file(spark: SparkSession, batch_rows: int) -> int:
    """Return a row count per file that lets all cores read a batch without a shuffle."""
    target_rows = math.ceil(
        batch_rows / (FILES_PER_TASK * spark.sparkContext.defaultParallelism)
    )
    return min(batch_rows, max(target_rows, ROWS_PER_TASK))


@dataclass(frozen=True)
class Backlog:
    """An ordered list of Parquet files. With `skip_missing`, deleted files are read as empty."""

    spark: SparkSession
    schema: StructType | str
    files: list[FileRowCount]
    skip_missing: bool = False
    chosen: DataFrame | None = None

    @classmethod
    def written(cls, rows: DataFrame, output_dir: str, rows_per_file: int) -> "Backlog":
        """Write a backlog to a new directory in partition order, capped at `rows_per_file`."""
        spark = rows.sparkSession
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)
        files = count_rows_per_file(
            select_file_metadata(spark.read.schema(rows.schema).parquet(output_dir))
        )
        # Spark's file names contain the task number and a sequence number within that task.
        files.sort(key=lambda file: list(map(int, re.findall(r"\d+", file.uri))))
        return cls(spark, rows.schema, files)

    @property
    def rows(self) -> int:
        """The total row count across all files."""
        return sum(file.rows for file in self.files)

    def in_files_of(self, rows_per_file: int, output_dir: str) -> "Backlog":
        """Return a backlog with oversized files split into `output_dir` and moved to the end.

        Parquet reads can't start at a row offset, so a large file would be rescanned per batch.
        """
        oversized_uris = [file.uri for file in self.files if file.rows > rows_per_file]
        files = [file for file in self.files if file.rows <= rows_per_file]
        if oversized_uris:
            sorted_df = self._scan(oversized_uris).orderBy(
                "_metadata.file_path", "_metadata.row_index"
            )
            files += Backlog.written(sorted_df, output_dir, rows_per_file).files
        return Backlog(self.spark, self.schema, files, self.skip_missing)

    def only(
        self, filter_fn: Callable[[DataFrame], DataFrame], bitmap_dir: str
    ) -> "Backlog":
        """Return a backlog whose `read` omits rows dropped by `filter_fn`, preserving row offsets.

        The filter is evaluated once and persisted as a bitmap in `bitmap_dir`, so batches don't
        need the tables it depends on.
        """
        filtered_df = filter_fn(self._placed([file.uri for file in self.files]))
        grouped = filtered_df.groupBy("_file", expr(_BITMAP_WORD_EXPR).alias("_word"))
        bitmap_df = grouped.agg(bit_or(expr(_BITMAP_MASK_EXPR)).alias("_bits"))
        return replace(
            self, chosen=stored_in(bitmap_dir, bitmap_df.orderBy("_file", "_word"))
        )

    def whole(self) -> DataFrame:
        """Read all rows, ignoring any filter set by `only`."""
        return self._scan([file.uri for file in self.files])

    def read(self, start: int, end: int, min_tasks: int | None = None) -> DataFrame:
        """Read the row range [`start`, `end`), wrapping around after the last row."""
        full_uris, partial_scans = [], []
        for file, start_row, end_row in self._stretches(start, end):
            if end_row - start_row == file.rows:
                full_uris.append(file.uri)
            else:
                partial_scans.append(
                    self._placed([file.uri]).filter(
                        col("_row").between(start_row, end_row - 1)
                    )
                )
        scans = (
            [self._placed(full_uris), *partial_scans]
            if full_uris or not partial_scans
            else partial_scans
        )
        batch_df = self._chosen_of(reduce(DataFrame.union, scans)).drop("_file", "_row")
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(num_cores, math.ceil((end - start) / ROWS_PER_TASK))
        if min_tasks or 0 < 2 * (len(full_uris) + len(partial_scans)) <= num_tasks:
            return batch_df.repartition(min_tasks or num_tasks, *MESSAGE_KEY)
        return batch_df

    def _stretches(
        self, start: int, end: int
    ) -> Iterator[tuple[FileRowCount, int, int]]:
        """Yield each file overlapping the range, with file-relative start and end row offsets."""
        file_offset = start - start % max(self.rows, 1)
        for file in cycle(self.files):
            if file_offset >= end:
                return
            if file_offset + file.rows > start:
                yield file, max(start - file_offset, 0), min(
                    end - file_offset, file.rows
                )
            file_offset += file.rows

    def _chosen_of(self, indexed_df: DataFrame) -> DataFrame:
        if self.chosen is None:
            return indexed_df
        file_hashes = [
            file_hash
            for (file_hash,) in indexed_df.select("_file").distinct().collect()
        ]
        bitmap_df = broadcast(self.chosen.filter(col("_file").isin(file_hashes)))
        joined_df = indexed_df.withColumn("_word", expr(_BITMAP_WORD_EXPR)).join(
            bitmap_df, ["_file", "_word"]
        )
        return joined_df.filter(f"(_bits & {_BITMAP_MASK_EXPR}) != 0").select(
            indexed_df.columns
        )

    def _placed(self, uris: list[str]) -> DataFrame:
        """Read the files, adding the path hash `_file` and the in-file row index `_row`."""
        df = self._scan(uris)
        file_hash = xxhash64("_metadata.file_path")
        row_index = col("_metadata.row_index")
        if not df.inputFiles():
            file_hash = row_index = lit(None).cast("bigint")
        return df.withColumns({"_file": file_hash, "_row": row_index})

    def _scan(self, uris: list[str]) -> DataFrame:
        paths = list(map(unquote, uris))
        if self.skip_missing:
            paths = list(filter(HadoopFileSystem(self.spark).exists, paths))
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "ignoreMissingFiles", self.skip_missing
        )
        # Escape special characters because the reader treats each path as a glob pattern.
        return reader.parquet(
            *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        )
