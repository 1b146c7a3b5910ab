"""Read text files, such as CSV datasets and logs, as DataFrames of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, monotonically_increasing_id

from weirwatch.record import LINE_KEY
from weirwatch.session import truncate_lineage
from weirwatch.sources.tables import DATASET_LINES, spread


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read (file_id, line_no, line) rows from a `.parquet` table of lines or from text files.

    Fails if the location doesn't exist.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spread(
            spark.read.schema(DATASET_LINES.schema).parquet(location), *LINE_KEY
        )
    return number_lines(spark, location).drop("file_path")


def number_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, folder or glob, numbering files (in path order) and lines from 1.

    Large files are read in parallel splits. A line number is the line's position in its split plus
    the line count of the preceding splits, so only one row per split needs to be sorted.
    """
    raw_lines = spark.read.text(location).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    # Checkpoint so the generated IDs are identical in both passes below.
    lines = truncate_lineage(raw_lines)

    split_key = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_offsets = (
        lines.groupBy(split_key)
        .agg(F.max("place").alias("last_place"), count("*").alias("lines"))
        .select(
            *split_key,
            dense_rank()
            .over(Window.orderBy("file_path"))
            .cast("bigint")
            .alias("file_id"),
            (F.sum("lines").over(file_window) - col("last_place")).alias("shift"),
        )
    )
    return (
        spread(lines, "place")
        .join(split_offsets, split_key)
        .select(
            "file_id",
            (col("place") + col("shift")).alias("line_no"),
            "line",
            "file_path",
        )
    )
