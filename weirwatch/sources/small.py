"""Helpers for small tables that don't grow with the data: model parameters and reports."""

import csv
import io
import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.sources.files import HadoopFileSystem
from weirwatch.sources.versions import get_current_path, publish

MAX_REPORT_ROWS = 10_000

log = logging.getLogger(__name__)


def collect_as_arrow(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising ValueError if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} rows of {', '.join(df.columns)}."
        )
    return table


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid a Python task on every use."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_small(df: DataFrame, max_rows: int = MAX_REPORT_ROWS) -> DataFrame:
    """Materialize a small result on the driver, so reusing it doesn't rescan the source data."""
    return df.sparkSession.createDataFrame(collect_as_arrow(df, max_rows), df.schema)


def write_report(spark: SparkSession, location: str, **sections: DataFrame) -> None:
    """Publish a new report version with one CSV file per section, and log its contents."""
    csv_by_section = {name: _to_csv(df) for name, df in sections.items()}

    def write_sections(folder: str) -> None:
        for name, text in csv_by_section.items():
            HadoopFileSystem(spark).create(f"{folder}/{name}.csv", text.encode())

    folder = publish(spark, location, write_sections)
    for name, text in csv_by_section.items():
        log.info("%s/%s.csv\n%s", folder, name, text)


def read_report(spark: SparkSession, location: str, section: str) -> DataFrame:
    """Read one section of the current report."""
    file_path = f"{get_current_path(spark, location)}/{section}.csv"
    return spark.read.csv(file_path, header=True, inferSchema=True)


def _to_csv(df: DataFrame) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, df.columns, lineterminator="\n")
    writer.writeheader()
    writer.writerows(collect_as_arrow(df, MAX_REPORT_ROWS).to_pylist())
    return buffer.getvalue()
