"""Atomic, versioned publishing of models, reports and tables.

A location holds numbered versions, and the highest is the current one. A fully written version is
committed with a single rename, so a job that fails partway doesn't affect readers. Earlier versions
are retained for rollback; the owner of the location is responsible for removing them.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirwatch.sources.files import HadoopFileSystem

_VERSION_PATTERN = re.compile(r"v(\d{6,})")


def is_published(spark: SparkSession, location: str) -> bool:
    """Return whether a location has at least one published version."""
    return bool(_list_versions(HadoopFileSystem(spark), location))


def get_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the current version, or the location itself if it has no versions."""
    versions = _list_versions(HadoopFileSystem(spark), location)
    return _get_version_path(location, versions[-1]) if versions else location


def get_current_partitions(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each partition name to its latest path. A version holds only the partitions it changed."""
    fs = HadoopFileSystem(spark)
    return {
        name: f"{_get_version_path(location, version)}/{name}"
        for version in _list_versions(fs, location)
        for name in fs.names(_get_version_path(location, version))
        if "=" in name
    }


def publish(spark: SparkSession, location: str, write_fn: Callable[[str], None]) -> str:
    """Publish the output of `write_fn` as the next version and return its path."""
    fs = HadoopFileSystem(spark)
    target = _get_version_path(
        location, max(_list_versions(fs, location), default=0) + 1
    )
    if not fs.write_once(target, write_fn):
        raise FileExistsError(f"Another job has published {target} in the meantime.")
    return target


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Publish `df` as a new table version and read it back. `df` may depend on the current one."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, location, df.write.parquet)
    )


def read_current_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a stored table."""
    return spark.read.parquet(get_current_path(spark, location))


def _list_versions(fs: HadoopFileSystem, location: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, fs.names(location))
    return sorted(int(match[1]) for match in matches if match)


def _get_version_path(location: str, version: int) -> str:
    return f"{location}/v{version:06d}"
