"""Spark session helpers and shared storage for data that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weirwatch.sources.files import HadoopFileSystem

# Default settings for writing intermediate tables. Explicit session settings take precedence.
WRITE_SETTINGS = {
    # Otherwise Spark keeps a finished write's shuffle files until their owner is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Retry a task whose Python worker has stalled instead of waiting indefinitely.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "120",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

MaterializeFn = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def build_session(
    app_name: str, master: str | None = None, **settings: str
) -> SparkSession:
    """Build a session with the library defaults. Sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    return builder.config(map=defaults | settings).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder, since other machines can't see it.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="weirwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_workspace(spark: SparkSession, job_name: str) -> str:
    """Log and return a unique output path for one job run."""
    folder = f"{get_shared_folder(spark)}/weirwatch/{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("The workspace of this run is %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    with HadoopFileSystem(spark).staging(
        f"{get_shared_folder(spark)}/weirwatch"
    ) as folder:
        yield f"{folder}/files"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared folder. Spark cleans them up once unreferenced."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored_in(folder: str, rows: DataFrame) -> DataFrame:
    """Materialize rows as a new Parquet table, so later passes scan only the data they need."""
    spark = rows.sparkSession
    table_path = f"{folder}/table-{uuid.uuid4().hex[:12]}"
    with fallback_settings(spark, WRITE_SETTINGS):
        rows.write.parquet(table_path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes tables in the shared folder, and delete them on exit."""
    with scratch_folder(spark) as folder:
        yield partial(stored_in, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache rows for fitting. Lineage is kept, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
