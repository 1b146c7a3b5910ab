import os

import pytest

from tests import plant
from weirwatch.models.store import KINDS, load_models
from weirwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("weirwatch-tests", "local[*, 2]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def models(spark, small_dir):
    return load_models(spark, small_dir, list(KINDS))


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory):
    return plant.write_tables(
        spark,
        tmp_path_factory.mktemp("awkward"),
        small_dir,
        plant.generate_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, small_dir, tmp_path_factory):
    return plant.write_tables(spark, tmp_path_factory.mktemp("empty"), small_dir, {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan
