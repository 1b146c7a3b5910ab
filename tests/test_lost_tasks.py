"""Tests that jobs produce the same results after task failures, such as on executor loss."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from tests.compare import assert_rows_equal, collect_sorted_rows
from weirwatch.operators import what_if
from weirwatch.plans import catalog
from weirwatch.session import truncate_lineage, scratch_folder, get_shared_folder
from weirwatch.sources.tables import MESSAGES, READINGS
from weirwatch.sources.versions import publish_table
from weirwatch.streaming import monitors, routing
from weirwatch.streaming.detector import Detector
from weirwatch.streaming.sources import FolderSource


def dying_once(rows):
    """Return the rows unchanged, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


@pytest.fixture
def source(awkward_dir):
    return FolderSource(MESSAGES.path(awkward_dir))


@pytest.mark.parametrize(
    ("make_step", "identity"),
    [
        (routing.by_verdict, MESSAGES.key),
        (routing.first_copies, ("run_id", "payload_sha256")),
    ],
)
def test_detector_delivers_and_counts_each_record_exactly_once(
    spark, source, models, tmp_path, make_step, identity
):
    step = make_step(models["forest"])
    detector = Detector.in_folder(
        str(tmp_path), source, lambda df: dying_once(step(df))
    )
    detector.run(spark, drain=True)
    expected_df = step(source.held(spark)).select(*identity, "route")
    assert_rows_equal(
        detector.sink.read(spark).select(expected_df.columns), expected_df
    )
    assert_rows_equal(
        detector.metric_log.read(spark).groupBy().sum("total_rows"),
        [(expected_df.count(),)],
    )


def test_monitor_adds_each_message_to_state_exactly_once(
    spark, source, models, tmp_path
):
    spec = monitors.live_confusion(models["forest"])
    monitor = monitors.Monitor(
        source=source,
        figures=monitors.MetricSpec(
            spec.keys, lambda df: dying_once(spec.aggregate(df))
        ),
        location=str(tmp_path / "table"),
        checkpoint=str(tmp_path / "checkpoint"),
    )
    monitor.run(spark, drain=True)
    assert_rows_equal(monitor.read(spark), spec.aggregate(source.held(spark)))


def test_partial_sums_count_each_row_exactly_once(spark, models, awkward_dir):
    readings_df = READINGS.read(spark, awkward_dir)
    forest_models = {"forest": models["forest"]}
    curves = [
        what_if.compute_ensemble_size_curve(df, forest_models)
        for df in (dying_once(readings_df), readings_df)
    ]
    assert_rows_equal(*curves)


@pytest.mark.parametrize("name", ["replay_cyclic", "offset_gaps", "csv_infer_columns"])
def test_result_is_unchanged_after_losing_shuffle_files_and_caches(
    spark, awkward_dir, name
):
    result_df = catalog.discover_queries()[name](spark, awkward_dir)
    expected = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_rows_equal(result_df, expected)


def test_published_table_contains_each_row_exactly_once(spark, tmp_path):
    assert_rows_equal(
        publish_table(dying_once(spark.range(50)), str(tmp_path)), spark.range(50)
    )


def test_truncate_lineage_writes_to_shared_checkpoint_dir(spark, tmp_path):
    spark.range(50).write.parquet(str(tmp_path / "table"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = truncate_lineage(spark.read.parquet(str(tmp_path / "table")))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    (tmp_path / "table").rename(tmp_path / "elsewhere")
    assert len(collect_sorted_rows(checkpointed_df)) == 50


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_folder_is_cleaned_up_after_failure(spark):
    with pytest.raises(OSError, match="made-up"), scratch_folder(spark) as scratch_dir:
        spark.range(3).write.parquet(scratch_dir)
        assert scratch_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        raise OSError("made-up failure")
    assert not Path(scratch_dir).parent.exists()
