"""Expensive operations run once per row, and unused columns are pruned from scans."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from weirwatch.plans import catalog
from weirwatch.sources.tables import BATCH_LOGS, MESSAGES, RUNS
from weirwatch.streaming import monitors, routing

PYTHON_PASS = "ArrowEvalPython"
JSON_PARSE = "from_json(StructField"
SHUFFLE = "Exchange"


@pytest.mark.parametrize("step", [routing.by_verdict, routing.with_quarantine])
@pytest.mark.parametrize(("kind", "python_passes"), [("logistic", 0), ("forest", 1)])
def test_detector_parses_and_scores_once_without_shuffle(
    spark, small_dir, models, plan_of, step, kind, python_passes
):
    plan = plan_of(step(models[kind])(MESSAGES.read(spark, small_dir)))
    assert [plan.count(marker) for marker in (JSON_PARSE, SHUFFLE)] == [1, 0]
    assert plan.count(PYTHON_PASS) == python_passes


def test_alert_filter_does_not_score_twice(spark, small_dir, models, plan_of):
    metric = monitors.alert_episodes(models["forest"])
    plan = plan_of(metric.aggregate(MESSAGES.read(spark, small_dir)))
    assert [plan.count(marker) for marker in (JSON_PARSE, PYTHON_PASS)] == [1, 1]


@pytest.mark.parametrize(
    "name",
    [
        "confusion_matrix",
        "roc_auc",
        "confident_errors_per_scenario",
        "attack_detection_delay",
    ],
)
def test_query_scores_all_models_in_one_python_pass(spark, small_dir, plan_of, name):
    assert (
        plan_of(catalog.discover_queries()[name](spark, small_dir)).count(PYTHON_PASS)
        == 1
    )


@pytest.fixture(scope="module")
def unreadable_payloads_dir(spark, small_dir, tmp_path_factory):
    """Return a data directory where `payload` has the wrong type, so scanning it fails."""
    data_dir = tmp_path_factory.mktemp("unreadable")
    for table in (BATCH_LOGS, RUNS):
        Path(table.path(data_dir)).symlink_to(table.path(small_dir))
    messages_df = MESSAGES.read(spark, small_dir).withColumn("payload", lit(1.5))
    messages_df.write.parquet(MESSAGES.path(data_dir))
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        MESSAGES.read(spark, data_dir).collect()
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["offset_gaps", "late_messages", "message_delay_estimate", "run_reconciliation"],
)
def test_topic_checks_prune_payload_column(spark, unreadable_payloads_dir, name):
    assert catalog.discover_queries()[name](spark, unreadable_payloads_dir).collect()
