"""Queries over archived messages from the input topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirwatch.functions.times import time_literal
from weirwatch.models.network import NULL_FILL
from weirwatch.models.scaler import EPSILON
from weirwatch.models.store import load_model, load_models, load_scaler
from weirwatch.operators import features, fills, topics
from weirwatch.operators.batches import get_non_empty_batches, deduplicate_batches
from weirwatch.operators.explanations import explain_alarms
from weirwatch.operators.medians import compute_feature_medians
from weirwatch.operators.messages import audit_keys, decode
from weirwatch.record import FEATURES, FIELDS, MESSAGE_KEY
from weirwatch.session import truncate_lineage, create_workspace, scratch_tables
from weirwatch.sources.small import write_report
from weirwatch.sources.tables import BATCH_LOGS, MESSAGES, READINGS, RUNS
from weirwatch.stores.verdict_table import PredictionStore

WEEK = timedelta(days=7)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed sensor record, with nulls for missing fields."""
    return decode(MESSAGES.read_spread(spark, data_dir)).drop("payload")


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit payload keys and value types, including those that silently decode to null."""
    return audit_keys(MESSAGES.read_spread(spark, data_dir))


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's daily drift in the live feed relative to the training table."""
    live_records = decode(MESSAGES.read_spread(spark, data_dir)).filter(
        ~col("malformed")
    )
    return features.daily_drift(
        live_records, READINGS.read(spark, data_dir), load_scaler(spark, data_dir)
    )


def fill_rule_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    null_fill: float = NULL_FILL,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Score incomplete messages with the network under three imputation rules; report on each."""
    network = load_model(spark, data_dir, "network").with_inputs(null_fill, epsilon)
    records = decode(MESSAGES.read_spread(spark, data_dir)).filter(~col("malformed"))
    with scratch_tables(spark) as materialize:
        records = materialize(records.select(*MESSAGE_KEY, *FIELDS))
        imputed = fills.apply_fill_rules(records, network.scaler.means)
        scored = truncate_lineage(network.score(imputed).drop(*FEATURES))
    workspace = workspace or create_workspace(spark, "fill-rules")
    write_report(spark, workspace, rules=fills.evaluate_fill_rules(scored))
    return scored


def alarm_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each random forest alarm's top contributing sensor and whether it was the sole cause."""
    normal_medians = compute_feature_medians(
        READINGS.read(spark, data_dir).filter(col("label") == 0)
    )
    records = decode(MESSAGES.read_spread(spark, data_dir)).select(
        *MESSAGE_KEY, *FEATURES
    )
    return explain_alarms(
        records, load_model(spark, data_dir, "forest"), normal_medians
    ).drop(*FEATURES)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in topic offsets that a detector ignoring data loss would skip."""
    return topics.offset_gaps(MESSAGES.read(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order messages and their lateness."""
    return topics.late_messages(MESSAGES.read(spark, data_dir))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages more than a second, a minute or an hour late, to help tune `max_lateness`."""
    return topics.lateness_sweep(MESSAGES.read(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's topic for partition skew and whether it fed all detector cores."""
    return topics.partition_balance(
        MESSAGES.read(spark, data_dir), RUNS.read(spark, data_dir)
    )


def message_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each message's send-to-prediction delay, which batch latency alone doesn't show."""
    batches = get_non_empty_batches(BATCH_LOGS.read(spark, data_dir))
    return topics.delay_estimate(MESSAGES.read(spark, data_dir), batches)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages sent to each run's topic with those its detector logged as processed."""
    batches = deduplicate_batches(BATCH_LOGS.read(spark, data_dir))
    return topics.reconcile(
        MESSAGES.read(spark, data_dir), batches, RUNS.read(spark, data_dir)
    )


def distinct_payloads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's feed is distinct records rather than replayed duplicates."""
    return topics.distinct_payloads_daily(MESSAGES.read(spark, data_dir))


def rescore_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rescore the last two weeks after a model change and upsert into the prediction table.

    A new table is seeded with random forest predictions up to a week before the last message.
    Rescoring uses the boosted trees.
    """
    models = load_models(spark, data_dir, ["forest", "boosted"])
    messages = MESSAGES.read_spread(spark, data_dir)
    sent_at = col("sent_at")
    last_sent_at = time_literal(topics.last_sent_at(MESSAGES.read(spark, data_dir)))

    def score_messages(model_name: str, df: DataFrame) -> DataFrame:
        return (
            models[model_name]
            .score(decode(df))
            .withColumn("model_name", lit(model_name))
        )

    store = PredictionStore(spark, workspace or create_workspace(spark, "verdicts"))
    if not store.table.exists():
        store.merge(
            score_messages("forest", messages.filter(sent_at <= last_sent_at - WEEK))
        )
    return store.merge(
        score_messages("boosted", messages.filter(sent_at > last_sent_at - 2 * WEEK))
    )
