"""Queries that profile and preprocess the typed training table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirwatch.models.scaler import Scaler
from weirwatch.models.store import load_scaler
from weirwatch.operators import features, messages, splits
from weirwatch.operators.replay import number_rows, replay
from weirwatch.session import create_workspace
from weirwatch.sources.small import materialize_small, write_report
from weirwatch.sources.tables import READINGS
from weirwatch.sources.versions import publish

REPLAY_CYCLES = 2.5


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of normal, attack and unlabelled readings."""
    return features.class_balance(READINGS.read(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each reading's 16 features into a vector, replacing nulls with NaN."""
    assembled = features.assemble(READINGS.read(spark, data_dir))
    return assembled.select("reading_id", "features", "nan_count", "label")


def encode_readings_json(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Serialize each reading as a JSON message payload and write the payloads one per line."""
    encoded = messages.encode(READINGS.read_spread(spark, data_dir))
    workspace = workspace or create_workspace(spark, "payloads")
    publish(spark, workspace, encoded.select("payload").write.text)
    return encoded.select("reading_id", "payload", "key_count")


def fit_scaler(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute feature means and standard deviations and export the network's two scaler files."""
    statistics = materialize_small(
        features.scaler_statistics(READINGS.read(spark, data_dir))
    )
    scaler = Scaler.from_statistics(statistics)
    publish(
        spark,
        workspace or create_workspace(spark, "scaler"),
        partial(scaler.write, spark),
    )
    return statistics


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess readings for the network: fill nulls, then z-score with the saved scaler."""
    return load_scaler(spark, data_dir).standardize(READINGS.read(spark, data_dir))


def saved_scaler_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the saved scaler's rows still match the features they are applied to."""
    return features.check_scaler(
        READINGS.read(spark, data_dir), load_scaler(spark, data_dir)
    )


def split_random(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Create an 80/20 split that is reproducible on any cluster and report the split sizes."""
    readings = READINGS.read(spark, data_dir).select("reading_id", "label")
    split = splits.random_split(readings, READINGS.key)
    write_report(
        spark,
        workspace or create_workspace(spark, "split"),
        rows=splits.split_counts(split),
    )
    return split


def split_stratified(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Create an 80/20 split stratified by label and report the split sizes per label."""
    readings = READINGS.read(spark, data_dir).select("reading_id", "label")
    split = splits.stratified_split(readings, READINGS.key)
    counts = splits.split_counts(split, "label")
    write_report(spark, workspace or create_workspace(spark, "split"), rows=counts)
    return split


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor's missing values, range, mean and spread by class (normal or attack)."""
    return features.profile_by_class(READINGS.read(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations to find redundant sensors and those associated with the label."""
    return features.correlations(READINGS.read_spread(spark, data_dir))


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32 equal-frequency bins per sensor, as used by the tree models."""
    return features.bin_edges(READINGS.read_spread(spark, data_dir))


def replay_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rate-limited schedule for two producers that each replay the table 2.5 times."""
    ids = READINGS.read(spark, data_dir).select("reading_id")
    row_count = ids.count()
    schedule = replay(
        number_rows(ids, "reading_id"), row_count, total=int(REPLAY_CYCLES * row_count)
    )
    return schedule.select("producer_no", "seq", "reading_id", "cycle_no", "due_us")
