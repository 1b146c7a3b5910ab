"""Queries that score the training table with the saved models and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from weirwatch.functions.values import is_labelled
from weirwatch.models.store import MODEL_NAMES, load_model, load_models
from weirwatch.operators import quality, what_if
from weirwatch.operators.scoring import score_side_by_side, score_with_each
from weirwatch.session import create_workspace
from weirwatch.sources.small import materialize_small, write_report
from weirwatch.sources.tables import READINGS

ENSEMBLES = ("forest", "boosted")


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's margin, probability and prediction from the saved logistic model."""
    logistic = load_model(spark, data_dir, "logistic").as_parameters(spark)
    scored = logistic.score_with_margin(READINGS.read(spark, data_dir))
    return scored.select("reading_id", "label", "margin", "probability", "prediction")


def score_tree_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's probability and prediction from the saved forest and boosted trees."""
    models = load_models(spark, data_dir, ENSEMBLES)
    scored = score_with_each(READINGS.read_spread(spark, data_dir), models)
    return scored.select("reading_id", "model_name", "probability", "prediction")


def score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's probability and prediction from the saved neural network."""
    scored = load_model(spark, data_dir, "network").score(
        READINGS.read_spread(spark, data_dir)
    )
    return scored.select("reading_id", "label", "probability", "prediction")


def network_export_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check prediction parity between the exported graph and its source layer weights."""
    models = load_models(spark, data_dir, ["network", "network_graph"])
    return quality.compute_parity(
        score_side_by_side(READINGS.read_spread(spark, data_dir), models), *models
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each saved model."""
    return quality.confusion_matrix(
        _score_with_all_models(spark, data_dir), "model_name"
    )


def classification_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per saved model; write a report."""
    report = materialize_small(
        quality.build_classification_report(
            confusion_matrix(spark, data_dir), "model_name"
        )
    )
    write_report(
        spark, workspace or create_workspace(spark, "classification"), metrics=report
    )
    return report


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's alarms across a range of decision thresholds."""
    return quality.sweep_thresholds(
        _score_with_all_models(spark, data_dir), MODEL_NAMES
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, a threshold-independent measure of class separation."""
    return quality.roc_auc(_score_with_all_models(spark, data_dir), MODEL_NAMES)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed attack rates."""
    return quality.compute_calibration(_score_with_all_models(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize disagreements between each pair of models and which model is correct."""
    scored = score_side_by_side(
        READINGS.read_spread(spark, data_dir), load_models(spark, data_dir)
    )
    return quality.compute_pairwise_agreement(scored, MODEL_NAMES)


def scenario_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest's missed attacks and false alarms by operating scenario."""
    forest = load_model(spark, data_dir, "forest")
    return quality.evaluate_by_scenario(
        forest.score(_read_labelled_readings(spark, data_dir))
    )


def confident_errors_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's ten most confident errors per scenario for label review."""
    forest = load_model(spark, data_dir, "forest")
    return quality.find_most_confident_errors(
        forest.score(_read_labelled_readings(spark, data_dir))
    )


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the random forest detected each recorded attack, and the delay in readings."""
    forest = load_model(spark, data_dir, "forest")
    return quality.compute_detection_delays(READINGS.read(spark, data_dir), forest)


def sensor_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each single-sensor outage would change each model's predictions."""
    return what_if.compute_outage_impact(
        READINGS.read_spread(spark, data_dir), load_models(spark, data_dir)
    )


def ensemble_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by number of trees to find the smallest ensemble worth serving."""
    ensembles = load_models(spark, data_dir, ENSEMBLES)
    return what_if.compute_ensemble_size_curve(
        READINGS.read_spread(spark, data_dir), ensembles
    )


def _read_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return READINGS.read_spread(spark, data_dir).filter(is_labelled())


def _score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_each(
        _read_labelled_readings(spark, data_dir), load_models(spark, data_dir)
    )
