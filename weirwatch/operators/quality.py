"""Model evaluation metrics for records with `label`, `probability` and `prediction` columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from weirwatch.functions.values import is_labelled, scenario_key
from weirwatch.models.base import Model
from weirwatch.operators.columns import filter_no_pushdown
from weirwatch.operators.ordered import (
    compute_block_boundaries,
    count_before,
    with_running_aggregates,
)
from weirwatch.sources.small import create_small_dataframe

# The four confusion matrix outcomes, as (label, prediction).
OUTCOMES = {
    "true_alarms": (1, 1),
    "missed": (1, 0),
    "false_alarms": (0, 1),
    "true_normals": (0, 0),
}
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
RANKING_BANDS = 1_000


def count_outcomes(weight: str = "1") -> list[Column]:
    """Build aggregate expressions that count the four outcomes, weighting each row by `weight`."""
    return [
        expr(
            f"zeroifnull(sum({weight}) FILTER (WHERE label = {label} AND prediction = {prediction}))"
        ).alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]


def share_of(part_col: str, rest_col: str) -> Column:
    """Return part_col / (part_col + rest_col), or null if both are 0."""
    return try_divide(part_col, col(part_col) + col(rest_col))


def accuracy() -> Column:
    """Compute accuracy from the four outcome counts, or null if all are 0."""
    return expr(f"try_divide(true_alarms + true_normals, {' + '.join(OUTCOMES)})")


def confusion_matrix(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Count `readings` per observed (label, prediction) pair, sorted by the grouping keys."""
    keys = [*group_cols, "label", "prediction"]
    return scored.groupBy(keys).agg(count("*").alias("readings")).orderBy(keys)


def build_classification_report(
    confusion_matrix: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    All four metrics are derived from the confusion matrix, so records are scored only once. A
    class that is never predicted has precision 0.
    """
    total = expr(" + ".join(OUTCOMES))
    precision, f1 = lit(0.0), lit(0.0)
    for outcome_cols in (
        ("true_alarms", "missed", "false_alarms"),
        ("true_normals", "false_alarms", "missed"),
    ):
        tp, fn, fp = map(col, outcome_cols)
        weight = try_divide(tp + fn, total)
        precision += weight * zeroifnull(try_divide(tp, tp + fp))
        f1 += weight * zeroifnull(try_divide(tp, tp + (fn + fp) / 2))
    counts = confusion_matrix.groupBy(*group_cols).agg(*count_outcomes("readings"))
    return counts.filter(total > 0).select(
        *group_cols,
        total.alias("readings"),
        accuracy().alias("accuracy"),
        precision.alias("weighted_precision"),
        accuracy().alias("weighted_recall"),
        f1.alias("f1"),
    )


def evaluate_by_scenario(scored: DataFrame) -> DataFrame:
    """Compute outcome counts, recall and false alarm rate per operating scenario."""
    counts = _assign_scenarios(scored).groupBy("scenario").agg(*count_outcomes())
    return counts.withColumns(
        {
            "recall": share_of("true_alarms", "missed"),
            "false_alarm_rate": share_of("false_alarms", "true_normals"),
        }
    )


def find_most_confident_errors(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top misclassifications per operating scenario, by absolute probability error.

    Spark applies the `row_number` limit in each task before the shuffle, so a frequent scenario
    shuffles no more rows than a rare one.
    """
    abs_error = F.abs(col("label") - col("probability"))
    error_window = Window.partitionBy("scenario").orderBy(
        abs_error.desc(), "reading_id"
    )
    rank = row_number().over(error_window).alias("place")
    return (
        filter_no_pushdown(_assign_scenarios(scored), col("prediction") != col("label"))
        .select("scenario", rank, "reading_id", "label", "probability")
        .filter(col("place") <= top_n)
    )


def sweep_thresholds(
    scored: DataFrame,
    model_names: Sequence[str],
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute alarm metrics per model and threshold, where probability >= threshold is an alarm.

    Records are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    when_clauses = (
        f"WHEN probability >= {pct / 100}D THEN {pct}"
        for pct in sorted(threshold_percents)[::-1]
    )
    highest_threshold = expr(f"CASE {' '.join(when_clauses)} END").alias("highest")
    counts = _count_classes(scored, model_names, highest_threshold)
    is_alarm = (col("highest") >= col("threshold_pct")).eqNullSafe(True)
    return (
        counts.withColumn("threshold_pct", explode(lit(list(threshold_percents))))
        .groupBy("model_name", "threshold_pct")
        .agg(
            _sum_where(is_alarm, "attacks").alias("true_alarms"),
            _sum_where(is_alarm, "normals").alias("false_alarms"),
            _sum_where(~is_alarm, "attacks").alias("missed"),
        )
        .withColumn("alarm_precision", share_of("true_alarms", "false_alarms"))
        .withColumn("recall", share_of("true_alarms", "missed"))
    )


def roc_auc(
    scored: DataFrame, model_names: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute ROC AUC per model, counting a tied attack/normal pair as one half.

    Probabilities are rounded to `decimals` places and counted. The counts are ranked within narrow
    probability bands and then across bands, so no task sorts more than one band's distinct scores.
    """
    counts = _count_classes(
        scored, model_names, F.round("probability", decimals).alias("level")
    )
    score_counts = counts.fillna(0, ["attacks", "normals"]).selectExpr(
        "model_name",
        "level",
        f"floor(level * {RANKING_BANDS}) AS band",
        "if(level IS NULL, attacks + normals, 0) AS unscored",
        "if(level IS NULL, 0, attacks) AS attacks",
        "if(level IS NULL, 0, normals) AS normals",
    )
    num_pairs = col("attacks").cast("double") * col("normals")
    band_totals = _sum_concordant_pairs(
        score_counts.withColumn("wins", num_pairs / 2), ["model_name", "band"], "level"
    )
    model_totals = _sum_concordant_pairs(band_totals, ["model_name"], "band")
    return model_totals.withColumn("auc", try_divide("wins", num_pairs)).drop("wins")


def compute_calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability to observed attack rate per model and probability bin."""
    bin_no = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast("int")
    return (
        scored.filter(isnotnull("probability"))
        .groupBy("model_name", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("readings"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("attack_share"),
        )
    )


def compute_pairwise_agreement(
    predictions: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Count how often each pair of models agrees, and which is correct when they disagree.

    Expects `<name>_prediction` columns. Records are pre-aggregated by label and predictions.
    """
    pairs = list(combinations(sorted(model_names), 2))
    prediction_counts = predictions.groupBy(
        when(is_labelled(), col("label")).alias("label"),
        *(f"{name}_prediction" for name in model_names),
    ).count()
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}_prediction, {b}_prediction" for a, b in pairs
    )
    pair_counts = prediction_counts.selectExpr(
        "label",
        "count",
        f"stack({len(pairs)}, {stack_args}) AS (model_a, model_b, a, b)",
    )
    all_pairs = create_small_dataframe(
        predictions.sparkSession, pairs, "model_a string, model_b string"
    )
    conditions = {
        "both_normal": "a = 0 AND b = 0",
        "both_anomaly": "a = 1 AND b = 1",
        "only_a": "a > b",
        "only_b": "a < b",
        "a_right": "a != b AND a = label",
        "b_right": "a != b AND b = label",
    }
    return (
        pair_counts.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("model_a", "model_b")
        .agg(
            *(
                _sum_where(expr(condition), "count").alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def compute_parity(
    predictions: DataFrame, reference_name: str, candidate_name: str
) -> DataFrame:
    """Summarize in one row how two variants of a model differ, using their `<name>_` columns."""
    reference_prob = col(f"{reference_name}_probability")
    candidate_prob = col(f"{candidate_name}_probability")
    is_flipped = col(f"{reference_name}_prediction") != col(
        f"{candidate_name}_prediction"
    )
    return predictions.agg(
        count("*").alias("readings"),
        count_if(reference_prob.isNull() != candidate_prob.isNull()).alias(
            "scored_by_one_only"
        ),
        count_if(is_flipped).alias("flipped_verdicts"),
        F.max(F.abs(reference_prob - candidate_prob)).alias("max_difference"),
    )


def compute_detection_delays(readings: DataFrame, model: Model) -> DataFrame:
    """Compute the extent and detection delay of each attack (consecutive readings labelled 1).

    Uses gaps-and-islands grouping: readings in one attack share the same count of preceding normal
    readings. Only attack readings are scored; normal readings need only their ID and label.
    """
    label = col("label")
    attacks = model.score(readings.filter(label == 1)).select(
        "reading_id", "label", "prediction"
    )
    normals = readings.filter(label == 0).select("reading_id", "label")
    numbered = with_running_aggregates(
        attacks.unionByName(normals, allowMissingColumns=True),
        [],
        "reading_id",
        compute_block_boundaries(readings, "reading_id"),
        attack=count_before(label == 0),
        place=count_before(),
    )
    is_flagged = col("prediction") == 1
    return (
        numbered.filter(label == 1)
        .groupBy("attack")
        .agg(
            F.min("reading_id").alias("first_reading_id"),
            F.max("reading_id").alias("last_reading_id"),
            count("*").alias("readings"),
            count_if(is_flagged).alias("flagged"),
            (F.min(when(is_flagged, col("place"))) - F.min("place")).alias(
                "delay_readings"
            ),
        )
        .drop("attack")
    )


def _sum_concordant_pairs(
    bucket_counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum bucket counts per key, adding to `wins` each pair of attack and lower-bucket normal."""
    lower_buckets = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    normals_below = zeroifnull(F.sum("normals").over(lower_buckets)).cast("double")
    return (
        bucket_counts.withColumn("wins", col("wins") + col("attacks") * normals_below)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attacks", "normals", "unscored", "wins")
            )
        )
    )


def _assign_scenarios(scored: DataFrame) -> DataFrame:
    return scored.withColumn("scenario", scenario_key()).filter(isnotnull("scenario"))


def _sum_where(condition: Column, value_expr: str) -> Column:
    return F.sum(when(condition, zeroifnull(expr(value_expr))).otherwise(0))


def _count_classes(
    scored: DataFrame, model_names: Sequence[str], bucket: Column
) -> DataFrame:
    """Count `attacks` and `normals` per model and bucket; placeholder rows retain every model."""
    counts = scored.groupBy("model_name", bucket).agg(
        count_if(col("label") == 1).alias("attacks"),
        count_if(col("label") == 0).alias("normals"),
    )
    all_models = create_small_dataframe(
        scored.sparkSession, zip(model_names), "model_name string"
    )
    return counts.unionByName(all_models, allowMissingColumns=True)
