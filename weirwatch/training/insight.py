"""Models trained for interpretability rather than serving."""

from collections.abc import Iterator

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, explode, expr, shiftright

from weirwatch.defaults import SEED
from weirwatch.record import FEATURES, FIELDS
from weirwatch.session import cached
from weirwatch.sources.small import (
    collect_as_arrow,
    materialize_small,
    create_small_dataframe,
)
from weirwatch.sources.versions import publish
from weirwatch.training.classifiers import FEATURE_BINS, fit_classifier, random_forest

# Maps node number to (feature, threshold). Records with feature <= threshold go to the left child.
type Rules = dict[int, tuple[str, float]]


def compute_feature_importance(records_df: DataFrame) -> DataFrame:
    """Rank features by impurity-based importance in a random forest fitted on valid records."""
    with cached(records_df.select(*FIELDS)) as train_df:
        importances = [0.0] * len(FEATURES)
        if train_df.count():
            forest = fit_classifier(train_df, random_forest()).classifier
            importances = forest.featureImportances.toArray()
    ranked = sorted(zip(FEATURES, map(float, importances)), key=lambda entry: -entry[1])
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, start=1)]
    return create_small_dataframe(
        records_df.sparkSession, rows, "rank int, feature string, importance double"
    )


def extract_alarm_rules(
    records_df: DataFrame, model_path: str, max_depth: int = 5
) -> DataFrame:
    """Fit a decision tree on valid records, save it, and return its nodes with record counts.

    Node 1 is the root. Node k sends records with feature <= threshold to 2k, the rest to 2k + 1.
    """
    with cached(records_df.select(*FIELDS)) as train_df:
        rules = _fit_rules(train_df, model_path, max_depth) if train_df.count() else {}
        leaf_counts_df = train_df.groupBy(
            expr(_build_leaf_id_expr(rules, 1)).alias("leaf"), "label"
        ).count()
        path = array(*(shiftright("leaf", level) for level in range(max_depth + 1)))
        by_node = leaf_counts_df.withColumn(
            "node_no", explode(array_remove(path, 0))
        ).groupBy("node_no")
        attack_count = col("count") * col("label").cast("bigint")
        node_counts_df = materialize_small(
            by_node.agg(
                F.sum("count").alias("readings"), F.sum(attack_count).alias("attacks")
            )
        )
    splits_df = create_small_dataframe(
        records_df.sparkSession,
        ((node_no, *rule) for node_no, rule in rules.items()),
        "node_no int, feature string, threshold double",
    )
    majority_class = (col("attacks") * 2 > col("readings")).cast("double")
    return splits_df.join(node_counts_df, "node_no", "right").withColumn(
        "prediction", majority_class
    )


def _fit_rules(train_df: DataFrame, model_path: str, max_depth: int) -> Rules:
    """Fit and save a decision tree and return its split rules.

    PySpark doesn't expose a fitted tree's nodes, so they are read from the saved model's data.
    """
    spark = train_df.sparkSession
    tree = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=FEATURE_BINS, seed=SEED
    )
    version_dir = publish(
        spark, model_path, fit_classifier(train_df, tree).classifier.save
    )
    node_rows = collect_as_arrow(
        spark.read.parquet(f"{version_dir}/data"), 2 ** (max_depth + 1)
    ).to_pylist()
    nodes_by_id = {node["id"]: node for node in node_rows}

    def iter_subtree_rules(
        node: dict, node_no: int
    ) -> Iterator[tuple[int, tuple[str, float]]]:
        if node["leftChild"] in nodes_by_id:
            split = node["split"]
            yield node_no, (
                FEATURES[split["featureIndex"]],
                split["leftCategoriesOrThreshold"][0],
            )
            yield from iter_subtree_rules(nodes_by_id[node["leftChild"]], 2 * node_no)
            yield from iter_subtree_rules(
                nodes_by_id[node["rightChild"]], 2 * node_no + 1
            )

    return dict(iter_subtree_rules(nodes_by_id[0], 1))


def _build_leaf_id_expr(rules: Rules, node_no: int) -> str:
    if node_no not in rules:
        return str(node_no)
    feature, threshold = rules[node_no]
    left = _build_leaf_id_expr(rules, 2 * node_no)
    right = _build_leaf_id_expr(rules, 2 * node_no + 1)
    return f"if({feature} <= double('{threshold}'), {left}, {right})"
