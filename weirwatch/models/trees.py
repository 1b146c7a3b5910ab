"""Random forest and gradient-boosted tree models backed by a node table.

A single SQL expression over thousands of nodes would take seconds to plan and exceed Spark's
codegen limits, while joins would need one pass over the data per tree level. Instead, the nodes are
sent to tasks as arrays, and each slice of records traverses all trees one level at a time.
"""

from abc import abstractmethod
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from weirwatch.defaults import DECISION_THRESHOLD
from weirwatch.models.base import MatrixModel, Predictions, warn_if_incomplete
from weirwatch.models.numerics import sigmoid, slice_rows
from weirwatch.record import FEATURES
from weirwatch.session import scratch_folder
from weirwatch.sources.small import collect_as_arrow
from weirwatch.sources.tables import TREE_NODES

MAX_NODES = 2_000_000

_SPLIT_COLUMNS = ["feature_pos", "threshold", "left_no", "right_no"]


class TreeEnsemble(MatrixModel):
    """Base class for tree ensembles. Values <= threshold go left; null and NaN go right.

    An incomplete node table loads with a warning. A split missing its feature or threshold sends
    every record right, and a tree casts no vote if the decision path ends without a leaf value.
    """

    name: str
    # SQL expression for a node's value in Spark ML's saved model data for this ensemble type.
    _saved_value: str

    def __init__(self, nodes: pa.Table):
        """Flatten the node table into arrays in breadth-first order.

        Each leaf is its own right child with a NaN threshold, so records that reach it stay there.
        """
        levels = _group_nodes_by_level(nodes.to_pandas())
        flat_nodes = pd.concat(levels, ignore_index=True)
        if (
            flat_nodes.empty
            or not flat_nodes["feature_pos"].dropna().between(1, len(FEATURES)).all()
        ):
            raise ValueError(
                f"There are no trees over the declared features in '{self.name}'."
            )
        is_internal = _is_internal_node(flat_nodes).to_numpy()

        self.nodes = nodes
        self.size = len(levels[0])
        self.depth = len(levels) - 1
        self.tree_weight = levels[0]["tree_weight"].to_numpy()
        self.feature = flat_nodes["feature_pos"].fillna(1).to_numpy(np.intp) - 1
        self.threshold = (
            flat_nodes["threshold"].where(flat_nodes["feature_pos"].notna()).to_numpy()
        )
        self.right = np.where(
            is_internal, self.size - 1 + 2 * is_internal.cumsum(), flat_nodes.index
        )
        self.leaf_value = flat_nodes["leaf_value"].to_numpy()
        warn_if_incomplete(
            self.name,
            np.isnan(np.where(is_internal, self.threshold, self.leaf_value)).sum(),
        )

    def __getstate__(self) -> dict:
        """Exclude the node table from pickling, since tasks only need the arrays."""
        return {name: value for name, value in vars(self).items() if name != "nodes"}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load this ensemble's trees from a node table that may also contain other models."""
        nodes = TREE_NODES.read(spark, folder).where(col("model_name") == cls.name)
        return cls(collect_as_arrow(nodes, MAX_NODES))

    @classmethod
    def from_classifier(
        cls,
        spark: SparkSession,
        classifier: RandomForestClassificationModel | GBTClassificationModel,
    ) -> Self:
        """Build an ensemble from a fitted Spark ML classifier, including internal node values.

        PySpark doesn't expose a fitted model's nodes, so save the model and read its node table.
        """
        weights = ", ".join(f"{weight}D" for weight in classifier.treeWeights)
        with scratch_folder(spark) as folder:
            classifier.write().session(spark).save(folder)
            saved_nodes = spark.read.parquet(f"{folder}/data").select(
                "treeID", "nodeData.*"
            )
            nodes = saved_nodes.selectExpr(
                f"'{cls.name}' AS model_name",
                "bigint(treeID) AS tree_no",
                "bigint(id) AS node_no",
                f"array({weights})[treeID] AS tree_weight",
                "nullif(split.featureIndex + 1, 0) AS feature_pos",
                "get(split.leftCategoriesOrThreshold, 0) AS threshold",
                "bigint(nullif(leftChild, -1)) AS left_no",
                "bigint(nullif(rightChild, -1)) AS right_no",
                f"{cls._saved_value} AS leaf_value",
            )
            return cls(collect_as_arrow(nodes, MAX_NODES))

    def write(self, spark: SparkSession, folder: str) -> None:
        nodes_df = spark.createDataFrame(self.nodes, TREE_NODES.schema)
        nodes_df.coalesce(1).write.parquet(TREE_NODES.path(folder))

    def judge(self, features: np.ndarray) -> Predictions:
        vote_sum, vote_count = np.hstack(
            [self._add_up(self._votes(rows)) for rows in slice_rows(features)]
        )
        return self._verdicts(vote_sum, vote_count)

    def reads_as_null(self, values: np.ndarray, feature_index: int) -> np.ndarray:
        thresholds = self.threshold[
            (self.feature == feature_index) & ~np.isnan(self.threshold)
        ]
        return ~(values <= thresholds.max(initial=-np.inf))

    def alarms_by_size(self, features: np.ndarray) -> np.ndarray:
        """Return staged predictions: row k - 1 holds the alarm flags from the first k trees."""
        votes = np.hstack([self._votes(rows) for rows in slice_rows(features)])
        return self._verdicts(
            np.nancumsum(votes, axis=0), (~np.isnan(votes)).cumsum(axis=0)
        ).alarm

    def _votes(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value each record reaches in each tree, with shape (trees, records)."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * len(FEATURES)
        node = np.repeat(np.arange(self.size)[:, None], len(features), axis=1)
        # All indices are in bounds; "wrap" is used only because it is NumPy's fastest mode.
        for _ in range(self.depth):
            value = values.take(
                self.feature.take(node, mode="wrap") + row_offsets, mode="wrap"
            )
            goes_left = value <= self.threshold.take(node, mode="wrap")
            node = self.right.take(node, mode="wrap") - goes_left
        return self.leaf_value.take(node, mode="wrap")

    @staticmethod
    def _add_up(votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of non-NaN votes per record.

        Votes are summed in tree order so that identical records get identical floating-point sums.
        """
        is_valid = ~np.isnan(votes)
        return sum(np.where(is_valid, votes, 0)), is_valid.sum(axis=0)

    @abstractmethod
    def _verdicts(self, vote_sum: np.ndarray, vote_count: np.ndarray) -> Predictions:
        """Convert the sum and count of tree votes into predictions."""


class Forest(TreeEnsemble):
    """Random forest. The probability is the mean leaf value; above 0.5 it raises an alarm."""

    name = "forest"
    # Fraction of the node's training records that are labelled as attacks.
    _saved_value = (
        "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]))"
    )

    def _verdicts(self, vote_sum: np.ndarray, vote_count: np.ndarray) -> Predictions:
        with np.errstate(invalid="ignore"):
            probability = vote_sum / vote_count
        return Predictions(probability, probability > DECISION_THRESHOLD)


class BoostedTrees(TreeEnsemble):
    """Gradient-boosted trees. A positive margin (weighted sum of leaf values) raises an alarm."""

    name = "boosted"
    _saved_value = "prediction"

    def _votes(self, features: np.ndarray) -> np.ndarray:
        return super()._votes(features) * self.tree_weight[:, None]

    def _verdicts(self, vote_sum: np.ndarray, vote_count: np.ndarray) -> Predictions:
        return Predictions(sigmoid(2 * vote_sum), vote_sum > 0)


def _is_internal_node(nodes: pd.DataFrame) -> pd.Series:
    return nodes[_SPLIT_COLUMNS].notna().any(axis=1)


def _group_nodes_by_level(nodes: pd.DataFrame) -> list[pd.DataFrame]:
    """Group nodes by depth, starting with the roots in tree order.

    Each later level lists the left and right child of every internal node in the previous level.
    A child missing from the table becomes a row of nulls.
    """
    indexed = nodes.drop(columns="model_name").set_index(
        ["tree_no", "node_no"], drop=False
    )
    levels = [indexed[indexed["node_no"] == 0].sort_index()]
    while len(parents := levels[-1][_is_internal_node(levels[-1])]):
        children = parents[["left_no", "right_no"]].fillna(-1).to_numpy("int64").ravel()
        levels.append(
            indexed.reindex([parents["tree_no"].to_numpy("int64").repeat(2), children])
        )
        if sum(map(len, levels)) > 3 * len(nodes):
            raise ValueError("The nodes don't form trees.")
    return levels
