"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from weirwatch.operators.lookup import salted_join
from weirwatch.session import MaterializeFn


def connected_components(pairs_df: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Label each `node` linked to another node with the smallest node in its `component`.

    `pairs_df` has two columns of the same orderable type. In each iteration, a node's parent is the
    minimum of itself and its neighbours. The edge to the parent is redirected to the grandparent
    (pointer jumping), and every other edge is moved to the parents of its endpoints. The edge count
    never grows, and path lengths halve until every component is a star.
    """
    edges_df = _build_edges(pairs_df, *map(col, pairs_df.columns))
    while True:
        edges_df = materialize(edges_df)
        nodes_df = materialize(_nodes(edges_df))
        if nodes_df.filter("lesser > 0 AND degree > 1").isEmpty():
            return nodes_df.select("node", col("parent").alias("component"))
        for endpoint in ("high", "low"):
            parents_df = nodes_df.select("node", "parent", "degree").toDF(
                endpoint, f"{endpoint}_parent", "degree"
            )
            edges_df = salted_join(
                edges_df, parents_df, [endpoint], count="degree"
            ).drop("degree")
        is_parent_edge = col("low") == col("high_parent")
        src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        edges_df = _build_edges(edges_df, src, col("low_parent"))


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()


def _nodes(edges_df: DataFrame) -> DataFrame:
    """Compute each node's parent (possibly itself), degree and number of smaller neighbours."""
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("parent"),
        count("*").alias("degree"),
        count_if(col("low") != col("node")).alias("lesser"),
    )
