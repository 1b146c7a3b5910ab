"""Test connected components on long paths, large star graphs and random graphs."""

import random
from itertools import pairwise

from tests.compare import assert_rows_equal
from tests.llm.brute_force import find_connected_components
from weirwatch.llm.components import connected_components
from weirwatch.session import scratch_tables
from weirwatch.sources.small import create_small_dataframe


def test_labels_converge_to_min_node_id_in_few_iterations(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((999, leaf) for leaf in range(200, 600)),
        *(
            (rng.randrange(1_000, 1_100), rng.randrange(1_000, 1_100))
            for _ in range(70)
        ),
        (2_000, 2_000),
    ]
    materialized_dfs = []
    with scratch_tables(spark) as materialize:

        def materialize_and_track(df):
            materialized_dfs.append(materialize(df))
            return materialized_dfs[-1]

        components_df = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint"),
            materialize_and_track,
        )
        assert_rows_equal(
            components_df,
            find_connected_components([(a, b) for a, b in edges if a != b]).items(),
        )
    assert len(materialized_dfs) <= 2 * 10
