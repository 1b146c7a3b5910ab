"""Compute exact sensor medians without sorting or shuffling the values.

A quantile sketch gives lower and upper bounds on the median, and an exact count checks whether it
equals either bound. If not, the search repeats on the values between them, about 1 in 300.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from weirwatch.functions.statistics import QUANTILE_ACCURACY, quantiles
from weirwatch.functions.values import is_finite
from weirwatch.operators.features import feature_values
from weirwatch.record import FEATURES
from weirwatch.session import scratch_tables
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe

# The step between adjacent quantiles is ten times the sketch's maximum error.
QUANTILE_STEPS = QUANTILE_ACCURACY // 10


def compute_feature_medians(records: DataFrame) -> dict[str, float]:
    """Return the median of each feature with finite values (the lower median for even counts)."""
    values = feature_values(records).filter(is_finite("value"))
    target_ranks, medians = {}, {}
    with scratch_tables(records.sparkSession) as materialize:
        while True:
            with_bounds = values.join(
                broadcast(_estimate_rank_bounds(values, target_ranks)), "index"
            )
            counts = with_bounds.groupBy("index", "rank", "low", "high").agg(
                expr("count_if(value <= low)"), expr("count_if(value < high)")
            )
            target_ranks = {}
            for index, rank, low, high, count_le_low, count_lt_high in counts.collect():
                if count_le_low < rank <= count_lt_high:
                    target_ranks[index] = rank - count_le_low
                else:
                    medians[index] = low if rank <= count_le_low else high
            if not target_ranks:
                return {FEATURES[index]: medians[index] for index in sorted(medians)}
            candidates = with_bounds.filter("low < value AND value < high")
            values = materialize(
                candidates.filter(col("index").isin(*target_ranks)).select(
                    "index", "value"
                )
            )


def _estimate_rank_bounds(values: DataFrame, target_ranks: dict[int, int]) -> DataFrame:
    """Return each feature's one-based target `rank` (default: median) and bounds on its value."""
    probabilities = [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)]
    sketches = values.groupBy("index").agg(
        count("*").alias("size"), quantiles("value", probabilities).alias("grid")
    )
    bounds = []
    for index, size, grid in map(
        dict.values, collect_as_arrow(sketches, len(FEATURES)).to_pylist()
    ):
        rank = target_ranks.get(index, (size + 1) // 2)
        step = rank * QUANTILE_STEPS // size
        bounds.append(
            (index, rank, grid[max(step - 1, 0)], grid[min(step + 2, QUANTILE_STEPS)])
        )
    return create_small_dataframe(
        values.sparkSession, bounds, "index int, rank bigint, low double, high double"
    )
