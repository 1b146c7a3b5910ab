"""Synthetic texts, edge-case rows and DataFrame builders for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from weirwatch.sources.small import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñe ör".split()
# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row id node score spans cut start words seed digest copies region anchor shard slot "
    "block part tie window held_out target before _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\n "),
        (None, None),
        (None, generate_text(9_004, 60)),
        (9_005, generate_text(9_005, 60)),
        (9_005, generate_text(9_005, 60)),
        (9_005, generate_text(9_006, 60)),
        (-(2**63), "x"),
        (2**63 - 1, "Ünïcode 中文 😀 \x00 text"),
        (9_007, generate_text(9_007, 40_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a column with a dot in its name, and a map column."""
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return df.selectExpr(
        "*", *extra_columns, "int(NULL) AS `odd.name`", "map('a', 1) AS meta"
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of IDs and texts with extra columns, in at most three partitions."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(3))
