"""Corpus table definitions and row key helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from weirwatch.operators.lookup import salted_join
from weirwatch.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
EMBEDDINGS = Table(
    "embeddings", "vec_id bigint, embedding array<float>, label int", ("vec_id",)
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", ("item_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)

ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a composite key from a row's ID and content hash.

    IDs may be null or duplicated. This key is never null and is shared only by rows with the same
    ID and content, so a filtering decision for one text is never applied to another.
    """
    # Match the stored key type so that joins need no cast and can reuse a shuffle.
    return struct(id_column, xxhash64(content_column)).cast(ROW_KEY_TYPE)


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes aliased to `text`, treating null as empty."""
    return coalesce(column, lit("")).cast("binary").alias("text")


def sort_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text_bytes`, sorted by ascending ID within and across partitions.

    Null IDs sort first, and ties are broken by a hash of the text.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), text_bytes())
    texts_df = texts_df.withColumn("tie", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    return sorted_df.drop("tie")


def wrap_with_key(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each document in a `row` struct alongside its `key` to avoid column name collisions."""
    return docs_df.select(
        row_key().alias("key"), struct("*").alias("row"), *extra_columns
    )


def exclude_by_key(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join the documents against `rejected_df` on `key`, preserving all document columns."""
    rejected_keys_df = rejected_df.select("key").distinct()
    return salted_join(
        wrap_with_key(docs_df), rejected_keys_df, ["key"], "left_anti"
    ).select("row.*")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
