"""Score document quality using multiple-instance learning over passages.

A document is a bag of passages (`passages`), and gated attention learns to weight them from
document-level labels (`gated_attention`). A single low-quality passage can therefore dominate a
long document's score, whereas averaging over the whole text would mask it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from weirwatch.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_segment_ids,
    split_batches,
)
from weirwatch.llm.corpus import row_key, text_bytes
from weirwatch.llm.gated_attention import (
    AttentionNetwork,
    AttentionConfig,
    fit_attention,
    sigmoid,
)
from weirwatch.llm.passages import (
    NUM_FEATURES,
    PASSAGE_BYTES,
    Bags,
    encode_passages,
    compute_passage_offsets,
)
from weirwatch.operators.columns import filter_no_pushdown
from weirwatch.operators.lookup import salted_join
from weirwatch.sources.small import collect_as_arrow


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 20_000,
    max_passages: int = 150_000,
    recipe: AttentionConfig = AttentionConfig(),
) -> AttentionNetwork:
    """Fit a model on the full texts of a bounded, deterministic sample of labelled documents.

    Up to `max_documents` are sampled in hash order, skipping any that would exceed the
    `max_passages` budget; the features take at most 40 MB by default. Labels other than 0 and 1,
    and labels with a null or unmatched id, are ignored. Labels with the same id are averaged, and
    documents are deduplicated. Without any labels, the model scores every text 0.5.
    """
    targets = labels.filter(col(label).isin(0, 1)).groupBy("doc_id")
    targets = targets.agg(avg(label).alias("target"))
    n_passages = greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1))
    doc_sizes = docs.select(
        "doc_id", row_key().alias("key"), n_passages.alias("passages")
    )
    labelled = salted_join(doc_sizes, targets, ["doc_id"]).drop("doc_id").distinct()
    candidates = collect_as_arrow(
        labelled.orderBy(xxhash64("key"), "key").limit(max_documents), max_documents
    )
    sample = candidates.filter(
        _select_within_budget(candidates["passages"].to_pylist(), max_passages)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = encode_passages(batch["text"])
            features = to_binary_array(
                bags.features.ravel(), bags.offsets * NUM_FEATURES
            )
            yield batch.select(["draw", "target"]).append_column("features", features)

    sample_df = broadcast(docs.sparkSession.createDataFrame(sample, labelled.schema))
    texts = docs.select(row_key().alias("key"), text_bytes()).join(sample_df, "key")
    texts = texts.dropDuplicates(["key"]).select(
        xxhash64("key").alias("draw"), "target", "text"
    )
    encoded = texts.mapInArrow(
        encode_partition, "draw bigint, target double, features binary"
    )
    examples = encoded.toArrow().sort_by("draw")
    features, offsets = flatten_binary(
        examples["features"].combine_chunks(), np.float32
    )
    bags = Bags(features.reshape(-1, NUM_FEATURES), offsets // NUM_FEATURES)
    return fit_attention(bags, examples["target"].to_numpy().astype(np.float32), recipe)


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the highest-attention passage for every row.

    `n_passages` passages cover the full text without truncation. The highest-attention passage
    (the first, on ties) starts at byte `focus_start` and has weight `focus_weight`. Scores depend
    only on the text: a null or empty text is one empty passage, and rows with null or duplicate ids
    are scored normally. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _verdict(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    scored = docs.select(
        struct("*").alias("row"), _verdict(model)["score"].alias("score")
    )
    return filter_no_pushdown(scored, col("score") >= min_score).select("row.*")


def _select_within_budget(sizes: list[int], budget: int) -> pa.BooleanArray:
    """Return a mask that greedily selects, in order, each size that fits the remaining budget."""
    mask = []
    for size in sizes:
        mask.append(size <= budget)
        budget -= size * mask[-1]
    return pa.array(mask, pa.bool_())


def _verdict(model: AttentionNetwork) -> Column:
    def predict_batch(texts: pa.Array) -> pa.StructArray:
        bags = encode_passages(texts)
        output = model.forward(bags)
        n_passages = np.diff(bags.offsets)
        top_passages = np.lexsort(
            [-output.attention, lengths_to_segment_ids(n_passages)]
        )[bags.offsets[:-1]]
        byte_offsets, _ = compute_passage_offsets(flatten_binary(texts)[1])
        predictions = {
            "score": sigmoid(output.logits.astype(float)),
            "n_passages": n_passages,
            "focus_start": byte_offsets[top_passages] - byte_offsets[bags.offsets[:-1]],
            "focus_weight": output.attention[top_passages].astype(float),
        }
        return pa.record_batch(predictions).to_struct_array()

    @arrow_udf(
        "score double, n_passages bigint, focus_start bigint, focus_weight double"
    )
    def predict_quality(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], max_bytes=1 << 20)
        return pa.concat_arrays([predict_batch(batch["text"]) for batch in batches])

    return predict_quality(text_bytes())
