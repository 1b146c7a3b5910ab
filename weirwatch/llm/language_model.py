"""Score documents with a hidden Markov language model trained on the corpus itself.

Hidden states emit symbols (see `vocabulary`). A symbol that represents multiple words emits each
in proportion to its count plus one. Each Baum-Welch iteration computes expected counts over all
training texts, and Spark sums them across partitions. A text's score is its exact likelihood.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from weirwatch.llm.arrays import flatten_binary, split_batches
from weirwatch.llm.corpus import text_bytes
from weirwatch.llm.hidden_markov import HiddenMarkov, split_sequences
from weirwatch.llm.vocabulary import (
    ENCODED_SCHEMA,
    SHAPES,
    SYMBOL_TYPE,
    Vocabulary,
    count_words,
)
from weirwatch.operators.lookup import salted_join
from weirwatch.operators.tallies import Sums, sum_partition_arrays
from weirwatch.session import truncate_lineage, scratch_tables

SYMBOLS_PER_PASS = 1 << 19

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarkovConfig:
    """Model size and training hyperparameters.

    Training splits texts into segments of `segment_tokens` to bound memory use in the backward
    pass; scoring does not. Each state is smoothed towards the unigram symbol distribution with a
    weight of `smoothing` tokens per symbol.
    """

    states: int = 16
    word_symbols: int = 16_384
    iterations: int = 5
    segment_tokens: int = 512
    smoothing: float = 0.5
    seed: int = 42

    def __post_init__(self):
        if self.word_symbols + SHAPES > np.iinfo(SYMBOL_TYPE).max:
            raise ValueError("There are too many word symbols for 16 bits.")


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    recipe: MarkovConfig = MarkovConfig(),
) -> DataFrame:
    """Train on all documents for which `held_out` isn't true, and score every document.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under an add-one smoothed unigram model), `score` (log10
    probability under the Markov model) and its per-token `perplexity` for every row.

    A null or empty text contains only the end token, and long texts are never truncated. Rows with
    null or duplicate ids are included. Other columns are ignored. Without training data, all
    symbols are equally likely. Empty input returns no rows.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        col("doc_id").cast("bigint"), is_held_out.alias("held_out"), text_bytes()
    )
    with scratch_tables(docs.sparkSession) as materialize:
        counts, vocabulary = count_words(
            texts.filter("NOT held_out"), recipe.word_symbols, materialize
        )
        encoded = materialize(_encode_texts(texts, vocabulary))
        model = fit_markov(encoded.filter("NOT held_out"), vocabulary.masses, recipe)

        rare = encoded.select("row_no", explode("rare_words").alias("word"))
        rare = (
            salted_join(rare, counts, ["word"])
            .groupBy("row_no")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_weight"),
            )
        )
        weight = col("common_weight") + zeroifnull("rare_weight")
        log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        score = weight + col("symbol_score")
        scored = _with_symbol_scores(encoded, model, vocabulary.masses).join(
            rare, "row_no", "left"
        )
        result = scored.select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("common_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (weight - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
        return truncate_lineage(result)


def fit_markov(
    sequences: DataFrame, masses: np.ndarray, recipe: MarkovConfig
) -> HiddenMarkov:
    """Run Baum-Welch on the `symbols` column, given unnormalized symbol frequencies `masses`."""
    unigram = masses / masses.sum()
    model = HiddenMarkov.around(unigram, recipe.states, recipe.seed)
    for iteration in range(recipe.iterations):
        counts = _compute_expected_counts(
            sequences, model.narrowed(), recipe.segment_tokens
        )
        log.info(
            "Step %d starts at log10 likelihood %.0f",
            iteration,
            counts["log10_likelihood"],
        )
        model = HiddenMarkov.from_counts(
            counts, recipe.smoothing * len(unigram) * unigram
        )
    return model


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkov, segment_tokens: int
) -> Sums:
    segments_per_pass = max(1, SYMBOLS_PER_PASS // segment_tokens)

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
        for batch in batches:
            symbols, offsets = flatten_binary(batch["symbols"], SYMBOL_TYPE)
            offsets = split_sequences(offsets, segment_tokens)
            for start in range(0, len(offsets) - 1, segments_per_pass):
                yield model.expected_counts(
                    symbols, offsets[start : start + segments_per_pass + 1]
                )

    shapes = {name: param.shape for name, param in vars(model).items()}
    return sum_partition_arrays(
        sequences.select("symbols"),
        compute_partial_counts,
        log10_likelihood=(),
        **shapes,
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            passthrough_columns = {name: batch[name] for name in ("doc_id", "held_out")}
            yield pa.record_batch(
                passthrough_columns | vocabulary.encode(batch["text"])
            )

    encoded = texts.mapInArrow(
        encode_partition, f"doc_id bigint, held_out boolean, {ENCODED_SCHEMA}"
    )
    return encoded.withColumn("row_no", monotonically_increasing_id())


def _with_symbol_scores(
    encoded: DataFrame, model: HiddenMarkov, masses: np.ndarray
) -> DataFrame:
    """Add `n_tokens` and `symbol_score`, the text's score excluding the per-word count terms."""
    scaled_model = replace(model, emission=model.emission / masses[:, None])

    @arrow_udf("double")
    def score_symbols(symbols: pa.Array) -> pa.Array:
        return pa.array(
            scaled_model.log10_likelihoods(*flatten_binary(symbols, SYMBOL_TYPE))
        )

    n_tokens = expr(f"octet_length(symbols) DIV {SYMBOL_TYPE.itemsize}")
    return encoded.withColumns(
        {"n_tokens": n_tokens, "symbol_score": score_symbols("symbols")}
    )
