"""Compute exact word counts for a corpus and map words to symbols for a sequence model.

The counts table grows with the corpus, so only the most frequent words are sent to executors.
All other words are looked up with a join.

Symbol 0 marks the end of a text. The next `SHAPES` symbols are hash buckets keyed on a word's first
and last bytes. The most frequent words get dedicated symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from weirwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_batches,
)
from weirwatch.llm.words import split_words
from weirwatch.session import MaterializeFn
from weirwatch.sources.small import collect_as_arrow

END = 0
SHAPE_BITS = 12
SHAPES = 1 << SHAPE_BITS
SYMBOL_TYPE = np.dtype("<u2")
COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_LENGTH = 64
MIN_COUNT_FOR_SYMBOL = 5
ENCODED_SCHEMA = "symbols binary, common_known bigint, common_weight double, rare_words array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """Word statistics of the training corpus. The end-of-text marker counts as a word."""

    tokens: int
    distinct: int
    common_words: pa.BinaryArray
    common_counts: np.ndarray
    own_symbols: int
    # Sum of add-one smoothed word counts per symbol, plus one per shape symbol for unseen words.
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode binary texts into the `ENCODED_SCHEMA` columns.

        For common words and the end-of-text marker, `common_known` counts those seen in training
        and `common_weight` sums log10(count + 1). All other words are listed in `rare_words`.
        """
        words = split_words(texts, lower=True)
        word_indices = pc.index_in(self.common_words, words.distinct)
        rank = np.full(len(words.distinct), len(self.common_words))
        rank[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        word_symbols = np.where(
            rank < self.own_symbols,
            1 + SHAPES + rank,
            compute_shape_symbols(words.distinct),
        )
        word_counts = np.append(self.common_counts, 0)[rank]

        offsets, codes = words.text_offsets, words.codes
        symbols = np.insert(word_symbols.astype(SYMBOL_TYPE)[codes], offsets[1:], END)
        is_rare = (word_counts == 0)[codes]
        rare_offsets = lengths_to_offsets(is_rare)[offsets]
        weights = np.bincount(
            lengths_to_segment_ids(np.diff(offsets)),
            np.log10(word_counts + 1)[codes],
            len(texts),
        )
        rare_words = words.distinct.take(codes[is_rare])
        return {
            "symbols": to_binary_array(symbols, offsets + np.arange(len(offsets))),
            "common_known": np.diff(offsets - rare_offsets) + (self.masses[END] > 1),
            "common_weight": weights + np.log10(self.masses[END]),
            "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }


def compute_shape_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's first two and last two bytes to a shape symbol."""
    data, offsets = flatten_binary(words)
    first, last = offsets[:-1], offsets[1:] - 1
    hashes = np.zeros(len(words), np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        hashes = (hashes + data[positions]) * GOLDEN_RATIO_64
    return 1 + (hashes >> 64 - SHAPE_BITS).astype(np.int64)


def count_words(
    texts_df: DataFrame, own_symbols: int, materialize: MaterializeFn
) -> tuple[DataFrame, Vocabulary]:
    """Count words in binary texts and return a (`word`, `count`) DataFrame and the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"], lower=True)
            columns = {
                "word": words.distinct,
                "shape": compute_shape_symbols(words.distinct),
            }
            yield pa.record_batch(columns | {"count": np.bincount(words.codes)})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word binary, shape bigint, count bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )
    shape_stats = counts_df.groupBy("shape").agg(
        F.sum("count").alias("tokens"), count("*").alias("n")
    )
    shape_stats = collect_as_arrow(shape_stats, SHAPES)
    common_words = _get_most_frequent_words(
        counts_df.filter(octet_length("word") <= MAX_COMMON_WORD_LENGTH)
    )
    common_counts = common_words["count"].to_numpy()
    num_texts = texts_df.count()
    num_dedicated = min(own_symbols, int((common_counts >= MIN_COUNT_FOR_SYMBOL).sum()))

    token_counts = shape_stats["tokens"].to_numpy()
    distinct_counts = shape_stats["n"].to_numpy()
    masses = np.concatenate(
        [[num_texts + 1], np.ones(SHAPES), common_counts[:num_dedicated] + 1]
    )
    masses[shape_stats["shape"].to_numpy()] += token_counts + distinct_counts
    np.subtract.at(
        masses,
        common_words["shape"].to_numpy()[:num_dedicated],
        common_counts[:num_dedicated] + 1,
    )
    vocabulary = Vocabulary(
        tokens=int(token_counts.sum()) + num_texts,
        distinct=int(distinct_counts.sum()) + (num_texts > 0),
        common_words=common_words["word"].combine_chunks(),
        common_counts=common_counts,
        own_symbols=num_dedicated,
        masses=masses,
    )
    return counts_df.select("word", "count"), vocabulary


def _get_most_frequent_words(counts_df: DataFrame) -> pa.Table:
    """Return up to `COMMON_WORDS` words by descending count, keeping or dropping ties together."""
    histogram = counts_df.groupBy("count").agg(count("*").alias("words"))
    histogram = collect_as_arrow(
        histogram.orderBy(desc("count")).limit(COMMON_WORDS), COMMON_WORDS
    )
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > COMMON_WORDS
    cutoff_count = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    common_words = counts_df.filter(col("count") > cutoff_count).toArrow()
    return common_words.sort_by([("count", "descending"), ("word", "ascending")])
