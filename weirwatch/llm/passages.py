"""Split texts into passages and extract a fixed-length feature vector for each passage.

The features are histograms of character classes, word lengths and repetition, whose importance a
model learns. They do not depend on a vocabulary, so they are language-agnostic.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from weirwatch.llm.words import split_words

PASSAGE_BYTES = 512
MAX_WORD_LENGTH = 20
_CHAR_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(character.encode() for character in " \n\t" + string.punctuation),
)
# Unlisted bytes are control characters, which form one additional class.
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.full(256, len(_CHAR_CLASSES), np.uint8)
for _kind, _members in enumerate(_CHAR_CLASSES):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _kind

NUM_FEATURES = _NUM_CHAR_CLASSES + MAX_WORD_LENGTH + 5


class Bags(NamedTuple):
    """Passages grouped by text: one row of `features` per passage, and per-text row `offsets`."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the passages of the texts at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def compute_passage_offsets(text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of all passages and each text's offset into the passages.

    Each text is split evenly into the fewest passages of at most `PASSAGE_BYTES`. An empty text
    has one empty passage.
    """
    lengths = np.diff(text_offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    text_ids = lengths_to_segment_ids(counts)
    positions = concat_ranges(np.zeros_like(counts), counts)
    starts = text_offsets[text_ids] + lengths[text_ids] * positions // counts[text_ids]
    return np.append(starts, text_offsets[-1]), lengths_to_offsets(counts)


def encode_passages(texts: pa.Array) -> Bags:
    """Extract passage features from binary texts. Words belong to the passage they start in."""
    data, text_offsets = flatten_binary(texts)
    byte_offsets, bag_offsets = compute_passage_offsets(text_offsets)
    words = split_words(texts)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(np.searchsorted(words.first_bytes, byte_offsets))
    passage_ids = lengths_to_segment_ids(n_words)

    word_length_bins = (
        np.minimum(pc.binary_length(words.distinct).to_numpy(), MAX_WORD_LENGTH) - 1
    )
    codes = words.codes.astype(np.uint64)
    text_ids = lengths_to_segment_ids(np.diff(words.text_offsets)).astype(np.uint64)
    prev_codes = [
        np.where(np.roll(text_ids, lag) == text_ids, np.roll(codes, lag) + 1, 0)
        for lag in (1, 2)
    ]
    prev_codes[0][:1] = prev_codes[1][:2] = 0
    trigrams = (
        (text_ids * GOLDEN_RATIO_64 + prev_codes[1]) * GOLDEN_RATIO_64 + prev_codes[0]
    ) * GOLDEN_RATIO_64 + codes
    repetitions = [
        passage_ids[prev_codes[0] == codes + 1],
        _find_duplicate_key_passages(
            passage_ids.astype(np.uint64) * GOLDEN_RATIO_64 + codes, passage_ids
        ),
        _find_duplicate_key_passages(trigrams, passage_ids),
    ]
    word_features = [
        _compute_histograms(word_length_bins[words.codes], MAX_WORD_LENGTH, n_words),
        *(np.bincount(ids, minlength=len(n_words)) for ids in repetitions),
    ]
    normalized_features = [
        _compute_histograms(_BYTE_TO_CHAR_CLASS[data], _NUM_CHAR_CLASSES, n_bytes)
        / np.maximum(n_bytes, 1)[:, None],
        np.column_stack(word_features) / np.maximum(n_words, 1)[:, None],
        n_bytes / PASSAGE_BYTES,
        n_words / PASSAGE_BYTES,
    ]
    # The square root stabilizes variance across rare and common events.
    return Bags(
        np.sqrt(np.column_stack(normalized_features), dtype=np.float32), bag_offsets
    )


def _compute_histograms(
    values: np.ndarray, n_bins: int, lengths: np.ndarray
) -> np.ndarray:
    bin_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    bin_indices += values
    return np.bincount(bin_indices, minlength=len(lengths) * n_bins).reshape(-1, n_bins)


def _find_duplicate_key_passages(
    keys: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return the passage id of each duplicate key, excluding first occurrences."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return passage_ids[1:][codes[1:] <= np.maximum.accumulate(codes)[:-1]]
