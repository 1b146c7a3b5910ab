"""Split batches of texts into words. A word is a run of bytes without ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weirwatch.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets


class DictionaryEncodedWords(NamedTuple):
    """The words of a batch, stored as indices into a much smaller dictionary of distinct words."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    first_bytes: np.ndarray
    text_offsets: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> DictionaryEncodedWords:
    """Split binary texts into words, lowercasing ASCII letters if `lower` is set."""
    data, offsets = flatten_binary(texts)
    if lower:
        data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = words.indices.to_numpy()
    return DictionaryEncodedWords(
        words.dictionary, codes, starts, np.searchsorted(starts, offsets)
    )
