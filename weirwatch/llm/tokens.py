"""Encode texts with a `tokenizers` file, caching token ids to avoid re-tokenizing repeated words."""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weirwatch.llm.arrays import (
    to_binary_array,
    build_byte_mask,
    flatten_binary,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 << 20
PIECES_PER_CALL = 4_096

# Normalizer and pre-tokenizer configs of the two common BPE families whose tokens never cross a
# boundary from `_find_word_offsets`. All other tokenizers receive whole texts.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_WORD_CACHEABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

_IS_PUNCTUATION = build_byte_mask(b".,;:!?")
_IS_SPACE_OR_NEWLINE = build_byte_mask(b" \n")
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_GRAPHIC = build_byte_mask(range(0x21, 0x7F))
# No UTF-8 whitespace character starts with a byte from C3 to DF.
_IS_VISIBLE_LEAD_BYTE = _IS_GRAPHIC | build_byte_mask(range(0xC3, 0xE0))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_vocabulary_size(path: str) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def build_shared_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], pa.BinaryArray]:
    """Wrap `CachingEncoder.encode` for use in tasks. Only the driver needs the tokenizer file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.BinaryArray:
        # Each worker process caches the broadcast value, so its encoder is reused across tasks.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)

    return encode


class CachingEncoder:
    """Produces the same ids as the tokenizer, caching them per word until the cache is full.

    Special tokens are not added, and special token strings in the input are encoded as plain text.
    Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._by_word = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _WORD_CACHEABLE_CONFIGS and all(
            token["special"] for token in config["added_tokens"]
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each binary text as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._tokenize(texts)
        data, offsets = flatten_binary(texts)
        word_offsets = _find_word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        word_indices = pc.index_in(self._known, words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), new_ids]
        )
        if self._known.nbytes + self._known_ids.nbytes < MAX_REMEMBERED_BYTES:
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return ids.take(order)

    def _tokenize(self, inputs: pa.Array) -> pa.BinaryArray:
        encoded_batches = [pa.array([], pa.binary())]
        for start in range(0, len(inputs), PIECES_PER_CALL):
            batch = inputs.slice(start, PIECES_PER_CALL).to_numpy(zero_copy_only=False)
            texts = [raw_text.decode(errors="replace") for raw_text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = lengths_to_offsets(list(map(len, ids)))
            encoded_batches.append(
                to_binary_array(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)
            )
        return pa.concat_arrays(encoded_batches)


def append_end_id(
    encoded: pa.BinaryArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each encoded text and return the flattened ids and the text offsets."""
    ids, offsets = flatten_binary(encoded, ID_TYPE)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries before whitespace runs, a word's leading space and its trailing punctuation."""
    positions = np.flatnonzero((_IS_SPACE_OR_NEWLINE | _IS_PUNCTUATION)[data[1:-1]]) + 1
    prev_bytes = data[positions - 1]
    current_bytes = data[positions]
    next_bytes = data[positions + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (
        (_IS_GRAPHIC[prev_bytes] & _IS_SPACE_OR_NEWLINE[current_bytes])
        | ((current_bytes == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[next_bytes])
        | (_IS_LETTER[prev_bytes] & _IS_PUNCTUATION[current_bytes])
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
