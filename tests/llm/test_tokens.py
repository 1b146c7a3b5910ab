"""Test that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from weirwatch.llm import tokens
from weirwatch.llm.tokens import ID_TYPE, CachingEncoder, resolve_tokenizer_path

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_STRINGS = [
    *" \n\t\r.,!?:'asdJ19éßΣİ中😀 \u0085 ́̌\x1c",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Path(resolve_tokenizer_path(name)).read_text())


def encode(caching_encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    encoded = caching_encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [
        np.frombuffer(id_buffer, ID_TYPE).tolist() for id_buffer in encoded.to_pylist()
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_word_splitting_preserves_token_ids(plain_ids, name, texts):
    assert encode(encoder(name), texts) == [plain_ids(name, text) for text in texts]


def test_cache_overflow_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 10)
    small_cache_encoder = CachingEncoder(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text()
    )
    for text in ["one two", "two three one", "three two four"]:
        assert encode(small_cache_encoder, [text]) == [
            plain_ids(TOKENIZER_FILES[0], text)
        ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_config)
    text = "One, two.\nThree"
    assert encode(CachingEncoder(tokenizer_json), [text]) == [
        Tokenizer.from_str(tokenizer_json).encode(text).ids
    ]


def test_invalid_utf8_is_decoded_as_replacement_character(plain_ids):
    # The input is intentionally invalid UTF-8.
    [id_buffer] = (
        encoder(TOKENIZER_FILES[0]).encode(pa.array([b"a \xff b"])).to_pylist()
    )
    assert np.frombuffer(id_buffer, ID_TYPE).tolist() == plain_ids(
        TOKENIZER_FILES[0], "a � b"
    )
