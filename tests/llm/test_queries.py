"""Test the built-in queries against reference computations on a small corpus."""

import math
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import compute_repeated_byte_masks
from weirwatch.llm import queries
from weirwatch.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS
from weirwatch.llm.tokens import ID_TYPE


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        sorted(
            collect_sorted_rows(
                DOCUMENTS.read(spark, small_dir).select("doc_id", "text")
            )
        )
    )


def checksum(token_ids: list[int]) -> int:
    return crc32(np.array(token_ids, ID_TYPE))


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return crc32(str(doc_id).encode()) % num_buckets


def test_embedding_duplicates(spark, small_dir):
    vec_ids, vectors = zip(
        *collect_sorted_rows(EMBEDDINGS.read(spark, small_dir).drop("label"))
    )
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = ((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    actual_df = queries.embedding_duplicates(spark, small_dir)
    assert_rows_equal(actual_df.select("vec_id", "n_links"), zip(vec_ids, link_counts))


def test_packed_pieces(spark, small_dir, texts, plain_ids):
    tokens_by_doc = {
        doc_id: [*plain_ids(queries.PACKING_TOKENIZER, text), 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert {piece.sequence_id for piece in pieces} == set(
        range(math.ceil(total_tokens / 2048))
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_rows = (
        queries.quality_scores(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert all(row.held_out == (hash_bucket(row.doc_id, 3) == 1) for row in scored_rows)
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.97
    )


def test_language_model_outperforms_base_model_on_held_out_texts(spark, small_dir):
    scored_rows = queries.language_model_scores(spark, small_dir).collect()
    assert all(row.held_out == (hash_bucket(row.doc_id, 7) == 2) for row in scored_rows)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_shingle_duplicates_assigns_identical_texts_to_same_component(
    spark, small_dir, texts
):
    rows_by_doc = {
        row.doc_id: row
        for row in queries.shingle_duplicates(spark, small_dir).collect()
    }
    text_counts = Counter(texts.values())
    assert max(text_counts.values()) > 1
    assert len(
        {(text, rows_by_doc[doc_id].component_id) for doc_id, text in texts.items()}
    ) == len(text_counts)
    assert all(
        rows_by_doc[doc_id].n_links >= text_counts[text] - 1
        for doc_id, text in texts.items()
    )


def test_documents_containing_benchmark_text_are_flagged_as_contaminated(
    spark, small_dir, texts
):
    benchmark_texts = [row.text for row in BENCHMARK.read(spark, small_dir).collect()]
    matching_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    results = queries.benchmark_contamination(spark, small_dir).collect()
    assert set() < matching_ids <= {row.doc_id for row in results if row.contaminated}
    assert len(results) == len(texts)


def test_repeated_bytes(spark, small_dir, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text, repeat_mask in zip(
        texts, encoded_texts, compute_repeated_byte_masks(encoded_texts, 200)
    ):
        num_spans = np.count_nonzero(np.diff(repeat_mask, prepend=False) & repeat_mask)
        deduplicated_hash = sha256(
            np.frombuffer(text, np.uint8)[~repeat_mask]
        ).hexdigest()
        expected.append(
            (doc_id, len(text), int(repeat_mask.sum()), num_spans, deduplicated_hash)
        )
    assert_rows_equal(queries.repeated_bytes(spark, small_dir), expected)


def test_document_shards(spark, small_dir, texts, plan_of):
    sharded_df = queries.document_shards(spark, small_dir)
    assert not any(
        operator in plan_of(sharded_df)
        for operator in ("Python", "Arrow", "Pandas", "UDF")
    )
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert all(
        row.grown_shard in (row.shard, 40) and row.shard < 40
        for row in sharded_df.collect()
    )


def test_token_file_contents(spark, small_dir, texts, plain_ids):
    offset, expected = 0, []
    for doc_id, text in texts.items():
        token_ids = [*plain_ids(queries.FILE_TOKENIZER, text), 2]
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(queries.token_file_contents(spark, small_dir), expected)
