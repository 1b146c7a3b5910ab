"""Test that packing fills sequences and includes every token of every document exactly once."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.test_lost_tasks import dying_once
from weirwatch.llm.packing import pack_documents, build_sequences
from weirwatch.llm.tokens import ID_TYPE, resolve_tokenizer_path

NAME, END = "word_bpe_49k.json", 1
ROWS = [(i, generate_text(i, 7 * i)) for i in range(30)] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("length", "disturb"), [(64, dying_once), (2048, lambda docs: docs)]
)
def test_chunks_cover_sequences_and_documents_without_gaps_or_overlap(
    spark, plain_ids, tmp_path, length, disturb
):
    docs = disturb(documents(spark, ROWS).drop("odd.name"))
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(NAME), END, str(tmp_path), length
    )
    global_offset, rebuilt_docs = 0, []
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, length)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= length - chunk.offset
        global_offset += chunk.length
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(chunk.ids, ID_TYPE).tolist())
    assert all(
        num_tokens == len(token_ids) for _, num_tokens, token_ids in rebuilt_docs
    )
    expected = Counter((doc_id, *plain_ids(NAME, text), END) for doc_id, text in ROWS)
    assert (
        Counter((doc_id, *token_ids) for doc_id, _, token_ids in rebuilt_docs)
        == expected
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, plain_ids, tmp_path, words, padding
):
    chunks_df = pack_documents(
        documents(spark, [(7, "a " * words)]),
        resolve_tokenizer_path(NAME),
        END,
        str(tmp_path),
        8,
    )
    first, last = build_sequences(chunks_df, 8).orderBy("sequence_id").collect()
    assert (
        first.input_ids + last.input_ids
        == [*plain_ids(NAME, "a " * words), END] + [0] * padding
    )
    assert [tuple(boundary) for boundary in last.boundaries] == [(0, 7, 8, words - 7)]


def test_packing_by_id_is_independent_of_input_order_and_partitioning(
    spark, tmp_path, settings
):
    def pack_and_collect(docs):
        chunks_df = pack_documents(
            docs, resolve_tokenizer_path(NAME), END, str(tmp_path), 64, by_id=True
        )
        return chunks_df.orderBy("sequence_id", "offset").collect()

    baseline_chunks = pack_and_collect(documents(spark, ROWS))
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert (
        pack_and_collect(documents(spark, ROWS[::-1]).repartition(4, "text"))
        == baseline_chunks
    )
    doc_ids = [chunk.doc_id for chunk in baseline_chunks if chunk.start == 0]
    assert doc_ids == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]


def test_token_ids_are_not_shuffled(spark, tmp_path, plan_of):
    chunks_df = pack_documents(
        documents(spark, ROWS[:3]), resolve_tokenizer_path(NAME), END, str(tmp_path)
    )
    assert "partitioning" not in plan_of(chunks_df)


@pytest.mark.parametrize("by_id", [False, True])
def test_empty_input_returns_no_sequences(spark, tmp_path, by_id):
    chunks_df = pack_documents(
        documents(spark, []),
        resolve_tokenizer_path(NAME),
        END,
        str(tmp_path),
        by_id=by_id,
    )
    assert build_sequences(chunks_df).isEmpty()
