"""Test that the classifier learns to identify low-quality passages from document-level labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weirwatch.llm import quality_classifier
from weirwatch.llm.gated_attention import AttentionConfig, fit_attention, sigmoid
from weirwatch.llm.passages import PASSAGE_BYTES, Bags, encode_passages
from weirwatch.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from weirwatch.sources.small import create_small_dataframe

# Synthetic spam.
SPAM_TEXT = "BUY!! NOW!! $$$ " * 30


def text(doc_id: int) -> str:
    """Generate document text, inserting spam at a random position in every third document."""
    rng = random.Random(doc_id)
    spam = SPAM_TEXT if doc_id % 3 == 0 else ""
    return f"{generate_text(doc_id, rng.randint(5, 400))} {spam}{generate_text(-doc_id, rng.randint(5, 400))}"


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, quality int")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (777, 0),
        (9_001, 1),
        (9_005, 1),
    ]
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + edge_case_labels,
    )
    docs_df = documents(
        spark, [(doc_id, text(doc_id)) for doc_id in range(150)] + make_edge_case_rows()
    )
    return fit_quality_model(docs_df, labels_df, recipe=AttentionConfig(steps=500))


def test_filter_classifies_unseen_documents_and_preserves_columns(spark, model):
    rows = [(doc_id, text(doc_id)) for doc_id in range(200, 290)]
    clean_rows = [row for row in rows if row[0] % 3]
    assert_rows_equal(
        filter_by_quality(documents(spark, rows), model), documents(spark, clean_rows)
    )


def test_attention_locates_spam_at_end_of_long_text(spark, model):
    clean_text = generate_text(5, 2_000)
    [result] = score_quality(
        documents(spark, [(1, f"{clean_text} {SPAM_TEXT}")]), model
    ).collect()
    assert result.score < 0.5 < result.focus_weight
    assert result.focus_start > len(clean_text.encode()) - PASSAGE_BYTES


def test_edge_case_scores_depend_only_on_row_text(spark, model):
    rows = make_edge_case_rows()
    scores = [
        row.score for row in score_quality(documents(spark, rows), model).collect()
    ]
    bags_per_row = [
        encode_passages(pa.array([(content or "").encode()])) for _, content in rows
    ]
    expected = [sigmoid(model.forward(bags).logits[0]) for bags in bags_per_row]
    assert scores == pytest.approx(expected, abs=1e-5)
    assert all(0 <= score <= 1 for score in scores)


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit_attention", lambda bags, *_: bags)
    docs_df = documents(
        spark, [(doc_id, "x" * 2 * PASSAGE_BYTES) for doc_id in range(30)] * 2
    )
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(30)])
    assert fit_quality_model(docs_df, labels_df, max_documents=4).offsets.tolist() == [
        0,
        2,
        4,
        6,
        8,
    ]
    assert fit_quality_model(docs_df, labels_df, max_passages=5).offsets.tolist() == [
        0,
        2,
        4,
    ]


def test_model_fitted_without_labels_scores_one_half(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
    assert_rows_equal(
        score_quality(documents(spark, [(1, SPAM_TEXT)]), untrained_model).select(
            "score"
        ),
        [(0.5,)],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1.0, 0.0, 0.5])
    bags = Bags(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    network = fit_attention(bags, targets, AttentionConfig(4, 3, steps=0))
    for name, weight in network.weights.items():
        network.weights[name] = rng.normal(size=weight.shape)

    def compute_loss() -> float:
        logits = network.forward(bags).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(bags, targets).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
