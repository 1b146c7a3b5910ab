"""Test that HMM recursions match brute force and the model beats a unigram baseline on new text."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from weirwatch.llm import language_model, vocabulary
from weirwatch.llm.hidden_markov import HiddenMarkov, split_sequences
from weirwatch.llm.language_model import MarkovConfig, score_documents

SYMBOLS = np.array([2, 0, 1, 3, 3, 1, 0, 2, 2, 1])
OFFSETS = np.array([0, 1, 6, 8, 10])
SMALL_CONFIG = MarkovConfig(states=4, word_symbols=20, iterations=1)


def make_random_model() -> HiddenMarkov:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def compute_path_probabilities(
    model: HiddenMarkov, symbols: np.ndarray
) -> dict[tuple, float]:
    """Return the joint probability of the observed symbols and each hidden state path."""
    return {
        path: model.initial[path[0]]
        * model.transition[path[:-1], path[1:]].prod()
        * model.emission[symbols, path].prod()
        for path in product(range(len(model.initial)), repeat=len(symbols))
    }


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_forward_algorithm_matches_brute_force():
    model = make_random_model()
    expected = [
        math.log10(sum(compute_path_probabilities(model, SYMBOLS[start:end]).values()))
        for start, end in pairwise(OFFSETS)
    ]
    np.testing.assert_allclose(model.log10_likelihoods(SYMBOLS, OFFSETS), expected)


def test_expected_counts_match_brute_force():
    model = make_random_model()
    expected = {name: np.zeros_like(param) for name, param in vars(model).items()}
    for symbols in np.split(SYMBOLS, OFFSETS[1:-1]):
        joint_probs = compute_path_probabilities(model, symbols)
        for path, probability in joint_probs.items():
            states = np.array(path)
            posterior = probability / sum(joint_probs.values())
            expected["initial"][path[0]] += posterior
            np.add.at(expected["transition"], (states[:-1], states[1:]), posterior)
            np.add.at(expected["emission"], (symbols, states), posterior)
    actual = model.expected_counts(SYMBOLS, OFFSETS)
    for name, counts in expected.items():
        np.testing.assert_allclose(actual[name], counts)


def test_segments_cover_every_token():
    assert split_sequences(OFFSETS, 2).tolist() == [0, 1, 3, 5, 6, 8, 10]


def test_counts_are_exact_for_common_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "COMMON_WORDS", 50)
    rows = [(n, generate_text(n, 30).title()) for n in range(30)] + [
        (31, "y" * 99),
        *make_edge_case_rows(),
    ]
    is_held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    counts = Counter(
        t for doc_id, text in rows if not is_held_out[doc_id] for t in tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 5 == 0, SMALL_CONFIG
    )
    assert_rows_equal(scored_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_score_combines_symbol_likelihood_and_conditional_word_probabilities(
    spark, monkeypatch
):
    unigram = np.ones(2 + vocabulary.SHAPES)
    model = HiddenMarkov.around(unigram / unigram.sum(), states=2, seed=1)
    monkeypatch.setattr(language_model, "fit_markov", lambda *_: model)
    rows = [(1, "the " * 5 + "ab1yz ab1yz ab2yz"), (2, "The ab1yz ab3yz")]
    held_out_row = (
        score_documents(documents(spark, rows), col("doc_id") == 2)
        .filter("held_out")
        .first()
    )
    [shape] = vocabulary.compute_shape_symbols(pa.array([b"abyz"]))
    symbols = np.array([1 + vocabulary.SHAPES, shape, shape, vocabulary.END])
    # Smoothed counts within this word shape: 3 for ab1yz, 2 for ab2yz and 1 for any unseen word.
    expected = sum(compute_path_probabilities(model, symbols).values()) * 3 / 6 * 1 / 6
    assert held_out_row.score == pytest.approx(math.log10(expected))


def test_hmm_outperforms_unigram_baseline(spark):
    rng = random.Random(0)
    languages = [[f"{prefix}{n}" for n in range(15)] for prefix in "pq"]
    rows = [(n, " ".join(rng.choices(languages[n % 2], k=150))) for n in range(300)]
    mixed_language_row = (-1, " ".join(rng.choices(languages[0] + languages[1], k=150)))
    config = MarkovConfig(states=4, segment_tokens=64)
    scored_df = score_documents(
        documents(spark, [mixed_language_row, *rows]), col("doc_id") < 40, config
    )
    mixed_result, *monolingual_results = (
        scored_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert all(row.score > row.base_score + 10 for row in monolingual_results)
    assert mixed_result.perplexity > 1.5 * max(
        row.perplexity for row in monolingual_results
    )


def test_empty_training_set(spark):
    assert score_documents(documents(spark, []), recipe=SMALL_CONFIG).isEmpty()
    [row] = score_documents(
        documents(spark, [(1, "a b")]), lit(True), SMALL_CONFIG
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(1 + vocabulary.SHAPES)
