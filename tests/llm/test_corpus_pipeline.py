"""Test that each pipeline stage handles its target documents and leaves clean ones unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from weirwatch.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from weirwatch.llm.queries import PACKING_TOKENIZER
from weirwatch.session import stored_in
from weirwatch.sources.small import create_small_dataframe

SHARED = generate_text(500, 60)
ITEM = generate_text(501, 20)
CLEAN_ROWS = [(i, generate_text(i, 80)) for i in range(20)]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (100 + i, f"{generate_text(100 + i, 1).upper()}!! " * 90) for i in range(8)
]
DUPLICATE_ROWS = [(200, CLEAN_ROWS[0][1]), (201, replace_words(CLEAN_ROWS[1][1], 40))]
SHARED_PASSAGE_ROWS = [
    (300, f"{generate_text(300, 70)}.{SHARED}"),
    (301, f"{SHARED}.{generate_text(301, 70)}"),
    (302, SHARED),
]
CONTAMINATED_ROWS = [(400, f"{generate_text(400, 30)} {replace_words(ITEM, 9)}")]
ROWS = (
    CLEAN_ROWS
    + LOW_QUALITY_ROWS
    + DUPLICATE_ROWS
    + SHARED_PASSAGE_ROWS
    + CONTAMINATED_ROWS
    + make_edge_case_rows()
)


def write_corpus(spark, data_dir, rows) -> str:
    low_quality_by_id = dict(LOW_QUALITY_ROWS)
    labels = [
        (doc_id, int(doc_id not in low_quality_by_id), 0)
        for doc_id, _ in rows
        if doc_id not in (3, 103)
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "0L AS n_chars"
    )
    docs.write.parquet(DOCUMENTS.path(data_dir))
    create_small_dataframe(spark, labels, LABELS.schema).write.parquet(
        LABELS.path(data_dir)
    )
    create_small_dataframe(spark, [(1, ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(data_dir)
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output DataFrame, keyed by stage name."""
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    stage_outputs = {"input": (docs := spark.read.parquet(DOCUMENTS.path(data_dir)))}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = stored_in(data_dir, stage(spark, docs, data_dir))
    return stage_outputs


def count_id_text_pairs(docs) -> Counter:
    return Counter(collect_sorted_rows(docs.select("doc_id", "text")))


def test_stages_before_packing_preserve_schema(after):
    assert all(
        docs.dtypes == after["input"].dtypes for docs in list(after.values())[:-1]
    )


def test_drops_low_quality_documents(after):
    assert count_id_text_pairs(after["quality_classifier"]) == Counter(ROWS) - Counter(
        LOW_QUALITY_ROWS
    )


def test_keeps_one_document_per_duplicate_cluster(after):
    assert count_id_text_pairs(after["ngram_jaccard_join"]) == Counter(
        set(ROWS) - set(LOW_QUALITY_ROWS + DUPLICATE_ROWS)
    )


def test_removes_repeated_substrings_and_recomputes_n_chars(after):
    trimmed_rows = [
        (300, f"{generate_text(300, 70)}."),
        (301, f".{generate_text(301, 70)}"),
    ]
    expected = (
        count_id_text_pairs(after["ngram_jaccard_join"])
        - Counter(SHARED_PASSAGE_ROWS)
        + Counter(trimmed_rows)
    )
    assert count_id_text_pairs(after["suffix_array_dedup"]) == expected
    assert after["suffix_array_dedup"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_drops_contaminated_documents(after):
    expected = count_id_text_pairs(after["suffix_array_dedup"]) - Counter(
        CONTAMINATED_ROWS
    )
    assert (
        count_id_text_pairs(after["benchmark_decontamination"])
        == expected
        != count_id_text_pairs(after["suffix_array_dedup"])
    )


def test_packs_all_remaining_documents(after, plain_ids):
    expected = Counter()
    for doc_id, text in count_id_text_pairs(
        after["benchmark_decontamination"]
    ).elements():
        expected[doc_id] += len(plain_ids(PACKING_TOKENIZER, text)) + 1
    assert (
        dict(collect_sorted_rows(after["packing"].groupBy("doc_id").sum("length")))
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
