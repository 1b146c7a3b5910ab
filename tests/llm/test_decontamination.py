"""Test that spaced-seed matching finds the same overlaps as a brute-force window comparison."""

from itertools import combinations

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weirwatch.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    decontaminate,
)
from weirwatch.sources.small import create_small_dataframe

LONG = generate_text(100, 40)
EXACT = generate_text(101, 13)
SHORT = generate_text(102, 8)
ITEMS = [
    (1, LONG),
    (2, EXACT),
    (3, SHORT),
    (4, generate_text(103, 3)),
    (5, None),
    (None, generate_text(104, 20)),
]
TEXTS = [
    f"{generate_text(1, 30)} {LONG} {generate_text(2, 30)}",
    LONG.upper().replace(" ", ",\n"),
    replace_words(LONG, *range(2, 40, 6)),
    replace_words(LONG, *range(0, 40, 3)),
    " ".join(LONG.split()[5:15]) + " " + generate_text(3, 20),
    f"{SHORT} {generate_text(4, 9)} {EXACT} {EXACT}",
    f"{generate_text(5, 9)} {SHORT}",
    replace_words(SHORT, 3),
    generate_text(103, 3),
    generate_text(104, 20),
    f"{generate_text(6, 20_000)} {EXACT}",
    *(replace_words(EXACT, *positions) for positions in combinations(range(13), 2)),
    *(replace_words(EXACT, 0, 1, position) for position in range(2, 13)),
]
ROWS = [*enumerate(TEXTS), *make_edge_case_rows(), (9_005, LONG), (None, LONG)]
EXACT_NGRAM_CONFIG = OverlapConfig(window=4, substitutions=0, masks=("1111",))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(doc_id, text, items=ITEMS):
    def hash_words(raw_text):
        return np.array(
            [hash(word) for word in regex.findall(r"[^\W_]+", (raw_text or "").lower())]
        )

    doc_hashes, overlaps = hash_words(text), []
    for item_id, item_text in items:
        item_hashes = hash_words(item_text)
        width = min(13, len(item_hashes))
        if 1 <= width <= len(doc_hashes):
            doc_windows = sliding_window_view(doc_hashes, width)
            item_windows = sliding_window_view(item_hashes, width)
            min_substitutions = (
                (doc_windows[:, None] != item_windows).sum(axis=2).min(axis=1)
            )
            starts = np.flatnonzero(
                min_substitutions <= (2 if width == 13 else int(width >= 7))
            ).tolist()
            matched_positions = {start + k for start in starts for k in range(width)}
            overlaps += (
                [(-len(matched_positions), item_id, starts[0])] if starts else []
            )
    neg_matched_words, item_id, first_word = min(overlaps, default=(0, None, None))
    return (
        doc_id,
        bool(overlaps),
        len(overlaps),
        item_id,
        first_word,
        -neg_matched_words,
    )


def test_detection_matches_brute_force(spark):
    expected = [brute_force_contamination(*row) for row in ROWS]
    assert [result[1] for result in expected[:9]] == [1, 1, 1, 0, 0, 1, 1, 1, 1]
    assert_rows_equal(
        detect_contamination(
            documents(spark, ROWS), create_benchmark_df(spark, ITEMS + ITEMS)
        ),
        expected,
    )


def test_preserves_clean_rows_even_when_id_is_shared_with_contaminated_row(spark):
    clean_rows = [row for row in ROWS if not brute_force_contamination(*row)[1]]
    decontaminated_df = decontaminate(
        documents(spark, ROWS), create_benchmark_df(spark, ITEMS)
    )
    assert_rows_equal(decontaminated_df, documents(spark, clean_rows))


def test_short_items_match_in_full_with_proportional_substitution_limit(spark):
    items = [(width, generate_text(200 + width, width)) for width in range(15)]
    near_duplicates = [
        replace_words(text, position)
        for width, text in items
        for position in range(-1, width)
    ]
    near_misses = [
        variant
        for _, text in items
        for variant in (replace_words(text, 0, 2), text.rpartition(" ")[0])
    ]
    templates = ["{}", "before {}", "{} after", "before " * 9 + "{}" + " after" * 9]
    rows = list(
        enumerate(
            template.format(text)
            for text in near_duplicates + near_misses
            for template in templates
        )
    )
    expected = [brute_force_contamination(*row, items) for row in rows]
    docs = documents(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    clean_rows = [row for row, result in zip(rows, expected) if not result[1]]
    result_df = detect_contamination(docs, benchmark_df)
    assert result_df.filter("contaminated").count() == len(rows) - len(clean_rows)
    assert_rows_equal(result_df, expected)
    assert_rows_equal(decontaminate(docs, benchmark_df), documents(spark, clean_rows))


def test_shared_passage_matches_every_item_containing_it(spark):
    extended_text = f"{LONG} {generate_text(300, 8)}"
    items = [
        (1, LONG),
        (2, extended_text),
        (3, LONG),
        (4, f"{generate_text(301, 20)} {LONG}"),
        (None, EXACT),
    ]
    items += [
        (5, SHORT),
        (6, SHORT),
        (7, generate_text(103, 3)),
        (8, generate_text(103, 3)),
    ]
    texts = [
        LONG,
        extended_text,
        replace_words(extended_text, 20),
        " ".join(LONG.split()[10:30]),
        EXACT,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                replace_words(SHORT, 3),
                generate_text(103, 3),
                generate_text(302, 30),
            ]
        )
    )
    expected = [brute_force_contamination(*row, items) for row in rows]
    assert expected[1] == (1, True, 4, 2, 0, 48)
    assert_rows_equal(
        detect_contamination(
            documents(spark, rows), create_benchmark_df(spark, items + items)
        ),
        expected,
    )


def test_short_item_does_not_cause_false_match_on_long_item_suffix(spark):
    docs = documents(spark, [(1, "e"), (2, "b c d e"), (3, "z")])
    result_df = detect_contamination(
        docs,
        create_benchmark_df(spark, [(1, "a b c d e"), (2, "z")]),
        EXACT_NGRAM_CONFIG,
    )
    assert_rows_equal(
        result_df.select("doc_id", "matched_words"), [(1, 0), (2, 4), (3, 1)]
    )


def test_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), create_benchmark_df(spark, ITEMS)
    ).isEmpty()
    result_df = detect_contamination(
        documents(spark, [(1, LONG)]), create_benchmark_df(spark, [])
    )
    assert_rows_equal(result_df, [(1, False, 0, None, None, 0)])


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss a copy"):
        OverlapConfig(masks=("111111",))
