"""Test suffix-array substring deduplication against brute-force substring enumeration."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_repeated_byte_masks
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from weirwatch.llm import fragments
from weirwatch.llm.repeats import RepeatConfig, find_repeat_ranges
from weirwatch.llm.substring_dedup import (
    find_maximal_repeats,
    remove_repeats,
    find_repeated_spans,
)
from weirwatch.llm.suffix_array import TEXT_START_FLAG, Suffix, iter_repeat_intervals
from weirwatch.session import scratch_tables

PASSAGE = generate_text(1, 60)
TEXTS = [
    *(
        f"{generate_text(10 + n, n)} {PASSAGE} {generate_text(50 + n, 30 - n)}"
        for n in range(30)
    ),
    *(replace_words(generate_text(2, 200), 11 * n) for n in range(12)),
    *[generate_text(3, 50)] * 150,
    f"{generate_text(4, 45)} | {generate_text(4, 45)}",
    *["a" * 200, "b" * 201, "spam " * 300, "c" * 199, "c" * 199],
    f"{generate_text(5, 20)}",
    f"{generate_text(6, 20)}",
    f"{generate_text(5, 20)}{generate_text(6, 20)}",
    generate_text(9_007, 40_000)[32_000:34_000],
]
ROWS = [*enumerate(TEXTS), *make_edge_case_rows()]
SMALL_TEXTS = st.lists(
    st.text("ab", max_size=24).map(str.encode), min_size=1, max_size=4
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def reference_maximal_repeats(texts: list[bytes], min_length: int) -> list[tuple]:
    """Return the length and sorted (text index, offset) positions of each maximal repeat."""
    positions_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                positions_by_substring[text[start:end]].append((text_index, start))

    def is_diverse(positions: list[tuple], shift: int) -> bool:
        adjacent_bytes = [
            texts[i][pos + shift : pos + shift + 1] if pos + shift >= 0 else b""
            for i, pos in positions
        ]
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    return sorted(
        (len(substring), positions)
        for substring, positions in positions_by_substring.items()
        if len(positions) > 1
        and is_diverse(positions, -1)
        and is_diverse(positions, len(substring))
    )


@HYPOTHESIS_SETTINGS
@given(SMALL_TEXTS, st.integers(1, 5))
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    positions = [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
    ]
    positions.sort(key=lambda position: texts[position[0]][position[1] :])
    suffixes = [
        Suffix(texts[i][pos:], 1 << texts[i][pos - 1] if pos else TEXT_START_FLAG, 1)
        for i, pos in positions
    ]
    actual = [
        (interval.length, sorted(positions[interval.first : interval.end]))
        for interval in iter_repeat_intervals(suffixes, min_length)
        if interval.is_left_diverse
    ]
    assert sorted(actual) == reference_maximal_repeats(texts, min_length)


@HYPOTHESIS_SETTINGS
@given(SMALL_TEXTS, st.integers(1, 7), st.integers(0, 6))
def test_each_window_is_in_one_fragment_and_identical_windows_share_anchor(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    num_texts = len(texts)
    columns = {
        "key": range(num_texts),
        "text": texts,
        "before": [256] * num_texts,
        "copies": [1] * num_texts,
    }
    anchors_by_window = defaultdict(set)
    positions = []
    for fragment in fragments.extract_fragments(
        pa.record_batch(columns), window_size, anchor_size
    ).to_pylist():
        for start in range(
            fragment["start"], fragment["start"] + fragment["size"] - window_size + 1
        ):
            positions.append((fragment["key"], start))
            anchors_by_window[texts[fragment["key"]][start : start + window_size]].add(
                fragment["anchor"]
            )
    assert positions == [
        (i, pos)
        for i in range(num_texts)
        for pos in range(len(texts[i]) - window_size + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(
    "rule", [RepeatConfig(), RepeatConfig(anchor_fragments=20), RepeatConfig(17)]
)
def test_spans_exactly_cover_repeated_windows(spark, rule):
    texts = [(text or "").encode() for _, text in ROWS]
    expected = []
    for (doc_id, _), text, repeat_mask in zip(
        ROWS, texts, compute_repeated_byte_masks(texts, rule.min_length)
    ):
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        deduplicated_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        expected.append((doc_id, len(text), spans, deduplicated_bytes))
    assert_rows_equal(find_repeated_spans(documents(spark, ROWS), rule), expected)


def test_maximal_repeats_are_reported_at_full_length(spark):
    passage = generate_text(1, 30)
    texts = [
        f"x{passage}y",
        f"z{passage}y!",
        passage[40:110],
        passage[40:110],
        "ab" * 20,
        replace_words(passage, 9),
        "",
    ]
    positions_by_repeat = defaultdict(list)
    for row in find_maximal_repeats(
        documents(spark, list(enumerate(texts))), RepeatConfig(14)
    ).collect():
        positions_by_repeat[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert all(
        count == len(positions)
        for (_, _, count), positions in positions_by_repeat.items()
    )
    actual = sorted(
        (length, sorted(positions))
        for (_, length, _), positions in positions_by_repeat.items()
    )
    assert actual == reference_maximal_repeats([text.encode() for text in texts], 14)


def test_near_duplicates_and_repeated_phrases_do_not_cause_row_explosion(spark):
    rows = [
        *((n, replace_words(generate_text(2, 200), n)) for n in range(200)),
        (-1, "to and fro " * 1_000),
    ]
    with scratch_tables(spark) as materialize:
        repeat_ranges = find_repeat_ranges(
            documents(spark, rows), RepeatConfig(), materialize
        ).collect()
    near_duplicate_rows, phrase_rows = (
        [row for row in repeat_ranges if row.key.id == doc_id] for doc_id in (0, -1)
    )
    assert (
        4 * len(near_duplicate_rows)
        < 150
        < sum(len(row.openings) for row in near_duplicate_rows)
    )
    assert 50 * len(phrase_rows) < 900 < sum(len(row.stretches) for row in phrase_rows)


def test_remove_repeats_respects_utf8_boundaries_and_preserves_other_rows(spark):
    # In UTF-8, U+00E9 shares its last byte with U+0129 and its first byte with U+00E8.
    rows_with_repeats = [
        (1, f"oneé{PASSAGE}étwo"),
        (2, f"sixĩ{PASSAGE}èten"),
        (3, f" {PASSAGE}\n"),
    ]
    unchanged_rows = list(dict.fromkeys(make_edge_case_rows()))
    assert_rows_equal(
        remove_repeats(documents(spark, rows_with_repeats + unchanged_rows)),
        documents(spark, [(1, "onetwo"), (2, "sixten"), *unchanged_rows]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()
    assert find_maximal_repeats(documents(spark, [])).isEmpty()
