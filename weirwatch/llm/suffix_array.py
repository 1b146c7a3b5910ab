"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix are contiguous in sorted order. These ranges nest to form the longest
common prefix (LCP) interval tree, which is traversed bottom-up in a single pass using a stack.
Every interval is a right-maximal repeat. It is a maximal repeat if its occurrences are not all
preceded by the same byte.

A suffix's left context is stored as a bitmask: one bit per byte value, plus the two flags below.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weirwatch.llm.arrays import (
    flatten_binary,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from weirwatch.llm.fragments import TEXT_START, compute_window_hashes

TEXT_START_FLAG = 1 << TEXT_START
FRAGMENT_START_FLAG = TEXT_START_FLAG << 1


class Suffix(NamedTuple):
    """A suffix with its left-context bitmask and occurrence count."""

    text: bytes
    left: int
    copies: int


@dataclass
class Interval:
    """An LCP interval: the suffixes ranked [`first`, `end`), which share a `length`-byte prefix."""

    length: int
    first: int
    end: int = 0
    left: int = 0
    copies: int = 0

    @property
    def is_left_diverse(self) -> bool:
        """Whether the occurrences cannot all be extended to the left by the same byte."""
        return (
            bool(self.left & TEXT_START_FLAG)
            or (self.left & ~FRAGMENT_START_FLAG).bit_count() > 1
        )

    def absorb(self, child: "Interval | Suffix") -> None:
        """Merge a child's left context and occurrence count into this interval."""
        self.left |= child.left
        self.copies += child.copies


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def iter_repeat_intervals(
    sorted_suffixes: Iterable[Suffix], min_length: int
) -> Iterator[Interval]:
    """Yield intervals with an LCP of at least `min_length` and multiple occurrences, bottom-up."""
    stack, previous_text = [Interval(0, 0)], b""
    for rank, suffix in enumerate(chain(sorted_suffixes, [Suffix(b"", 0, 0)])):
        lcp_length = common_prefix_length(previous_text, suffix.text)
        while stack[-1].length > lcp_length:
            interval = stack.pop()
            interval.end = rank
            if interval.length >= min_length and interval.copies > 1:
                yield interval
            if stack[-1].length < lcp_length:
                stack.append(Interval(lcp_length, interval.first))
            stack[-1].absorb(interval)
        if stack[-1].length < len(suffix.text):
            stack.append(Interval(len(suffix.text), rank))
        stack[-1].absorb(suffix)
        previous_text = suffix.text


def find_repeats_in_fragments(
    fragments: pa.RecordBatch, min_length: int
) -> pa.RecordBatch:
    """Find repeat start offsets in a batch that holds every distinct fragment of its anchors.

    Returns the fragment's `anchor` and `digest`, the offset within it (`shift`), the `length` of
    the longest repeat at that offset, and whether any repeat there is left-maximal (`is_maximal`).
    A repeat that is not left-maximal is reported only if it occurs at the start of a fragment,
    where it continues a repeat that starts earlier.
    """
    data, offsets = flatten_binary(fragments["text"])
    window_counts = np.diff(offsets) - min_length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    fragment_ids = lengths_to_segment_ids(window_counts)
    is_fragment_start = starts == offsets[fragment_ids]
    left_bytes = np.where(
        is_fragment_start,
        fragments["before"].to_numpy()[fragment_ids],
        data[starts - 1],
    )
    counts = fragments["copies"].to_numpy()[fragment_ids]

    candidates = _select_candidate_suffixes(
        compute_window_hashes(data, min_length)[starts],
        left_bytes,
        is_fragment_start,
        counts,
    )
    content = data.tobytes()
    columns = (starts, offsets[fragment_ids + 1], left_bytes, is_fragment_start, counts)
    suffixes = [
        Suffix(
            content[start:end], 1 << left_byte | is_start * FRAGMENT_START_FLAG, count
        )
        for start, end, left_byte, is_start, count in zip(
            *(column[candidates].tolist() for column in columns)
        )
    ]
    suffix_array = sorted(range(len(suffixes)), key=lambda i: suffixes[i].text)

    lengths = np.zeros(len(suffixes), np.int64)
    is_maximal = np.zeros(len(suffixes), bool)
    intervals = iter_repeat_intervals((suffixes[i] for i in suffix_array), min_length)
    for interval in reversed(list(intervals)):
        if interval.is_left_diverse:
            is_maximal[interval.first : interval.end] = True
        if interval.is_left_diverse or interval.left & FRAGMENT_START_FLAG:
            lengths[interval.first : interval.end] = interval.length

    has_repeat = lengths > 0
    repeat_indices = candidates[suffix_array][has_repeat]
    result = fragments.select(["anchor", "digest"]).take(fragment_ids[repeat_indices])
    result = result.append_column(
        "shift",
        pa.array(starts[repeat_indices] - offsets[fragment_ids[repeat_indices]]),
    )
    result = result.append_column("length", pa.array(lengths[has_repeat]))
    return result.append_column("is_maximal", pa.array(is_maximal[has_repeat]))


def _select_candidate_suffixes(
    prefix_hashes: np.ndarray,
    left_bytes: np.ndarray,
    is_fragment_start: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the indices of the suffixes to sort, pruning subtrees with no interval to report.

    Subtrees are identified by `prefix_hashes`. A hash collision can only add extra candidates.
    """
    order = np.argsort(prefix_hashes)
    run_offsets = find_run_offsets(prefix_hashes[order])
    left_bytes = left_bytes[order]
    subtree_starts = run_offsets[:-1]
    is_diverse = np.minimum.reduceat(left_bytes, subtree_starts) != np.maximum.reduceat(
        left_bytes, subtree_starts
    )
    is_diverse |= np.logical_or.reduceat(is_fragment_start[order], subtree_starts)
    is_candidate = is_diverse & (np.add.reduceat(counts[order], subtree_starts) > 1)
    return order[np.repeat(is_candidate, np.diff(run_offsets))]
