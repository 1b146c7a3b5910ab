"""Split texts into fragments so that a suffix array can be built in independent partitions.

A window's anchor is its minimizer: the fixed-length, shorter substring with the smallest hash. A
fragment is a run of consecutive windows that share an anchor position. Identical windows always
have the same anchor, so all occurrences of a window fall in fragments with that anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from weirwatch.llm.arrays import GOLDEN_RATIO_64, flatten_binary

# Sentinel used as the preceding byte at the start of a text.
TEXT_START = 256
# Small enough for the window hashes to fit in the CPU cache.
WINDOWS_PER_STEP = 1 << 15


def compute_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every `width`-byte window by repeatedly doubling the width."""
    byte_hashes = data * GOLDEN_RATIO_64
    hashes, current_width = byte_hashes, 1
    for bit in bin(width)[3:]:
        factor = np.uint64(pow(int(GOLDEN_RATIO_64), current_width, 2**64))
        hashes = hashes[:-current_width] * factor + hashes[current_width:]
        current_width = 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + byte_hashes[current_width:]
            current_width = current_width + 1
    return hashes


def extract_fragments(
    texts: pa.RecordBatch, window: int, anchor_length: int
) -> pa.RecordBatch:
    """Extract fragments from rows with `key`, `text`, `before` (the preceding byte) and `copies`.

    Returns the same columns except `text`, plus each fragment's `start`, `size`, `anchor` and a
    `digest` of its bytes and the preceding byte.
    """
    data, offsets = flatten_binary(texts["text"])
    runs = [
        np.empty((3, 0), np.int64),
        *_iter_anchor_runs(data, offsets, window, anchor_length),
    ]
    starts, ends, anchors = np.concatenate(runs, axis=1)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[text_idx + 1]
    starts, ends, anchors, text_idx = (
        starts[in_bounds],
        ends[in_bounds],
        anchors[in_bounds],
        text_idx[in_bounds],
    )

    is_first = starts == offsets[text_idx]
    prev_bytes = np.where(
        is_first, texts["before"].to_numpy()[text_idx], data[starts - 1]
    )
    content = data.tobytes()
    fragment_bytes = (
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        map(xxh3_64_intdigest, fragment_bytes, prev_bytes.tolist()), np.uint64
    )
    return pa.record_batch(
        {
            "key": texts["key"].take(text_idx),
            "copies": texts["copies"].take(text_idx),
            "before": prev_bytes.astype(np.int32),
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": anchors,
            "digest": digests.view(np.int64),
        }
    )


def group_identical_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate fragments within each text, summing `copies` and collecting their `starts`.

    A text that repeats a short phrase has one fragment per repetition, but few distinct fragments.
    """
    starts, anchors, digests = (
        fragments[name].to_numpy() for name in ("start", "anchor", "digest")
    )
    group_keys = np.stack([digests, anchors, np.cumsum(starts == 0)])
    order = np.lexsort(group_keys)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff(group_keys[:, order]).any(axis=0)
    group_offsets = np.flatnonzero(is_boundary)
    grouped = fragments.take(order[group_offsets[:-1]])
    copies = pa.array(grouped["copies"].to_numpy() * np.diff(group_offsets))
    grouped = grouped.drop_columns(["copies", "start"]).append_column("copies", copies)
    return grouped.append_column(
        "starts", pa.ListArray.from_arrays(group_offsets, starts[order])
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[np.ndarray]:
    """Yield the start, end and anchor of each run of windows.

    A run's windows either all lie within one text or all cross a text boundary.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window + 1, 0)] = True
    position_mask = np.uint64((1 << (WINDOWS_PER_STEP + window).bit_length()) - 1)
    positions = np.arange(WINDOWS_PER_STEP + window, dtype=np.uint64)
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_STEP):
        hashes = compute_window_hashes(
            data[chunk_start : chunk_start + WINDOWS_PER_STEP + window - 1],
            anchor_length,
        )
        # Pack the position into the low bits so the minimum carries it and the leftmost wins ties.
        packed = hashes & ~position_mask | positions[: len(hashes)]
        minima = _sliding_minimum(packed, window - anchor_length + 1)
        is_run_start = is_boundary[chunk_start : chunk_start + len(minima)] | np.append(
            True, minima[1:] != minima[:-1]
        )
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(minima)) + window - 1
        anchors = hashes[minima[starts] & position_mask].view(np.int64)
        yield np.stack([chunk_start + starts, chunk_start + ends, anchors])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
