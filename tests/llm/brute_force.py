"""Brute-force reference implementations shared by the operator tests."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in `edges` to the lowest node ID in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def compute_degrees_and_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the lowest ID in its component. Null-ID rows have no edges."""
    has_id = np.array([row_id is not None for row_id in ids])
    adjacency = adjacency & has_id & has_id[:, None] & ~np.eye(len(ids), dtype=bool)
    component_by_row = find_connected_components(np.argwhere(adjacency).tolist())
    members = defaultdict(list)
    for row, row_id in enumerate(ids):
        members[component_by_row.get(row, row)].append(row_id)
    return [
        (int(adjacency[row].sum()), min(members[component_by_row.get(row, row)]))
        for row in range(len(ids))
    ]


def compute_repeated_byte_masks(
    texts: list[bytes], window_size: int
) -> list[np.ndarray]:
    """Return a mask per text marking bytes in any window that occurs more than once in `texts`."""
    occurrences_by_window = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text) - window_size + 1):
            occurrences_by_window[text[start : start + window_size]].append(
                (text_index, start)
            )
    masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in occurrences_by_window.values():
        for text_index, start in occurrences if len(occurrences) > 1 else ():
            masks[text_index][start : start + window_size] = True
    return masks
