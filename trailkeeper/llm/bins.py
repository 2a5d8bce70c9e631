"""Bin packing for a bounded group of items. Each item is placed in logarithmic time."""

from collections.abc import Sequence


class MaxSegmentTree:
    """A complete binary tree in which every internal node stores the maximum of its two children."""

    def __init__(self, num_leaves: int, initial_value: int):
        self._first_leaf = 1 << max(num_leaves - 1, 0).bit_length()
        self._values = [initial_value] * (2 * self._first_leaf)

    def __getitem__(self, leaf: int) -> int:
        return self._values[self._first_leaf + leaf]

    def __setitem__(self, leaf: int, value: int) -> None:
        values = self._values
        node = self._first_leaf + leaf
        while node and values[node] != value:
            values[node] = value
            value = max(value, values[node ^ 1])
            node >>= 1

    def first_at_least(self, value: int) -> int:
        """Return the index of the leftmost leaf that is at least `value`. Such a leaf must exist."""
        values, node = self._values, 1
        while node < self._first_leaf:
            node = 2 * node + (values[2 * node] < value)
        return node - self._first_leaf


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in, and return the bin IDs and offsets.

    A max segment tree tracks the remaining capacity of each bin.
    """
    remaining_capacity = MaxSegmentTree(len(sizes), capacity)
    bin_ids, offsets = [], []
    for size in sizes:
        bin_id = remaining_capacity.first_at_least(size)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining_capacity[bin_id])
        remaining_capacity[bin_id] -= size
    return bin_ids, offsets


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, and return the bin IDs and offsets.

    Sizes must be positive. Leaf `i` of the segment tree stores `i` if some bin has exactly that much capacity
    left and zero otherwise, so the tree size is independent of the number of bins (Ding et al., 2024).
    """
    capacity_tree = MaxSegmentTree(capacity + 1, 0)
    capacity_tree[capacity] = capacity
    bins_by_remaining: list[list[int]] = [[] for _ in range(capacity)] + [
        list(range(len(sizes), -1, -1))
    ]
    bin_ids, offsets = [], []
    for size in sizes:
        remaining = capacity_tree.first_at_least(size)
        bin_id = bins_by_remaining[remaining].pop()
        if not bins_by_remaining[remaining]:
            capacity_tree[remaining] = 0
        bins_by_remaining[remaining - size].append(bin_id)
        capacity_tree[remaining - size] = remaining - size
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets
