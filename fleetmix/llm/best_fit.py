"""Best-fit-decreasing bin packing with a segment tree, following Ding et al. (ICML 2024)."""

import numpy as np


class OpenBins:
    """Open bins indexed by free space, with best-fit lookup in O(log capacity).

    Leaf r of the segment tree holds r if some bin has exactly that much free space, and 0
    otherwise. Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        """Add a bin with the given free space. Full bins are ignored."""
        if free_space:
            if free_space not in self._bins:
                self._set(free_space, free_space)
            self._bins.setdefault(free_space, []).append(bin_id)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and free space; None if none fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            del self._bins[free_space]
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset. Lengths must be positive; ties keep input order."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets
