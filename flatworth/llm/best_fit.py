"""Best-fit bin packing with a segment tree over remaining capacities (Ding et al., 2024)."""

from collections.abc import Iterable, Iterator


class OpenBins:
    """Partially filled bins, indexed by remaining capacity.

    Leaf ``i`` of the segment tree stores ``i`` if any bin has exactly that capacity remaining, and 0 otherwise. Each
    internal node stores the maximum of its children, so every operation takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a non-empty bin to the index, unless it is full."""
        if remaining:
            self._bins[remaining].append(bin_id)
            self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._n_leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        value = remaining if self._bins[remaining] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield ``(bin_id, offset)`` for each length, in input order. Lengths must be between 1 and ``capacity``."""
    bins, n_bins = OpenBins(capacity), 0
    for length in lengths:
        bin_id, remaining = bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining
