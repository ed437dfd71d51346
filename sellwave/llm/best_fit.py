"""Best-fit-decreasing bin packing with a balanced tree over the bins' free space."""

from __future__ import annotations

from collections.abc import Sequence


class FreeSpace:
    """Bins ordered by free space in a treap: the tightest fit is found in logarithmic time."""

    def __init__(self) -> None:
        self._root: list | None = None

    def add(self, free: int, number: int) -> None:
        """Put a bin with this free space into the tree."""
        low, high = self._split(self._root, (free, number))
        # Hashing the bin's number and space gives priorities that are random enough, and repeatable.
        priority = hash((free * 2654435761 + number * 40503 + 97, number)) & 0xFFFFFFFF
        self._root = self._join(self._join(low, [(free, number), priority, None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least free space of ``size`` or more."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        best = high
        while best[2] is not None:
            best = best[2]
        _, rest = self._split(high, (best[0][0], best[0][1] + 1))
        self._root = self._join(low, rest)
        return best[0]

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of every item, with bins of fixed capacity opened only when nothing else fits.

    Items are taken by falling size, ties in their given order.  An item above the capacity
    gets a bin of its own.
    """
    bins, opened, free = [0] * len(sizes), 0, FreeSpace()
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[item])
        if found is None:
            found = (max(capacity, sizes[item]), opened)
            opened += 1
        bins[item] = found[1]
        free.add(found[0] - sizes[item], found[1])
    return bins


def pack_into(sizes: Sequence[int], bins: int) -> list[int]:
    """Pack all items into at most ``bins`` bins of the smallest capacity that suffices, to 1 in 10,000."""
    low = max(-(-sum(sizes) // bins), max(sizes, default=0))
    high, best = low, pack(sizes, low)
    while max(best, default=0) >= bins:
        low, high = high, high + max(1, high // 50)
        best = pack(sizes, high)
    while high - low > max(1, high // 10_000):
        middle = (low + high) // 2
        trial = pack(sizes, middle)
        if max(trial, default=0) < bins:
            high, best = middle, trial
        else:
            low = middle
    return best
