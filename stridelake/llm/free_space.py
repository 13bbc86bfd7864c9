"""Best-fit packing of item lengths given as counts.

Packing millions of items of equal length into equal sequences repeats the same
step, so sequences with the same free space are kept as ranges and filled
together. The result is that of best-fit on single items, in time and memory
bounded by the capacity, not by the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple


class Run(NamedTuple):
    """``count`` items of ``length``, from the item numbered ``item``, go into the
    sequences from ``sequence``, ``each`` per sequence, side by side from ``offset``."""

    length: int
    item: int
    count: int
    sequence: int
    each: int
    offset: int


class FreeSpace:
    """Sequences by free space, with a segment tree over the capacities that finds
    the tightest free space that still holds an item."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0

    def _mark(self, free: int, there: int) -> None:
        node = free + self.leaves
        self.tree[node] = there
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def add(self, free: int, sequence: int, count: int) -> None:
        """Offer ``count`` sequences, numbered from ``sequence``, with that free space."""
        if count and free:
            if not self.ranges[free]:
                self._mark(free, 1)
            self.ranges[free].append((sequence, count))

    def tightest(self, length: int) -> int | None:
        """The least free space of any sequence that holds ``length``."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.tree[2 * node])
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int, count: int, item: int = 0) -> list[Run]:
        """Put ``count`` items of ``length`` where they fit best; open sequences when none do."""
        runs: list[Run] = []
        while count:
            free = self.tightest(length)
            if free is None:
                free = self.capacity
                opened = -(-count // (free // length))
                self.add(free, self.sequences, opened)
                self.sequences += opened
            first, there = self.ranges[free].pop()
            if not self.ranges[free]:
                self._mark(free, 0)
            each, offset = free // length, self.capacity - free
            full = min(there, count // each)
            if full:
                runs.append(Run(length, item, full * each, first, each, offset))
                self.add(free - each * length, first, full)
            item, count = item + full * each, count - full * each
            if full < there:
                if count and count < each:  # the last items share one sequence
                    runs.append(Run(length, item, count, first + full, count, offset))
                    self.add(free - count * length, first + full, 1)
                    full, count = full + 1, 0
                self.add(free, first + full, there - full)
        return runs
