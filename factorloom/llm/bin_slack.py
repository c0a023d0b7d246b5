"""Minimum bin slack packing (Gupta and Ho, 1999), computed from a histogram of item lengths.

Runtime depends on the capacity rather than the number of items, since each pattern is reused while counts allow.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A packing layout shared by `repeats` windows. `items` maps each item length to its count per window."""

    items: Mapping[int, int]
    repeats: int


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that start with the longest remaining item and fill the window with minimum slack."""
    remaining = Counter({length: count for length, count in counts.items() if count})
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        items = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        items[longest] += 1
        repeats = min(remaining[length] // count for length, count in items.items())
        for length, count in items.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(dict(sorted(items.items(), reverse=True)), repeats)


def _solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum not exceeding `capacity`.

    Uses a bitset in which bit `s` is set if the sum `s` is reachable. Long items are tried first and the search
    stops at an exact fit, saving short items for windows that need them. Backtracking through the saved bitsets
    recovers the counts.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(
        lengths[: bisect_right(lengths, capacity)], counts, capacity
    ):
        steps.append((length, count, reachable))
        reachable |= (reachable << length * count) & mask
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += count
            target -= length * count
    return selected


def _binary_split_counts(
    lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4, ... that can sum to any count up to the total."""
    for length in reversed(lengths):
        remaining = min(counts[length], capacity // length)
        group_size = 1
        while remaining > 0:
            yield length, min(group_size, remaining)
            remaining = remaining - group_size
            group_size = group_size * 2
