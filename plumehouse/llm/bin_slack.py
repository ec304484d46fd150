"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) over a histogram of item lengths.

Runtime depends on the capacity rather than the number of items: each packing pattern is computed once and reused
for as many windows as the remaining item counts allow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping


def pack_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of lengths) and their window counts until all items are packed.

    Each window holds the longest remaining item plus the subset of other items that minimises unused capacity.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        n_windows = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * n_windows
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_windows


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the item counts per length that maximise the total within ``capacity``, preferring earlier lengths.

    Uses bitset dynamic programming: bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Items of each
    length are added in chunks of 1, 2, 4 and so on (binary decomposition), which can represent any count.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps: list[tuple[int, int, int]] = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        chunk_size = 1
        while chunk_size := min(chunk_size, count):
            steps.append((length, chunk_size, reachable))
            reachable |= reachable << length * chunk_size & capacity_mask
            count = count - chunk_size
            chunk_size = 2 * chunk_size

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected
