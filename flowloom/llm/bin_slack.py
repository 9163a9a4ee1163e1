"""Minimum bin slack (Gupta and Ho, 1999) bin packing over a histogram of lengths.

Items of equal length are interchangeable, so the packing plan depends only on the count per length. Its
size and cost scale with the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, repeats)`` pairs that pack all of ``histogram``. A pattern counts one sequence's items by length.

    Each sequence starts with the longest remaining item, which is the hardest to place later. A pattern stays
    optimal until too few items of one of its lengths remain, so it is repeated until then.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        pattern = Counter([max_length]) + solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset from ``length_counts`` with the largest sum within ``capacity``, preferring earlier lengths.

    Bit s of the ``reachable`` bitset is set if some subset sums to s. Each length's count is split into groups of
    1, 2, 4, etc. (binary splitting), from which any smaller count can be formed.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    groups = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            groups.append((length, group_size, reachable))
            reachable |= (reachable << (length * group_size)) & mask
            count = count - group_size
            group_size = 2 * group_size
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
