"""Patience diff: align two sequences using items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def patience_alignment(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return aligned index pairs (i, j) with `left[i] == right[j]`, increasing in both indices.

    Matches the common prefix and suffix first, then anchors on the longest common subsequence of the items that
    are unique on both sides. The ranges between anchors are aligned in the same way.
    """
    pairs = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        i, i_end, j, j_end = pending_ranges.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left_positions, right_positions = _unique_item_positions(
            left, i, i_end
        ), _unique_item_positions(right, j, j_end)
        if anchors := _longest_increasing_subsequence(
            [
                (index, right_positions[item])
                for item, index in left_positions.items()
                if item in right_positions
            ]
        ):
            pairs += anchors
            for i_next, j_next in [*anchors, (i_end, j_end)]:
                pending_ranges.append((i, i_next, j, j_next))
                i, j = i_next + 1, j_next + 1
    return sorted(pairs)


def _unique_item_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:end])
    return {
        items[index]: index for index in range(start, end) if counts[items[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` whose second elements increase, using patience sorting."""
    pile_tops: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda node: node[0][1])
        pile_tops[pile : pile + 1] = [(pair, pile_tops[pile - 1] if pile else None)]
    subsequence, node = [], pile_tops[-1] if pile_tops else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
