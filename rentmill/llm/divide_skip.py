"""T-occurrence search over the posting lists of one block of documents.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008), with each list weighted by the number of shingles it represents.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

WeightedList = tuple[Sequence[int], int]

# The paper's coefficient for the cost of a probe relative to a merge step.
_MU = 0.0085


def divide_skip(
    posting_lists: Iterable[WeightedList], threshold: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Yield (id, total weight) for each id in ``id_range`` whose weight meets ``threshold``.

    An id's weight is the sum over the posting lists that contain it. Each list must be sorted.
    The longest lists, with a combined weight below the threshold, are excluded from the merge. The
    short lists are merged to generate candidates, which are then looked up in the long lists.
    """
    short_lists = sorted(posting_lists, key=lambda pair: len(pair[0]))
    if sum(weight for _, weight in short_lists) < threshold:
        return
    max_length = len(short_lists[-1][0])
    weight_limit = threshold / (_MU * math.log2(max_length) + 1)
    long_lists, long_weight = [], 0
    while long_weight + short_lists[-1][1] < threshold:
        # Even past the paper's limit, a list at least half the maximum length is not worth merging.
        if (
            long_weight + short_lists[-1][1] > weight_limit
            and 2 * len(short_lists[-1][0]) < max_length
        ):
            break
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    for candidate, short_weight in merge_skip(
        short_lists, threshold - long_weight, id_range
    ):
        upper_bound = short_weight + long_weight
        for postings, weight in reversed(long_lists):
            position = bisect_left(postings, candidate)
            if position == len(postings) or postings[position] != candidate:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Run the T-occurrence search as a heap merge, skipping ids that cannot meet ``threshold``."""
    heap: list[tuple[int, int, int]] = []

    def advance(list_idx: int, position: int, target: int) -> None:
        postings = posting_lists[list_idx][0]
        position = bisect_left(postings, target, position)
        if position < len(postings) and postings[position] < id_range.stop:
            heapq.heappush(heap, (postings[position], list_idx, position))

    for list_idx in range(len(posting_lists)):
        advance(list_idx, 0, id_range.start)
    while heap:
        candidate, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == candidate or weight + posting_lists[heap[0][1]][1] < threshold
        ):
            popped.append(heapq.heappop(heap))
            weight += posting_lists[popped[-1][1]][1]
        if weight >= threshold:
            yield candidate, weight
            target = candidate + 1
        elif heap:
            target = heap[0][0]
        else:
            return
        for _, list_idx, position in popped:
            advance(list_idx, position, target)
