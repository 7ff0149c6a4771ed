"""Bin packing for one pool of lengths using bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item, and
branches on that bin's undominated completions. A branch is pruned once it has wasted too much capacity
to improve on the incumbent, which is initialized with the best-fit decreasing solution.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[list[int]]:
    """Pack positive ``sizes`` into the fewest bins found within ``steps`` search steps. Optimal given enough steps."""
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    while len(incumbent) > min_bins:
        search = _BinCompletionSearch(sizes, capacity, steps)
        improved = search.bins_wasting_at_most(
            (len(incumbent) - 1) * capacity - sum(sizes)
        )
        if improved is None:
            break
        incumbent, steps = improved, search.steps
    return incumbent


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(residuals, (size, 0))
        if best_fit == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste in bins with an item over half capacity."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search over the unplaced items. Sets of sizes are stored as integer bitmasks."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self._counts = Counter(sizes)
        self._unplaced = sum(1 << size for size in self._counts)

    def bins_wasting_at_most(self, waste_budget: int) -> list[list[int]] | None:
        """Return a packing within ``waste_budget``, or None if none exists or the step limit is reached."""
        bins: list[list[int]] = []
        branches = [self._completions(waste_budget)]
        while self.steps > 0:
            if completion := next(branches[-1], None):
                bins.append(completion)
                if not self._unplaced:
                    return bins
                waste_budget -= self.capacity - sum(completion)
                branches.append(self._completions(waste_budget))
            elif bins:
                branches.pop()
                waste_budget += self.capacity - sum(bins.pop())
            else:
                break
        return None

    def _completions(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item, fuller bins first. Yielded items are marked as placed."""
        largest = self._take(self._unplaced.bit_length() - 1)
        residual = self.capacity - largest
        waste = 0
        while waste <= min(waste_budget, residual):
            for subset in self._subsets(
                residual - min(4 * waste, waste_budget), residual - waste
            ):
                if not self._is_dominated(subset, residual - sum(subset)):
                    yield [largest, *subset]
            waste = 4 * waste + 1
        self._put_back(largest)

    def _subsets(self, min_sum: int, max_sum: int) -> Iterator[list[int]]:
        """Yield each multiset of unplaced sizes with a sum in ``[min_sum, max_sum]``, larger sizes first."""
        subset: list[int] = []
        total, max_size = 0, max_sum
        if min_sum <= 0:
            yield subset
        while self.steps > 0:
            self.steps -= 1
            size = (self._unplaced & (2 << max_size) - 1).bit_length() - 1
            if size > 0:
                subset.append(self._take(size))
                total += size
                max_size = min(size, max_sum - total)
                if total >= min_sum:
                    yield subset
            elif subset:
                size = self._put_back(subset.pop())
                total, max_size = total - size, size - 1
            else:
                return

    def _is_dominated(self, subset: Sequence[int], slack: int) -> bool:
        """Check if an unplaced item can be added, replace a smaller item, or replace several totalling at most its size."""
        item_sizes = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | item_sizes) << size
            item_sizes |= 1 << size
        dominating_sizes = 1 | multi_item_sums | (item_sizes << 1 if slack else 0)
        width = 1
        while width < slack:
            shift = min(width, slack - width)
            dominating_sizes = dominating_sizes | dominating_sizes << shift
            width = width + shift
        return bool(
            (dominating_sizes | (1 | multi_item_sums) << slack) & self._unplaced
        )

    def _take(self, size: int) -> int:
        self._counts[size] -= 1
        if not self._counts[size]:
            self._unplaced ^= 1 << size
        return size

    def _put_back(self, size: int) -> int:
        self._counts[size] += 1
        self._unplaced |= 1 << size
        return size
