"""Bin packing by bin completion: branch and bound over whole bins, based on Korf (2002, 2003).

Each node completes the bin containing the largest remaining item, trying only undominated
completions, fullest first. A branch is pruned when it wastes too much space to beat the incumbent.
Best-fit decreasing provides the incumbents, both at the root and by completing partial solutions.

Sets of sizes are represented as integer bitmasks with one bit per size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]

# Number of times per descent that best-fit decreasing completes the partial solution.
_INCUMBENTS = 16
# To bound memory, only the most recent bins keep their subset-sum tables. Older bins store the
# number of completions tried and regenerate the rest on backtracking.
_OPEN_BINS = 64


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the bin with the tightest fit."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bins.append(target_bin := [])
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << free_space - size
    return [*map(tuple, bins)]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Free space in a large item's bin counts as waste unless smaller items can fill it.
    """
    sorted_sizes = sorted(sizes)
    waste = 0
    carryover = 0
    index = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        free_space = capacity - size
        while sorted_sizes[index] <= free_space:
            carryover = carryover + sorted_sizes[index]
            index = index + 1
        waste = waste + max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(
    sizes: Sequence[int], capacity: int, search_budget: int = 2000
) -> list[Bin]:
    """Pack positive sizes of at most `capacity`, using no more bins than best-fit decreasing.

    The search stops at the lower bound, when it is exhausted, or after `search_budget` dead ends.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, capacity)
    path = []
    waste = 0
    stack = [remaining.fillings()]
    incumbent_interval = max(1, len(best) // _INCUMBENTS)
    next_incumbent_depth = incumbent_interval
    tried_counts = [0]
    while stack and search_budget and len(best) > lower_bound:
        stack[-1] = stack[-1] or islice(remaining.fillings(), tried_counts[-1], None)
        completion = next(stack[-1], ())
        tried_counts[-1] += 1
        if completion is None:
            search_budget -= 1
        elif (
            completion
            and waste + capacity - sum(completion)
            <= (len(best) - 1) * capacity - total_size
        ):
            remaining.change(completion, -1)
            path.append(completion)
            waste += capacity - sum(completion)
            stack.append(remaining.fillings())
            tried_counts.append(0)
            if len(stack) > _OPEN_BINS:
                stack[-_OPEN_BINS - 1] = None
            if not remaining.sizes or len(path) == next_incumbent_depth:
                best = min(
                    best,
                    path + best_fit_decreasing(remaining.items(), capacity),
                    key=len,
                )
                next_incumbent_depth = len(path) + incumbent_interval
        else:
            # Backtrack: any later completion of this bin wastes at least as much space.
            del stack[-1], tried_counts[-1]
            search_budget -= 1
            if path:
                remaining.change(path[-1], +1)
                waste -= capacity - sum(path.pop())
    return best


class _RemainingItems:
    """Multiset of the item sizes that have not been packed yet."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.sizes = self._complements = 0
        self.change(sizes, +1)

    def change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == max(delta, 0):
                self.sizes ^= 1 << size
                self._complements ^= 1 << self.capacity - size

    def items(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def fillings(self) -> Iterator[Bin | None]:
        """Yield completions of the largest item's bin, fullest first, with None for dominated ones.

        The remaining items may be modified between yields if they are restored before resuming.
        """
        if not self.sizes:
            return
        largest = self.sizes.bit_length() - 1
        free_space = self.capacity - largest

        def count_available(size: int) -> int:
            return self.counts[size] - (size == largest)

        if count_available(free_space):
            yield largest, free_space
            return
        # Exact-fit pairs are the common case and need no subset-sum table. Try the most balanced
        # pairs first to save small items for later bins.
        pair_mask = self.sizes & self._complements >> largest
        for size in _iter_set_bits_descending(
            pair_mask & _bitmask_up_to(free_space // 2)
        ):
            if count_available(size) > (2 * size == free_space) and count_available(
                free_space - size
            ):
                yield largest, free_space - size, size

        sizes = [
            size
            for size in range(1, min(free_space, largest) + 1)
            if count_available(size)
        ]
        subset_sums = [1]
        for size in sizes:
            reachable = subset_sums[-1]
            for _ in range(min(count_available(size), free_space // size)):
                if reachable == (
                    reachable := (reachable | reachable << size)
                    & _bitmask_up_to(free_space)
                ):
                    break
            subset_sums.append(reachable)

        def iter_subsets(target_sum: int, num_sizes: int) -> Iterator[Bin]:
            if not target_sum:
                yield ()
                return
            for index in reversed(range(num_sizes)):
                if not subset_sums[index + 1] >> target_sum & 1:
                    return
                size = sizes[index]
                for count in range(
                    min(count_available(size), target_sum // size), 0, -1
                ):
                    if subset_sums[index] >> target_sum - count * size & 1:
                        for rest in iter_subsets(target_sum - count * size, index):
                            yield (size,) * count + rest

        for target_sum in _iter_set_bits_descending(subset_sums[-1]):
            for subset in iter_subsets(target_sum, len(sizes)):
                if target_sum < free_space or len(subset) != 2:
                    yield (
                        None if self._dominated(largest, subset) else (largest, *subset)
                    )

    def _dominated(self, largest: int, subset: Bin) -> bool:
        """Check whether an unpacked item fits in the bin or can replace items with no added waste."""
        completion, unpacked_mask = (largest, *subset), self.sizes
        for size in {*completion}:
            if completion.count(size) == self.counts[size]:
                unpacked_mask ^= 1 << size
        single_sums = multi_sums = 0
        for size in subset:
            single_sums, multi_sums = (
                single_sums | 1 << size,
                multi_sums | (single_sums | multi_sums) << size,
            )
        slack_mask = _bitmask_up_to(self.capacity - sum(completion))
        return any(
            unpacked_mask >> total & slack_mask
            for total in _iter_set_bits_descending(multi_sums)
        ) or any(
            unpacked_mask >> total & slack_mask > 1
            for total in _iter_set_bits_descending(single_sums | 1)
        )


def _bitmask_up_to(size: int) -> int:
    return (2 << size) - 1


def _iter_set_bits_descending(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit
