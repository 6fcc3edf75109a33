"""Bin packing within a single task: best-fit decreasing, followed by a swap-based local search.

A bin is a list of item indices, and ``sizes`` gives each item's size.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        # Bit r of ``residual_mask`` is set while some bin has a residual capacity of exactly r.
        if feasible_mask := residual_mask >> sizes[item]:
            residual = sizes[item] + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_residual[residual - sizes[item]].append(target_bin)
        residual_mask |= 1 << residual - sizes[item]
    return bins


def improve_packing(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items between underfull bins until no swap increases the sum of their squared loads.

    A fuller bin increases its load by taking one item from an emptier bin, or by swapping one for one, one for two
    or two for one. Each move increases the sum, which guarantees termination, and gradually empties the least loaded
    bins. At a local optimum with at least one bin's worth of total residual capacity, the underfull bins swap large
    items for smaller ones from the full bins, and the search resumes.
    """
    bins, full_pool = [list(items) for items in bins], _FullBinPool(sizes)
    while True:
        while _LocalSearchPass(bins, sizes, capacity).run():
            bins = [items for items in bins if items]
        residuals = [capacity - sum(sizes[item] for item in items) for items in bins]
        full_pool.take_in(
            items for items, residual in zip(bins, residuals) if not residual
        )
        bins = [items for items, residual in zip(bins, residuals) if residual]
        if sum(residuals) < capacity or not sum(map(full_pool.give_change, bins)):
            return full_pool.bins + bins


def _item_groups_by_size(
    items: Bin, sizes: Sequence[int]
) -> dict[tuple[int, int], ItemGroup]:
    """Map each achievable (item count, total size) to one representative group of one or two ``items``."""
    items_by_size = defaultdict(list)
    for item in items:
        items_by_size[sizes[item]].append(item)
    representatives = [same_size[0] for same_size in items_by_size.values()]
    groups = (
        *zip(representatives),
        *combinations(representatives, 2),
        *(tuple(same_size[:2]) for same_size in items_by_size.values()),
    )
    return {(len(group), sum(sizes[item] for item in group)): group for group in groups}


class _FullBinPool:
    """A pool of full bins, which can swap two items for one of the same total size and so remain full."""

    def __init__(self, sizes: Sequence[int]):
        self.sizes = sizes
        self.bins = []
        self.pairs = defaultdict(list)

    def take_in(self, bins: Iterable[Bin]) -> None:
        for items in bins:
            self.bins.append(items)
            self._offer_pairs(items)

    def give_change(self, items: Bin) -> bool:
        """Swap one of ``items`` for a pair of the same total size from a full bin. Return whether a swap was made."""
        for item in items:
            candidates = self.pairs[self.sizes[item]]
            while candidates:
                full_bin, pair = candidates.pop()
                if all(pair_item in full_bin for pair_item in pair):
                    _swap_items(items, (item,), full_bin, pair)
                    self._offer_pairs(full_bin)
                    return True
        return False

    def _offer_pairs(self, items: Bin) -> None:
        for (count, size), group in _item_groups_by_size(items, self.sizes).items():
            if count == 2:
                self.pairs[size].append((items, group))


def _swap_items(
    first_bin: Bin, outgoing: ItemGroup, second_bin: Bin, incoming: ItemGroup
) -> None:
    first_bin[:] = [item for item in first_bin if item not in outgoing] + list(incoming)
    second_bin[:] = [item for item in second_bin if item not in incoming] + list(
        outgoing
    )


class _LocalSearchPass:
    """One local search pass, in which each underfull bin, fullest first, is filled from the bins not yet visited."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins = sorted(
            (items for items in bins if self._fill(items) < capacity),
            key=self._fill,
            reverse=True,
        )
        self.listed: dict[int, dict[tuple[int, int], ItemGroup]] = {}
        # For groups of one and two items: the donor bins indexed by total size, and a bitmask of the available sizes.
        self.sellers = {1: defaultdict(dict), 2: defaultdict(dict)}
        self.on_offer = {1: 0, 2: 0}
        for bin_index in range(len(self.bins)):
            self._list(bin_index)

    def run(self) -> bool:
        """Run the pass and return whether any swap was made."""
        changed = False
        for bin_index, items in enumerate(self.bins):
            self._unlist(bin_index)
            while items and (best_swap := max(self._exchanges(items), default=None)):
                _, donor_index, incoming, outgoing = best_swap
                self._unlist(donor_index)
                _swap_items(items, outgoing, self.bins[donor_index], incoming)
                self._list(donor_index)
                changed = True
        return changed

    def _fill(self, items: Sequence[int]) -> int:
        return sum(map(self.sizes.__getitem__, items))

    def _list(self, bin_index: int) -> None:
        self.listed[bin_index] = _item_groups_by_size(self.bins[bin_index], self.sizes)
        for (count, size), group in self.listed[bin_index].items():
            self.sellers[count][size][bin_index] = group
            self.on_offer[count] |= 1 << size

    def _unlist(self, bin_index: int) -> None:
        for count, size in self.listed.pop(bin_index):
            del self.sellers[count][size][bin_index]
            if not self.sellers[count][size]:
                self.on_offer[count] ^= 1 << size

    def _exchanges(self, items: Bin) -> Iterator[tuple[int, int, ItemGroup, ItemGroup]]:
        """Yield the best swaps for each outgoing group, possibly empty, as (gain, donor index, incoming, outgoing)."""
        load = self._fill(items)
        feasible_gain_mask = (1 << self.capacity - load) - 1
        for (_, size), outgoing in (
            ((0, 0), ()),
            *_item_groups_by_size(items, self.sizes).items(),
        ):
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                if gain := (
                    self.on_offer[count] >> size + 1 & feasible_gain_mask
                ).bit_length():
                    # The last bin indexed is either the emptiest or the most recent donor.
                    donor_index, incoming = next(
                        reversed(self.sellers[count][size + gain].items())
                    )
                    if load + gain > self._fill(self.bins[donor_index]):
                        yield gain, donor_index, incoming, outgoing
