"""Probe planning for Hamming search over 64-bit codes (generalized pigeonhole principle; Qin et al., 2018).

The bits are split into partitions, each with a threshold of at least -1. If the sum of (threshold + 1)
over all partitions exceeds a distance, any two codes within that distance are within the threshold in at
least one partition. Each code can therefore use a large radius in sparse partitions and skip dense ones.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

BITS = 64

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 10
_HISTOGRAM_BITS = 11
_PROBE_BATCH_SIZE = 1 << 19


def choose_partition_count(codes: int, max_distance: int) -> int:
    """Return the bit partition count with the lowest estimated cost for the given number of codes.

    Fewer partitions require more probes but produce fewer candidates.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        thresholds = (
            len(allocation) - 1
            for allocation in np.array_split(range(max_distance + 1), num_partitions)
        )
        return sum(_hamming_ball_size(width, radius) for radius in thresholds) * (
            _PROBE_COST + codes / 2**width
        )

    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


def bit_products(codes: np.ndarray) -> np.ndarray:
    """Return the bit co-occurrence matrix: for each pair of bits, the number of codes with both set."""
    bits = (codes[:, None] >> np.arange(BITS) & 1).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def group_bits(
    cooccurrence: np.ndarray, codes: int, num_partitions: int
) -> list[np.ndarray]:
    """Build bit partitions of near-equal width by greedily adding the most correlated unassigned bit.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    bit_means = np.diag(cooccurrence) / max(codes, 1)
    covariance = cooccurrence / max(codes, 1) - np.outer(bit_means, bit_means)
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    correlation = (
        np.abs(covariance) / np.maximum(std_products, 1e-12) * (1 - np.eye(BITS))
    )

    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), num_partitions)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def histograms(codes: np.ndarray, groups: Sequence[np.ndarray]) -> np.ndarray:
    """Return histograms of the projected code values, with one row per chunk of each bit partition."""
    chunks = (chunk for group in groups for chunk in _split_bit_group(group))
    return np.stack(
        [
            np.bincount(_project(codes, chunk), minlength=1 << _HISTOGRAM_BITS)
            for chunk in chunks
        ]
    )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall, indexed by code and partition.

    Uses dynamic programming over the partitions. ``costs[partition][code, threshold + 1]`` covers the
    thresholds from -1 to the maximum distance.
    """
    num_codes, num_budgets = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((num_codes, num_budgets, num_budgets), np.inf)
        for allocated in range(num_budgets):
            total_costs[:, allocated:, allocated] = (
                min_costs[:, : num_budgets - allocated] + cost[:, allocated, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))

    remaining_budget = np.full(num_codes, num_budgets - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_codes), remaining_budget])
        remaining_budget = remaining_budget - allocations[-1]
    return np.column_stack([remaining_budget, *reversed(allocations)]) - 1


class ProbePlan:
    """Bit partitions and their code distribution statistics. Its size is independent of the code count."""

    def __init__(
        self, groups: Sequence[np.ndarray], counts: np.ndarray, max_distance: int
    ) -> None:
        self.groups = groups
        self.max_distance = max_distance
        self.total = max(int(counts[0].sum()), 1)
        tables = (
            _distance_distribution(row / self.total, max_distance) for row in counts
        )
        self.tables = [
            [next(tables) for _ in _split_bit_group(group)] for group in groups
        ]

    def buckets(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, codes)`` arrays with each code's index bucket in each partition."""
        for partition, group in enumerate(self.groups):
            yield partition << 32 | _project(codes, group), codes

    def probes(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(buckets, codes)`` arrays with every bucket within a code's threshold of its index bucket."""
        for group, thresholds, (index_buckets, _) in zip(
            self.groups, self.thresholds(codes).T, self.buckets(codes)
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                xor_masks = _hamming_ball(len(group), threshold)
                rows = np.flatnonzero(thresholds == threshold)
                for batch in np.array_split(
                    rows, len(rows) * len(xor_masks) // _PROBE_BATCH_SIZE + 1
                ):
                    yield (index_buckets[batch, None] ^ xor_masks).ravel(), np.repeat(
                        codes[batch], len(xor_masks)
                    )

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            [
                self._costs(codes, *partition)
                for partition in zip(self.groups, self.tables)
            ]
        )

    def _costs(
        self, codes: np.ndarray, group: np.ndarray, tables: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Estimate probe plus verification cost per threshold, assuming a partition's chunks are independent."""
        distances = range(self.max_distance + 1)
        pmf, *other_pmfs = (
            table[_project(codes, chunk)]
            for chunk, table in zip(_split_bit_group(group), tables)
        )
        for other_pmf in other_pmfs:
            convolution_terms = (
                pmf[:, : distance + 1] * other_pmf[:, distance::-1]
                for distance in distances
            )
            pmf = np.column_stack([terms.sum(axis=1) for terms in convolution_terms])
        probe_counts = np.array(
            [_hamming_ball_size(len(group), radius) for radius in distances], float
        )
        return np.pad(
            self.total * pmf.cumsum(axis=1) + _PROBE_COST * probe_counts,
            ((0, 0), (1, 0)),
        )


def _project(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _split_bit_group(group: np.ndarray) -> list[np.ndarray]:
    return np.array_split(group, -(-len(group) // _HISTOGRAM_BITS))


def _distance_distribution(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of codes at each exact Hamming distance (column) from each chunk value (row)."""
    table = np.pad(frequencies[:, None], ((0, 0), (0, max_distance)))
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(table)) ^ 1 << bit, :-1]
    return table


def _hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit integers with at most ``radius`` bits set."""
    bit_subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, count) for count in range(radius + 1))
