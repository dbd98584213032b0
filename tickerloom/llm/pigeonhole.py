"""Hamming distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1, with the thresholds
summing to d - m + 1. Two fingerprints within Hamming distance d then differ by at most t_i bits in
some partition i (Qin et al., ICDE 2018). Any such allocation finds all neighbours of a fingerprint,
so each fingerprint uses the one with the lowest estimated cost. A fingerprint with a hot key in one
partition skips it and probes the others with a larger radius, which avoids all-pairs comparison
within large groups of near-duplicates.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import concat_ranges
from tickerloom.llm.hashing import mix64

FINGERPRINT_BITS = 64

# Shuffling one row costs about as much as verifying this many candidates.
ROW_COST = 30

# Maximum number of hot keys in the histogram sent to tasks. Other keys use the average frequency.
MAX_HEAVY_KEYS = 10_000

# Hot keys are salted to spread their fingerprints across tasks, with about this many rows per salt.
ROWS_PER_SALT = 2_000

# A threshold above the even split is only considered if it needs at most this many probes.
WIDE_PROBES = 600


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with the ``total`` fingerprint count and the count per hot key."""

    bits: Sequence[int]
    total: int
    heavy: dict[int, int] = field(default_factory=dict)

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed long."""
        return _signed_bitmask(self.bits)

    def flips(self, radius: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``radius`` of the partition's bits."""
        return np.array(
            [_signed_bitmask(bits) for bits in combinations(self.bits, radius)],
            np.int64,
        )

    def probes(self, threshold: int) -> int:
        """Return the number of keys within Hamming distance ``threshold`` of any given key."""
        return sum(math.comb(len(self.bits), radius) for radius in range(threshold + 1))

    def estimator(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that estimates the number of fingerprints for each key in an array."""
        avg_count = (self.total - sum(self.heavy.values())) / 2 ** len(self.bits)
        known_keys, counts = map(
            np.array, zip(*sorted(({0: avg_count} | self.heavy).items()), strict=True)
        )

        def estimate_counts(keys: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(known_keys, keys).clip(max=len(known_keys) - 1)
            return np.where(known_keys[indices] == keys, counts[indices], avg_count)

        return estimate_counts


def find_hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all (``node``, ``other``) pairs of distinct fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have a single, deduplicated long column, ``node``. A pair is emitted once
    for each bit partition it is found in. Estimates only affect performance; the result is exact.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    parts = fit_bit_partitions(fingerprints, max_distance)
    schema = "part int, key long, salt long, node long"
    index = fingerprints.mapInArrow(
        lambda batches: _generate_index_rows(batches, parts), schema
    )
    probes = fingerprints.mapInArrow(
        lambda batches: _generate_probe_rows(batches, parts, max_distance), schema
    )
    return (
        probes.join(index.withColumnRenamed("node", "other"), ["part", "key", "salt"])
        .filter(f"node > other AND bit_count(node ^ other) <= {max_distance}")
        .select("node", "other")
    )


def fit_bit_partitions(
    fingerprints: DataFrame, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions and count their hot keys across all fingerprints."""
    total, correlation = _bit_correlation(fingerprints)
    bit_groups = group_correlated_bits(correlation, count_parts(total, max_distance))
    keys = [
        F.col("node").bitwiseAND(F.lit(_signed_bitmask(bits))) for bits in bit_groups
    ]
    hot_keys = (
        fingerprints.select(F.posexplode(F.array(*keys)).alias("part", "key"))
        .groupBy("part", "key")
        .count()
        .filter(F.col("count") > ROW_COST)
        .orderBy(F.desc("count"), "part", "key")
        .take(MAX_HEAVY_KEYS)
    )
    return [
        BitPartition(
            bits,
            total,
            {key: count for part, key, count in hot_keys if part == part_id},
        )
        for part_id, bits in enumerate(bit_groups)
    ]


def count_parts(total: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    Larger inputs get fewer partitions.
    """

    def estimate_cost(count: int) -> float:
        part = BitPartition(range(FINGERPRINT_BITS // count), total)
        splits = np.array_split(range(max_distance + 1), count)
        n_probes = sum(part.probes(len(split) - 1) for split in splits)
        return count * ROW_COST + n_probes * (ROW_COST + total / 2 ** len(part.bits))

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Build ``count`` evenly sized groups by greedily adding the most correlated unassigned bit."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for split in np.array_split(range(FINGERPRINT_BITS), count):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < len(split):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds by dynamic programming over the bit partitions.

    ``costs[part, t + 1, row]`` is the cost of threshold t, for t from -1 to the maximum distance.
    The result is indexed by partition and row.
    """
    n_parts, n_levels, n_rows = costs.shape
    best_costs, choices = costs[0], [
        np.repeat(np.arange(n_levels)[:, None], n_rows, axis=1)
    ]
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + best_costs[budget::-1]
            for budget in range(n_levels)
        ]
        best_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    allocation = np.zeros((n_parts, n_rows), np.int64)
    remaining_budget = np.full(n_rows, n_levels - 1)
    for part in reversed(range(n_parts)):
        allocation[part] = choices[part][remaining_budget, np.arange(n_rows)]
        remaining_budget -= allocation[part]
    return allocation - 1


def thresholds(
    nodes: np.ndarray, parts: Sequence[BitPartition], max_distance: int
) -> np.ndarray:
    """Choose each fingerprint's per-partition thresholds from estimated probe and candidate costs."""
    costs = np.full((len(parts), max_distance + 2, len(nodes)), np.inf)
    costs[:, 0] = 0
    for part_costs, part in zip(costs, parts, strict=True):
        estimate_counts, keys = part.estimator(), nodes & part.mask
        for radius in range(max_distance + 1):
            if (
                radius <= max_distance // len(parts)
                or part.probes(radius) <= WIDE_PROBES
            ):
                probe_costs = (
                    ROW_COST + estimate_counts(keys ^ flip)
                    for flip in part.flips(radius)
                )
                part_costs[radius + 1] = part_costs[radius] + sum(probe_costs)
    return allocate_thresholds(costs)


def _generate_index_rows(
    batches: Iterable[pa.RecordBatch], parts: Sequence[BitPartition]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        salt_hashes = mix64(nodes.view(np.uint64)).view(np.int64)
        for part_id, part in enumerate(parts):
            keys = nodes & part.mask
            yield _build_keyed_batch(
                part_id, keys, salt_hashes % _salt_counts(part, keys), nodes
            )


def _generate_probe_rows(
    batches: Iterable[pa.RecordBatch], parts: Sequence[BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        part_thresholds = thresholds(nodes, parts, max_distance)
        for part_id, part in enumerate(parts):
            for radius in range(part_thresholds[part_id].max(initial=-1) + 1):
                probe_nodes = nodes[part_thresholds[part_id] >= radius]
                flips = part.flips(radius)
                keys = np.bitwise_xor.outer(probe_nodes & part.mask, flips).ravel()
                salt_counts = _salt_counts(part, keys)
                replicated_nodes = probe_nodes.repeat(len(flips)).repeat(salt_counts)
                salts = concat_ranges(np.zeros_like(salt_counts), salt_counts)
                yield _build_keyed_batch(
                    part_id, keys.repeat(salt_counts), salts, replicated_nodes
                )


def _salt_counts(part: BitPartition, keys: np.ndarray) -> np.ndarray:
    return (part.estimator()(keys) // ROWS_PER_SALT + 1).astype(np.int64)


def _build_keyed_batch(
    part: int, keys: np.ndarray, salts: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    part_ids = np.full(len(keys), part, np.int32)
    return pa.record_batch(
        {"part": part_ids, "key": keys, "salt": salts, "node": nodes}
    )


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the correlation matrix of the bit positions."""

    def count_co_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), FINGERPRINT_BITS + 1))
            bits[:, :FINGERPRINT_BITS] = (
                batch["node"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
            )
            counts += bits.T @ bits
        cells = np.flatnonzero(np.triu(counts))
        yield pa.record_batch({"cell": cells, "ones": counts.ravel()[cells]})

    partial_counts = fingerprints.mapInArrow(
        count_co_occurrences, "cell long, ones double"
    )
    counts = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for cell, count in partial_counts.groupBy("cell").sum("ones").collect():
        counts.flat[cell] = count
    total = int(counts[FINGERPRINT_BITS, FINGERPRINT_BITS])
    joint_probs = np.maximum(counts, counts.T)[
        :FINGERPRINT_BITS, :FINGERPRINT_BITS
    ] / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()).clip(min=1e-9)
    return total, covariance / np.outer(stddev, stddev)


def _signed_bitmask(bits: Iterable[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
