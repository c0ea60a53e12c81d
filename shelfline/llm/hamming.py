"""Exact Hamming-distance self-join of 64-bit fingerprints by the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds t_i >= -1 that sum to d - m + 1. Two
fingerprints at most d bits apart then differ by at most t_i bits in some partition i (Qin et al.,
"GPH: Similarity Search in Hamming Space"). Any such thresholds find every matching pair, so each
fingerprint uses those with the lowest estimated cost; -1 skips a partition.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tasks import broadcast_model, aggregate_counters
from shelfline.operators.frames import broadcast_if_small

FINGERPRINT_BITS = 64
# Candidate counts are estimated from exact histograms over subpartitions of at most this many bits.
SUBPARTITION_BITS = 11
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 4.0
# A bucket is split once comparing a probe with all its entries costs more than splitting it.
SKEW_FACTOR = 8
_PROBES_PER_BATCH = 1 << 20
_INDEX_ENTRY_SCHEMA = "part int, signature long, fingerprint long"


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def generate_flip_masks(positions, radius: int) -> np.ndarray:
    """Return every mask that sets at most ``radius`` of the bit ``positions``."""
    bit_subsets = (
        bits for count in range(radius + 1) for bits in combinations(positions, count)
    )
    masks = [sum(1 << int(bit) for bit in bits) for bits in bit_subsets]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def choose_partition_count(num_rows: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly random bits.

    Larger inputs get fewer, wider partitions.
    """

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        radii = (
            len(units) - 1
            for units in np.array_split(np.arange(distance + 1), num_parts)
        )
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            PROBE_COST + num_rows / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_rows: int, num_parts: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits set. Concentrating the skew
    keeps the other partitions selective, which unequal thresholds can exploit.
    """
    mean = np.diag(cooccurrence) / max(num_rows, 1)
    covariance = cooccurrence / max(num_rows, 1) - np.outer(mean, mean)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), num_parts)):
        positions = []
        while len(positions) < width:
            scores = abs_correlation[np.ix_(unassigned, positions or unassigned)].sum(
                axis=1
            )
            positions.append(unassigned.pop(int(scores.argmax())))
        partitions.append(positions)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's lowest-cost valid thresholds by dynamic programming over partitions.

    ``costs[i, u, q]`` is the cost of threshold u - 1 on partition i for fingerprint q, for u from 0
    to d + 1. The result is indexed by partition and fingerprint; each column sums to d - m + 1.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((num_parts, num_fingerprints), np.int64)
    allocation[0] = num_levels - 1
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(num_fingerprints)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _split_subpartitions(partitions: list[list[int]]) -> list[tuple[int, np.ndarray]]:
    return [
        (part, subpartition)
        for part, positions in enumerate(partitions)
        for subpartition in np.array_split(
            positions, math.ceil(len(positions) / SUBPARTITION_BITS)
        )
    ]


def _subpartition_values(bits: np.ndarray, subpartition: np.ndarray) -> np.ndarray:
    return bits[:, subpartition] @ (1 << np.arange(len(subpartition)))


@dataclass(frozen=True)
class BitPartitionLayout:
    """Bit partitions, with a histogram of all fingerprints for each subpartition."""

    distance: int
    rows: int
    partitions: list[list[int]]
    histograms: np.ndarray

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost per threshold, assuming independent subpartitions."""
        bits = unpack_bits(fingerprints)
        num_levels = self.distance + 1
        distance_counts = np.zeros((len(self.partitions), num_levels, len(bits)))
        distance_counts[:, 0] = self.rows
        for (part, subpartition), histogram in zip(
            _split_subpartitions(self.partitions), self.histograms
        ):
            values = np.arange(1 << len(subpartition))[:, None]
            cumulative = [
                histogram[
                    values ^ generate_flip_masks(range(len(subpartition)), r)
                ].sum(1)
                for r in range(num_levels)
            ]
            probabilities = (
                np.diff(cumulative, axis=0, prepend=0)[
                    :, _subpartition_values(bits, subpartition)
                ]
                / self.rows
            )
            distance_counts[part] = [
                (distance_counts[part, : r + 1] * probabilities[r::-1]).sum(0)
                for r in range(num_levels)
            ]
        probe_counts = [
            [_hamming_ball_size(len(positions), r) for r in range(num_levels)]
            for positions in self.partitions
        ]
        costs = (
            distance_counts.cumsum(axis=1)
            + PROBE_COST * np.array(probe_counts, float)[:, :, None]
        )
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))

    def _signatures(
        self, part: int, radius: int, fingerprints: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        positions = self.partitions[part]
        partition_mask = np.bitwise_or.reduce(generate_flip_masks(positions, 1))
        flip_masks = generate_flip_masks(positions, radius)
        batch_size = max(1, _PROBES_PER_BATCH // len(flip_masks))
        for start in range(0, len(fingerprints), batch_size):
            batch = fingerprints[start : start + batch_size]
            signatures = ((batch & partition_mask)[:, None] ^ flip_masks).ravel()
            yield pa.record_batch(
                {
                    "part": np.full(len(signatures), part, np.int32),
                    "signature": signatures,
                    "fingerprint": np.repeat(batch, len(flip_masks)),
                }
            )

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield index entries that key each fingerprint by its exact signature in each partition."""
        for part in range(len(self.partitions)):
            yield from self._signatures(part, 0, fingerprints)

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield probes for all signatures within each fingerprint's per-partition threshold."""
        for part, radii in enumerate(allocate_thresholds(self.costs(fingerprints))):
            for radius in np.unique(radii[radii >= 0]):
                yield from self._signatures(part, radius, fingerprints[radii == radius])


def fit_layout(fingerprints: DataFrame, distance: int) -> BitPartitionLayout:
    """Fit a layout to all fingerprints. The result is tens of kilobytes for any input size."""

    def update_moments(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        bits = unpack_bits(batch[0].to_numpy()).astype(np.float64)
        counters += np.append(bits.T @ bits, len(bits)).astype(np.int64)

    totals = aggregate_counters(
        fingerprints, update_moments, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    num_rows = int(totals[-1])
    partitions = group_correlated_bits(
        totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        num_rows,
        choose_partition_count(num_rows, distance),
    )
    subpartitions = _split_subpartitions(partitions)

    def update_histograms(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        bits = unpack_bits(batch[0].to_numpy())
        for (_, subpartition), histogram in zip(
            subpartitions, counters.reshape(len(subpartitions), -1)
        ):
            np.add.at(histogram, _subpartition_values(bits, subpartition), 1)

    counts = aggregate_counters(
        fingerprints, update_histograms, len(subpartitions) << SUBPARTITION_BITS
    )
    return BitPartitionLayout(
        distance, num_rows, partitions, counts.reshape(len(subpartitions), -1)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, skew_factor: float = SKEW_FACTOR
) -> DataFrame:
    """Return the (``larger``, ``smaller``) fingerprint pairs at most ``distance`` bits apart.

    ``fingerprints`` must be a single ``long`` column of distinct values. The result may contain
    duplicate pairs.

    Near-duplicates can skew a bucket. The join key of its rows is then extended with every value
    within half the distance. Two matching fingerprints share such a midpoint, and the number of
    fingerprints per midpoint is bounded, so the bucket is distributed across all tasks and its
    cost is linear in its size.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    layout_bc = broadcast_model(
        fingerprints.sparkSession, fit_layout(fingerprints, distance)
    )

    def generate_signatures(signature_fn: Callable) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from signature_fn(layout_bc.value, batch[0].to_numpy())

        return fingerprints.mapInArrow(process_batches, _INDEX_ENTRY_SCHEMA)

    bucket_cols = ["part", "signature"]
    half_distance = distance // 2
    entries = generate_signatures(BitPartitionLayout.entries)
    skew_threshold = skew_factor * _hamming_ball_size(
        FINGERPRINT_BITS, distance - half_distance
    )
    skewed_buckets = broadcast_if_small(
        entries.groupBy(bucket_cols).count().filter(F.col("count") > skew_threshold)
    )

    def with_midpoints(df: DataFrame, radius: int, output_col: str) -> DataFrame:
        masks = F.from_json(
            F.lit(str(generate_flip_masks(range(FINGERPRINT_BITS), radius).tolist())),
            "array<long>",
        )
        midpoint = F.coalesce(
            F.col("fingerprint").bitwiseXOR(F.col("change")), F.lit(0)
        )
        return (
            df.join(skewed_buckets, bucket_cols, "left")
            .withColumn(
                "change", F.explode_outer(F.when(F.col("count").isNotNull(), masks))
            )
            .select(
                *bucket_cols,
                F.col("fingerprint").alias(output_col),
                midpoint.alias("midpoint"),
            )
        )

    return (
        with_midpoints(
            generate_signatures(BitPartitionLayout.probes),
            distance - half_distance,
            "larger",
        )
        .join(
            with_midpoints(entries, half_distance, "smaller"),
            [*bucket_cols, "midpoint"],
        )
        .filter(f"smaller < larger AND bit_count(smaller ^ larger) <= {distance}")
        .select("larger", "smaller")
    )
