"""A bit-level language model using logistic context mixing, as in the PAQ compressors.

Each context order (the number of preceding bytes) has its own pair of counters that predicts the
next bit. A mixer computes a weighted sum of these predictions as logits, with a gate selecting the
weight set by the confidence of the longest contexts. An adaptive probability map (APM) then refines
the result (Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression").

An event is a byte and its preceding bytes packed into one integer. Events are the model's only
input, so the corpus is first aggregated into distinct events and their counts, which are summed to
build the counters. The mixer and APM are trained online per shard of events, and their parameters
are averaged. The model is frozen during scoring, so no score depends on other scored texts.

All counts are exact. The lowest orders are broadcast, as many as fit within a size limit. The rest
stay in the events table, which is sharded by the shortest non-broadcast context: events that share
a longer context also share that one, so each shard can compute the remaining counts locally.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfline.llm.tasks import broadcast_model, sigmoid, slice_text_batches
from shelfline.session import materialize_to_parquet

ORDERS = (1, 2, 3, 4, 5)
# A broadcast table holds at most 2 ** TABLE_BITS values (32 MB); whatever does not fit is joined.
TABLE_BITS = 22
EVENTS_PER_SHARD = 200_000
# Terminates a text and pads its initial contexts; this byte never occurs in UTF-8.
END_OF_TEXT = b"\xff"
# The gate buckets counters into confidence levels by the number of bits they have observed.
_CONFIDENCE_THRESHOLDS = (1, 3, 12, 100)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS * _NUM_CONFIDENCE_LEVELS * 8
# For each partial byte, the APM has a knot at every integer logit from -_MAX_LOGIT to _MAX_LOGIT.
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 1
_STEP_EVENTS = 512
_MIN_STEPS = 200
_MIXER_RATE = 0.05
_MAP_RATE = 0.03
# Per-task limits on prediction batch size, buffered event counts and cache size.
_EVENTS_AT_ONCE = 1_024
_TALLY_LIMIT = 2_000_000
_MEMO_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIT_POSITIONS = np.arange(8)[:, None]


def extract_events(texts: Sequence[bytes], context_length: int) -> np.ndarray:
    """Pack each text byte and terminator as the low byte under ``context_length`` preceding bytes."""
    data = END_OF_TEXT * 7 + (END_OF_TEXT * 8).join(texts) + END_OF_TEXT
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)
    offsets = np.cumsum([len(text) + 8 for text in texts[:-1]], dtype=np.int64)
    padding = offsets[:, None] - np.arange(1, 8)
    return np.delete(windows, padding.ravel()) & _context_mask(context_length)


def _context_mask(order: int) -> np.uint64:
    """Return a bitmask selecting an event's target byte and ``order`` preceding bytes."""
    return np.uint64(256 ** (order + 1) - 1)


def max_table_rows(table_bits: int) -> int:
    """Return the maximum number of key-value rows in a broadcast table."""
    return (1 << table_bits) // 2


def _build_count_table(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the count table for one order from its n-grams (events truncated to that order).

    The first row holds the sorted distinct n-grams, the second their counts' exclusive prefix sums.
    An extra last column holds the total, so only a table's first prefix sum is zero.
    """
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    count_table = np.zeros((2, len(unique_ngrams) + 1), np.uint64)
    np.add.at(count_table[1], inverse + 1, counts.astype(np.uint64))
    count_table[0, :-1], count_table[1] = unique_ngrams, count_table[1].cumsum()
    return count_table


def _bit_counts(
    count_table: np.ndarray, ngrams: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return the counts of zeros and ones in the context of each of an n-gram's eight ``bits``.

    N-grams that share a context are contiguous, and each bit bisects the range of their last bytes.
    """
    keys = count_table[0, :-1]
    prefix_sums = count_table[1].view(np.int64)
    shifts = (7 - _BIT_POSITIONS.T).astype(np.uint64)
    first = prefix_sums[keys.searchsorted(ngrams & ~np.uint64(255))]
    last = prefix_sums[keys.searchsorted(ngrams | np.uint64(255), "right")]
    middle = prefix_sums[
        keys.searchsorted((ngrams[:, None] >> shifts | np.uint64(1)) << shifts)
    ].T
    low = np.maximum.accumulate(np.vstack([first, np.where(bits, middle, first)[:-1]]))
    high = np.minimum.accumulate(np.vstack([last, np.where(bits, last, middle)[:-1]]))
    return np.stack([middle - low, high - middle]).reshape(2, -1)


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model: ``counters`` holds a count table per order, ``weights`` the mixer
    weights per input and gate, and ``corrections`` the APM's offsets to the mixed logit.

    If the higher orders did not fit into ``counters``, ``events`` is the table that holds their
    counts, and the model must be applied with ``event_costs``.
    """

    orders: tuple[int, ...]
    counters: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    events: DataFrame | None = None

    @classmethod
    def from_counters(
        cls, orders: Sequence[int], counters: np.ndarray
    ) -> "ContextMixer":
        """Create an untrained model that averages its predictors and applies no APM correction."""
        weights = np.zeros((2 * len(orders), _NUM_GATES), np.float32)
        weights[: len(orders)] = 1 / len(orders)
        return cls(
            tuple(orders), counters, weights, np.zeros(256 * _NUM_KNOTS, np.float32)
        )

    @cached_property
    def _sections(self) -> list[np.ndarray]:
        return np.split(self.counters, np.flatnonzero(self.counters[1] == 0), axis=1)[
            1:
        ]

    @property
    def missing_orders(self) -> tuple[int, ...]:
        """The orders that have no count table in ``counters``."""
        return self.orders[len(self._sections) :]

    def completed(self, events: np.ndarray, counts: np.ndarray) -> "ContextMixer":
        """Return a shard-local model, with the missing orders counted from the shard's events."""
        new_tables = [
            _build_count_table(events & _context_mask(order), counts)
            for order in self.missing_orders
        ]
        return (
            replace(self, counters=np.hstack([self.counters, *new_tables]))
            if new_tables
            else self
        )

    def _predict(self, events: np.ndarray, counted: bool) -> tuple:
        """Run the forward pass. With ``counted``, use leave-one-out counts for each event."""
        if self.missing_orders:
            raise ValueError(
                "The longer contexts are in a Spark table; use event_costs"
            )
        marked_bytes = (events & np.uint64(255)).view(np.int64) | 256
        bits, prefixes = (
            marked_bytes >> (7 - _BIT_POSITIONS) & 1,
            (marked_bytes >> (8 - _BIT_POSITIONS)).ravel(),
        )
        counts = [
            _bit_counts(count_table, events & _context_mask(order), bits)
            for order, count_table in zip(self.orders, self._sections)
        ]
        bits = bits.ravel().astype(np.float32)
        zeros, ones = np.stack(counts, axis=1).astype(np.float32)
        if counted:
            zeros, ones = zeros - (1 - bits), ones - bits
        totals = zeros + ones
        logits = np.log((ones + 0.2) / (zeros + 0.2))
        inputs = np.concatenate([logits, logits * (totals / (totals + 8))])
        short_level, long_level = sum(
            totals[-2:] >= threshold for threshold in _CONFIDENCE_THRESHOLDS
        )
        gates = (
            (short_level * _NUM_CONFIDENCE_LEVELS + long_level).reshape(8, -1) * 8
            + _BIT_POSITIONS
        ).ravel()
        mixed = (inputs * self.weights.take(gates, axis=1)).sum(axis=0)

        fraction, knots = np.modf(np.clip(mixed + _MAX_LOGIT, 0, _NUM_KNOTS - 1.001))
        knots = prefixes * _NUM_KNOTS + knots.astype(np.int64)
        correction = (
            self.corrections[knots] * (1 - fraction)
            + self.corrections[knots + 1] * fraction
        )
        return bits, inputs, gates, mixed, knots, fraction, mixed + correction

    def bits(self, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        costs = np.empty(len(events), np.float32)
        for start in range(0, len(events), _EVENTS_AT_ONCE):
            batch = slice(start, start + _EVENTS_AT_ONCE)
            bits, *_, logits = self._predict(events[batch], counted=False)
            error_logits = np.minimum(logits * (1 - 2 * bits), 30)
            costs[batch] = sum(
                np.log1p(np.exp(error_logits)).reshape(8, -1)
            ) / math.log(2)
        return costs

    def adapted(self, events: np.ndarray, counts: np.ndarray) -> "ContextMixer":
        """Return a copy trained for one online AdaGrad epoch on events already in the counters.

        A frequent event is split into several lower-weight samples shuffled across the epoch.
        """
        weights = self.weights.copy()
        corrections = self.corrections.copy()
        model = replace(self, weights=weights, corrections=corrections)
        max_weight = counts.sum() / max(len(counts) / 4, _MIN_STEPS * _STEP_EVENTS)
        repeats = np.ceil(counts / max_weight).astype(np.int64)
        sample_weights = (counts / repeats / max_weight).astype(np.float32)
        shuffled_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(events)), repeats)
        )
        row_offsets = np.arange(len(weights))[:, None] * _NUM_GATES
        mixer_optimizer = _AdaGrad(weights.ravel(), _MIXER_RATE)
        apm_optimizer = _AdaGrad(corrections, _MAP_RATE)
        for start in range(0, len(shuffled_indices), _STEP_EVENTS):
            batch = shuffled_indices[start : start + _STEP_EVENTS]
            bits, inputs, gates, mixed, knots, fraction, refined = model._predict(
                events[batch], True
            )
            errors = (sigmoid(np.stack([mixed, refined])) - bits) * np.tile(
                sample_weights[batch], 8
            )
            mixer_optimizer.descend(row_offsets + gates, inputs * errors[0])
            apm_optimizer.descend(
                np.stack([knots, knots + 1]),
                np.stack([1 - fraction, fraction]) * errors[1],
            )
        return model


class _AdaGrad:
    def __init__(self, values: np.ndarray, rate: float):
        self._values = values
        self._rate = rate
        self._squares = np.full(len(values), 0.1)

    def descend(self, places: np.ndarray, sample_gradients: np.ndarray) -> None:
        gradient = np.bincount(
            places.ravel(), sample_gradients.ravel(), len(self._values)
        )
        self._squares += gradient**2
        self._values -= self._rate * gradient / np.sqrt(self._squares)


class EventCostTable:
    """A bounded lookup table of ``event_costs``, used in place of a model in ``CodeLengthScorer``."""

    def __init__(self, orders: Sequence[int], costs_df: DataFrame):
        events, bits = (
            column.to_numpy()
            for column in costs_df.select("event", "bits").toArrow().columns
        )
        sort_indices = np.argsort(events.view(np.uint64))
        self.orders = orders
        self._events = np.append(events.view(np.uint64)[sort_indices], np.uint64(0))
        self._bits = np.append(bits[sort_indices], np.float32("nan"))

    def bits(self, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's target byte, or NaN if it is not in the table."""
        indices = self._events[:-1].searchsorted(events)
        return np.where(
            self._events[indices] == events, self._bits[indices], np.float32("nan")
        )


class CodeLengthScorer:
    """Computes the code length of whole texts, keeping recent event costs in a fixed-size cache."""

    def __init__(self, model: ContextMixer | EventCostTable):
        self._model = model
        self._events = None
        self._costs = None

    def total_bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the code length of each text, including its terminator."""
        _, costs, offsets = self._coded(texts)
        return np.add.reduceat(costs, offsets)

    def known_bits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return, per text, the sum of known costs and each unscored ``event`` with its ``uses``."""
        events, costs, offsets = self._coded(texts)
        unscored_indices = np.flatnonzero(np.isnan(costs))
        costs[unscored_indices] = 0
        unique_events, inverse = np.unique(
            events[unscored_indices].view(np.int64), return_inverse=True
        )
        text_indices = offsets.searchsorted(unscored_indices, "right") - 1
        pairs, counts = np.unique(text_indices << 32 | inverse, return_counts=True)
        columns = unique_events[pairs & 0xFFFFFFFF], counts.astype(np.int32)
        unscored_events = pa.ListArray.from_arrays(
            (pairs >> 32).searchsorted(np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(columns, ["event", "uses"]),
        )
        return np.add.reduceat(costs, offsets), unscored_events

    def _coded(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated events of all texts, their costs, and each text's start offset."""
        if self._events is None:
            self._events = np.zeros(1 << _MEMO_BITS, np.uint64)
            self._costs = np.repeat(
                self._model.bits(self._events[:1]), len(self._events)
            )
        events = extract_events(texts, max(self._model.orders))
        slots = self._slots(events)
        costs = self._costs.take(slots)
        cache_misses = np.flatnonzero(self._events.take(slots) != events)
        new_events, inverse = np.unique(events[cache_misses], return_inverse=True)
        new_costs = self._model.bits(new_events)
        new_slots = self._slots(new_events)
        costs[cache_misses] = new_costs[inverse]
        self._events[new_slots] = new_events
        is_cached = self._events[new_slots] == new_events
        self._costs[new_slots[is_cached]] = new_costs[is_cached]
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        return events, costs.astype(np.float64), offsets

    @staticmethod
    def _slots(events: np.ndarray) -> np.ndarray:
        return (events * _HASH_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)).view(np.int64)


def _merge_event_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial aggregates, each a pair of sorted distinct events and their counts."""
    events, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(events, kind="stable")
    events = events[sort_indices]
    group_starts = np.flatnonzero(np.append(True, events[1:] != events[:-1]))
    return events[group_starts], np.add.reduceat(counts[sort_indices], group_starts)


def count_events(
    texts: DataFrame, context_length: int, preprocess: Callable[[bytes], bytes]
) -> DataFrame:
    """Return each distinct ``event`` and its ``count`` from a single binary column of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batches(
            events: np.ndarray, counts: np.ndarray
        ) -> list[pa.RecordBatch]:
            return pa.table(
                {"event": events.view(np.int64), "count": counts}
            ).to_batches(1 << 16)

        partial_counts = []
        for batch in slice_text_batches(batches):
            events = extract_events(
                [preprocess(text) for text in batch[0].to_pylist()], context_length
            )
            partial_counts.append(np.unique(events, return_counts=True))
            if sum(len(events) for events, _ in partial_counts) > _TALLY_LIMIT:
                partial_counts = [_merge_event_counts(partial_counts)]
                if len(partial_counts[0][0]) > _TALLY_LIMIT // 2:
                    yield from to_record_batches(*partial_counts.pop())
        if partial_counts:
            yield from to_record_batches(*_merge_event_counts(partial_counts))

    partial_counts_df = texts.mapInArrow(count_partition, "event long, count long")
    return partial_counts_df.groupBy("event").agg(F.sum("count").alias("count"))


def _build_low_order_counters(
    events: DataFrame, orders: Sequence[int], max_ngrams: int
) -> np.ndarray:
    """Build count tables for as many leading ``orders`` as fit within ``max_ngrams`` in total."""
    masks = [int(_context_mask(order).view(np.int64)) for order in orders]
    ngrams_df = materialize_to_parquet(
        events.select("*", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .groupBy("mask", F.col("event").bitwiseAND(F.col("mask")).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    sizes = dict(ngrams_df.groupBy("mask").count().collect())
    broadcast_masks = masks[
        : np.cumsum([sizes.get(mask, 0) for mask in masks]).searchsorted(
            max_ngrams, "right"
        )
    ]
    count_tables = [np.zeros((2, 0), np.uint64)]
    for mask in broadcast_masks:
        ngrams, counts = (
            ngrams_df.filter(F.col("mask") == mask)
            .select("gram", "count")
            .toArrow()
            .columns
        )
        count_tables.append(
            _build_count_table(ngrams.to_numpy().view(np.uint64), counts.to_numpy())
        )
    return np.hstack(count_tables)


def _group_events_by_shard(
    events: DataFrame, rows: int, model: ContextMixer
) -> GroupedData:
    """Group ``rows`` events into shards, co-locating those that share a missing order's context."""
    num_shards = max(math.ceil(rows / EVENTS_PER_SHARD), 1)
    shard_key = F.col("event")
    if model.missing_orders:
        shard_key = F.shiftrightunsigned(shard_key, 8).bitwiseAND(
            256 ** model.missing_orders[0] - 1
        )
    return (
        events.withColumn("shard", F.pmod(F.xxhash64(shard_key), F.lit(num_shards)))
        .repartition(
            min(num_shards, 4 * events.sparkSession.sparkContext.defaultParallelism),
            "shard",
        )
        .groupBy("shard")
    )


def event_costs(model: ContextMixer, query_df: DataFrame) -> DataFrame:
    """Add the cost in ``bits`` to ``query_df``, a materialized table of ``event`` and ``members``.

    Query events may be unseen in training. They are co-partitioned with ``model.events`` by shard.
    """
    model_broadcast = broadcast_model(
        query_df.sparkSession, replace(model, events=None)
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        train, query = (
            shard.select(["event", name]).drop_null() for name in ("count", "members")
        )
        shard_model = model_broadcast.value.completed(
            train[0].to_numpy().view(np.uint64), train[1].to_numpy()
        )
        return query.append_column(
            "bits", pa.array(shard_model.bits(query[0].to_numpy().view(np.uint64)))
        )

    combined_df = model.events.unionByName(query_df, allowMissingColumns=True)
    shards = _group_events_by_shard(combined_df, combined_df.count(), model)
    return shards.applyInArrow(score_shard, "event long, members long, bits float")


def fit_context_mixer(
    texts: DataFrame,
    preprocess: Callable[[bytes], bytes] = bytes,
    orders: Sequence[int] = ORDERS,
    table_bits: int = TABLE_BITS,
) -> ContextMixer:
    """Fit a model on all texts in a single binary column, applying ``preprocess`` to each first.

    The result does not depend on how the texts are partitioned. With empty input, every byte costs
    eight bits. ``table_bits`` only limits the broadcast size; every context is counted regardless.
    """
    orders = sorted(set(orders))
    if len(orders) < 2 or orders[0] < 0 or orders[-1] > 7:
        raise ValueError("Mixing needs two or more contexts, of 0 to 7 bytes")
    events = materialize_to_parquet(count_events(texts, orders[-1], preprocess))
    counters = _build_low_order_counters(events, orders, max_table_rows(table_bits))
    model = ContextMixer.from_counters(orders, counters)
    num_events = events.count()
    if not num_events:
        return model
    model_broadcast = broadcast_model(texts.sparkSession, model)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_events, counts, _ = (
            column.to_numpy() for column in shard.sort_by("event").columns
        )
        shard_events = shard_events.view(np.uint64)
        shard_model = model_broadcast.value.completed(shard_events, counts).adapted(
            shard_events, counts
        )
        params = np.append(shard_model.weights, shard_model.corrections).astype(
            np.float64
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    mean_params = (
        _group_events_by_shard(events, num_events, model)
        .applyInArrow(train_shard, "place long, value double")
        .groupBy("place")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    model_broadcast.destroy()
    weights, corrections = np.split(
        np.array(mean_params["value"], np.float32), [model.weights.size]
    )
    return replace(
        model,
        weights=weights.reshape(model.weights.shape),
        corrections=corrections,
        events=events if model.missing_orders else None,
    )
