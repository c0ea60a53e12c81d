"""Helpers for running NumPy models on Arrow batches inside Spark tasks."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.tables import column

# Target bytes of text per slice, to bound task memory. A longer text starts a new slice, unsplit.
SLICE_BYTES = 1 << 19
_SUM_BLOCKS, _BLOCKS_PER_BATCH = 512, 16


class _PickleByValue:
    """Serialises a value with its class definitions, which a plain broadcast omits."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model whose size is fixed by its parameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes``. The last column must be non-null text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def text_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary")


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    result_ddl: str,
    batch_fn: Callable[[list[bytes]], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to the texts, returning each row's ``keep`` columns and then its results.

    ``batch_fn`` takes UTF-8 texts (null is treated as empty) and returns one sequence per field in
    ``result_ddl``. A result column replaces a ``keep`` column of the same name. Does not shuffle.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    inputs = docs.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
        text_bytes(text_col).alias("_text"),
    )
    schema = StructType(inputs.schema.fields[:-1] + result_schema.fields)
    names = schema.names
    types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            result_arrays = map(pa.array, batch_fn(texts.to_pylist()), types)
            yield pa.record_batch([*passthrough_arrays, *result_arrays], names=names)

    return inputs.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def aggregate_counters(
    df: DataFrame, update_fn: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate ``size`` counters over ``df``. ``update_fn`` adds a batch to its task's counters.

    Non-zero partial sums are shuffled in up to several hundred blocks, so no single task merges
    all of them, and the driver collects only one array regardless of the number of tasks.
    """
    block_size = max(size // _SUM_BLOCKS, 64)

    def pack_blocks(start: int, totals: np.ndarray) -> pa.RecordBatch:
        """Encode the non-zero counters of consecutive blocks as one sparse row per block."""
        indices = np.flatnonzero(totals)
        blocks, offsets = np.unique(indices // block_size, return_index=True)
        columns = (indices % block_size).astype(np.int32), totals[indices]
        lists = (
            pa.ListArray.from_arrays(np.append(offsets, len(indices)), values)
            for values in columns
        )
        return pa.record_batch(
            [start + blocks * block_size, *lists], ["block", "places", "totals"]
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            update_fn(batch, totals)
        for start in range(0, size, block_size * _BLOCKS_PER_BATCH):
            yield pack_blocks(
                start, totals[start : start + block_size * _BLOCKS_PER_BATCH]
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(lambda: np.zeros(block_size, np.int64))
        for start, indices, totals in _unpack_counter_blocks(batches):
            blocks[start][indices] += totals
        yield from starmap(pack_blocks, blocks.items())

    schema = "block long, places array<int>, totals array<long>"
    partial_sums = df.mapInArrow(compute_partial_sums, schema).repartition("block")
    merged = partial_sums.mapInArrow(merge_partial_sums, schema).toArrow()
    result = np.zeros(size, np.int64)
    for start, indices, totals in _unpack_counter_blocks(merged.to_batches()):
        result[start + indices] = totals
    return result


def _unpack_counter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, indices, totals in zip(*batch.columns):
            yield start.as_py(), indices.values.to_numpy(), totals.values.to_numpy()


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
