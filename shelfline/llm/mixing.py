"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Only DataFrame operations are used. Source sizes are pre-aggregated map-side, and the texts are
not shuffled unless the source table is too large to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import column, unpack_row, pack_row
from shelfline.operators.frames import MAX_BROADCAST_ROWS
from shelfline.operators.ranking import add_row_number
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

_MAX_BROADCAST_NAME_BYTES = 32_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping from source name to weight, with 0 for unlisted sources, or a
    sequence cycled over the sources in code point order, nulls last. The target size is ``volume``
    times the corpus word count, and each source's sampling rate is capped at ``max_rate``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_rate) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _with_weight(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.col("source")
        weight_exprs = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    ranked_sources = add_row_number(
        materialize_to_parquet(sources), [], [F.asc_nulls_last("source")]
    )
    return ranked_sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_words_per_weight(
    sources: DataFrame, word_budget: float, max_rate: float
) -> float | None:
    """Solve for the words per unit of weight by water-filling.

    Uncapped sources share the budget left by capped ones. Each iteration runs one small
    aggregation and caps at least one more source until convergence. Return None if every source
    with a positive weight is capped.
    """
    capacity = F.col("source_size") * max_rate
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        num_capped, capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, capacity)),
                F.sum(F.when(~is_capped, weight)),
            )
            .first()
        )
        if uncapped_weight is None:
            return None
        if num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def plan_repeats(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_broadcast_sources: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``repeats`` columns to ``docs``.

    A source's target is its weighted share of the mixture; any excess over ``max_rate`` is
    redistributed to the other sources. A document is repeated floor(rate) times, plus once more if
    a hash of the seed, its id and its text falls below the fractional part of the rate, so
    sampling is deterministic.

    Null is treated as a regular source, and a null text has no words. A source with no words has
    rate 0. Duplicate rows are each counted and get the same number of repeats. Result columns
    overwrite existing columns of the same name, and empty input produces an empty result.
    """
    packed_docs = docs.select(
        pack_row(docs),
        column(source_col).cast("string").alias("source"),
        word_count(column(text_col)).alias("size"),
        F.xxhash64(F.lit(config.seed), column(id_col), column(text_col)).alias("hash"),
    )
    # Wrap the join key in an array to make it null-safe: arrays containing null compare equal.
    join_key = F.array("source").alias("key")
    source_sizes = packed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("members")
    )
    sources = materialize_to_parquet(_with_weight(source_sizes, config.weights))
    num_sources, total_words, name_bytes = sources.agg(
        F.count("*"), F.sum("source_size"), F.sum(F.octet_length("source"))
    ).first()

    words_per_weight = _solve_words_per_weight(
        sources, config.volume * (total_words or 0), config.max_rate
    )
    allocation = F.least(
        F.col("source_size") * float(config.max_rate),
        F.col("weight") * F.lit(words_per_weight),
    )
    target = F.when(F.col("weight") > 0, allocation).otherwise(0.0)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    source_rates = sources.withColumns({"target": target, "rate": rate}).select(
        join_key, "members", "source_size", "target", "rate"
    )

    keyed_docs = packed_docs.withColumn("key", join_key)
    if (
        num_sources <= max_broadcast_sources
        and (name_bytes or 0) <= _MAX_BROADCAST_NAME_BYTES
    ):
        docs_with_rates = keyed_docs.join(F.broadcast(source_rates), "key")
    else:
        docs_with_rates = salted_join(keyed_docs, source_rates, "key", F.col("hash"))
    base_repeats = F.floor("rate")
    uniform_sample = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    repeats = (
        base_repeats + (uniform_sample < F.col("rate") - base_repeats).cast("long")
    ).cast("int")
    stat_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack_row(docs_with_rates, {**stat_cols, "repeats": repeats})


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_repeats`` specifies."""
    packed_docs = docs.select(
        pack_row(docs).alias("document"),
        column(id_col),
        column(text_col),
        column(source_col),
    )
    sampling_plan = plan_repeats(
        packed_docs.toDF("document", "doc_id", "text", "source"), config
    )
    return sampling_plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), "repeats"))
    ).select("document.*")
