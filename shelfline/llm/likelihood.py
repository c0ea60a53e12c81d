"""Document likelihood scoring with a context-mixing model and a unigram baseline."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.context_mixing import (
    ORDERS,
    TABLE_BITS,
    CodeLengthScorer,
    ContextMixer,
    EventCostTable,
    event_costs,
    fit_context_mixer,
    max_table_rows,
)
from shelfline.llm.tables import column, materialise_with_row_ids, unpack_row
from shelfline.llm.tasks import (
    map_texts,
    broadcast_model,
    text_bytes,
    slice_text_batches,
)
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

SMOOTHING = 0.1
# Broadcast counts for up to this many of the most frequent short words; join the rest.
MAX_FREQUENT_WORDS = 300_000
_MAX_FREQUENT_WORD_BYTES = 32
_MAX_COUNTER_WORDS = 600_000


def normalised(text: bytes) -> bytes:
    """Lowercase ASCII letters and join the words with single spaces."""
    return b" ".join(text.lower().split())


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its ``count`` from a single binary text column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_count_batches() -> list[pa.RecordBatch]:
            return pa.table(
                {"word": [*word_counts], "count": [*word_counts.values()]}
            ).to_batches(1 << 16)

        word_counts = Counter()
        for batch in slice_text_batches(batches):
            for text in batch[0].to_pylist():
                word_counts.update(text.lower().split())
            if len(word_counts) > _MAX_COUNTER_WORDS:
                yield from build_count_batches()
                word_counts.clear()
        if word_counts:
            yield from build_count_batches()

    partial_counts = texts.mapInArrow(process_batches, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _compute_frequency_cutoff(counts: DataFrame, limit: int) -> tuple[int, Column]:
    """Return the total ``count`` and a predicate for at most ``limit`` of the most frequent rows.

    The cutoff comes from a log-scale histogram of the counts with at most a few hundred buckets.
    """
    bucket = F.floor(8 * F.log2("count")).alias("band")
    histogram = counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    min_bucket, remaining = math.inf, limit
    for bucket_id, num_rows, _ in sorted(histogram, reverse=True):
        remaining -= num_rows
        min_bucket = bucket_id if remaining >= 0 else min_bucket
    return sum(total for *_, total in histogram), bucket >= min_bucket


def _compute_log_gains(frequent_vocabulary: DataFrame) -> dict[bytes, float]:
    """Map each word in a bounded subset of the vocabulary to log10(1 + count / SMOOTHING)."""
    words, counts = frequent_vocabulary.toArrow().columns
    return dict(
        zip(words.to_pylist(), np.log10(1 + counts.to_numpy() / SMOOTHING).tolist())
    )


def _build_code_length_scorer(model: ContextMixer, limit: int) -> CodeLengthScorer:
    """Build a scorer for the full model if broadcastable, else for up to ``limit`` frequent events."""
    if model.events is None:
        return CodeLengthScorer(model)
    _, is_frequent = _compute_frequency_cutoff(model.events, limit)
    frequent_events = model.events.filter(is_frequent).withColumnRenamed(
        "count", "members"
    )
    return CodeLengthScorer(
        EventCostTable(model.orders, event_costs(model, frequent_events))
    )


def _add_rare_event_bits(partial_scores: DataFrame, model: ContextMixer) -> DataFrame:
    """Add the cost of ``rare_events`` missing from the broadcast scorer to each text's ``bits``."""
    scores = partial_scores.drop("rare_events")
    if model.events is None:
        return scores
    occurrences = partial_scores.select("key", F.inline("rare_events"))
    distinct_events = materialize_to_parquet(
        occurrences.groupBy("event").agg(F.count("*").alias("members"))
    )
    rare_event_bits = (
        salted_join(
            occurrences,
            materialize_to_parquet(event_costs(model, distinct_events)),
            "event",
            F.col("key"),
        )
        .groupBy("key")
        .agg(F.sum(F.col("uses") * F.col("bits").cast("double")).alias("rare_bits"))
    )
    total_bits = F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))
    return (
        scores.join(rare_event_bits, "key", "left")
        .withColumn("bits", total_bits)
        .drop("rare_bits")
    )


def score_likelihood(
    docs: DataFrame,
    training_docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    orders: Sequence[int] = ORDERS,
    table_bits: int = TABLE_BITS,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score the full text of each row in ``docs`` with models fitted on all of ``training_docs``.

    Texts are ``normalised`` and tokenised into words plus one end-of-text token. The result
    contains ``keep_cols`` followed by:

    - ``n_tokens``: the number of tokens;
    - ``n_known``: the number of those tokens seen in training;
    - ``train_tokens``: the total number of training tokens, N;
    - ``base_score``: the sum of log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, where c
      is the token's training count and V is the vocabulary size;
    - ``score``: the context mixer's log10 probability, also reported as ``bits_per_byte``.

    Frequent short words use a map-side lookup. Only the rest are joined to the vocabulary, so its
    size is unbounded. That join is salted by the training counts to handle skew from common long
    words, such as addresses. The context mixer's size is also unbounded: if its counts exceed the
    broadcast limit set by ``table_bits``, the costs of frequent events are looked up and all
    others are joined.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each
    counted and scored. If ``training_docs`` is empty, all tokens are unknown and each byte costs
    eight bits. Empty ``docs`` produces an empty result. Result columns overwrite ``keep_cols`` of
    the same name.
    """
    training_texts = training_docs.select(text_bytes(text_col).alias("text"))
    model = fit_context_mixer(training_texts, normalised, orders, table_bits)
    scorer = _build_code_length_scorer(model, max_table_rows(table_bits))
    vocabulary = materialize_to_parquet(count_words(training_texts))
    total_words, is_frequent = _compute_frequency_cutoff(vocabulary, frequent_words)
    is_frequent &= F.length("word") <= _MAX_FREQUENT_WORD_BYTES
    num_end_tokens = training_docs.count()
    total_tokens = total_words + num_end_tokens
    vocabulary_size = vocabulary.count() + bool(num_end_tokens)
    models_bc = broadcast_model(
        docs.sparkSession, (scorer, _compute_log_gains(vocabulary.filter(is_frequent)))
    )

    def score_batch(texts: list[bytes]) -> list:
        local_scorer, log_gains = models_bc.value
        word_stats, normalised_texts = [], []
        for text in texts:
            words = text.lower().split()
            gains = np.fromiter(
                map(log_gains.get, words, repeat(0.0)), np.float64, len(words)
            )
            rare_counts = Counter(compress(words, (gains == 0).tolist()))
            normalised_texts.append(b" ".join(words))
            word_stats.append(
                (
                    len(words),
                    np.count_nonzero(gains),
                    gains.sum(),
                    list(rare_counts.items()),
                )
            )
        return [
            *zip(*word_stats),
            list(map(len, normalised_texts)),
            *local_scorer.known_bits(normalised_texts),
        ]

    packed_docs = docs.select(
        F.struct(*map(column, keep_cols)).alias("row"), column(text_col).alias("text")
    )
    result_schema = (
        "words long, known long, gain double, rare array<struct<word binary, uses int>>, "
        "bytes long, bits double, rare_events array<struct<event long, uses int>>"
    )
    partial_scores = materialise_with_row_ids(
        map_texts(packed_docs, "text", ["row"], result_schema, score_batch), "key"
    )
    rare_vocabulary = vocabulary.filter(~is_frequent).withColumn(
        "members", F.col("count")
    )
    rare_word_scores = (
        salted_join(
            partial_scores.select("key", F.inline("rare")),
            rare_vocabulary,
            "word",
            F.col("key"),
        )
        .groupBy("key")
        .agg(
            F.sum("uses").alias("rare_known"),
            F.sum(F.col("uses") * F.log10(1 + F.col("count") / SMOOTHING)).alias(
                "rare_gain"
            ),
        )
    )
    scores = _add_rare_event_bits(partial_scores.drop("rare"), model)
    combined_scores = scores.join(rare_word_scores, "key", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )

    n_tokens = F.col("words") + 1
    oov_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocabulary_size + 1))
    )
    total_gain = (
        F.col("gain") + F.col("rare_gain") + math.log10(1 + num_end_tokens / SMOOTHING)
    )
    return unpack_row(
        combined_scores,
        {
            "n_tokens": n_tokens,
            "n_known": F.col("known") + F.col("rare_known") + int(num_end_tokens > 0),
            "train_tokens": F.lit(total_tokens).cast("long"),
            "base_score": n_tokens * oov_log_prob + total_gain,
            "score": -math.log10(2) * F.col("bits"),
            "bits_per_byte": F.col("bits") / (F.col("bytes") + 1),
        },
    )
