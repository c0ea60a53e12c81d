import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shelfline.llm import context_mixing
from shelfline.llm.context_mixing import (
    CodeLengthScorer,
    ContextMixer,
    extract_events,
    fit_context_mixer,
)
from shelfline.llm.likelihood import score_likelihood
from shelfline.operators.skew import ROWS_PER_SALT_BUCKET
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_TEXTS = [generate_text(seed, 300).encode() for seed in range(60)]


def fit(spark, num_partitions: int) -> ContextMixer:
    texts_df = spark.createDataFrame(
        [(text,) for text in TRAINING_TEXTS], "text binary"
    )
    return fit_context_mixer(texts_df.repartition(num_partitions), table_bits=18)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, 2)


def test_event_encodes_byte_and_context():
    events = [f"{event:06x}" for event in extract_events([b"ab", b"", b"c"], 2)]
    assert events == ["ffff61", "ff6162", "6162ff", "ffffff", "ffff63", "ff63ff"]


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b" tari", b"\xff" * 5, b"QQQQQ"):
        events = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context) << 8
        )
        assert (0.5 ** model.bits(events)).sum() == pytest.approx(1, abs=1e-4)


def test_mixing_outperforms_averaging_on_unseen_text(model):
    text = generate_text(999, 2_000).encode()
    bits_per_byte, reversed_bits_per_byte = CodeLengthScorer(model).total_bits(
        [text, text[::-1]]
    ) / len(text)
    averaging_model = ContextMixer.from_counters(model.orders, model.counters)
    assert bits_per_byte < 0.97 * CodeLengthScorer(averaging_model).total_bits([text])[
        0
    ] / len(text)
    assert bits_per_byte < 2 < 4 < reversed_bits_per_byte


def test_cached_costs_match_computed_costs(model):
    noise = (
        np.random.default_rng(1).integers(128, size=60_000, dtype=np.uint8).tobytes()
    )
    texts = [noise, b"\0" * 9, b"", TRAINING_TEXTS[0]]
    scorer = CodeLengthScorer(model)
    expected = [
        model.bits(extract_events([text], 5)).sum(dtype=float) for text in texts
    ]
    for _ in range(2):
        assert scorer.total_bits(texts) == pytest.approx(expected, rel=1e-9)


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = fit(spark, 5)
    assert np.array_equal(repartitioned_model.counters, model.counters)
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_scores_are_independent_of_broadcast_limit(spark):
    training_df = documents(spark, enumerate(text.decode() for text in TRAINING_TEXTS))
    docs = documents(
        spark,
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(999, 500), generate_text(0, 300)[::-1]]
        ),
    )

    def compute_scores(table_bits: int) -> list[float]:
        scored_df = score_likelihood(docs, training_df, table_bits=table_bits)
        return [row.score for row in sorted(scored_df.collect())]

    assert compute_scores(10) == pytest.approx(compute_scores(22), rel=1e-6)


@pytest.mark.parametrize(("orders", "table_bits"), [((1, 2, 3, 4, 5), 10), ((2, 7), 0)])
def test_contexts_exceeding_broadcast_limit_are_counted_exactly(
    spark, monkeypatch, orders, table_bits
):
    def get_counter_keys(event: int, bit_pos: int) -> list[tuple[int, int, int]]:
        return [
            (order, bit_pos, event % 256 ** (order + 1) >> bit_pos) for order in orders
        ]

    def compute_averaged_bits(event: int, bit_pos: int) -> float:
        odds = [
            (counts[order, bit_pos, prefix ^ 1] + 0.2)
            / (counts[order, bit_pos, prefix] + 0.2)
            for order, _, prefix in get_counter_keys(event, bit_pos)
        ]
        return math.log2(1 + math.prod(odds) ** (1 / len(orders)))

    monkeypatch.setattr(context_mixing, "EVENTS_PER_SHARD", 1_000)
    training_events = extract_events(TRAINING_TEXTS[:5], orders[-1]).tolist()
    counts = Counter(
        key
        for event in training_events
        for bit_pos in range(8)
        for key in get_counter_keys(event, bit_pos)
    )
    query_events = set(
        extract_events(
            [generate_text(999, 100).encode(), "é\0".encode()], orders[-1]
        ).view(np.int64)
    )
    expected = {
        event: sum(compute_averaged_bits(event, bit_pos) for bit_pos in range(8))
        for event in map(int, query_events)
    }

    texts_df = spark.createDataFrame(
        [(text,) for text in TRAINING_TEXTS[:5]], "text binary"
    )
    fitted_model = fit_context_mixer(texts_df, orders=orders, table_bits=table_bits)
    assert fitted_model.missing_orders and fitted_model.counters.size <= 2**table_bits
    averaging_model = replace(
        ContextMixer.from_counters(orders, fitted_model.counters),
        events=fitted_model.events,
    )
    query_events_df = spark.createDataFrame(
        [(event, 1) for event in expected], "event long, members long"
    )
    actual = context_mixing.event_costs(averaging_model, query_events_df).collect()
    assert {row.event: row.bits for row in actual} == pytest.approx(expected, rel=1e-4)


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_unigram_metrics_match_brute_force(spark, frequent_words):
    training_rows = [*enumerate(EDGE_CASE_TEXTS[:6]), *[(7, generate_text(1, 900))] * 2]
    rows = [
        *training_rows,
        *((None, text) for text in EDGE_CASE_TEXTS),
        (9, generate_text(2, 120_000).upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "key", "rare")
    actual = score_likelihood(
        docs,
        documents(spark, training_rows),
        docs.columns,
        table_bits=16,
        frequent_words=frequent_words,
    ).collect()
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert row.train_tokens == counts.total() and row.key == "mine"
        assert -math.inf < row.score < 0 < row.bits_per_byte


def test_long_hot_token_is_counted_once_per_document(spark):
    num_docs = 2 * ROWS_PER_SALT_BUCKET + 1
    docs = documents(spark, [(n, f"{'x' * 40} word{n}") for n in range(num_docs)])
    actual = score_likelihood(docs, docs, table_bits=12).collect()
    smoothed_total = 3 * num_docs + 0.1 * (num_docs + 3)
    expected = 2 * math.log10((num_docs + 0.1) / smoothed_total) + math.log10(
        1.1 / smoothed_total
    )
    assert [row.n_known for row in actual] == [3] * num_docs
    assert [row.base_score for row in actual] == pytest.approx([expected] * num_docs)


def test_empty_tables(spark):
    non_empty_df = documents(spark, [(1, "two words")])
    empty_df = documents(spark, [])
    row = score_likelihood(non_empty_df, empty_df, table_bits=10).first()
    assert row == pytest.approx((1, 3, 0, 0, 0, -80 * math.log10(2), 8))
    assert score_likelihood(empty_df, non_empty_df, table_bits=10).collect() == []
