"""Tests for the toxicity and quality classifiers. All texts are synthetic."""

import random

import numpy as np
import pytest

from shelfline.llm import quality, toxicity
from shelfline.llm.classify import filter_by_prediction, score_documents
from shelfline.llm.examples import TrainingExamples, sample_labelled_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def rude(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for insult in rng.choices(["Blockhead", "nitwit!", "numskull", "dolt,"], k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def garbled(seed: int, words: int = 80) -> str:
    tokens = generate_text(seed, words).split()
    repetitive_text = " ".join(
        word for word in tokens[: words // 40] for _ in range(40)
    )
    return ["!! ".join(tokens).upper(), " | ".join(tokens), repetitive_text][seed % 3]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def fit_classifier(spark, fit, make_bad_text, bad_label):
    rows = [
        (n, generate_text(n, 80) if n % 4 else make_bad_text(n)) for n in range(400)
    ]
    labels = [(n, 1 - bad_label if n % 4 else bad_label) for n in range(400)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "x"), (900, None)]), "label"
    )
    return fit(
        docs,
        make_labels_df(spark, [*labels, labels[0], (None, 1), (900, None)]),
        "label",
    )


@pytest.fixture(scope="module")
def toxic(spark):
    return fit_classifier(spark, toxicity.fit_toxicity, rude, 1)


@pytest.fixture(scope="module")
def good(spark):
    return fit_classifier(spark, quality.fit_quality, garbled, 0)


def predict_probabilities(model, texts) -> np.ndarray:
    return model.probabilities([text.encode() for text in texts])


def test_toxicity_on_unseen_texts(toxic):
    assert (
        predict_probabilities(toxic, map(rude, range(1_000, 1_100))) >= 0.5
    ).mean() >= 0.95
    assert (
        predict_probabilities(
            toxic, (generate_text(n, n % 900) for n in range(1_000, 1_800, 8))
        )
        < 0.5
    ).all()
    assert 0 < len(toxic.features) < 200


def test_detects_insults_at_end_of_long_text(toxic):
    clean_score, toxic_score = predict_probabilities(
        toxic,
        [generate_text(1, 100_000), f"{generate_text(1, 100_000)} nitwit and DOLT"],
    )
    assert clean_score < 0.5 <= toxic_score


def test_skip_grams_detect_toxic_word_pairs():
    def make_text(n: int) -> str:
        first, second = ("you", "pig") if n % 2 else ("pig", "you")
        return (
            f"{generate_text(n, 10)} {first} filler{n} {second} {generate_text(-n, 10)}"
        )

    model = toxicity.train(
        TrainingExamples([make_text(n).encode() for n in range(200)], [0, 1] * 100)
    )
    assert (
        predict_probabilities(model, map(make_text, range(500, 540))) >= 0.5
    ).tolist() == [False, True] * 20


def test_ftrl_step_matches_manual_calculation():
    optimiser = toxicity.FtrlConfig(alpha=1, beta=1, l1=0.25, l2=0, epochs=(1, 1))
    weights = optimiser.fit([np.array([0, 1])], [1], np.array([2.0, 0.4, 1.0]))
    assert weights.tolist() == [(1 - 0.25) / (1 + 1), 0, 0]


def test_quality_on_unseen_texts(good):
    assert (
        predict_probabilities(good, map(garbled, range(1_000, 1_100)))
        < quality.QUALITY_THRESHOLD
    ).mean() >= 0.95
    assert (
        predict_probabilities(good, (generate_text(n, n) for n in range(40, 2_000, 20)))
        >= quality.QUALITY_THRESHOLD
    ).all()


def test_quality_rejects_garbled_text_with_clean_prefix(good):
    assert (
        predict_probabilities(good, [f"{generate_text(1, 500)} {garbled(0, 50_000)}"])[
            0
        ]
        < quality.QUALITY_THRESHOLD
    )


def test_chunks_overlap_and_cover_every_byte():
    chunks, counts = quality.chunk_texts(
        [b"", bytes(range(128)), bytes(range(129)), bytes(range(250))]
    )
    assert counts.tolist() == [1, 1, 2, 3]
    assert chunks[4:, [0, -1]].tolist() == [[0, 127], [120, 247], [122, 249]]


def test_training_reads_every_chunk_of_every_text(monkeypatch):
    texts = [generate_text(n, 300 * n).encode() for n in range(quality.BATCH)]
    original_gradients = quality.QualityNetwork.gradients
    seen_chunks = []

    def gradients_spy(network, chunks, counts, labels):
        seen_chunks.extend(map(bytes, chunks))
        return original_gradients(network, chunks, counts, labels)

    monkeypatch.setattr(quality.QualityNetwork, "gradients", gradients_spy)
    quality.train(TrainingExamples(texts, [n % 2 for n in range(len(texts))]), steps=1)
    assert sorted(seen_chunks) == sorted(map(bytes, quality.chunk_texts(texts)[0]))


def test_micro_batch_training_matches_full_batch(monkeypatch):
    examples = TrainingExamples(
        [generate_text(1, 900).encode(), garbled(1, 500).encode(), b""], [1, 0, 0]
    )
    full_batch_scores = quality.train(examples, steps=3).probabilities(examples.texts)
    monkeypatch.setattr(quality, "_CHUNKS_PER_PART", 7)
    micro_batch_scores = quality.train(examples, steps=3).probabilities(examples.texts)
    assert micro_batch_scores == pytest.approx(full_batch_scores, abs=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = quality.QualityNetwork.untrained(rng, np.float64)
    network.output += rng.normal(size=network.output.shape)
    texts = [b"", generate_text(1, 70).encode(), b"ab" * 300]
    labels = np.array([1, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    gradients = network.gradients(*quality.chunk_texts(texts), labels)
    for param, gradient in zip(network.parameters(), gradients):
        delta = rng.normal(size=param.shape) * 1e-7
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


@pytest.mark.parametrize("name", ["toxic", "good"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    model = request.getfixturevalue(name)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(1, 150_000)), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "_text")
    actual = score_documents(docs, model, keep=docs.columns).collect()
    expected = [predict_probabilities(model, [text or ""])[0] for _, text in rows]
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-5)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert score_documents(documents(spark, []), model).collect() == []


def test_filter_returns_matching_rows_unchanged(spark, good):
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 90)), (2, garbled(1))]), "predicted"
    )
    assert filter_by_prediction(docs, good, 1).collect() == docs.take(1)


@pytest.mark.parametrize(
    ("fit", "score"), [(toxicity.fit_toxicity, 0), (quality.fit_quality, 0.5)]
)
def test_model_fitted_without_labels_flags_no_documents(spark, fit, score):
    model = fit(documents(spark, [(1, "text")]), make_labels_df(spark, []), "label")
    assert predict_probabilities(model, ["", "text"]).tolist() == [score, score]


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, ((n, generate_text(n % 50, 20)) for n in range(200)))
    labels_df = make_labels_df(spark, ((n, n % 2) for n in range(200)))
    sample = sample_labelled_examples(docs, labels_df, "label", 30, 10**6)
    assert len(set(sample.texts)) == 30
    byte_limited = sample_labelled_examples(
        docs.repartition(7), labels_df, "label", 30, 1_000
    )
    assert (
        sum(map(len, byte_limited.texts)) <= 1_000
        and byte_limited.texts[:5] == sample.texts[:5]
    )
