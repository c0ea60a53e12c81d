import math
from collections import Counter

import pytest

from shelfline.llm.mixing import MixtureConfig, mix_sources, plan_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)

MIXTURE = MixtureConfig((5, 2, 1), volume=1.5, max_rate=2)


def make_corpus(spark, rows):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["B"] * 100 + ["a"] * 3_000 + ["é"] * 5_000 + [None] * 900
    return make_corpus(
        spark, ((n, "two words", source) for n, source in enumerate(sources))
    )


def test_redistributes_excess_until_no_source_exceeds_cap(docs):
    rows = plan_repeats(docs, MIXTURE).collect()
    # With a 27,000-word budget, "B" and null are capped first; their excess pushes "a" to its cap.
    targets = {"B": 400, "a": 12_000, "é": 11_000, None: 3_600}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        row.repeats in (math.floor(row.rate), math.ceil(row.rate)) for row in rows
    )
    for source, target in targets.items():
        sampled_words = sum(
            row.repeats * row["size"] for row in rows if row.source == source
        )
        assert sampled_words == pytest.approx(target, rel=0.02)


def test_result_is_independent_of_partitioning_and_join_strategy(docs):
    salted_df = plan_repeats(docs.repartition(5), MIXTURE, max_broadcast_sources=0)
    assert sorted(salted_df.collect()) == sorted(plan_repeats(docs, MIXTURE).collect())


def test_named_weights_downsample_upsample_and_exclude_sources(docs):
    input_df = with_conflicting_columns(docs, "repeats", "size", "document")
    mixed_df = mix_sources(input_df, MixtureConfig({"a": 1, None: 3}, volume=0.4))
    counts = Counter(row.source for row in mixed_df.collect())
    assert counts == {"a": pytest.approx(900, rel=0.1), None: 2_700}
    assert mixed_df.columns == input_df.columns and not uses_python_udf(mixed_df)


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000]
    rows = [(None, text, "s") for text in texts] + [(1, "", "wordless")] * 2
    actual = plan_repeats(
        with_conflicting_columns(make_corpus(spark, rows), "size", "key"), MIXTURE
    ).collect()
    assert [row["size"] for row in actual] == [0, 0, 0, 1, 2, 3, 4, 3, 200_000, 0, 0]
    assert [(row.target, row.repeats, row.key) for row in actual[-2:]] == [
        (0, 0, "mine")
    ] * 2


def test_volume_above_caps_samples_every_source_at_max_rate(docs):
    rates_df = (
        plan_repeats(docs, MixtureConfig((1,), volume=5, max_rate=2))
        .select("rate")
        .distinct()
    )
    assert rates_df.collect() == [(2.0,)]


def test_empty_table(spark):
    assert mix_sources(make_corpus(spark, []), MIXTURE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig((1, -1))
