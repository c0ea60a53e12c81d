"""Tests for language identification on synthetic languages; "two" uses two scripts."""

import pytest

from shelfline.llm.language_id import fit_languages, identify_languages, count_ngrams
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LANGUAGE_SYLLABLES = [
    ("one", "ta ri mo ne lu ka"),
    ("two", "sch ung ei ber keit ü"),
    ("two", "ко ли жа ны про ст"),
    ("rare", "eau é qu oi ri ne"),
]


def make_labelled_docs(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    language_specs = LANGUAGE_SYLLABLES[:3] * 100 + LANGUAGE_SYLLABLES[3:] * 12
    rows = [
        (n, generate_text(n, 20 + n % 90, syllables), lang)
        for n, (lang, syllables) in enumerate(language_specs)
    ]
    edge_case_rows = [
        (None, None, "one"),
        (1, "123", "digits"),
        (2, "no label", None),
        rows[0],
    ]
    return fit_languages(
        with_conflicting_columns(
            make_labelled_docs(spark, rows + edge_case_rows), "label"
        ),
        max_examples=150,
    )


def identify(model, texts):
    return model.identify([text.encode() for text in texts])


def test_identifies_language_of_unseen_texts(model):
    for lang, syllables in LANGUAGE_SYLLABLES:
        _, nearest, _ = identify(
            model, (generate_text(n, 12, syllables).upper() for n in range(900, 950))
        )
        assert set(nearest) == {lang}


def test_rejects_unknown_language(model):
    predicted, nearest, _ = identify(
        model,
        [
            generate_text(1, 80, "θα λο πι"),
            generate_text(1, 80, LANGUAGE_SYLLABLES[0][1]),
        ],
    )
    assert predicted.tolist() == ["und", "one"] and nearest[0] in model.languages


def test_ngrams_ignore_neighbouring_texts_case_and_punctuation():
    counts = count_ngrams([b"x", b"Ab,  c!", b"", b"ab c"])
    assert (counts[1] == counts[3]).all() and counts.sum(axis=1).tolist() == [
        6,
        15,
        0,
        15,
    ]


def test_edge_case_rows(spark, model):
    prefix = generate_text(1, 300, LANGUAGE_SYLLABLES[0][1])
    body = generate_text(2, 100_000, LANGUAGE_SYLLABLES[2][1])
    texts = [None, "", "12 + 3 😀 ́", f"{prefix} {body}", "tari", "tari"]
    docs = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "score", "language"
    )
    actual = identify_languages(docs, model, docs.columns).collect()
    assert [row.nearest_language for row in actual] == ["und"] * 3 + [
        "two",
        "one",
        "one",
    ]
    assert [row.score for row in actual[:3]] == [0] * 3 and all(
        row.score <= 1 for row in actual
    )


def test_breaks_ties_alphabetically(spark):
    model = fit_languages(
        make_labelled_docs(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert identify(model, ["same"])[0].tolist() == ["a"]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(make_labelled_docs(spark, []))
    result_df = identify_languages(documents(spark, [(1, "a")]), empty_model)
    assert result_df.collect() == [(1, "und", "und", 0)]
