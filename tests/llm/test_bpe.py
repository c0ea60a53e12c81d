import os
import random
from itertools import product

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings, strategies

from shelfline.llm.bpe import Tokenizer, decode_documents, encode_documents
from shelfline.llm.bpe_automaton import compile_merges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def assert_same_ids(tokenizer, library, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def reference_bpe_merge(word: bytes, merges) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = [b"".join(merge)]
            i += 1
    return tokens


def test_automaton_matches_reference_bpe_for_random_merges():
    for seed in range(60):
        rng, tokens, merges = random.Random(seed), [b"a", b"b"], []
        while len(merges) < 10:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        automaton = compile_merges(merges)
        words = [
            bytes(chars)
            for size in range(1, 9)
            for chars in product(b"ab", repeat=size)
        ]
        words.insert(50, bytes(rng.choices(b"ab", k=500)))
        data, offsets = np.frombuffer(b"".join(words), np.uint8), np.cumsum(
            [0, *map(len, words)]
        )
        labels = [
            automaton.labels[arc] for arc in automaton.paths(data, offsets) if arc >= 0
        ]
        assert labels == [
            token for word in words for token in reference_bpe_merge(word, merges)
        ]


def test_rejects_merge_of_unknown_tokens():
    with pytest.raises(ValueError):
        compile_merges([(b"ab", b"c")])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


TEXT_FRAGMENTS = [*" \n\t\xa0\x1c\x85'é7lre", "  ", "'s", "ll", "<|endoftext|>"]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text(max_size=4)
    )
)
def test_encoding_matches_library_for_arbitrary_text(tokenizer, library, fragments):
    assert_same_ids(tokenizer, library, ["".join(fragments), *fragments])


def test_encodes_long_words_full_vocabulary_and_all_unicode_planes(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "a" * 50_001,
        "=" * 9_999,
        " " * 5_000,
        generate_text(1, 9_000).replace(" ", ""),
    ]
    texts += [
        "".join(f"{chr(code)}'s" for code in code_points),
        library.decode(list(range(50_256))),
    ]
    assert_same_ids(tokenizer, library, texts)


def test_documents_round_trip(spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(1, 150_000)), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    actual = decode_documents(
        encode_documents(docs, tokenizer, docs.columns), tokenizer
    ).collect()
    assert [(row.doc_id, row.decoded) for row in actual] == [
        (n, text or "") for n, text in rows
    ]
    assert all(row.token_ids == library.encode(row.decoded).ids for row in actual)


def test_decoding_matches_library_for_invalid_ids(spark, tokenizer, library):
    truncated_ids = library.encode("😀 ok").ids[1:]
    rows = [(truncated_ids,), (None,), ([],), ([64, None, 99_999, -3, 50_256],)]
    actual = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer
    )
    expected = [library.decode(truncated_ids), "", "", "a<|endoftext|>"]
    assert [row.decoded for row in actual.collect()] == expected


def test_empty_table(spark, tokenizer):
    assert (
        encode_documents(documents(spark, []), tokenizer, round_trip=True).collect()
        == []
    )
