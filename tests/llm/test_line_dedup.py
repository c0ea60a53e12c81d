import random
from collections import Counter
from os.path import commonprefix

import pytest

from shelfline.llm.line_dedup import BOILERPLATE_CHARS, deduplicate_lines
from shelfline.llm.suffix_array import build_suffix_array, with_lcp_interval
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def reference_deletions(texts: list[str], min_chars: int) -> list[list[int]]:
    """Return the line indices to delete per text by comparing each span with all earlier spans."""
    seen, deletions = set(), []
    counts = Counter(
        line for text in texts for line in text.split("\n") if line.strip()
    )
    boilerplate = {
        (line,)
        for line, n in counts.items()
        if n * (len(line) + 1) >= BOILERPLATE_CHARS
    }
    for lines in (text.split("\n") for text in texts):
        deleted = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                span = tuple(lines[start:stop])
                meets_min_chars = sum(len(line) + 1 for line in span) >= min_chars
                if span in seen and (meets_min_chars or span in boilerplate):
                    deleted.update(range(start, stop))
                seen.add(span)
        deletions.append(sorted(deleted))
    return deletions


@pytest.mark.parametrize("doublings", [1, 3])
def test_suffix_and_lcp_arrays_match_brute_force(spark, doublings):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [[1] * 13, [1] * 13, [0, 1] * 6]
    rows = [
        (n, offset, symbol)
        for n, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    suffixes = sorted((sequences[n][offset:], n, offset) for n, offset, _ in rows)
    expected = [
        (
            n,
            offset,
            rank + 1,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, n, offset) in enumerate(suffixes)
    ]
    symbols_df = spark.createDataFrame(rows, "sequence long, offset int, symbol long")
    assert (
        build_suffix_array(symbols_df, doublings).orderBy("position").collect()
        == expected
    )


def test_lcp_intervals_span_page_boundaries(spark):
    rows = [
        (position, lcp, 2)
        for position, lcp in enumerate([0, 2, 3, 2, 2, 2, 2, 1, 2, 0], 1)
    ]
    prefixes_df = spark.createDataFrame(rows, "position long, lcp int, depth int")
    actual = with_lcp_interval(prefixes_df).orderBy("position").collect()
    assert [row.interval for row in actual] == [1] * 7 + [8, 8, 10]


@pytest.mark.parametrize("min_chars", [1, 14])
def test_deletions_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    shared_lines = ["", "a", "bb", "cccc", "a line of some length", "bb\r"]
    texts = [
        "\n".join(
            rng.choice([*shared_lines, f"own {n} {i}"])
            for i in range(rng.randint(1, 14))
        )
        for n in range(150)
    ]
    texts += [texts[3], texts[3], "\n".join(["z"] * 40), "\n".join(["x", "y"] * 5)]
    result_df = deduplicate_lines(
        documents(spark, enumerate(texts)), min_chars
    ).orderBy("doc_id")
    for row, text, deleted in zip(
        result_df.collect(), texts, reference_deletions(texts, min_chars)
    ):
        expected_lines = [
            line for i, line in enumerate(text.split("\n")) if i not in deleted
        ]
        assert (row.deleted_lines, row.text) == (deleted, "\n".join(expected_lines))


def test_removes_short_boilerplate_but_keeps_incidental_duplicates_and_blank_lines(
    spark,
):
    bodies = [f"page {n}\n{' ' * 20}\nmore {n}\nThank you.\nend {n}" for n in range(12)]
    rows = [(n, f"{text}\nAll rights reserved.") for n, text in enumerate(bodies)]
    actual = deduplicate_lines(documents(spark, rows + rows[:1] * 30)).collect()
    expected = [(*rows[0], [])] * 31 + [(n, bodies[n], [5]) for n in range(1, 12)]
    assert sorted(map(tuple, actual)) == expected


def test_handles_edge_case_rows_skew_and_long_text(spark):
    passage = generate_text(1, 60)
    notice = "All rights to this made-up text are reserved."
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (1, f"first\n{passage}", f"first\n{passage}"),
        (1, f"first\n{passage}", f"first\n{passage}"),
        (2, f"{passage}\nsecond\nfirst", "second\nfirst"),
        (None, f"unnamed\n{passage}", "unnamed"),
        (None, "also unnamed", "also unnamed"),
        (3, None, None),
        (4, "", ""),
        (5, passage, ""),
        (6, f"{long_text}\n{passage}", long_text),
        (7, notice, notice),
        *((n, f"page {n}\n{notice}", f"page {n}") for n in range(10, 2_500)),
    ]
    docs = with_conflicting_columns(
        documents(spark, (case[:2] for case in cases)), "lines", "deleted"
    )
    deduplicated_df = deduplicate_lines(docs, deleted_col=None)
    assert deduplicated_df.columns == docs.columns and not uses_python_udf(
        deduplicated_df
    )
    expected = [(doc_id, text, *["mine"] * 4) for doc_id, _, text in cases]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
