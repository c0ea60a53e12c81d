"""Integration tests for the report queries and corpus pipeline on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from shelfline.llm import queries, queries_sql
from shelfline.session import materialize_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.embedding_groups, queries_sql.EMBEDDING_GROUPS),
    ],
    ids=["nearest", "groups"],
)
def test_vector_reports_match_reference_sql(spark, folder, query, statement):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(statement)
    result_df = query(spark, folder)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "truth", "answer", "fold", "accuracy"),
    [
        (queries.toxicity_scores, ("labels", "toxic"), "predicted", (5, 0), 0.93),
        (queries.quality_scores, ("labels", "quality"), "predicted", (5, 0), 0.95),
        (queries.document_languages, ("documents", "lang"), "lang_pred", (3, 1), 0.98),
    ],
)
def test_held_out_accuracy(spark, folder, query, truth, answer, fold, accuracy):
    rows = query(spark, folder).collect()
    labels = read_column_by_doc_id(folder, *truth)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(folder, "documents", "lang")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row[answer] == labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )


def test_token_digests_match_reference_tokenizer(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_digests(spark, folder).collect()) == sorted(expected)


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    stage_dfs = [queries.read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize_to_parquet(stage(spark, stage_dfs[-1], folder)))
    filtered, line_deduped, doc_deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = read_column_by_doc_id(folder, "labels", "quality")
    retention_rates = [
        np.mean([n in retained_ids for n in labels if labels[n] == label])
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98
    assert {row.doc_id for row in line_deduped} == retained_ids
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    long_lines = [
        line for row in line_deduped for line in row.text.split("\n") if len(line) > 25
    ]
    assert len(long_lines) == len(set(long_lines))
    assert (
        len({row.text for row in doc_deduped}) == len(doc_deduped) < len(line_deduped)
    )
    repeats = Counter(row.doc_id for row in mixed)
    assert set(repeats.values()) == {1, 2} and repeats.keys() <= {
        row.doc_id for row in doc_deduped
    }
    assert Counter(row.doc_id for row in tokenized) == repeats
    assert all(row.round_trips for row in tokenized)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(1, 100_000)] * 2],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_tables(spark, tmp_path, texts):
    rows = [(n % 9 or None, text, None, None, None) for n, text in enumerate(texts)]
    docs = documents(spark, rows, ", lang string, source string, n_chars long")
    input_df = with_conflicting_columns(
        docs, "score", "deleted_lines", "component_id", "repeats"
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in actual} == ({1, 3, 4, 5, 6, 7, 8} if texts else set())
    assert all(row.round_trips and row.score == row.repeats == "mine" for row in actual)
