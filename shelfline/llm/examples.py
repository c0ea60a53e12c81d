"""Deterministic, size-limited samples of labelled texts for training classifiers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import column
from shelfline.llm.tasks import text_bytes


class TrainingExamples(NamedTuple):
    """UTF-8 texts and their labels, in a deterministic pseudorandom order."""

    texts: list[bytes]
    labels: list


def build_text_index(docs: DataFrame, text_col: str, **extra_cols: str) -> DataFrame:
    """Return each text's hash (``draw``), its size (``bytes``) and the aliased ``extra_cols``."""
    text = text_bytes(text_col)
    return docs.select(
        F.xxhash64(text).alias("draw"),
        F.length(text).alias("bytes"),
        *(column(name).alias(alias) for alias, name in extra_cols.items()),
    )


def collect_examples(
    docs: DataFrame, text_col: str, sample_index: DataFrame, max_bytes: int
) -> TrainingExamples:
    """Collect the texts and labels for a sorted, limited ``build_text_index`` with a ``label``.

    Texts are taken in order without truncation, skipping any that would push the total over
    ``max_bytes``.
    """
    selected, remaining_bytes = [], max_bytes
    for row in sample_index.collect():
        if row.bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.bytes
    if not selected:
        return TrainingExamples([], [])
    hashes = docs.sparkSession.createDataFrame(
        np.array([row.draw for row in selected]), ["draw"]
    )
    matched = (
        docs.select(text_bytes(text_col).alias("text"))
        .withColumn("draw", F.xxhash64("text"))
        .join(F.broadcast(hashes), "draw", "left_semi")
        .distinct()
        .toArrow()
    )
    text_by_hash = dict(zip(matched["draw"].to_pylist(), matched["text"].to_pylist()))
    return TrainingExamples(
        [text_by_hash[row.draw] for row in selected], [row.label for row in selected]
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TrainingExamples:
    """Sample up to ``max_examples`` distinct texts labelled 0 or 1, within ``max_bytes`` in total.

    Null ids and other labels are dropped. Texts are deduplicated per label, so a text with both
    labels appears once under each. Only hashes are shuffled until the sample has been selected.
    """
    valid_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    sample_index = (
        build_text_index(docs, text_col, id=id_col)
        .distinct()
        .join(valid_labels, "id")
        .select("draw", "bytes", "label")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    return collect_examples(docs, text_col, sample_index, max_bytes)
