"""Score and filter a corpus with a fitted binary text classifier."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from shelfline.llm.tables import column, pack_row
from shelfline.llm.tasks import map_texts, broadcast_model


class Classifier(Protocol):
    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""


def score_documents(
    docs: DataFrame,
    model: Classifier,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    A score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as empty text. The output columns overwrite ``keep`` columns of the same name. Empty
    input returns an empty DataFrame.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        scores = model_bc.value.probabilities(texts).astype(np.float64)
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_texts(docs, text_col, keep, "score double, predicted int", score_batch)


def filter_by_prediction(
    docs: DataFrame,
    model: Classifier,
    label: int,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows for which ``score_documents`` predicts ``label``."""
    packed = docs.select(pack_row(docs), column(text_col).alias("text"))
    scored = score_documents(packed, model, threshold, ["row"])
    return scored.filter(scored.predicted == label).select("row.*")
