"""Nearest-centroid language identification with several TF-IDF centroids per language."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.characters import CharacterBatch
from shelfline.llm.examples import TrainingExamples, collect_examples, build_text_index
from shelfline.llm.tables import column
from shelfline.llm.tasks import (
    map_texts,
    broadcast_model,
    aggregate_counters,
    text_bytes,
    slice_text_batches,
)
from shelfline.session import materialize_to_parquet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 13
CENTROIDS_PER_LANGUAGE = 6
EXAMPLES_PER_LANGUAGE = 1_000
MAX_EXAMPLES = 50_000
MAX_EXAMPLE_BYTES = 48_000_000
# Reject a prediction whose distance exceeds this quantile of the language's training distances.
ACCEPTANCE_QUANTILE = 0.995
_NUM_FEATURES = 1 << FEATURE_BITS
_TEXTS_PER_BATCH = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(texts: list[bytes]) -> np.ndarray:
    """Count the hashed character n-grams in each text. Texts without letters get all zeros.

    Each run of characters other than Unicode letters and marks is treated as a single space.
    """
    batch = CharacterBatch(texts)
    is_word_char = batch.in_categories("LM")
    has_letter = np.logical_or.reduceat(batch.in_categories("L"), batch.starts)
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[batch.starts] = True
    codes = ((batch.codes + np.uint32(1)) * is_word_char + np.uint32(1))[keep_mask]
    ends = np.cumsum(
        [np.count_nonzero(keep_mask[a:b]) for a, b in zip(batch.starts, batch.ends)]
    )

    hashes = np.zeros(len(codes) + 1, np.uint32)
    features = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> np.uint32(15))[:-1] + codes[shift:]
        ) * _HASH_MULTIPLIER
        features.append(hashes >> np.uint32(32 - FEATURE_BITS))
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row in np.flatnonzero(has_letter):
        start, end = ends[row - 1] if row else 0, ends[row]
        row_features = np.concatenate(
            [indices[start : end - shift] for shift, indices in enumerate(features)]
        )
        counts[row] = np.bincount(row_features, minlength=_NUM_FEATURES)
    return counts


def _batch_texts(texts: list[bytes]) -> list[list[bytes]]:
    return [
        texts[start : start + _TEXTS_PER_BATCH]
        for start in range(0, len(texts), _TEXTS_PER_BATCH)
    ]


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12)[:, None]


def _compute_tfidf_vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors, using square-root counts to dampen repeated words."""
    return _normalise_rows(np.sqrt(count_ngrams(texts)) * idf)


def spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, iterations: int = 10
) -> np.ndarray:
    """Fit at most ``num_clusters`` unit centroids. Expects unit vectors in random order."""
    centroids = vectors[:num_clusters]
    for _ in range(iterations):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        membership = assignments == np.unique(assignments)[:, None]
        centroids = _normalise_rows(membership.astype(vectors.dtype) @ vectors)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with each centroid's language and maximum cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray

    def identify(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's accepted language, nearest language and highest cosine similarity."""
        similarities = np.vstack(
            [self._cosines(text_batch) for text_batch in _batch_texts(texts)]
        )
        best_indices = similarities.argmax(axis=1)
        scores = np.clip(similarities.max(axis=1), 0, 1)
        nearest_languages = np.append(self.languages, UNDETERMINED)[best_indices]
        is_accepted = 1 - scores <= np.append(self.radii, 0)[best_indices]
        return [
            np.where(is_accepted, nearest_languages, UNDETERMINED),
            nearest_languages,
            scores.astype(np.float64),
        ]

    def _cosines(self, texts: list[bytes]) -> np.ndarray:
        """Return the cosine similarity to each centroid, plus a trailing fallback column.

        The fallback is the maximum only if the text has no letters or the model has no centroids.
        """
        vectors = _compute_tfidf_vectors(texts, self.idf)
        similarities = np.full((len(texts), len(self.centroids) + 1), -1, np.float32)
        similarities[:, :-1] = np.where(
            vectors.any(axis=1)[:, None], vectors @ self.centroids.T, -2
        )
        return similarities


def _fit_centroids(
    examples: TrainingExamples,
    idf: np.ndarray,
    num_clusters: int,
    acceptance_quantile: float,
) -> LanguageModel:
    centroids, languages, radii = [], [], []
    for language in sorted(set(examples.labels)):
        texts = [text for text, label in zip(*examples) if label == language]
        vectors = np.vstack(
            [
                _compute_tfidf_vectors(text_batch, idf)
                for text_batch in _batch_texts(texts)
            ]
        )
        if len(vectors := vectors[vectors.any(axis=1)]):
            lang_centroids = spherical_kmeans(vectors, num_clusters)
            centroids += list(lang_centroids)
            languages += [language] * len(lang_centroids)
            radii += [
                np.quantile(
                    1 - (vectors @ lang_centroids.T).max(axis=1), acceptance_quantile
                )
                + 1e-5
            ] * len(lang_centroids)
    centroid_matrix = np.array(centroids, np.float32).reshape(-1, _NUM_FEATURES)
    return LanguageModel(
        idf, centroid_matrix, np.array(languages, object), np.array(radii)
    )


def _sample_per_language(
    index: DataFrame, examples_per_language: int, limit: int
) -> DataFrame:
    """Sample about ``examples_per_language`` texts per language, round-robin, up to ``limit``.

    A text's rank is approximated by scaling its hash to its language's row count, which avoids
    a per-language sort.
    """
    counts = (
        index.groupBy("label").count().orderBy(F.desc("count"), "label").limit(limit)
    )
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    return (
        index.join(F.broadcast(counts), "label")
        .filter(approx_rank <= examples_per_language)
        .withColumn("label", F.col("label").cast("string"))
        .orderBy(approx_rank, "label", "draw")
        .limit(limit)
    )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    acceptance_quantile: float = ACCEPTANCE_QUANTILE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null language.

    Document frequencies are computed over all labelled rows. The centroids are fitted on about
    ``examples_per_language`` distinct, untruncated texts per language, capped at ``max_examples``
    and ``max_bytes`` in total. Languages are sampled round-robin so rare ones stay represented.
    """
    labelled_docs = docs.filter(column(lang_col).isNotNull())

    def update_doc_frequencies(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        counters[-1] += len(batch)
        for batch_slice in slice_text_batches([batch]):
            for text_batch in _batch_texts(batch_slice[0].to_pylist()):
                counters[:-1] += (count_ngrams(text_batch) > 0).sum(
                    axis=0, dtype=np.uint8
                )

    texts = labelled_docs.select(text_bytes(text_col).alias("text"))
    doc_frequencies = aggregate_counters(
        texts, update_doc_frequencies, _NUM_FEATURES + 1
    )
    idf = (1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))).astype(
        np.float32
    )

    index = (
        build_text_index(labelled_docs, text_col, label=lang_col)
        .filter("bytes > 0")
        .distinct()
    )
    sampled_index = _sample_per_language(
        materialize_to_parquet(index), examples_per_language, max_examples
    )
    examples = collect_examples(labelled_docs, text_col, sampled_index, max_bytes)
    return _fit_centroids(examples, idf, centroids_per_language, acceptance_quantile)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return ``keep_cols``, ``language``, ``nearest_language`` and cosine ``score`` for each row.

    ``language`` is the nearest language, or ``und`` if its distance threshold is exceeded. Both
    are ``und``, with score 0, if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved, result
    columns overwrite ``keep_cols`` of the same name, and empty input produces an empty result.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    result_schema = "language string, nearest_language string, score double"
    return map_texts(
        docs,
        text_col,
        keep_cols,
        result_schema,
        lambda texts: model_bc.value.identify(texts),
    )
