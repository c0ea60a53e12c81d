"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches"). Each feature has its own learning rate, so a rare insult is learned from a few
examples, and L1 regularisation keeps the weights of uninformative features at exactly zero.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfline.llm.characters import CharacterBatch
from shelfline.llm.examples import TrainingExamples, sample_labelled_examples
from shelfline.llm.tasks import sigmoid

FEATURE_BITS = 22
# Word offsets for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_GAPS = (1, 2, 3)
# Word prefixes of these lengths are also features, so that inflections share a weight.
STEM_LENGTHS = (4, 6)
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 48_000_000
# Additive smoothing: a pseudo-count per feature and class that downweights rare features.
_PRIOR_COUNT = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))


def extract_hashed_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature id of every feature occurrence.

    Words are lowercased runs of letters, marks and digits.
    """
    batch = CharacterBatch(texts)
    starts, ends = batch.words()
    text_indices = np.searchsorted(batch.ends, starts, side="right")
    # Prefix sums of a polynomial hash give the hash of any substring in constant time.
    powers = np.cumprod(np.full(len(batch.codes), _HASH_MULTIPLIER))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(batch.codes * powers)]
    )
    inverse_powers = np.cumprod(np.full(len(batch.codes), _HASH_MULTIPLIER_INVERSE))[
        starts
    ]

    def hash_word_prefixes(stops: np.ndarray) -> np.ndarray:
        hashes = (
            (prefix_sums[stops] - prefix_sums[starts])
            * inverse_powers
            * _HASH_MULTIPLIER
        )
        return hashes ^ (hashes >> np.uint64(29))

    word_hashes = hash_word_prefixes(ends)
    feature_groups = [(text_indices, word_hashes)]
    for length in STEM_LENGTHS:
        has_stem = ends - starts >= length
        feature_groups.append(
            (
                text_indices[has_stem],
                hash_word_prefixes(np.minimum(ends, starts + length))[has_stem],
            )
        )
    for gap in PAIR_GAPS:
        same_text = text_indices[gap:] == text_indices[:-gap]
        feature_groups.append(
            (
                text_indices[gap:][same_text],
                (word_hashes[:-gap] * _HASH_MULTIPLIER + word_hashes[gap:])[same_text],
            )
        )
    hashes = np.concatenate(
        [
            group_hashes + np.uint64(group_id)
            for group_id, (_, group_hashes) in enumerate(feature_groups)
        ]
    )
    features = (hashes * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )
    return np.concatenate([indices for indices, _ in feature_groups]), features


def _deduplicate_features_per_text(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << FEATURE_BITS | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal settings. The per-feature learning rate is ``alpha / (beta + sqrt(sum g^2))``."""

    alpha: float = 0.05
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    # Target number of updates. The resulting epoch count is clipped to the (min, max) in ``epochs``.
    updates: int = 12_000
    epochs: tuple[int, int] = (3, 100)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form minimiser, which is zero wherever ``|z| <= l1``."""
        shrunk = np.clip(z, -self.l1, self.l1) - z
        return shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, rows: list[np.ndarray], labels: list[int], values: np.ndarray
    ) -> np.ndarray:
        """Fit the weights online. Each row holds one example's feature indices into ``values``."""
        z = np.zeros(len(values))
        n = np.zeros(len(values))
        for _ in range(np.clip(self.updates // len(rows), *self.epochs)):
            for row, label in zip(rows, labels):
                row_z, row_n, x = z[row], n[row], values[row]
                weights = self.weights(row_z, row_n)
                gradient = (sigmoid(weights @ x) - label) * x
                new_n = row_n + gradient * gradient
                z[row] = (
                    row_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(row_n)) / self.alpha * weights
                )
                n[row] = new_n
        return self.weights(z, n)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model: sorted feature ids, their non-zero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict toxicity, counting each feature once per text. Texts with no words get the prior."""
        text_indices, features = extract_hashed_features(texts)
        has_weight = np.zeros(1 << FEATURE_BITS, bool)
        has_weight[self.features] = True
        in_model = has_weight[features]
        text_indices, features = _deduplicate_features_per_text(
            text_indices[in_model], features[in_model]
        )
        weights = self.weights[np.searchsorted(self.features, features)]
        return sigmoid(self.intercept + np.bincount(text_indices, weights, len(texts)))


def _compute_feature_values(rows: list[np.ndarray], labels: list[int]) -> np.ndarray:
    """Compute each feature's value as the cube of its smoothed toxic-to-clean log-count ratio.

    Features that are no more likely in toxic texts, or occur in only one, get zero. Benign text
    of any length therefore neither masks an insult nor accumulates into a false positive.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts[1] -= counts[1] > 0
    clean, toxic = counts / class_fractions + _PRIOR_COUNT
    return np.log(np.maximum(toxic / clean, 1)) ** 3


def train(
    examples: TrainingExamples, optimiser: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Fit the model. With no examples, return a model that scores every text as 0."""
    if not examples.texts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    rows = []
    for start in range(0, len(examples.texts), 128):
        texts = examples.texts[start : start + 128]
        text_indices, features = _deduplicate_features_per_text(
            *extract_hashed_features(texts)
        )
        rows += np.split(
            features.astype(np.int32),
            np.searchsorted(text_indices, range(1, len(texts))),
        )
    feature_values = _compute_feature_values(rows, examples.labels)
    active_features = np.flatnonzero(feature_values)
    # Model the intercept as an extra constant feature, large enough that L1 does not zero it out.
    values = np.append(feature_values[active_features].astype(np.float64), 10.0)
    dense_indices = np.cumsum(feature_values > 0, dtype=np.int32) - 1
    for i, row in enumerate(rows):
        rows[i] = np.append(
            dense_indices[row[feature_values[row] > 0]], np.int32(len(active_features))
        )
    weights = optimiser.fit(rows, examples.labels, values) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(active_features[nonzero], weights[nonzero], float(weights[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    optimiser: FtrlConfig = FtrlConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on up to ``max_examples`` untruncated labelled texts totalling at most ``max_bytes``.

    Rows with a null id or label are ignored, duplicates count once and null text counts as empty.
    With no examples, every score is 0. Apply the model with ``classify.score_documents``.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    return train(examples, optimiser)
