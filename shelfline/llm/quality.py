"""Document quality scoring with a small byte-level convolutional network.

Each document is split into overlapping chunks that cover the full text. A chunk is encoded by a
convolution over its byte embeddings, max pooling and a hidden layer. The chunk features are then
mean- and max-pooled to produce one probability, so the network captures both how much of a
document is low quality and how bad its worst chunk is.
"""

from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfline.llm.examples import TrainingExamples, sample_labelled_examples
from shelfline.llm.tasks import concat_ranges, sigmoid

CHUNK_BYTES, CHUNK_OVERLAP = 128, 8
FILTER_WIDTH, FILTER_STRIDE = 4, 2
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
# Documents scoring below this are rejected. It is low because dropping a good document is costly.
QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 32_000_000
STEPS, BATCH, LEARNING_RATE = 700, 24, 0.015
# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 64
# Gradients are accumulated over micro-batches of about this many chunks to bound memory usage.
_CHUNKS_PER_PART = 2_048


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows, and the chunk count per text.

    The last chunk of each text is aligned to the end of that text.
    """
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    sizes = np.array([len(text) for text in padded])
    step = CHUNK_BYTES - CHUNK_OVERLAP
    counts = -(-(sizes - CHUNK_OVERLAP) // step)
    ends = np.repeat(np.cumsum(sizes), counts)
    starts = (
        ends
        - np.repeat(sizes, counts)
        + step * concat_ranges(np.zeros_like(counts), counts)
    )
    data = np.frombuffer(b"".join(padded), np.uint8)
    return (
        sliding_window_view(data, CHUNK_BYTES)[np.minimum(starts, ends - CHUNK_BYTES)],
        counts,
    )


def _convolution_windows(chunks: np.ndarray) -> np.ndarray:
    """Return the convolution's byte windows, indexed by (position, chunk, filter offset)."""
    return sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
        :, ::FILTER_STRIDE
    ].swapaxes(0, 1)


@dataclass
class QualityNetwork:
    """Convolutional quality classifier with about 15 kB of weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, dtype=np.float32) -> "QualityNetwork":
        """Initialise random weights with a zero output layer, so every score is 0.5."""
        fan_in = FILTER_WIDTH * EMBEDDING
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            rng.normal(0, FILTERS**-0.5 / 2, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(2 * HIDDEN),
            np.zeros(1),
        )
        return cls(*(values.astype(dtype) for values in weights))

    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def _over_positions(self, chunks: np.ndarray, pool) -> np.ndarray:
        """Convolve the chunks in batches and ``pool`` each filter's activations over positions."""
        pooled = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            windows = _convolution_windows(chunks[start : start + _CHUNKS_PER_BATCH])
            inputs = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
            pooled.append(
                pool((inputs @ self.filters).reshape(len(windows), -1, FILTERS), axis=0)
            )
        return np.concatenate(pooled)

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute chunk features, document features and probabilities from pooled activations."""
        doc_offsets = np.cumsum(counts) - counts
        chunk_features = np.tanh(pooled @ self.hidden + self.hidden_bias)
        mean = (
            np.add.reduceat(chunk_features, doc_offsets, dtype=np.float64)
            / counts[:, None]
        )
        doc_features = np.hstack(
            [mean, np.maximum.reduceat(chunk_features, doc_offsets)]
        )
        return (
            chunk_features,
            doc_features,
            sigmoid(doc_features @ self.output + self.output_bias),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks, counts = chunk_texts(texts)
        return self._combine(self._over_positions(chunks, np.max), counts)[-1]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> list:
        """Return mean cross-entropy gradients for ``chunk_texts`` output, in ``parameters`` order."""
        # Max pooling backpropagates only through each filter's argmax window.
        max_windows = _convolution_windows(chunks)[
            self._over_positions(chunks, np.argmax).T, np.arange(len(chunks))
        ]
        parts = [
            slice(start, start + _CHUNKS_PER_PART)
            for start in range(0, len(chunks), _CHUNKS_PER_PART)
        ]
        # Lookup table of activation contributions per (filter, offset, byte value).
        filters = self.filters.T.reshape(-1, EMBEDDING)
        offsets = (
            np.arange(FILTERS)[:, None, None] * FILTER_WIDTH + np.arange(FILTER_WIDTH)
        ) * 256
        lookup = filters @ self.embedding.T
        pooled = np.hstack(
            [lookup.take(offsets + max_windows[:, part]).sum(axis=2) for part in parts]
        ).T
        chunk_features, doc_features, probabilities = self._combine(pooled, counts)

        d_logit = (probabilities - labels) / len(labels)
        doc_index = np.repeat(np.arange(len(labels)), counts)
        is_max = chunk_features == doc_features[doc_index, HIDDEN:]
        tie_counts = np.add.reduceat(is_max, np.cumsum(counts) - counts)
        d_chunk_features = d_logit[doc_index, None] * (
            self.output[:HIDDEN] / counts[doc_index, None]
            + self.output[HIDDEN:] * is_max / tie_counts[doc_index]
        )
        d_hidden = (d_chunk_features * (1 - chunk_features**2)).astype(pooled.dtype)
        d_pooled = self.hidden @ d_hidden.T
        # Accumulate the gradient per (filter, offset, byte value).
        d_lookup = np.zeros(lookup.shape)
        for part in parts:
            indices = offsets + max_windows[:, part]
            grads = np.repeat(d_pooled[:, part], FILTER_WIDTH)
            d_lookup += np.bincount(indices.ravel(), grads, d_lookup.size).reshape(
                d_lookup.shape
            )
        return [
            d_lookup.T @ filters,
            (d_lookup @ self.embedding).reshape(FILTERS, -1).T,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logit @ doc_features,
            d_logit.sum(keepdims=True),
        ]


def _batch_gradients(
    network: QualityNetwork, doc_chunks: list[np.ndarray], labels: np.ndarray
) -> list:
    """Accumulate a batch's gradients over micro-batches of whole documents."""
    counts = np.array([len(chunks) for chunks in doc_chunks])
    split_indices = np.flatnonzero(np.diff(np.cumsum(counts) // _CHUNKS_PER_PART)) + 1
    weighted_grads = []
    for rows in np.split(np.arange(len(doc_chunks)), split_indices):
        grads = network.gradients(
            np.vstack([doc_chunks[row] for row in rows]), counts[rows], labels[rows]
        )
        weighted_grads.append(
            [gradient * (len(rows) / len(doc_chunks)) for gradient in grads]
        )
    return [sum(gradients) for gradients in zip(*weighted_grads)]


def train(
    examples: TrainingExamples, steps: int = STEPS, seed: int = 0
) -> QualityNetwork:
    """Train with Adam on shuffled mini-batches, decaying the learning rate to zero.

    Each document is pooled over all its chunks, as at inference time. Documents are sampled
    without replacement within each epoch.
    """
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(rng)
    doc_chunks = [chunk_texts([text])[0] for text in examples.texts]
    labels = np.array(examples.labels)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters()
    ]
    index_queue = np.zeros(0, np.int64)
    for step in range(1, steps + 1 if examples.texts else 0):
        while len(index_queue) < BATCH:
            index_queue = np.append(index_queue, rng.permutation(len(labels)))
        batch, index_queue = np.split(index_queue, [BATCH])
        gradients = _batch_gradients(
            network, [doc_chunks[row] for row in batch], labels[batch]
        )
        lr = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for param, gradient, (mean, mean_sq) in zip(
            network.parameters(), gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = STEPS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityNetwork:
    """Fit on up to ``max_examples`` untruncated labelled texts totalling at most ``max_bytes``.

    Rows with a null id or label are ignored, duplicates count once and null text is treated as
    empty. With no examples, every score is 0.5 and no document is rejected. Apply the network
    with ``classify.score_documents`` or ``classify.filter_by_prediction``.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, max_bytes, id_col, text_col
    )
    return train(examples, steps)
