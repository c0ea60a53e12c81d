"""Byte-level BPE encoding and decoding of a corpus with a tokenization automaton."""

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bpe_automaton import compile_merges
from shelfline.llm.bpe_words import build_character_classes, find_word_boundaries
from shelfline.llm.tables import column
from shelfline.llm.tasks import map_texts, broadcast_model

# Bytes of text per slice. Each distinct word is encoded only once per slice.
_SLICE_BYTES = 3 << 20


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the printable code points used in tokenizer files to the bytes they represent."""
    printable_bytes = [
        value for value in range(256) if chr(value).isprintable() and value != 32
    ]
    remapped_bytes = [value for value in range(256) if value not in printable_bytes]
    return {value: value for value in printable_bytes} | dict(
        enumerate(remapped_bytes, 256)
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


class Tokenizer:
    """A byte-level BPE tokenizer compiled from a Hugging Face ``tokenizers`` config."""

    def __init__(self, config: dict):
        _validate_tokenizer(config)
        unicode_to_byte = _build_unicode_to_byte_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._automaton = compile_merges(
            [(to_bytes(left), to_bytes(right)) for left, right in merges]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = {
            to_bytes(text): i
            for text, i in model["vocab"].items()
            if text not in self._added
        }
        self._ids = np.array(
            [token_to_id[token] for token in self._automaton.labels], np.int32
        )
        id_to_token = {i: token for token, i in token_to_id.items()}
        id_to_token |= {i: text.encode() for text, i in self._added.items()}
        self._labels = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)], pa.binary()
        )
        self._classes = build_character_classes()
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Compile a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids, mapping added tokens directly to their ids."""
        split_texts = [
            self._added_pattern.split(text.decode(errors="replace")) for text in texts
        ]
        ids, end_offsets = self._encode_plain(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        # Every plain-text segment except the last in each text is followed by an added token.
        last_indices = (
            np.cumsum([len(parts) // 2 + 1 for parts in split_texts], dtype=np.int64)
            - 1
        )
        added_ids = [
            self._added[token] for parts in split_texts for token in parts[1::2]
        ]
        offsets = np.append(
            0, end_offsets[last_indices] + last_indices - np.arange(len(last_indices))
        )
        return pa.ListArray.from_arrays(
            offsets, np.insert(ids, np.delete(end_offsets, last_indices), added_ids)
        )

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        data, word_offsets, text_offsets = find_word_boundaries(texts, self._classes)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        dict_offsets = np.append(
            0, np.cumsum(pc.binary_length(dict_encoded.dictionary))
        )
        dict_bytes = np.frombuffer(
            dict_encoded.dictionary.buffers()[2], np.uint8, dict_offsets[-1]
        )

        arcs = self._automaton.paths(dict_bytes, dict_offsets)
        arc_indices = np.flatnonzero(arcs >= 0)
        dict_token_ids = pa.ListArray.from_arrays(
            arc_indices.searchsorted(dict_offsets), self._ids[arcs[arc_indices]]
        )
        word_token_ids = dict_token_ids.take(dict_encoded.indices)
        end_offsets = word_token_ids.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets[1:])
        ]
        return word_token_ids.values.to_numpy(), end_offsets

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string by concatenating the token bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._labels) - 1
        tokens = self._labels.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        offsets = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            (text.as_py().decode(errors="replace") for text in text_bytes), pa.string()
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return ``keep_cols`` plus ``token_ids``.

    If ``round_trip`` is set, the ids are also decoded in the same pass into a ``decoded`` column.
    Null and empty texts yield no tokens, duplicate rows are preserved, and empty input produces
    empty output. Output columns overwrite any ``keep_cols`` with the same names. There is no
    shuffle, and the size of the broadcast tokenizer depends only on its vocabulary.
    """
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        return [ids, broadcast_tokenizer.value.decode(ids)] if round_trip else [ids]

    output_schema = "token_ids array<int>" + ", decoded string" * round_trip
    return map_texts(
        docs, text_col, keep_cols, output_schema, encode_batch, _SLICE_BYTES
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, overwriting it if it exists.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    broadcast_tokenizer = broadcast_model(encoded_df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return encoded_df.withColumn("decoded", decode(column(ids_col).cast("array<long>")))
