"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.components import with_component_id
from shelfline.llm.hamming import FINGERPRINT_BITS, unpack_bits, find_hamming_pairs
from shelfline.llm.tables import column, document_key, pack_row
from shelfline.llm.tasks import map_texts
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum shingles per batch, so the uint16 vote counts cannot overflow.
_VOTES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is treated as a
    single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = len(words) - width + 1
    for _ in range(0, num_shingles, _VOTES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, _VOTES_PER_BATCH), np.uint64)
        votes += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * votes > num_shingles, bitorder="little").view(np.int64)[0]
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, fingerprint (``node``) and its group's minimum key."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: list[bytes]) -> list:
        return [[fingerprint(text, shingle_words) for text in texts]]

    keyed = docs.select(
        document_key(id_col, text_col).alias("document"), column(text_col).alias("text")
    )
    fingerprints = materialize_to_parquet(
        map_texts(keyed, "text", ["document"], "node long", compute_fingerprints)
    )
    # Collapse all documents with the same fingerprint into a single graph node.
    nodes = materialize_to_parquet(
        fingerprints.groupBy("node").agg(
            F.min("document").alias("first_id"), F.count("*").alias("members")
        )
    )
    edges = find_hamming_pairs(nodes.select("node"), max_distance)
    groups = materialize_to_parquet(with_component_id(nodes, edges).drop("first_id"))
    return salted_join(fingerprints, groups, "node", F.col("document"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``,
    and ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Duplicate input rows are preserved. Rows with a null
    id are also matched, but ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("document.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("component_id.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest id is kept. Ties are broken by the hash of the text and then the hash
    of the other columns, so the result is deterministic.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = (
        grouped.filter("document = component_id").select("document").distinct()
    )
    non_text_cols = F.struct(
        *(column(name) for name in docs.columns if name != text_col)
    )
    # Cast to the materialised key's exact type so the window and join share one shuffle of the texts.
    rows = docs.select(
        document_key(id_col, text_col)
        .cast(canonical_keys.schema["document"].dataType)
        .alias("document"),
        F.xxhash64(non_text_cols.cast("string")).alias("tie"),
        pack_row(docs),
    )
    return (
        rows.withColumn(
            "copy", F.row_number().over(Window.partitionBy("document").orderBy("tie"))
        )
        .filter("copy = 1")
        .join(canonical_keys, "document", "left_semi")
        .select("row.*")
    )
