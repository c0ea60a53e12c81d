"""Queries that run each corpus operator with production settings on the tables in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Models exclude one fold of the documents from
training, and the reports flag that fold as ``held_out`` for evaluation.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import quality
from shelfline.llm.bpe import Tokenizer, encode_documents
from shelfline.llm.classify import score_documents
from shelfline.llm.embedding_dedup import find_near_duplicate_vectors
from shelfline.llm.language_id import fit_languages, identify_languages
from shelfline.llm.likelihood import score_likelihood
from shelfline.llm.line_dedup import deduplicate_lines
from shelfline.llm.mixing import MixtureConfig, plan_repeats
from shelfline.llm.simhash import find_near_duplicate_groups
from shelfline.llm.top_k import find_top_inner_products
from shelfline.llm.toxicity import fit_toxicity
from shelfline.llm.vectors import is_finite
from shelfline.operators.frames import spread

MIXTURE = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_rate=2.0)
LABEL_FOLDS = 5
_HOLDOUT_COLUMNS = ("doc_id", "held_out")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(num_folds: int, fold: int = 0) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Folds are deterministic and exclude null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _read_documents(spark: SparkSession, folder: str, *extra_cols: Column) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return spread(docs.select("doc_id", "text", *extra_cols))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~in_fold(LABEL_FOLDS))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = _read_documents(spark, folder, in_fold(LABEL_FOLDS))
    return score_documents(
        docs, fit_toxicity(docs, training_labels(spark, folder)), keep=_HOLDOUT_COLUMNS
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's likelihood under models trained on 90% of the corpus."""
    docs = _read_documents(spark, folder, in_fold(10))
    return score_likelihood(docs, docs.filter("NOT held_out"), _HOLDOUT_COLUMNS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is high-quality training data."""
    docs = _read_documents(spark, folder, in_fold(LABEL_FOLDS))
    network = quality.fit_quality(docs, training_labels(spark, folder))
    return score_documents(docs, network, quality.QUALITY_THRESHOLD, _HOLDOUT_COLUMNS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for every 50th vector id."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = (
        read_table(spark, folder, "embeddings")
        .filter(is_finite(F.col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report each document's deleted lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).withColumn("n_deleted", F.size("deleted_lines"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""

    def hash_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = (
                ids.values.to_numpy().astype("<u4") for ids in batch["ids_sha256"]
            )
            checksums = pa.array(
                [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
            )
            yield batch.set_column(2, "ids_sha256", checksums)

    encoded = encode_documents(
        _read_documents(spark, folder), Tokenizer.from_file(), round_trip=True
    )
    stats = encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.col("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return stats.mapInArrow(
        hash_token_ids, stats.withColumn("ids_sha256", F.lit("")).schema
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = _read_documents(spark, folder, in_fold(3, 1), F.col("lang"))
    predictions = identify_languages(
        docs, fit_languages(docs.filter("NOT held_out")), _HOLDOUT_COLUMNS
    )
    return predictions.select(
        *_HOLDOUT_COLUMNS,
        F.col("nearest_language").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    plan = plan_repeats(read_table(spark, folder, "documents"), MIXTURE)
    sampled_words = (F.col("repeats") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))
