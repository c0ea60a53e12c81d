"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
All stages but the last preserve their input columns, including extra columns with any name. Texts
are never truncated, all columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import quality
from shelfline.llm.bpe import Tokenizer, encode_documents
from shelfline.llm.classify import filter_by_prediction
from shelfline.llm.line_dedup import deduplicate_lines
from shelfline.llm.mixing import mix_sources
from shelfline.llm.queries import MIXTURE, read_table, training_labels
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.llm.tables import unpack_row, pack_row
from shelfline.operators.frames import spread
from shelfline.session import build_session, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels`` in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If there
    are no labels, all documents are kept.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    classifier = quality.fit_quality(training_docs, training_labels(spark, sf_dir))
    return filter_by_prediction(
        spread(docs), classifier, label=1, threshold=quality.QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` if present.

    No rows are dropped: null text stays null, and text with only duplicate lines becomes empty.
    Rows with the same id and text are treated as one document.
    """
    deduplicated_df = deduplicate_lines(docs, deleted_col=None)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Exact duplicates share a cluster, as do all rows whose text is null or contains no words.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to approximate its target.

    Upsampled rows are exact copies, and null text counts as zero words.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``n_tokens``; null text yields no tokens.

    ``round_trips`` indicates whether the ids decode to the original text. Duplicate rows are
    preserved, and the output columns overwrite existing columns with the same names.
    """
    checksum = F.xxhash64(F.coalesce("text", F.lit(""))).alias("checksum")
    packed_df = spread(docs).select(pack_row(docs.drop("text")), checksum, "text")
    encoded_df = encode_documents(
        packed_df, Tokenizer.from_file(), ["row", "checksum"], round_trip=True
    )
    output_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.xxhash64("decoded") == F.col("checksum"),
    }
    return unpack_row(encoded_df, output_cols)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet in the shared directory."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    for stage in upstream_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the tokenized mix")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
