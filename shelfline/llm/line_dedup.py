"""Line-level deduplication that uses a suffix array to find repeated runs of lines.

Only DataFrame operations are used. Texts are read twice and shuffled once; all intermediate steps
operate on line ids:

1. Split documents into segments at unique lines, which cannot be part of a repeat.
2. Deduplicate identical segments into one sequence, so heavily duplicated text is indexed once.
3. Build a suffix array over the sequences to group identical runs into LCP intervals. Keep the
   earliest run in each interval and delete the others, which together cover the maximal repeats.
4. Deduplicate lines too short to form such a run if they are frequent enough to be boilerplate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.suffix_array import (
    DOUBLINGS_PER_SORT,
    build_suffix_array,
    with_lcp_interval,
)
from shelfline.llm.tables import (
    column,
    document_key,
    materialise_with_row_ids,
    unpack_row,
    pack_row,
)
from shelfline.operators.frames import with_column_computed_once
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

# Shorter repeats, such as a blank line or "Thank you.", may be coincidental and are kept.
MIN_CHARS = 25
# A short line is still deduplicated if its occurrences total at least this many characters, so
# shorter lines need more occurrences.
BOILERPLATE_CHARS = 10 * MIN_CHARS


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``document``, ``line``, ``digest``, ``chars`` and a ``blank`` flag for each line."""
    content = F.col("content")
    # Use two hashes, because 64 bits would produce collisions at a hundred billion lines.
    digest = F.struct(
        F.xxhash64(content).alias("high"), F.xxhash64(F.lit(1), content).alias("low")
    )
    num_chars = F.length(content) + 1
    is_blank = (~content.rlike(r"(?U)\S")).alias("blank")
    return materialize_to_parquet(
        docs.select(document_key(id_col, text_col), column(text_col))
        .toDF("document", "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line", "content")
        )
        .select(
            "document",
            "line",
            digest.alias("digest"),
            num_chars.alias("chars"),
            is_blank,
        )
    )


def _find_boilerplate_duplicates(
    lines: DataFrame, min_chars: int, boilerplate_chars: int
) -> DataFrame:
    """Return ``start`` and ``depth`` of short boilerplate lines, excluding first occurrences."""
    short_lines = (
        lines.filter(~F.col("blank") & (F.col("chars") < min_chars))
        .distinct()
        .select("digest", "chars", F.struct("document", "line").alias("start"))
    )
    boilerplate = materialize_to_parquet(
        short_lines.groupBy("digest", "chars")
        .agg(F.count("*").alias("members"), F.min("start").alias("first"))
        .filter(F.col("members") * F.col("chars") >= boilerplate_chars)
        .drop("chars")
    )
    return (
        salted_join(short_lines, boilerplate, "digest", F.col("start"))
        .filter(F.col("start") != F.col("first"))
        .select("start", F.lit(1).alias("depth"))
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with a ``symbol`` id per distinct digest."""
    digest_counts = lines.groupBy("digest.high", "digest.low").agg(
        F.count("*").alias("members")
    )
    digest_counts = digest_counts.select(
        F.struct("high", "low").alias("digest"), "members"
    )
    repeated_digests = materialise_with_row_ids(
        digest_counts.filter("members > 1"), "symbol"
    )
    return salted_join(lines, repeated_digests, "digest", F.struct("document", "line"))


def _find_repeated_segments(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return ``start`` and ``lines`` for each segment of consecutive repeated lines.

    Segments shorter than ``min_chars`` are dropped.
    """
    document_window = Window.partitionBy("document").orderBy("line")
    segment_lines = F.sort_array(F.collect_set(F.struct("line", "symbol", "chars")))
    return (
        lines.withColumn(
            "stretch", F.col("line") - F.dense_rank().over(document_window)
        )
        .groupBy("document", "stretch")
        .agg(segment_lines.alias("members"), F.min("line").alias("line"))
        .filter(
            F.aggregate("members.chars", F.lit(0), lambda acc, x: acc + x) >= min_chars
        )
        .select(
            F.struct("document", "line").alias("start"),
            F.arrays_zip("members.symbol", "members.chars").alias("lines"),
        )
    )


def _compute_lookup_depths(symbols: DataFrame, min_chars: int) -> DataFrame:
    """Compute ``depths``, the prefix lengths in lines to look up for each suffix.

    Any run of at least ``min_chars`` is covered by its sub-runs that drop below that length when
    their first or last line is removed. At most ``min_chars`` of these start at each suffix, which
    keeps the work linear even for a text that repeats a single line.
    """
    sequence_window = Window.partitionBy("sequence")
    char_offsets = symbols.withColumns(
        {
            "through": F.sum("chars").over(sequence_window.orderBy("offset")),
            "total": F.sum("chars").over(sequence_window),
        }
    ).withColumn("before", F.col("through") - F.col("chars"))
    min_depth, max_depth = (
        F.count("*")
        .over(sequence_window.orderBy(offset_col).rangeBetween(0, min_chars - 1))
        .cast("int")
        for offset_col in ("before", "through")
    )
    start = F.col("start").withField("line", F.col("start.line") + F.col("offset"))
    return (
        char_offsets.withColumn(
            "depths", F.sequence(min_depth, F.greatest(min_depth, max_depth))
        )
        .filter(F.col("total") - F.col("before") >= min_chars)
        .select("sequence", "offset", start.alias("start"), "depths")
    )


def find_duplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    doublings_per_sort: int = DOUBLINGS_PER_SORT,
    id_col: str = "doc_id",
    text_col: str = "text",
    boilerplate_chars: int = BOILERPLATE_CHARS,
) -> DataFrame:
    """Return each affected ``document`` key with its sorted, zero-based ``deleted`` line numbers."""
    if min_chars < 1 or doublings_per_sort < 1:
        raise ValueError("min_chars and doublings_per_sort must be positive")
    lines = _lines(docs, id_col, text_col)
    segments = materialize_to_parquet(
        _find_repeated_segments(_find_repeated_lines(lines), min_chars)
    )
    sequences = materialise_with_row_ids(
        segments.groupBy("lines").agg(F.min("start").alias("start")), "sequence"
    )
    duplicate_segments = segments.select("start", F.size("lines").alias("depth")).join(
        sequences, "start", "left_anti"
    )

    symbols = sequences.select(
        "sequence", "start", F.posexplode("lines").alias("offset", "line")
    )
    symbols = symbols.select("sequence", "start", "offset", "line.symbol", "line.chars")
    prefixes = (
        build_suffix_array(symbols, doublings_per_sort)
        .join(_compute_lookup_depths(symbols, min_chars), ["sequence", "offset"])
        .select("position", "lcp", "start", F.explode("depths").alias("depth"))
    )
    runs = with_lcp_interval(materialize_to_parquet(prefixes))
    first_occurrences = runs.groupBy("depth", "interval").agg(
        F.min("start").alias("start")
    )
    duplicate_runs = runs.join(
        first_occurrences, ["start", "depth"], "left_anti"
    ).select("start", "depth")

    line_numbers = F.sequence("start.line", F.col("start.line") + F.col("depth") - 1)
    return (
        duplicate_segments.unionByName(duplicate_runs)
        .unionByName(_find_boilerplate_duplicates(lines, min_chars, boilerplate_chars))
        .select("start.document", F.explode(line_numbers).alias("line"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("line")).alias("deleted"))
    )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    doublings_per_sort: int = DOUBLINGS_PER_SORT,
    id_col: str = "doc_id",
    text_col: str = "text",
    deleted_col: str | None = "deleted_lines",
    boilerplate_chars: int = BOILERPLATE_CHARS,
) -> DataFrame:
    """Remove duplicate lines from each text, preserving all rows and columns of ``docs``.

    A line is deleted if it belongs to a run of consecutive lines that has at least ``min_chars``
    characters, counting one per line ending, and also starts earlier in the same document or in
    one with a smaller id. Lines are split on LF and compared exactly. The first occurrence of a
    line is always kept. Unless None, ``deleted_col`` lists the zero-based numbers of the deleted
    lines, overwriting any column of that name.

    A shorter line is also deduplicated if it is boilerplate: it is not blank, and its occurrences
    across the corpus total at least ``boilerplate_chars`` characters.

    A null text stays null, and a text with all its lines deleted becomes an empty string. Null ids
    sort last, and ties on id are broken by a hash of the text. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces an empty result.
    """
    duplicates = find_duplicate_lines(
        docs, min_chars, doublings_per_sort, id_col, text_col, boilerplate_chars
    )
    packed_docs = docs.select(
        document_key(id_col, text_col).alias("document"), pack_row(docs)
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    joined_docs = packed_docs.join(duplicates.hint("shuffle_hash"), "document", "left")
    text = F.col("row").getField(text_col)
    has_duplicates = F.col("deleted").isNotNull()
    docs_with_lines = with_column_computed_once(
        joined_docs, "lines", F.when(has_duplicates, F.split(text, "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "deleted"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    audit_cols = {deleted_col: F.coalesce("deleted", F.array())} if deleted_col else {}
    return unpack_row(
        docs_with_lines,
        {
            text_col: F.when(has_duplicates, deduplicated_text).otherwise(text),
            **audit_cols,
        },
    )
