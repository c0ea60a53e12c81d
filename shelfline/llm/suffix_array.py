"""Suffix array and LCP array construction for a table of sequences, using only DataFrame operations.

Uses prefix doubling: once suffixes are ranked by their first h symbols, the ranks at offsets 0 and
h order them by their first 2h. Sorting dominates the cost, so one sort can perform several
doublings by using the ranks at offsets 0, h, 2h, 3h and so on (Dementiev et al., "Better External
Memory Suffix Array Construction").
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import materialise_with_row_ids
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.ranking import add_row_number, page_number
from shelfline.operators.skew import salted_join
from shelfline.session import materialize_to_parquet

DOUBLINGS_PER_SORT = 4
# Marks offsets past the end of a sequence. Sorts before every rank.
_END_SENTINEL = -1


class _RankLevel(NamedTuple):
    """One doubling level: the ``ranks`` of each suffix's leading blocks of ``span`` symbols."""

    span: int
    ranks: DataFrame


def _run_prefix_doubling(symbols: DataFrame, width: int) -> list[_RankLevel]:
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    length = F.count("*").over(Window.partitionBy("sequence")) - F.col("offset")
    ranked, span, levels = symbols.withColumnRenamed("symbol", "rank"), 1, []
    while True:
        lead_ranks = (
            F.lead("rank", step * span, _END_SENTINEL).over(sequence_window)
            for step in range(1, width)
        )
        ranks = F.array("rank", *lead_ranks).alias("ranks")
        level = materialize_to_parquet(
            ranked.select("sequence", "offset", length.alias("length"), ranks)
        )
        levels.append(_RankLevel(span, level))
        # Deduplicate prefixes before sorting, so a frequent prefix contributes only one row.
        prefixes = level.groupBy("ranks").agg(F.count("*").alias("members"))
        prefixes = materialise_with_row_ids(prefixes.orderBy("ranks"), "rank")
        if prefixes.filter(
            f"members > 1 AND element_at(ranks, -1) != {_END_SENTINEL}"
        ).isEmpty():
            return levels
        ranked = salted_join(level, prefixes, "ranks", F.struct("sequence", "offset"))
        span *= width


def _count_equal_leading_ranks(left_col: str, right_col: str, width: int) -> Column:
    count = F.lit(0)
    for step in range(width - 1, -1, -1):
        left = F.col(left_col)[step]
        right = F.col(right_col)[step]
        count = F.when((left == right) & (left != _END_SENTINEL), count + 1).otherwise(
            0
        )
    return count


def build_suffix_array(
    symbols: DataFrame, doublings_per_sort: int = DOUBLINGS_PER_SORT
) -> DataFrame:
    """Return each suffix's sorted ``position`` and its ``lcp`` with the preceding suffix.

    ``symbols`` has columns ``sequence``, ``offset`` (contiguous from 0) and ``symbol``
    (non-negative). Suffixes do not cross sequence boundaries, and ties are broken by sequence.
    """
    width = 2**doublings_per_sort
    *finer_levels, final_level = _run_prefix_doubling(symbols, width)
    suffixes = add_row_number(final_level.ranks, [], ["ranks", "sequence"])
    previous = suffixes.select(
        (F.col("position") + 1).alias("position"),
        *(
            F.col(name).alias(f"previous_{name}")
            for name in ("sequence", "offset", "ranks")
        ),
    )
    matching_blocks = _count_equal_leading_ranks("ranks", "previous_ranks", width)
    pairs = suffixes.join(previous, "position", "left").withColumn(
        "lcp", matching_blocks * final_level.span
    )

    # Each finer level extends the LCP into the first block that mismatched at the coarser level.
    for level in reversed(finer_levels):
        for side in ("", "previous_"):
            ranks = level.ranks.drop("length").toDF(
                f"{side}sequence", "reached", f"{side}ranks"
            )
            pairs = (
                pairs.drop(f"{side}ranks")
                .withColumn("reached", F.col(f"{side}offset") + F.col("lcp"))
                .join(ranks, [f"{side}sequence", "reached"], "left")
            )
        pairs = pairs.withColumn("lcp", F.col("lcp") + matching_blocks * level.span)
    # Identical suffixes also match on a final partial block, so cap the LCP at the suffix length.
    return pairs.select(
        "sequence", "offset", "position", F.least("lcp", "length").alias("lcp")
    )


def with_lcp_interval(prefixes: DataFrame) -> DataFrame:
    """Add ``interval``: the first ``position`` of the suffixes that share a row's prefix.

    ``prefixes`` is a materialised table of suffix array entries, each with a prefix ``depth``, and
    must include every occurrence of each prefix. An interval starts wherever ``lcp`` is less than
    ``depth``. Intervals can span pages, so their starts are forward-filled using one summary row
    per page. Page size and page count are balanced, limiting window partitions to about sqrt(n) rows.
    """
    page_size = math.isqrt(prefixes.agg(F.max("position")).first()[0] or 1)
    paged = prefixes.withColumn("page", page_number(F.col("position"), page_size))
    interval_start = F.max(F.when(F.col("lcp") < F.col("depth"), F.col("position")))
    preceding_pages = (
        Window.partitionBy("depth")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = (
        paged.groupBy("depth", "page")
        .agg(interval_start.alias("last"))
        .select("depth", "page", F.max("last").over(preceding_pages).alias("carried"))
    )
    start_in_page = interval_start.over(
        Window.partitionBy("depth", "page").orderBy("position")
    )
    return paged.join(broadcast_if_small(previous_starts), ["depth", "page"]).select(
        *prefixes.columns, F.coalesce(start_in_page, "carried").alias("interval")
    )
