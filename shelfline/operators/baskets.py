"""Exact counts of frequently co-purchased SKUs, without generating every pair in long baskets.

``min_baskets`` is the minimum support for a pair, so SKUs in fewer baskets are filtered out first.
A short basket then yields a bounded number of pairs per SKU, which are aggregated map-side before
the shuffle. Long baskets are handled using the same threshold:

* A SKU in fewer than ``min_baskets`` long baskets can only form frequent pairs that also occur in a
  short basket. Candidates that can still reach the threshold are looked up in its long baskets.
* Only SKUs in at least ``min_baskets`` long baskets are paired within them, one chunk per task.

Most pairs occur once, so each SKU is shuffled as a small integer code, its rank by long-basket
count, and only the frequent pairs are decoded back to SKUs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.frames import MAX_BROADCAST_ROWS, with_column_computed_once
from shelfline.operators.ranking import add_row_number
from shelfline.operators.skew import salted_join
from shelfline.session import checkpoint_dataframe

# Approximate maximum pairs per task. Aggregating this many takes about 150 MB and does not spill.
PAIRS_PER_TASK = 1_000_000


def find_co_purchases(
    orders: DataFrame, min_baskets: int = 10, short_size: int = 32
) -> DataFrame:
    """Return the SKU pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    size = F.size("skus")
    long_baskets = F.col("long_baskets")
    sku_set = F.array_except("items.sku", F.array(F.lit(None)))
    baskets = checkpoint_dataframe(
        with_column_computed_once(orders, "skus", sku_set)
        .filter(size > 0)
        .select(F.monotonically_increasing_id().alias("basket"), "skus")
    )
    item_cols = [
        "basket",
        (size > short_size).alias("long"),
        F.explode("skus").alias("sku"),
    ]
    frequent_skus = _find_frequent_skus(baskets.select(*item_cols), min_baskets)
    pairable_items = baskets.filter(size > 1).select(*item_cols)
    items = _join_frequent_skus(
        pairable_items, frequent_skus, "sku", F.col("basket")
    ).drop("sku", "members")
    long_basket_items = checkpoint_dataframe(items.filter("long"))
    suffixes = _split_basket_suffixes(
        long_basket_items.filter(long_baskets >= min_baskets), short_size
    )
    num_partitions = _estimate_pairing_tasks(baskets.filter(size <= short_size), size)
    short_itemsets = _build_sorted_itemsets(
        items.filter("NOT long").repartition(num_partitions, "basket")
    ).select("skus")
    candidates = _prune_candidate_pairs(
        _count_pairs(short_itemsets.union(suffixes), short_size),
        frequent_skus,
        min_baskets,
    )

    pair_support = F.col("pair_baskets")
    total_baskets = baskets.agg(F.count("*")).scalar()
    pairs = _add_long_basket_counts(candidates, long_basket_items, min_baskets).filter(
        pair_support >= min_baskets
    )
    support_product = F.col("a_baskets").cast("double") * F.col("b_baskets")
    lift = pair_support.cast("double") * total_baskets / support_product
    return _decode_sku_pairs(pairs, frequent_skus).withColumn("lift", lift)


def _find_frequent_skus(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the SKUs that meet the minimum support, with their basket counts and a ``code``.

    Codes are ordered by ``long_baskets``, so that count does not need to be shuffled with them.
    """
    frequent_skus = checkpoint_dataframe(
        items.groupBy("sku")
        .agg(F.count("*").alias("members"), F.count_if("long").alias("long_baskets"))
        .filter(F.col("members") >= min_baskets)
    )
    return checkpoint_dataframe(
        add_row_number(frequent_skus, [], ["long_baskets", "members", "sku"], "code")
    )


def _join_frequent_skus(
    rows: DataFrame, frequent_skus: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Join to ``frequent_skus``: broadcast it if small, otherwise salt the join to handle skew."""
    if frequent_skus.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(frequent_skus), key)
    return salted_join(rows, frequent_skus, key, salt_by)


def _estimate_pairing_tasks(baskets: DataFrame, size: Column) -> int:
    """Estimate the number of tasks needed to generate pairs from baskets of ``size`` SKUs each."""
    pair_count = baskets.agg(total(size.cast("bigint") * (size + 1))).first()[0] // 2
    return max(
        baskets.sparkSession.sparkContext.defaultParallelism,
        pair_count // PAIRS_PER_TASK + 1,
    )


def _build_sorted_itemsets(items: DataFrame) -> DataFrame:
    """Collect each basket's SKU codes into an array, in ascending order of long-basket count."""
    return items.groupBy("basket").agg(
        F.sort_array(F.collect_list("code")).alias("skus")
    )


def _split_basket_suffixes(items: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each basket into suffixes starting every ``chunk_size`` SKUs, and repartition them."""
    size = F.size("skus")
    num_partitions = _estimate_pairing_tasks(
        items.groupBy("basket").count(), F.col("count")
    )
    return (
        _build_sorted_itemsets(items)
        .withColumn("start", F.explode(F.sequence(F.lit(1), size, F.lit(chunk_size))))
        .withColumn("skus", F.slice("skus", "start", size))
        .repartition(num_partitions, "basket", "start")
        .select("skus")
    )


def _count_pairs(sorted_itemsets: DataFrame, chunk_size: int) -> DataFrame:
    """Pair each itemset's first ``chunk_size`` SKUs with every later SKU, and count the pairs."""
    later_skus = F.slice("skus", F.col("place") + 2, F.size("skus"))
    return (
        sorted_itemsets.select(
            "skus", F.posexplode(F.slice("skus", 1, chunk_size)).alias("place", "rarer")
        )
        .select("rarer", F.explode(later_skus).alias("other"))
        .groupBy("rarer", "other")
        .agg(F.count("*").alias("counted"))
    )


def _prune_candidate_pairs(
    counted: DataFrame, frequent_skus: DataFrame, min_baskets: int
) -> DataFrame:
    """Drop pairs that cannot reach ``min_baskets`` even if they share all uncounted long baskets."""
    unpaired_skus = frequent_skus.filter(F.col("long_baskets") < min_baskets)
    # There is one code range per long-basket count, so this collects at most ``min_baskets`` rows.
    code_ranges = sorted(
        unpaired_skus.groupBy("long_baskets").agg(F.max("code")).collect()
    )
    upper_bounds = (
        F.when(F.col("rarer") <= max_code, basket_count)
        for basket_count, max_code in code_ranges
    )
    return counted.filter(
        F.col("counted") + F.coalesce(*upper_bounds, F.lit(0)) >= min_baskets
    )


def _add_long_basket_counts(
    counted: DataFrame, long_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add long-basket co-occurrences for the pairs so far counted only in short baskets.

    Pairs below ``min_baskets`` with no additional co-occurrences are dropped.
    """
    rarer_items = long_basket_items.filter(
        F.col("long_baskets") < min_baskets
    ).withColumnRenamed("code", "rarer")
    other_items = long_basket_items.withColumnRenamed("code", "other")
    return (
        counted.join(rarer_items.select("rarer", "basket"), "rarer", "left")
        .join(
            other_items.select("other", "basket", "long"), ["other", "basket"], "left"
        )
        .filter(F.col("long") | (F.col("counted") >= min_baskets))
        .groupBy("rarer", "other", "counted")
        .agg((F.col("counted") + F.count("long")).alias("pair_baskets"))
    )


def _decode_sku_pairs(pairs: DataFrame, frequent_skus: DataFrame) -> DataFrame:
    """Decode each pair's codes to SKUs and their basket counts, ordering the two by SKU name."""
    sku_struct = F.struct("sku", "members")
    for side, other_side in ("rarer", "other"), ("other", "rarer"):
        lookup = frequent_skus.select(
            F.col("code").alias(side), "members", sku_struct.alias(f"{side}_sku")
        )
        pairs = _join_frequent_skus(pairs, lookup, side, F.col(other_side)).drop(
            "members"
        )
    a = F.least("rarer_sku", "other_sku")
    b = F.greatest("rarer_sku", "other_sku")
    return pairs.select(
        a["sku"].alias("sku_a"),
        b["sku"].alias("sku_b"),
        "pair_baskets",
        a["members"].alias("a_baskets"),
        b["members"].alias("b_baskets"),
    )
