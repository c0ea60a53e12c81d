"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT_BUCKET = 2_000
# Only the most frequent keys are salted; any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per key, salting the hot keys.

    ``groups`` is a materialized table whose ``members`` column holds the row count per ``key``.
    ``salt_by`` must vary within a group, as it determines each row's salt bucket. At most
    ``MAX_HOT_KEYS`` keys are broadcast.
    """
    hot_key_buckets = F.least(
        F.ceil(F.col("members") / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys = F.broadcast(
        groups.filter(F.col("members") > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("members"), key)
        .limit(MAX_HOT_KEYS)
        .select(F.col(key).alias("_hot"), hot_key_buckets.alias("_lanes"))
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(hot_keys, F.col(key) == F.col("_hot"), "left")
        return joined.withColumn("_lane", salt).drop("_hot", "_lanes")

    salted_df = add_salt(df, F.pmod(F.hash(salt_by), num_buckets))
    replicated_groups = add_salt(
        groups, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_groups, [key, "_lane"], how).drop("_lane")
