"""Analytical queries on master data: categories, suppliers and ordering terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import total
from shelfline.operators.frames import broadcast_if_small
from shelfline.operators.master_data import MasterData
from shelfline.operators.ranking import add_row_number, top_n_per_group


def summarise_catalogue(master: MasterData, preview_size: int = 5) -> DataFrame:
    """Return one row with each master table's row count and ``preview_size`` smallest IDs."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    def get_first_ids(df: DataFrame, key: str) -> Column:
        smallest_ids = df.select(key).orderBy(key).limit(preview_size)
        return smallest_ids.agg(F.sort_array(F.collect_list(key))).scalar()

    return master.products.agg(
        F.count("*").alias("total_products"),
        F.count_distinct("category").alias("categories"),
    ).withColumns(
        {
            "total_suppliers": count_rows(master.suppliers),
            "total_rules": count_rows(master.rules),
            "first_products": get_first_ids(master.products, "product_id"),
            "first_suppliers": get_first_ids(master.suppliers, "supplier_id"),
            "first_rules": get_first_ids(master.rules, "rule_id"),
        }
    )


def category_counts(products: DataFrame) -> DataFrame:
    """Count products per category, largest first, and append a grand total even for empty input."""
    counts = products.groupBy("category").agg(F.count("*").alias("product_count"))
    ranked_df = add_row_number(counts, [], _product_count_sort_order())
    grand_total = ranked_df.agg(
        total("product_count").alias("product_count"),
        (F.count("*") + 1).alias("position"),
    )
    return (
        ranked_df.withColumn("is_total", F.lit(False))
        .unionByName(
            grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .select("category", "is_total", "product_count", "position")
    )


def top_categories(master: MasterData, limit: int = 5) -> DataFrame:
    """Return the top categories by product-rule count, with mean case size and supplier count."""
    known_supplier_id = F.when(F.col("supplier_known"), F.col("supplier_id"))
    stats = (
        master.terms()
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.avg("case_size").alias("avg_case_size"),
            F.count_distinct(known_supplier_id).alias("supplier_count"),
        )
    )
    return top_n_per_group(stats, [], _product_count_sort_order(), limit).select(
        "position", *stats.columns
    )


def average_policy_by_category(master: MasterData) -> DataFrame:
    """Average the safety stock and minimum order quantity over each category's rules."""
    policy_averages = (
        master.rules.join(master.products, "product_id")
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.avg("safety_stock_level").alias("avg_safety_stock"),
            F.avg("moq").alias("avg_moq"),
        )
    )
    return add_row_number(policy_averages, [], _product_count_sort_order())


def count_products_by_supplier(master: MasterData) -> DataFrame:
    """Count products per supplier and rank suppliers by descending count."""
    group_cols = ["supplier_name", "contact_email"]
    counts = (
        master.sourcing().groupBy(*group_cols).agg(F.count("*").alias("product_count"))
    )
    return add_row_number(
        counts, [], [F.desc("product_count"), *map(F.asc_nulls_last, group_cols)]
    )


def ordering_terms(master: MasterData, category: str) -> DataFrame:
    """Return the minimum order quantity, case size and lead time for each rule in a category."""
    return (
        master.sourcing()
        .filter(F.col("category") == category)
        .select(
            "rule_id",
            "product_id",
            "product_name",
            "moq",
            "case_size",
            "lead_time_days",
        )
    )


def product_sourcing(
    master: MasterData, category: str | None = None, limit: int | None = None
) -> DataFrame:
    """List each product's suppliers, with an optional ``category`` filter and row ``limit``."""
    df = master.sourcing().select(
        "rule_id",
        "product_id",
        "product_name",
        "category",
        "safety_stock_level",
        "supplier_name",
    )
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df if limit is None else df.orderBy("product_id", "rule_id").limit(limit)


def cross_join_products_suppliers(master: MasterData) -> DataFrame:
    """Return every product-supplier pair, for finding alternative suppliers.

    The cross join is intentional. The supplier table doesn't grow with sales; it is broadcast
    after a row count check to avoid shuffling the products.
    """
    return master.products.join(broadcast_if_small(master.suppliers)).select(
        "product_id",
        "supplier_id",
        "product_name",
        "category",
        "supplier_name",
        "lead_time_days",
    )


def _product_count_sort_order() -> list[Column]:
    return [F.desc("product_count"), F.asc_nulls_last("category")]
