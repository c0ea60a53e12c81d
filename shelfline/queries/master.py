"""Master data queries for products, suppliers and replenishment rules."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import catalogue
from shelfline.operators.master_data import audit_master_tables
from shelfline.plans.loading import upsert_rules
from shelfline.sinks.lake import Lake
from shelfline.sources.inputs import Inputs


def master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product joined to its rules and suppliers, as used for planning."""
    product_cols = ["product_name", "category", "case_size"]
    rule_cols = [
        "minimum_order_qty",
        "safety_stock_level",
        "supplier_id",
        "supplier_name",
    ]
    return (
        Inputs(spark, folder)
        .master()
        .terms()
        .select("sku", "rule_id", *product_cols, *rule_cols)
    )


def master_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find constraint violations and master data that would drop or duplicate orders."""
    return audit_master_tables(Inputs(spark, folder).master())


def upsert_replenishment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert submitted rule changes, applying the database's key constraints and defaults."""
    return upsert_rules(Inputs(spark, folder), Lake.scratch(spark))


def catalogue_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return each master table's row count and first IDs, plus the number of categories."""
    return catalogue.summarise_catalogue(Inputs(spark, folder).master())


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count products per category, ranked by descending count, with a grand total."""
    return catalogue.category_counts(Inputs(spark, folder).products())


def top_categories(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the largest categories, with their average case size and supplier count."""
    return catalogue.top_categories(Inputs(spark, folder).master(), count)


def category_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average safety stock and minimum order quantity per category."""
    return catalogue.average_policy_by_category(Inputs(spark, folder).master())


def category_ordering_terms(
    spark: SparkSession, folder: str, category: str = "Pantry"
) -> DataFrame:
    """Return the minimum order quantity, case size and lead time per product in a category."""
    return catalogue.ordering_terms(Inputs(spark, folder).master(), category)


def supplier_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count products per supplier, ranked by descending count."""
    return catalogue.count_products_by_supplier(Inputs(spark, folder).master())


def product_sourcing(
    spark: SparkSession,
    folder: str,
    category: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return each product's suppliers and safety stock levels."""
    return catalogue.product_sourcing(Inputs(spark, folder).master(), category, limit)


def product_supplier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cross join products with suppliers and their lead times, to find alternative suppliers."""
    return catalogue.cross_join_products_suppliers(Inputs(spark, folder).master())
