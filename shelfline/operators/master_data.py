"""Product, supplier and replenishment rule master data: planning views, audits and upserts."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.quantities import zero_if_null
from shelfline.operators.frames import union_all
from shelfline.operators.ranking import add_row_number
from shelfline.policy import DEFAULT_MOQ, DEFAULT_SAFETY_STOCK

_PRODUCT_SUPPLIER_KEY = ["product_id", "supplier_id"]

# Violations that make the plan suspect rather than incorrect; all others are errors.
_AUDIT_WARNINGS = ("no_rule", "several_rules", "blank_name", "null_reference")


@dataclass(frozen=True)
class MasterData:
    """The three master tables. Spark chooses each join strategy based on their size."""

    products: DataFrame
    rules: DataFrame
    suppliers: DataFrame

    def terms(self) -> DataFrame:
        """Left-join products to their rules and suppliers, with nulls where there is no match."""
        known_suppliers = self.suppliers.withColumn("supplier_known", F.lit(True))
        supplier_rules = self.rules.join(known_suppliers, "supplier_id", "left")
        return self.products.join(
            supplier_rules, "product_id", "left"
        ).withColumnsRenamed({"product_id": "sku", "moq": "minimum_order_qty"})

    def sourcing(self) -> DataFrame:
        """Inner-join rules to their suppliers and products, keeping the columns of all three."""
        return self.rules.join(self.suppliers, "supplier_id").join(
            self.products, "product_id"
        )


def audit_master_tables(master: MasterData) -> DataFrame:
    """Return one row per master record and violated rule: ``table_name, row_id, rule, level``.

    The tables are extracted from the source database at different times, so its constraints may
    not hold. Warnings flag data that silently drops or duplicates orders.
    """
    products = master.products
    rules = master.rules
    suppliers = master.suppliers
    rule_counts = rules.groupBy("product_id").agg(F.count("*").alias("rule_count"))
    pair_counts = rules.groupBy(*_PRODUCT_SUPPLIER_KEY).agg(
        F.count("*").alias("pair_count")
    )
    product_id = F.col("product_id")
    supplier_id = F.col("supplier_id")
    violations = [
        _find_violations(
            "products",
            products.join(rule_counts, "product_id", "left"),
            "product_id",
            missing_value=_any_null("product_id", "product_name", "case_size"),
            bad_case_size=F.col("case_size") <= 0,
            no_rule=F.col("rule_count").isNull(),
            several_rules=F.col("rule_count") > 1,
        ),
        _find_violations(
            "suppliers",
            suppliers,
            "supplier_id",
            missing_value=_any_null("supplier_id", "supplier_name"),
            blank_name=F.trim("supplier_name") == "",
        ),
        _find_violations(
            "replenishment_rules",
            _with_known_id_flags(
                rules.join(pair_counts, _PRODUCT_SUPPLIER_KEY, "left"), master
            ),
            "rule_id",
            missing_value=_any_null("rule_id", "moq", "safety_stock_level"),
            unknown_product=product_id.isNotNull() & F.col("product_known").isNull(),
            unknown_supplier=supplier_id.isNotNull() & F.col("supplier_known").isNull(),
            repeated_pair=F.col("pair_count") > 1,
            null_reference=_any_null(*_PRODUCT_SUPPLIER_KEY),
        ),
    ]
    level = F.when(F.col("rule").isin(*_AUDIT_WARNINGS), "WARNING").otherwise("ERROR")
    return union_all(violations).withColumn("level", level)


def validate_changes(changes: DataFrame, master: MasterData) -> DataFrame:
    """Add ``broken_constraint`` to each submitted rule change; it is null for valid changes."""
    violations = F.concat_ws(
        ",",
        F.when(F.col("product_known").isNull(), "unknown_product"),
        F.when(F.col("supplier_known").isNull(), "unknown_supplier"),
    )
    return _with_known_id_flags(changes, master).select(
        *changes.columns, F.nullif(violations, F.lit("")).alias("broken_constraint")
    )


def apply_changes(rules: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Upsert the latest change per product and supplier pair, and record each rule's ``action``."""
    change = F.struct(
        "submitted_at",
        "change_id",
        F.coalesce("moq", F.lit(DEFAULT_MOQ)).alias("moq"),
        F.coalesce("safety_stock_level", F.lit(DEFAULT_SAFETY_STOCK)).alias(
            "safety_stock_level"
        ),
    )
    latest_changes = valid_changes.groupBy(*_PRODUCT_SUPPLIER_KEY).agg(
        F.max(change).alias("change")
    )
    existing_rules = rules.join(
        latest_changes, _PRODUCT_SUPPLIER_KEY, "left"
    ).withColumn("old_rule_id", F.col("rule_id"))
    new_rules = add_row_number(
        latest_changes.join(rules, _PRODUCT_SUPPLIER_KEY, "left_anti"),
        [],
        ["change.change_id"],
    )
    max_rule_id = rules.agg(zero_if_null(F.max("rule_id"))).scalar()
    action = (
        F.when(F.col("old_rule_id").isNull(), "INSERTED")
        .when(F.col("change").isNull(), "KEPT")
        .otherwise("UPDATED")
    )
    return union_all(
        [
            existing_rules,
            new_rules.withColumn("rule_id", max_rule_id + F.col("position")),
        ]
    ).select(
        "old_rule_id",
        "change.change_id",
        "rule_id",
        *_PRODUCT_SUPPLIER_KEY,
        F.coalesce("change.moq", "moq").alias("moq"),
        F.coalesce("change.safety_stock_level", "safety_stock_level").alias(
            "safety_stock_level"
        ),
        action.alias("action"),
    )


def _with_known_id_flags(df: DataFrame, master: MasterData) -> DataFrame:
    """Add ``product_known`` and ``supplier_known``: true where the id exists, else null."""
    products = master.products.select("product_id", F.lit(True).alias("product_known"))
    suppliers = master.suppliers.select(
        "supplier_id", F.lit(True).alias("supplier_known")
    )
    return df.join(suppliers.distinct(), "supplier_id", "left").join(
        products.distinct(), "product_id", "left"
    )


def _any_null(*columns: str) -> Column:
    return reduce(or_, (F.col(column).isNull() for column in columns))


def _find_violations(
    table_name: str, df: DataFrame, key: str, **checks: Column
) -> DataFrame:
    """Return one row per key and failed check, including ``repeated_key`` for duplicate keys."""
    failed_checks = [F.when(F.bool_or(check), rule) for rule, check in checks.items()]
    failed_checks.append(F.when(F.count("*") > 1, "repeated_key"))
    return (
        df.groupBy(key)
        .agg(F.array_compact(F.array(*failed_checks)).alias("rules"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("row_id"),
            F.explode("rules").alias("rule"),
        )
    )
