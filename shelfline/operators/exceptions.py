"""Detect planning exceptions: plan lines that need review before purchase orders are sent.

A rule is a set of column expressions over a plan line. All rules are evaluated in one pass over the
plan, and daily counts use conditional sums without generating a row per exception.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.dates import format_compact_date
from shelfline.functions.quantities import is_below_fraction, total
from shelfline.functions.text import (
    null_if_empty,
    one_decimal,
    concat_text,
    serial_number,
)
from shelfline.operators.business_dates import create_dates_df
from shelfline.operators.frames import union_all
from shelfline.operators.purchase_orders import has_supplier
from shelfline.operators.ranking import add_row_number
from shelfline.operators.replenishment import PLAN_KEY, plan_sort_keys
from shelfline.policy import APPROVAL_VALUE, DEFAULT_THRESHOLDS, Thresholds

# Severities from most to least urgent, and the standard rules in the order they are reported.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
EXCEPTION_TYPES = (
    "HIGH_DEMAND",
    "LOW_STOCK",
    "MISSING_SUPPLIER",
    "HIGH_VALUE_ORDER",
    "DEMAND_STOCK_GAP",
)
COUNT_COLUMNS = (
    "total_exceptions",
    *(name.lower() for name in (*SEVERITIES, *EXCEPTION_TYPES)),
)

# Metrics reported only for some exception types, mapped to their source columns in the plan.
METRIC_COLUMNS = {
    "available_stock": "available_stock",
    "total_demand": "total_demand",
    "net_demand": "net_demand",
    "cases_needed": "cases_needed",
    "order_quantity_at_risk": "order_quantity",
}


@dataclass(frozen=True)
class Rule:
    """A check applied to each plan line. ``severity`` is null for lines that pass it."""

    type: str
    severity: Column
    metric: Column | None = None
    threshold: Column | float | None = None
    description: Column | str | None = None
    recommendation: str | None = None
    figures: tuple[str, ...] = ()


def demand_severity(demand: Column, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return CRITICAL or HIGH when daily demand exceeds the thresholds, otherwise null."""
    severity = F.when(demand > limits.critical_demand, "CRITICAL").otherwise("HIGH")
    return F.when(demand > limits.high_demand, severity)


@cache
def standard_rules(limits: Thresholds = DEFAULT_THRESHOLDS) -> tuple[Rule, ...]:
    """Return the five rules used in the daily report."""
    demand = F.col("total_demand")
    stock = F.col("available_stock")
    quantity = F.col("order_quantity")
    stock_ratio = F.when(demand > 0, stock / demand)
    gap_ratio = F.when(stock > 0, F.col("net_demand") / stock)

    def choose_by_stock_ratio(if_critical: str | float, if_low: str | float) -> Column:
        return F.when(stock_ratio < limits.critical_stock_ratio, if_critical).when(
            stock_ratio < limits.low_stock_ratio, if_low
        )

    threshold_label = choose_by_stock_ratio(
        f"critical < {limits.critical_stock_ratio:.0%}",
        f"low < {limits.low_stock_ratio:.0%}",
    )
    return (
        Rule(
            "HIGH_DEMAND",
            severity=demand_severity(demand, limits),
            metric=demand,
            threshold=limits.high_demand,
            description=concat_text(
                "Demand of ",
                demand,
                f" units exceeds threshold of {limits.high_demand}",
            ),
            recommendation="Check the sales behind the spike, then ask for an early delivery",
        ),
        Rule(
            "LOW_STOCK",
            severity=choose_by_stock_ratio("CRITICAL", "HIGH"),
            metric=stock_ratio,
            threshold=choose_by_stock_ratio(
                limits.critical_stock_ratio, limits.low_stock_ratio
            ),
            description=concat_text(
                "Stock at ",
                one_decimal(stock_ratio * 100),
                "% of demand (",
                threshold_label,
                ")",
            ),
            recommendation="Send this line first and see whether its buffer is large enough",
            figures=("available_stock", "total_demand"),
        ),
        Rule(
            "MISSING_SUPPLIER",
            severity=F.when(~has_supplier(), "HIGH"),
            description="No supplier assigned to this SKU",
            recommendation="Give the product a rule with a named supplier, or it won't be ordered",
            figures=("order_quantity_at_risk",),
        ),
        Rule(
            "HIGH_VALUE_ORDER",
            severity=F.when(quantity > limits.high_value_units, "MEDIUM"),
            metric=quantity,
            threshold=limits.high_value_units,
            description=concat_text("Order of ", quantity, " units is high-value"),
            recommendation="Ask whether this much can be shipped and received at once",
            figures=("cases_needed",),
        ),
        Rule(
            "DEMAND_STOCK_GAP",
            severity=F.when(gap_ratio > limits.gap_ratio, "MEDIUM"),
            metric=gap_ratio,
            threshold=limits.gap_ratio,
            description=concat_text(
                "Net demand is ", one_decimal(gap_ratio), "x available stock"
            ),
            recommendation="Hold more of this product, or have it delivered more often",
            figures=("net_demand", "available_stock"),
        ),
    )


def value_based_rules(
    limits: Thresholds = DEFAULT_THRESHOLDS,
    max_line_value: int = APPROVAL_VALUE,
    stock_multiple: int = 5,
) -> list[Rule]:
    """Return six rules, including a critical stock type and a ``price``-based high-value check."""
    demand = F.col("total_demand")
    stock = F.col("available_stock")
    is_critical_stock = (demand > 0) & is_below_fraction(
        stock, demand, limits.critical_stock_ratio
    )
    is_low_stock = (demand > 0) & is_below_fraction(
        stock, demand, limits.low_stock_ratio
    )
    is_high_value = F.col("order_quantity") * F.col("price") > max_line_value
    has_stock_gap = (demand > 0) & (
        demand > stock.cast("decimal(20,0)") * stock_multiple
    )
    return [
        Rule("CRITICAL_STOCK", F.when(is_critical_stock, "CRITICAL")),
        Rule("HIGH_DEMAND", F.when(demand > limits.high_demand, "HIGH")),
        Rule("LOW_STOCK", F.when(is_low_stock & ~is_critical_stock, "HIGH")),
        Rule("MISSING_SUPPLIER", F.when(~has_supplier(), "HIGH")),
        Rule("HIGH_VALUE_ORDER", F.when(is_high_value, "MEDIUM")),
        Rule("DEMAND_STOCK_GAP", F.when(has_stock_gap, "MEDIUM")),
    ]


def find_rule_violations(plan: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per plan line and violated rule, with ``rule_order`` and ``severity``."""
    severities = F.posexplode(F.array(*(rule.severity for rule in rules)))
    evaluated_df = plan.select("*", severities.alias("rule_order", "severity"))
    return evaluated_df.filter(F.col("severity").isNotNull())


def rank_exceptions(
    plan: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ``describe_exceptions`` rows with a ``position`` per day, most severe first."""
    rules = standard_rules(limits)
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    violations = find_rule_violations(plan, rules).withColumn("urgency", severity_rank)
    ranked_df = add_row_number(
        violations, ["business_date"], ["urgency", "rule_order", *plan_sort_keys()]
    )
    return ranked_df.select(*_description_columns(rules), "position")


def describe_exceptions(
    plan: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each exception with its metric, message, recommendation and type-specific metrics."""
    rules = standard_rules(limits)
    return find_rule_violations(plan, rules).select(*_description_columns(rules))


def assign_exception_ids(plan: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Assign each violation of ``rules`` a sequential ID within its day, in rule order."""
    violations = find_rule_violations(plan, rules).select(
        *PLAN_KEY, "rule_order", "severity"
    )
    date_str = format_compact_date(F.col("business_date"))
    serial = serial_number(F.col("position"))
    return add_row_number(
        violations, ["business_date"], ["rule_order", "sku", "rule_id"]
    ).select(
        *PLAN_KEY,
        _get_rule_attribute(rules, lambda rule: rule.type).alias("type"),
        "severity",
        concat_text("EXC-", date_str, "-", serial).alias("exception_id"),
    )


def with_exception_counts(
    plan: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` to each plan line: exception counts in total, by severity and type."""
    rules = standard_rules(limits)
    evaluated_df = plan.withColumns({f"_{rule.type}": rule.severity for rule in rules})
    severity_cols = [f"_{rule.type}" for rule in rules]

    def build_count_sql(columns: list[str], predicate: str) -> str:
        return " + ".join(f"int({column} {predicate})" for column in columns)

    counts = [
        build_count_sql(severity_cols, "IS NOT NULL"),
        *(build_count_sql(severity_cols, f"<=> '{name}'") for name in SEVERITIES),
        *(build_count_sql([column], "IS NOT NULL") for column in severity_cols),
    ]
    return evaluated_df.withColumns(dict(zip(COUNT_COLUMNS, map(F.expr, counts)))).drop(
        *severity_cols
    )


def summarise_exceptions(
    plan: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    dates: Sequence[dt.date] = (),
) -> DataFrame:
    """Return daily exception counts by severity and type, along with the plan totals.

    Any date in ``dates`` with no plan lines gets a row of zeros.
    """
    plan_with_counts = with_exception_counts(plan, limits)
    supplier_totals = plan_with_counts.groupBy("business_date", "supplier_name").agg(
        F.count("*").alias("total_skus_analyzed"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.sum("total_demand").alias("total_demand"),
        F.sum("order_quantity").alias("total_order_quantity"),
    )
    return (
        union_all([supplier_totals, create_dates_df(plan.sparkSession, dates)])
        .groupBy("business_date")
        .agg(
            *(total(name).alias(name) for name in supplier_totals.columns[2:]),
            F.count_if(has_supplier()).alias("unique_suppliers"),
        )
        .withColumn("has_critical", F.col("critical") > 0)
    )


def _get_rule_attribute(
    rules: Sequence[Rule], getter: Callable[[Rule], object]
) -> Column:
    """Look up an attribute of the violated rule for each ``find_rule_violations`` row."""
    rule_order = F.col("rule_order")
    return F.coalesce(
        *(F.when(rule_order == i, getter(rule)) for i, rule in enumerate(rules))
    )


def _description_columns(rules: Sequence[Rule]) -> list[Column | str]:
    def build_metric_column(name: str, source_col: str) -> Column:
        rule_indices = [i for i, rule in enumerate(rules) if name in rule.figures]
        return F.when(F.col("rule_order").isin(rule_indices), F.col(source_col)).alias(
            name
        )

    return [
        *PLAN_KEY,
        _get_rule_attribute(rules, lambda rule: rule.type).alias("type"),
        "severity",
        "product_name",
        "category",
        _get_rule_attribute(rules, lambda rule: rule.metric)
        .cast("double")
        .alias("metric_value"),
        _get_rule_attribute(rules, lambda rule: rule.threshold)
        .cast("double")
        .alias("threshold"),
        _get_rule_attribute(rules, lambda rule: rule.description).alias("description"),
        _get_rule_attribute(rules, lambda rule: rule.recommendation).alias(
            "recommendation"
        ),
        null_if_empty(F.col("supplier_name")).alias("supplier"),
        *(
            build_metric_column(name, source_col)
            for name, source_col in METRIC_COLUMNS.items()
        ),
    ]
