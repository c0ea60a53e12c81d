"""Column expressions that build the array of validation findings stored in each file's row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINDINGS_SCHEMA = (
    "array<struct<record_index: int, item_index: int, rule: string, field: string>>"
)


def make_finding(
    rule: str,
    record_index: Column | None = None,
    item_index: Column | None = None,
    field: Column | str | None = None,
) -> Column:
    """Build a struct describing a rule violation and its location in the file."""
    return F.struct(
        F.lit(record_index).cast("int").alias("record_index"),
        F.lit(item_index).cast("int").alias("item_index"),
        F.lit(rule).alias("rule"),
        F.lit(field).cast("string").alias("field"),
    )


def non_null_findings(*findings: Column) -> Column:
    """Combine findings into an array, dropping nulls."""
    return F.filter(F.array(*findings), lambda finding: finding.isNotNull())


def empty_findings() -> Column:
    return F.array().cast(FINDINGS_SCHEMA)
