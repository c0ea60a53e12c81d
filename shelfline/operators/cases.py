"""Group occurrences of the same exception on consecutive run days into cases.

Each window partition and group has at most one row per run day, so no SKU can cause data skew.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import concat_text
from shelfline.operators.exceptions import SEVERITIES

CASE_KEY = ("sku", "rule_id", "type")


def _severity_rank(severity_col: str) -> Column:
    return F.array_position(F.lit(list(SEVERITIES)), F.col(severity_col))


def follow_cases(
    exceptions: DataFrame,
    run_days: Sequence[dt.date],
    previous_cases: DataFrame,
    resume_on: dt.date | None,
) -> DataFrame:
    """Group the ``exceptions`` reported on ``run_days`` into cases. ``run_days`` must be sorted.

    Days without a run are not counted and do not resolve a case. If ``resume_on`` is set,
    exceptions are only needed from that run day onwards, and earlier history comes from
    ``previous_cases``, the cases still unresolved by then. Otherwise ``previous_cases`` is ignored.
    """
    calendar = F.lit(list(run_days)).cast("array<date>")
    day = F.col("business_date")
    resume_date = F.lit(resume_on).cast("date")
    # A struct join key is null-safe, so rows with a null rule_id still match.
    key = F.struct(*CASE_KEY).alias("key")
    previous_state = previous_cases.filter(F.col("opened_on") <= resume_date).select(
        key,
        F.struct(
            "opened_on",
            "first_severity",
            F.when(F.col("escalated_on") <= resume_date, F.col("escalated_on")).alias(
                "escalated_on"
            ),
        ).alias("past"),
    )
    occurrence_number = F.row_number().over(Window.partitionBy("key").orderBy(day))
    first_severity = F.first(F.coalesce("past.first_severity", "severity"))
    is_escalated = _severity_rank("severity") < _severity_rank("first_severity")
    cases = (
        exceptions.select(key, day, "severity")
        .join(previous_state, "key", "left")
        .withColumn("past", F.when(day == resume_date, F.col("past")))
        # Gaps and islands: run day index minus occurrence number is constant within a case.
        .withColumn("case", F.array_position(calendar, day) - occurrence_number)
        .withColumn(
            "first_severity",
            first_severity.over(Window.partitionBy("key", "case").orderBy(day)),
        )
        .groupBy("key", "case", "first_severity")
        .agg(
            F.min(F.coalesce("past.opened_on", day)).alias("opened_on"),
            F.max(day).alias("last_seen"),
            F.max_by("severity", day).alias("last_severity"),
            F.min(F.coalesce("past.escalated_on", F.when(is_escalated, day))).alias(
                "escalated_on"
            ),
        )
    )
    first_pos, last_pos = (
        F.array_position(calendar, F.col(name)) for name in ("opened_on", "last_seen")
    )
    resolved_on = F.get(calendar, last_pos.cast("int"))
    return cases.select(
        "key.*",
        "opened_on",
        "last_seen",
        (last_pos - first_pos + 1).cast("int").alias("days_reported"),
        resolved_on.alias("resolved_on"),
        F.when(resolved_on.isNull(), "OPEN").otherwise("RESOLVED").alias("status"),
        "first_severity",
        "last_severity",
        "escalated_on",
        concat_text("exception_report_", F.col("last_seen"), ".json").alias(
            "last_report"
        ),
    )
