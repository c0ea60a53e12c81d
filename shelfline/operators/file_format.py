"""Common interface for parsing and validating the raw files of any feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfline.operators.frames import with_column_computed_once


@dataclass(frozen=True)
class FileFormat:
    """Column expressions over a file's ``content``. Spark evaluates only those used downstream.

    Attributes:
        steps: Ordered intermediate columns that later steps and the results depend on.
        readable: Whether the file has the structure needed to load it. A readable file can still
            have findings, as individual values may be null.
        record_count: Number of orders or stock records validated.
        findings: Every rule violation, with its location in the file.
        records: The typed orders or stock records, in the history table's schema.
        quantities: The ``sku`` and ``quantity`` of each order line or stock record, for planning.
    """

    steps: dict[str, Column]
    readable: Column
    record_count: Column
    findings: Column
    records: Column
    quantities: Column

    def inspect(self, files: DataFrame) -> DataFrame:
        """Add the five result columns to each file."""
        for name, step in self.steps.items():
            files = with_column_computed_once(files, name, step)
        result_cols = {
            name: expr for name, expr in vars(self).items() if name != "steps"
        }
        return files.withColumns(result_cols).drop(*self.steps)
