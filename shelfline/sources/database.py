"""Read master data from a relational database over JDBC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.schemas import TABLE_SCHEMAS

SETTING_PREFIX = "spark.shelfline.database."


@dataclass(frozen=True)
class Database:
    """Options for Spark's JDBC source, such as ``url``, ``user`` and ``password``.

    An option named ``<table>.<option>`` applies to one table, so a large one can be read in
    parallel with ``replenishment_rules.partitionColumn`` and its bounds.
    """

    options: dict[str, str]

    @classmethod
    def configured_in(cls, spark: SparkSession) -> "Database | None":
        """Build an instance from ``spark.shelfline.database.*``; return None if no URL is set."""
        if not spark.conf.get(f"{SETTING_PREFIX}url", None):
            return None
        settings = spark.conf.getAll.items()
        db_settings = [
            (key, value) for key, value in settings if key.startswith(SETTING_PREFIX)
        ]
        return cls(
            {key.removeprefix(SETTING_PREFIX): value for key, value in db_settings}
        )

    def __repr__(self) -> str:
        """Show only the option names, as the values may contain a password."""
        return f"Database({', '.join(sorted(self.options))})"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a master data table and cast it to its schema in ``TABLE_SCHEMAS``."""
        options = {"dbtable": table, "fetchsize": "10000"}
        for scope in ("", table):
            for key, value in self.options.items():
                if key.rpartition(".")[0] == scope:
                    options[key.rpartition(".")[2]] = value
        df = spark.read.format("jdbc").options(**options).load()
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )
