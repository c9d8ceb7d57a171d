"""Read and write SQL database tables over JDBC. The JDBC driver JAR must be on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratewright.functions.numeric import finite_or
from ratewright.schemas import MEASURES, PANEL_SCHEMA


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed through a JDBC ``url``. ``options`` holds extra JDBC options, such as credentials."""

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, date_column: str, start: date, end: date
    ) -> DataFrame:
        """Read all rows in parallel. ``start`` and ``end`` only set the partition bounds; they do not filter rows."""
        bounds = {
            "partitionColumn": date_column,
            "lowerBound": start.isoformat(),
            "upperBound": end.isoformat(),
        }
        return (
            spark.read.format("jdbc")
            .options(**self._connection(), **bounds, preferTimestampNTZ="true")
            .load()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, including its schema."""
        df.write.format("jdbc").options(**self._connection()).mode("overwrite").save()

    def _connection(self) -> dict[str, str]:
        return {
            **self.options,
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": str(self.connections),
        }


def as_panel(df: DataFrame, series_id: int, date_column: str = "date") -> DataFrame:
    """Conform a single-series table to the panel schema. It must already have the measure and audit columns."""
    keyed_df = df.withColumn("series_id", lit(series_id)).withColumnRenamed(
        date_column, "obs_date"
    )
    typed_df = keyed_df.select(
        *(col(column.name).cast(column.dataType) for column in PANEL_SCHEMA)
    )
    return typed_df.withColumns({name: finite_or(col(name)) for name in MEASURES})
