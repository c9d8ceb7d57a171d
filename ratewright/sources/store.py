"""Storage locations and definitions of the tables that jobs maintain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.schemas import (
    FEATURES_SCHEMA,
    HORIZON_ROWS,
    PANEL_SCHEMA,
    PANEL_KEY,
    RUN_KEY,
    RUNS_SCHEMA,
    STAGING_SCHEMA,
    TARGET,
)
from ratewright.session import run_concurrently
from ratewright.sources.folders import Folder
from ratewright.sources.layouts import BucketLayout, PartitionLayout, YearLayout
from ratewright.sources.tables import ROWS_PER_FILE, ParquetTable

DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Store:
    """A folder of tables. Tables bucketed by series or run have ``buckets`` partitions, fixed at creation.

    ``rows_per_file`` limits how much data is rewritten to update a single row.
    """

    root: Folder
    buckets: int = DEFAULT_BUCKETS
    rows_per_file: int = ROWS_PER_FILE

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> Store:
        """Return the store rooted at ``path``."""
        return cls(Folder(spark, str(path)), buckets)

    def below(self, *names: str) -> Store:
        """Return a store rooted at a subfolder of this one."""
        return replace(self, root=self.root / "/".join(names))

    @property
    def panel(self) -> ParquetTable:
        """The daily panel of measures."""
        return self.table_by_year("panel", PANEL_SCHEMA, PANEL_KEY, required=(TARGET,))

    @property
    def features(self) -> ParquetTable:
        """The panel with indicators and labels."""
        return self.features_for(HORIZON_ROWS)

    def features_for(self, horizon: int) -> ParquetTable:
        """Return the feature table whose label looks ``horizon`` rows ahead."""
        name = "features" if horizon == HORIZON_ROWS else f"features_{horizon}_ahead"
        return self.table(
            name,
            FEATURES_SCHEMA,
            PANEL_KEY,
            BucketLayout("series_id", self.buckets, is_gathered=True),
        )

    @property
    def runs(self) -> ParquetTable:
        """The history of published run documents."""
        return self.table_by_run("runs", RUNS_SCHEMA)

    @property
    def rejected_rows(self) -> ParquetTable:
        """The staged rows that were rejected for a missing target value."""
        return self.table_by_year(
            "rejected_rows", STAGING_SCHEMA, (*PANEL_KEY, "batch_id")
        )

    def save_all(self, results: Mapping[str, DataFrame]) -> None:
        """Overwrite each named folder with its DataFrame. Writes run concurrently, as small ones leave cores idle."""
        run_concurrently(
            self.root.spark,
            (partial((self.root / name).save, df) for name, df in results.items()),
        )

    def table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        layout: PartitionLayout,
        required: tuple[str, ...] = (),
    ) -> ParquetTable:
        """Return a table in this store."""
        return ParquetTable(
            self.root / name, schema, key, layout, required, self.rows_per_file
        )

    def table_by_year(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        required: tuple[str, ...] = (),
    ) -> ParquetTable:
        """Return a table partitioned by year. Its key must include ``obs_date``."""
        return self.table(name, schema, key, YearLayout(), required)

    def table_by_series(
        self, name: str, schema: StructType, key: tuple[str, ...]
    ) -> ParquetTable:
        """Return a table bucketed by series. Its key must include ``series_id``."""
        return self.table(name, schema, key, BucketLayout("series_id", self.buckets))

    def table_by_run(
        self, name: str, schema: StructType, key: tuple[str, ...] = RUN_KEY
    ) -> ParquetTable:
        """Return a table bucketed by run. Its key must include ``run_id``."""
        return self.table(name, schema, key, BucketLayout("run_id", self.buckets))
