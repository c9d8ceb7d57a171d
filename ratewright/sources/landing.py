"""Batch and streaming readers for landing zone files, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratewright.schemas import LANDING_SCHEMAS
from ratewright.sources.folders import Folder
from ratewright.sources.instruments import Catalogue

# Fail on unreadable files or malformed records regardless of session settings. Otherwise a partial
# feed would be gap-filled and stored as if it were complete.
_STRICT_FILE_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
READ_OPTIONS = {
    "parquet": _STRICT_FILE_OPTIONS,
    "json": {**_STRICT_FILE_OPTIONS, "mode": "FAILFAST"},
    "csv": {
        **_STRICT_FILE_OPTIONS,
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
    },
}


@dataclass(frozen=True)
class Feed:
    """Raw market quotes and interest rate readings, with their instrument catalogue."""

    quotes: DataFrame
    readings: DataFrame
    catalogue: Catalogue


@dataclass(frozen=True)
class Landing:
    """An input directory in which each table is a file or subdirectory named ``<table>.<format>``."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in READ_OPTIONS:
            raise ValueError(
                f"Unknown format {self.file_format!r}; choose one of {sorted(READ_OPTIONS)}"
            )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the landing zone."""
        return self._location(table).exists()

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        reader = self.spark.read.format(self.file_format).schema(LANDING_SCHEMAS[table])
        return reader.options(**READ_OPTIONS[self.file_format]).load(
            self._location(table).path
        )

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream, optionally limiting the number of files per micro-batch."""
        location = self._location(table)
        reader = self.spark.readStream.format(self.file_format).schema(
            LANDING_SCHEMAS[table]
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source requires a directory or a glob, so convert a single file's path to a glob.
        path = (
            f"{location.path[:-1]}[{location.path[-1]}]"
            if location.is_file()
            else location.path
        )
        return reader.options(**READ_OPTIONS[self.file_format]).load(path)

    def catalogue(self) -> Catalogue:
        """Load the instrument catalogue."""
        return Catalogue.from_table(self.read("instruments"))

    def feed(self) -> Feed:
        """Read the quotes and rates as batch DataFrames."""
        return Feed(
            self.read("market_quotes"), self.read("rate_readings"), self.catalogue()
        )

    def feed_stream(self, max_files_per_trigger: int | None = None) -> Feed:
        """Read the quotes and rates as streaming DataFrames."""
        quotes, readings = (
            self.stream(table, max_files_per_trigger)
            for table in ("market_quotes", "rate_readings")
        )
        return Feed(quotes, readings, self.catalogue())

    def _location(self, table: str) -> Folder:
        return Folder(self.spark, str(self.path)) / f"{table}.{self.file_format}"
