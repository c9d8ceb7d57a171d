"""Export formats for users and external systems: the panel as CSV and run documents as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, transform

from ratewright.functions.numeric import finite_or
from ratewright.schemas import MEASURES_SCHEMA, RUNS_SCHEMA, make_schema
from ratewright.sources.folders import Folder
from ratewright.sources.instruments import Catalogue
from ratewright.sources.landing import READ_OPTIONS


def write_display_panel(panel: DataFrame, catalogue: Catalogue, folder: Folder) -> None:
    """Write the measures as CSV with display names as headers, overwriting any previous export."""
    display_df = panel.select(*MEASURES_SCHEMA.names).toDF(*_display_header(catalogue))
    folder.overwrite(display_df, "csv", header="true")


def read_display_panel(catalogue: Catalogue, folder: Folder) -> DataFrame:
    """Read a panel CSV export and restore the storage column names. A mismatched header fails the read."""
    schema = make_schema(
        **{
            name: field.dataType
            for name, field in zip(_display_header(catalogue), MEASURES_SCHEMA)
        }
    )
    return (
        folder.spark.read.schema(schema)
        .options(**READ_OPTIONS["csv"])
        .csv(folder.path)
        .toDF(*MEASURES_SCHEMA.names)
    )


def write_run_documents(runs: DataFrame, folder: Folder) -> None:
    """Write one strict JSON document per line, overwriting any previous export.

    JSON has no NaN or infinity, so those become null. Runs without a separate validation set omit
    ``val_data_count``; each write uses a single schema, so those runs are appended separately.
    """
    sanitized_df = runs.withColumns(
        {name: finite_or(col(name)) for name in ("rmse", "r2_score")}
        | {
            name: transform(name, lambda rate: finite_or(rate))
            for name in ("predicted_rates", "actual_rates")
        }
    )
    folder.overwrite(
        sanitized_df.filter(isnotnull("val_data_count")),
        "json",
        ignoreNullFields="false",
    )
    no_val_count_df = sanitized_df.filter(isnull("val_data_count")).drop(
        "val_data_count"
    )
    no_val_count_df.write.json(folder.path, mode="append", ignoreNullFields=False)


def read_run_documents(folder: Folder) -> DataFrame:
    """Read run documents, treating missing fields as null."""
    return (
        folder.spark.read.schema(RUNS_SCHEMA)
        .options(**READ_OPTIONS["json"])
        .json(folder.path)
    )


def _display_header(catalogue: Catalogue) -> list[str]:
    display_names = catalogue.display_names()
    return [display_names.get(name, name) for name in MEASURES_SCHEMA.names]
