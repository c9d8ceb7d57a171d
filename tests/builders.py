"""Test data builders and fault injection helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.schemas import AUDIT_COLUMNS, LANDING_SCHEMAS, MEASURES

START = date(2024, 1, 1)
STORED_AT = datetime(2025, 1, 1, 3)

Record = dict[str, Any]


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``."""
    return START + timedelta(offset)


def table(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Record | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_series(
    spark: SparkSession, values: Sequence[float | None], name: str = "x"
) -> DataFrame:
    """Create a single time series of ``values`` on unevenly spaced dates."""
    rows = [
        (1, day(3 * index + index % 3), value) for index, value in enumerate(values)
    ]
    return table(spark, f"series_id long, obs_date date, {name} double", rows[::-1])


def column(
    df: DataFrame, name: str, order_by: str | Sequence[str] = "obs_date"
) -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [
        row[0]
        for row in df.orderBy(order_by if isinstance(order_by, str) else list(order_by))
        .select(name)
        .collect()
    ]


def make_panel_row(
    series_id: int, obs_date: date, usd_krw: float | None = 1300.0, **fields: Any
) -> Record:
    """Create a panel row with audit columns. Measures other than ``usd_krw`` default to 1."""
    defaults = dict.fromkeys(MEASURES, 1.0) | dict.fromkeys(AUDIT_COLUMNS, STORED_AT)
    return defaults | {
        "series_id": series_id,
        "obs_date": obs_date,
        "usd_krw": usd_krw,
        **fields,
    }


def write_landing_tables(folder: Path, **tables: Sequence[Record]) -> str:
    """Append one Parquet file to each named table in a landing folder, and return the folder's path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(LANDING_SCHEMAS[name])
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4()}.parquet")
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash on the ``call``-th call to ``owner.name``, and assert that the block fails with it."""
    original, calls = getattr(owner, name), []

    def crash_on_nth_call(*args: Any, **kwargs: Any) -> Any:
        calls.append(None)
        if len(calls) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, crash_on_nth_call)
        yield
