"""Incrementally refresh a derived table from its source table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.session import checkpoint
from ratewright.sources.tables import ParquetTable


def refresh_groups(
    source: ParquetTable,
    transform: Callable[[DataFrame], DataFrame],
    target: ParquetTable,
    affected_keys: DataFrame,
) -> None:
    """Recompute the affected groups of ``target`` from ``source``, leaving other groups unchanged.

    The columns of ``affected_keys`` form the group key, and ``transform`` must process each group independently.
    """
    groups = checkpoint(affected_keys.distinct())
    target.replace_groups(groups, transform(source.read_groups(groups)))
