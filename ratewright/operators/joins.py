"""Joins that handle data skew, where one series has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
)

from ratewright.operators.fills import forward_fill_in_blocks
from ratewright.operators.timeline import OrderedWindow
from ratewright.session import repartition_by_keys, estimate_num_partitions

# Maximum number of distinct ids to push down as an IN filter.
_MAX_LISTED_IDS = 500
# Maximum number of group keys to broadcast.
_MAX_BROADCAST_GROUPS = 500_000


def filter_to_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``groups`` on all columns of ``groups``, which is evaluated several times.

    Each key column's min/max range, plus an IN filter on the first if its cardinality is low, is
    pushed down so that the scan can skip files and row groups using their statistics.
    """
    id_col, *_ = join_keys = groups.columns
    min_max_exprs = (struct(F.min(name), F.max(name)) for name in join_keys)
    num_groups, num_ids, *bounds = groups.agg(
        count("*"), approx_count_distinct(id_col), *min_max_exprs
    ).first()
    for name, (min_value, max_value) in zip(join_keys, bounds):
        rows = rows.filter(col(name).between(lit(min_value), lit(max_value)))
    if num_ids <= _MAX_LISTED_IDS:
        rows = rows.filter(col(id_col).isin(groups.agg(collect_set(id_col)).first()[0]))
    return _filter_by_join(rows, groups, num_groups, "left_semi")


def exclude_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``groups``, returning the complement of :func:`filter_to_groups`."""
    return _filter_by_join(rows, groups, groups.count(), "left_anti")


def join_per_series(
    rows: DataFrame, per_series: DataFrame, spread_by: str, salts: int = 16
) -> DataFrame:
    """Left-join ``rows`` to a table with one row per series, using a salted join key.

    ``per_series`` grows with the data, so the decision to broadcast is left to Spark. In a shuffle
    join, a salt hashed from ``spread_by`` spreads each series over ``salts`` partitions. Salting also
    puts a shuffle directly under both sides of the join, which AQE needs to split skewed partitions.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(salts)))
    replicated_df = per_series.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted_df.join(replicated_df, ["series_id", "_salt"], "left").drop("_salt")


def join_as_of(
    events: DataFrame, versions: DataFrame, time: str, event_id: str, version_id: str
) -> DataFrame:
    """As-of join each event to the latest version of its series at or before the event's ``time``.

    Ties are broken by the highest ``version_id``, and unmatched events get nulls. The tables are
    unioned, sorted and forward-filled, which avoids a range join, so either side may be large.
    Duplicate versions do not multiply the output rows.
    """
    payload_cols = [
        name for name in versions.columns if name not in ("series_id", time)
    ]
    tagged_versions = versions.filter(isnotnull(time)).select(
        "series_id",
        time,
        lit(False).alias("_is_event"),
        col(version_id).alias("_id"),
        struct(*payload_cols).alias("_version"),
    )
    tagged_events = events.withColumns({"_is_event": lit(True), "_id": col(event_id)})
    combined_df = tagged_events.unionByName(tagged_versions, allowMissingColumns=True)
    filled_df = forward_fill_in_blocks(
        combined_df,
        OrderedWindow(("series_id",), (time, "_is_event", "_id")),
        "_version",
    )
    return filled_df.filter("_is_event").select(*events.columns, "_version.*")


def _filter_by_join(
    rows: DataFrame, groups: DataFrame, num_groups: int, how: str
) -> DataFrame:
    """Filter with a join, broadcasting ``groups`` if small and otherwise repartitioning to bound task size."""
    if num_groups <= _MAX_BROADCAST_GROUPS:
        groups = broadcast(groups)
    else:
        rows = repartition_by_keys(rows, groups.columns, estimate_num_partitions(rows))
    return rows.join(groups, groups.columns, how).select(*rows.columns)
