"""Streaming jobs that keep the panel and its features up to date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from ratewright.operators import upsert
from ratewright.operators.observations import (
    feed_observations,
    filter_available_as_of,
    newest_side_by_side,
    extract_revision_values,
)
from ratewright.operators.panel import HISTORY, integrate
from ratewright.plans.collection import utc_now
from ratewright.plans.features import refresh_features
from ratewright.schemas import (
    COLLECTED_MEASURES,
    MEASURES_SCHEMA,
    PANEL_KEY,
    TARGET,
    extend_schema,
    make_schema,
)
from ratewright.session import checkpoint, estimate_num_partitions
from ratewright.sources.landing import Feed
from ratewright.sources.store import Store
from ratewright.streaming.runner import for_each_batch, upsert_latest

_REVISION_SCHEMA = make_schema(
    fetched_at=TimestampNTZType(), arrival_id=LongType(), value=DoubleType()
)
REVISIONS_SCHEMA = make_schema(
    series_id=LongType(),
    obs_date=DateType(),
    **dict.fromkeys(COLLECTED_MEASURES, _REVISION_SCHEMA),
)

_VERSION_COLUMNS = ("staged_at", "last_batch_id")
VERSIONED_PANEL_SCHEMA = extend_schema(
    MEASURES_SCHEMA, last_batch_id=LongType(), staged_at=TimestampNTZType()
)


def refresh_from_feed(
    feed: Feed, store: Store, today: date, clock: Callable[[], datetime] = utc_now
) -> None:
    """Incrementally update the panel and features to match a batch load run on ``today``.

    Instruments for the same day can arrive in different batches, and a late value corrects days that
    were filled without it. The job therefore stores each day's latest observations in ``revisions``
    and rebuilds the affected series from that table. Today's prices are also held there and enter the
    panel on a later day, even if no new file has landed. The panel starts fifteen years before the
    job's first run.
    """
    revisions = store.table_by_year("revisions", REVISIONS_SCHEMA, PANEL_KEY).open()
    panel = store.panel.open()
    started_dir, finished_dir = (
        store.root / "feed_days" / name for name in ("started", "finished")
    )
    (started_dir / today.isoformat()).touch()
    first_run_date = date.fromisoformat(started_dir.names()[0])
    last_build_date = max(
        map(date.fromisoformat, finished_dir.names()), default=first_run_date
    )

    def merge_latest_revisions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        latest_exprs = [F.max(name).alias(name) for name in COLLECTED_MEASURES]
        return existing_df.unionByName(new_df).groupBy(*PANEL_KEY).agg(*latest_exprs)

    def rebuild_series(revisions_df: DataFrame) -> None:
        affected_series_df = checkpoint(revisions_df.select("series_id").distinct())
        daily_df = extract_revision_values(
            revisions.read_groups(affected_series_df), feed.catalogue
        )
        panel_df = integrate(
            filter_available_as_of(
                daily_df, feed.catalogue, first_run_date - HISTORY, today
            )
        )
        panel.merge(
            upsert.to_timestamped_writes(panel_df, clock()), upsert.apply_writes
        )
        refresh_features(store, affected_series_df)

    def process_batch(batch_df: DataFrame) -> None:
        revisions_df = checkpoint(newest_side_by_side(batch_df, feed.catalogue))
        revisions.merge(revisions_df, merge_latest_revisions)
        rebuild_series(revisions_df)

    if last_build_date < today:
        pending_df = revisions.read(range(last_build_date.year, today.year + 1))
        rebuild_series(
            pending_df.filter(col("obs_date").between(last_build_date, today))
        )
    for_each_batch(feed_observations(feed), store, "panel_from_feed", process_batch)
    (finished_dir / today.isoformat()).touch()


def refresh_from_panel_rows(stream_df: DataFrame, store: Store) -> None:
    """Upsert prebuilt panel rows as they arrive, and refresh the features of the affected series."""
    panel = store.panel.open()

    def process_batch(batch_df: DataFrame) -> None:
        upsert_latest(
            panel, batch_df, ["updated_at"], estimate_num_partitions(batch_df)
        )
        refresh_features(store, batch_df)

    for_each_batch(stream_df, store, "features_from_panel", process_batch)


def apply_staged_rows(
    staged_df: DataFrame, initial_df: DataFrame, store: Store
) -> DataFrame:
    """Upsert staged rows into ``versioned_panel``, seeded from ``initial_df``, and return that table.

    Each row stores the version of the staged row that wrote it, so a late-arriving older row cannot
    overwrite it. Rows without a target go to ``rejected_rows``.
    """
    unversioned_df = initial_df.withColumns(dict.fromkeys(_VERSION_COLUMNS, lit(None)))
    panel = store.table_by_year(
        "versioned_panel", VERSIONED_PANEL_SCHEMA, PANEL_KEY, required=(TARGET,)
    ).open(unversioned_df)
    rejected_table = store.rejected_rows.open()

    def process_batch(batch_df: DataFrame) -> None:
        accepted_df, rejected_df = upsert.split_rejected(batch_df)
        rejected_table.insert_missing(rejected_df)
        upsert_latest(
            panel,
            accepted_df.withColumnRenamed("batch_id", "last_batch_id"),
            _VERSION_COLUMNS,
        )

    for_each_batch(staged_df, store, "staged_rows", process_batch)
    return panel.read()
