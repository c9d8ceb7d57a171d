"""Helpers for running a streaming query over all available input, checkpointed in the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratewright.operators.upsert import keep_latest_by_key
from ratewright.session import repartition_by_keys
from ratewright.sources.store import Store
from ratewright.sources.tables import ParquetTable


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    handler: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch since the last checkpoint of ``job_name``, and block until done.

    Delivery is at-least-once: after an interruption, ``handler`` may receive its last batch again.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: handler(batch_df))
        .option("checkpointLocation", (store.root / "checkpoints" / job_name).path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_latest(
    table: ParquetTable,
    batch_df: DataFrame,
    version_columns: Sequence[str],
    num_partitions: int | None = None,
) -> None:
    """Upsert ``batch_df`` into ``table``, keeping the latest row per key according to ``version_columns``.

    A batch with few rows per key is not reduced before the shuffle, so set ``num_partitions`` if it is large.
    """

    def merge_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        df = existing_df.unionByName(new_df)
        return keep_latest_by_key(
            (
                repartition_by_keys(df, table.key, num_partitions)
                if num_partitions
                else df
            ),
            table.key,
            version_columns,
        )

    table.merge(batch_df, merge_latest)
