"""Spark session setup, with helpers for checkpointing intermediate results and sizing partitions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

# Upper bound on the average number of values (rows times columns) per sort task. Configurable per session.
VALUES_PER_TASK_CONF_KEY = "spark.ratewright.valuesPerTask"
DEFAULT_VALUES_PER_TASK = 2_500_000

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than Spark's fallback to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every window frame generates classes, and the feature plan alone overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Overlapping windows repeat values at distances beyond Snappy's compression window.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("ratewright").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave it unset; it then uses a folder in its own warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ratewright-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]]
) -> None:
    """Run independent jobs or file operations concurrently, as each alone leaves cores or connections idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for compute-intensive work, such as training.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such work into very few
    tasks. Using more tasks than usual also reduces the impact of stragglers.
    """
    return 2 * get_shuffle_partitions(spark)


def estimate_num_partitions(df: DataFrame, row_count: int | None = None) -> int | None:
    """Return a partition count for ``df`` that bounds the values per task, or None if one partition is enough.

    Triggers a count unless ``row_count`` is given. AQE sizes partitions by compressed bytes and never
    splits them for window operations, where each sort buffers the partition's rows again. The result
    is a power of two, so that partitions align with the buckets of a stored table.
    """
    spark = df.sparkSession
    num_values = (df.count() if row_count is None else row_count) * len(df.columns)
    min_partitions = math.ceil(
        num_values
        / int(spark.conf.get(VALUES_PER_TASK_CONF_KEY, str(DEFAULT_VALUES_PER_TASK)))
    )
    if min_partitions <= 1:
        return None
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return 1 << (max(min_partitions, parallelism) - 1).bit_length()


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys``. Spark chooses the partition count if ``num_partitions`` is None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
