"""Keyed, partitioned Parquet tables with crash-safe writes.

A table is plain Parquet that any engine can read. Parquet has no constraints or transactions, so each
commit is validated, written once to a hidden staging folder inside the table, marked ready and then
published by renaming. :meth:`ParquetTable.open` completes an interrupted commit. A table supports
only one writer at a time.

Data files are never deleted. Superseded files are moved to the hidden ``_retired`` folder, where the
table's owner can restore or expire them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count_if,
    every,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegerType, StringType, StructType

from ratewright.operators.joins import exclude_groups, filter_to_groups
from ratewright.schemas import extend_schema
from ratewright.session import (
    checkpoint,
    repartition_by_keys,
    run_concurrently,
    estimate_num_partitions,
)
from ratewright.sources.folders import Folder, ScratchFolder, empty_dataframe
from ratewright.sources.layouts import PartitionLayout

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
RETIRED_DIR = "_retired"

# Names used in a table's staging folders.
_STAGE_PREFIX = "_staged-"
_ROWS = "rows"
_RETIRES = "retires"
_READY = "ready"
_PUBLISHED = "published"
_FILE_COLUMN = "_file"


class ConstraintError(ValueError):
    """Raised when rows have duplicate keys or nulls in key or required columns."""


class IncompleteCommitError(RuntimeError):
    """Raised when reading a table that has a partially published commit."""


@dataclass(frozen=True)
class ParquetTable:
    """A table of ``schema`` with a unique ``key`` and not-null constraints on ``key`` and ``required``."""

    folder: Folder
    schema: StructType
    key: tuple[str, ...]
    layout: PartitionLayout
    required: tuple[str, ...] = ()
    rows_per_file: int = ROWS_PER_FILE

    def open(self, initial_df: DataFrame | None = None) -> ParquetTable:
        """Prepare for writing: complete interrupted commits, and seed a missing table with ``initial_df``."""
        for staging_dir in self._unfinished():
            self._publish(staging_dir)
            log.warning(
                "Finished an interrupted change; %s is no longer needed",
                staging_dir.path,
            )
        if initial_df is not None and not self.partitions():
            self.append(initial_df)
        return self

    def partitions(self) -> list[int]:
        """Return the existing partition values in ascending order."""
        partition_specs = [
            name.split("=") for name in self.folder.names() if "=" in name
        ]
        if any(column != self.layout.column for column, _ in partition_specs):
            raise ValueError(
                f"{self.folder.path} is not partitioned by {self.layout.column}"
            )
        return sorted(int(value) for _, value in partition_specs)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``. A missing table reads as empty."""
        return self._scan(partitions).drop(_FILE_COLUMN)

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Read the rows that match ``groups_df`` on all of its columns. ``groups_df`` is evaluated several times."""
        return self._scan_matching(groups_df, groups_df.columns).drop(_FILE_COLUMN)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table, regardless of its previous schema, and return the new row count."""
        folders = (f"{self.layout.column}={value}" for value in self.partitions())
        return self._commit(
            df,
            [
                f"{name}/{file}"
                for name in folders
                for file in (self.folder / name).names()
            ],
        )

    def append(self, df: DataFrame) -> int:
        """Append rows whose keys are known to be new, and return their count. No existing file is rewritten."""
        return self._commit(df, retires=[])

    def insert_missing(self, df: DataFrame) -> int:
        """Insert the rows whose keys are not in the table yet, and return their count."""
        if self.partitions():
            df = checkpoint(df.select(*self.schema.names))
            df = df.join(self._scan_matching(df, self.key), list(self.key), "left_anti")
        return self.append(df)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        on: Sequence[str] = (),
    ) -> None:
        """Replace the rows that match ``batch_df`` with ``merge_fn(matched rows, batch_df)``.

        Rows are matched on the ``on`` columns, which default to the table's key. New keys are appended,
        and only files that contain an updated or deleted row are rewritten.
        """
        if not self.partitions():
            self.append(merge_fn(self.read(), batch_df))
            return
        batch_df = checkpoint(batch_df)
        matched_df = checkpoint(self._scan_matching(batch_df, on or self.key))
        merged_df = checkpoint(
            merge_fn(matched_df.drop(_FILE_COLUMN), batch_df)
            .select(*self.schema.names)
            .to(self.schema)
        )
        self._check(merged_df)

        def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
            left, right = (
                side.withColumn("_row", struct(*self.schema.names))
                for side in (df, other_df)
            )
            return left.join(right, [*self.key, "_row"], "left_anti").drop("_row")

        stale_files = [
            file
            for (file,) in subtract_rows(matched_df, merged_df)
            .select(_FILE_COLUMN)
            .distinct()
            .collect()
        ]
        is_rewritten = col(_FILE_COLUMN).isin(stale_files)
        unmatched_df = self._scan_files(stale_files).join(
            matched_df, list(self.key), "left_anti"
        )
        self._commit(
            subtract_rows(merged_df, matched_df.filter(~is_rewritten)).unionByName(
                unmatched_df
            ),
            stale_files,
            is_checked=True,
        )

    def replace_groups(self, groups_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows that :meth:`read_groups` returns for ``groups_df`` with ``df``.

        All rows of ``df`` must belong to those groups. As in :meth:`merge`, only files that contain an
        updated or deleted row are rewritten. The groups can cover most of the table, so those files are
        found by comparing keys and row hashes, which avoids shuffling full rows.
        """
        if not self.partitions():
            self.append(df)
            return
        key = list(self.key)
        df = checkpoint(df.select(*self.schema.names).to(self.schema))
        row_count = self._check(df)
        # Partitions sized for the full new rows also fit the keys and hashes of the rows being replaced.
        num_partitions = estimate_num_partitions(df, row_count)
        existing_df = self._scan_matching(groups_df, groups_df.columns).select(
            *key, self._digest().alias("_stored"), _FILE_COLUMN
        )
        file_stats = (
            repartition_by_keys(existing_df, key, num_partitions)
            .join(df.select(*key, self._digest().alias("_new")), key, "left")
            .groupBy(_FILE_COLUMN)
            .agg(every(col("_stored").eqNullSafe(col("_new"))), F.count("*"))
            .collect()
        )
        stale_files = [file for file, is_current, _ in file_stats if not is_current]
        unchanged_count = sum(
            count for _, is_current, count in file_stats if is_current
        )
        if unchanged_count:
            unchanged_df = existing_df.filter(~col(_FILE_COLUMN).isin(stale_files))
            df = repartition_by_keys(df, key, num_partitions).join(
                unchanged_df, key, "left_anti"
            )
            df = repartition_by_keys(
                df,
                groups_df.columns,
                estimate_num_partitions(df, row_count - unchanged_count),
            )
        self._commit(
            df.unionByName(exclude_groups(self._scan_files(stale_files), groups_df)),
            stale_files,
            is_checked=True,
        )

    def register(self, database: str, name: str) -> None:
        """Register the table in the catalog as ``database.name``. Call again to pick up new partitions."""
        spark = self.folder.spark
        table = f"`{database}`.`{name}`"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self._stored_schema().toDDL()}) "
            f"USING parquet PARTITIONED BY ({self.layout.column}) LOCATION {{path}}",
            path=self.folder.path,
        )
        if self.folder.exists():
            spark.catalog.recoverPartitions(table)

    def _digest(self) -> Column:
        """Return a 64-bit row hash. Hashing skips nulls, so null flags are added and nested values hashed as JSON."""
        values = (
            col(f.name) if isinstance(f.dataType, AtomicType) else to_json(f.name)
            for f in self.schema
        )
        return xxhash64(*values, *map(isnull, self.schema.names))

    def _unfinished(self) -> list[Folder]:
        staging_dirs = (
            self.folder / name
            for name in self.folder.names()
            if name.startswith(_STAGE_PREFIX)
        )
        return [
            staging_dir
            for staging_dir in staging_dirs
            if (staging_dir / _READY).exists()
        ]

    def _scan(self, partitions: Collection[int] | None) -> DataFrame:
        """Read rows along with their file path, relative to the table folder."""
        if self._unfinished():
            raise IncompleteCommitError(
                f"{self.folder.path} is half changed; let its job finish or run it again"
            )
        if not any(
            partitions is None or value in partitions for value in self.partitions()
        ):
            return empty_dataframe(
                self.folder.spark,
                extend_schema(self.schema, **{_FILE_COLUMN: StringType()}),
            )
        df = self.folder.load(self._stored_schema())
        partition_column = self.layout.column
        if partitions is not None:
            df = df.filter(col(partition_column).isin(*partitions))
        file_path = concat(
            lit(f"{partition_column}="),
            partition_column,
            lit("/"),
            "_metadata.file_name",
        )
        return df.select(*self.schema.names, file_path.alias(_FILE_COLUMN))

    def _scan_matching(self, batch_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read rows that match ``batch_df``, pruning partitions and skipping most other files by their statistics."""
        partitions = None
        if self.layout.source in batch_df.columns:
            partitions = [
                value
                for (value,) in batch_df.select(self.layout.value())
                .distinct()
                .dropna()
                .collect()
            ]
        return filter_to_groups(self._scan(partitions), batch_df.select(*on))

    def _scan_files(self, files: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        paths = [(self.folder / file).path for file in files]
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.folder.spark, self.schema)
        )

    def _commit(
        self, df: DataFrame, retires: list[str], *, is_checked: bool = False
    ) -> int | None:
        staging_dir = ScratchFolder(self.folder, _STAGE_PREFIX)
        try:
            writer = self._arranged(df).write.option(
                "maxRecordsPerFile", self.rows_per_file
            )
            writer.partitionBy(self.layout.column).parquet((staging_dir / _ROWS).path)
            row_count = (
                None
                if is_checked
                else self._check((staging_dir / _ROWS).load(self._stored_schema()))
            )
            run_concurrently(
                self.folder.spark,
                ((staging_dir / _RETIRES / file).touch for file in retires),
            )
        except BaseException:
            staging_dir.remove()
            raise
        # From here on, recovery needs the staged rows to complete the commit, so a failure must not remove them.
        (staging_dir / _READY).touch()
        self._publish(staging_dir)
        staging_dir.remove()
        return row_count

    def _check(self, df: DataFrame) -> int:
        is_incomplete = array_contains(
            array(*map(isnull, self.key + self.required)), True
        )
        flagged_df = df.select(*self.key, is_incomplete.alias("is_incomplete"))
        key_count, duplicate_count, incomplete_count = (
            repartition_by_keys(
                flagged_df, self.key, estimate_num_partitions(flagged_df)
            )
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("rows"),
                F.max("is_incomplete").alias("is_incomplete"),
            )
            .agg(F.count("*"), count_if(col("rows") > 1), count_if("is_incomplete"))
            .first()
        )
        if duplicate_count or incomplete_count:
            raise ConstraintError(
                f"{self.folder.path} was left unchanged: {duplicate_count} values of {self.key} are repeated, "
                f"and {incomplete_count} have a null in {self.key + self.required}"
            )
        return key_count

    def _publish(self, staging_dir: Folder) -> None:
        """Retire the superseded files and move the staged files into the table. Every step is safe to retry."""
        for name in (staging_dir / _RETIRES).names():
            (self.folder / name).move_into(
                self.folder / RETIRED_DIR / name,
                only=(staging_dir / _RETIRES / name).names(),
            )
        for name in (staging_dir / _ROWS).names():
            if "=" in name:
                (staging_dir / _ROWS / name).move_into(self.folder / name)
        (staging_dir / _READY).rename(staging_dir / _PUBLISHED)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Distribute and cast rows, add the partition column, and sort so that each file has a narrow key range."""
        typed_df = self.layout.distribute(
            df.select(*self.schema.names), spread_by=self.key[0]
        ).to(self.schema)
        partitioned_df = typed_df.withColumn(self.layout.column, self.layout.value())
        return partitioned_df.sortWithinPartitions(self.layout.column, *self.key)

    def _stored_schema(self) -> StructType:
        return extend_schema(self.schema, **{self.layout.column: IntegerType()})
