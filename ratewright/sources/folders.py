"""File operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.session import run_concurrently

# Marker and staging paths that Spark's output committer creates alongside the data files.
_COMMITTER_FILE_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging*")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Catalyst detect that it is empty and eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Folder:
    """A file system path, resolved using the Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        fs, path = self._resolve()
        fs.create(path).close()

    def rename(self, target: Folder) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_into(self, target: Folder, only: Collection[str] | None = None) -> None:
        """Move all files, or those in ``only``, into ``target``. Existing files are skipped, so retries are safe."""
        if only is None and not target.exists():
            self.rename(target)
            return
        fs, path = target._resolve()
        fs.mkdirs(path)
        missing_names = set(self.names()) - set(target.names())
        names_to_move = (
            missing_names if only is None else missing_names.intersection(only)
        )
        run_concurrently(
            self.spark,
            (partial((self / name).rename, target / name) for name in names_to_move),
        )

    def is_complete(self) -> bool:
        """Return whether this directory contains Spark's ``_SUCCESS`` marker."""
        return (self / "_SUCCESS").exists()

    def overwrite(
        self,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
        **options: str,
    ) -> None:
        """Overwrite previous output of the same layout with ``df``. Raise if the path holds anything else."""
        allowed_patterns = (
            *_COMMITTER_FILE_PATTERNS,
            f"{partition_by}=*" if partition_by else f"part-*.{file_format}",
        )
        unexpected = [
            name
            for name in self.names()
            if not any(fnmatchcase(name, pattern) for pattern in allowed_patterns)
        ]
        if unexpected or self.is_file():
            raise FileExistsError(
                f"{self.path} is not a folder of earlier {file_format} output: {unexpected[:3]}"
            )
        df.write.save(
            self.path,
            file_format,
            "overwrite",
            partition_by,
            partitionOverwriteMode="static",
            **options,
        )

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, overwriting previous output, and read it back."""
        self.overwrite(df, "parquet")
        return self.load(df.schema)

    def load(self, schema: StructType) -> DataFrame:
        """Read this path as Parquet, or return an empty DataFrame if it does not exist."""
        return (
            self.spark.read.schema(schema).parquet(self.path)
            if self.exists()
            else empty_dataframe(self.spark, schema)
        )

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Folder):
    """A uniquely named temporary directory. This is the only type of folder that supports deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)
