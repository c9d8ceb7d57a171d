"""DataFrame helpers shared by the corpus operators. A corpus has an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode_outer,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ratewright.llm.arrays import slice_by_size
from ratewright.session import checkpoint

SHARD_BYTES = 1 << 20
MAX_BROADCAST_IDS = 3_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Catalyst would otherwise recompute it in every lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so Catalyst cannot inline it into later expressions and filters."""
    return explode_outer(F.array(value))


def deduplicate_by_id(documents: DataFrame, **values: Column) -> DataFrame:
    """Return one row of ``values`` per non-null ``doc_id``, choosing by highest text hash for determinism."""
    aggregates = (
        max_by(value, xxhash64(text_or_empty())).alias(name)
        for name, value in values.items()
    )
    valid_df = documents.where(col("doc_id").isNotNull())
    return valid_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(*aggregates)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a potentially skewed join back to many rows.

    Also grouping by the key's hash forces a shuffle directly below the join. Adaptive query execution
    can only split a skewed key if both sides of the join have one.
    """
    return (
        df.groupBy(key, F.hash(key).alias("key_hash")).agg(*aggregates).drop("key_hash")
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, so executors need not have them installed."""
    pickled = cloudpickle.dumps(value)

    class PickledPayload:
        def __reduce__(self) -> tuple:
            return pickle.loads, (pickled,)

    return spark.sparkContext.broadcast(PickledPayload())


def annotate_documents(
    documents: DataFrame,
    annotate_fn: Callable[..., Sequence],
    columns: str,
    *extra_columns: Column,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns by applying ``annotate_fn`` to each shard of texts, without a shuffle.

    ``annotate_fn`` receives a list of UTF-8 texts, totalling at most ``shard_bytes`` unless it is a single
    text, and an Arrow array for each of ``extra_columns``. It returns one sequence per field of ``columns``,
    a DDL schema. These fields replace input columns of the same name. All other columns stay in the JVM.
    """
    schema = StructType.fromDDL(columns)
    arrow_type = to_arrow_type(schema)

    def annotate_batch(*arrays: pa.Array) -> pa.Array:
        texts, *extra_arrays = arrays
        results = [pa.array([], arrow_type)]
        for shard in slice_by_size(pc.binary_length(texts).to_numpy() + 1, shard_bytes):
            values = annotate_fn(
                texts[shard].to_pylist(), *(array[shard] for array in extra_arrays)
            )
            fields = [
                pa.array(column, field.type)
                for column, field in zip(values, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(fields, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    # The UDF is deterministic, but is marked otherwise so Catalyst does not run it twice for a filter on its result.
    annotate_udf = arrow_udf(annotate_batch, schema).asNondeterministic()
    result_col = unique_column_name(documents, "annotation")
    annotated_df = documents.withColumn(
        result_col, annotate_udf(text_bytes(), *extra_columns)
    )
    return annotated_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and the label.

    Null labels and ids are ignored. A duplicated id gets its highest label and one of its texts. The row
    limit makes it safe to broadcast the labels, so only the sampled texts are shuffled.
    """
    matched_df = (
        labels.select("doc_id", label_col)
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample_df = (
        matched_df.groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    return deduplicate_by_id(
        labelled_df, text=text_or_empty(), **{label_col: col(label_col)}
    )


def exclude_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded_df``. Small id sets are broadcast to avoid shuffling text."""
    ids_df = checkpoint(excluded_df.select("doc_id"))
    ids_df = broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
    return (
        documents.where(col("doc_id").isNotNull())
        .join(ids_df, "doc_id", "left_anti")
        .select(documents["*"])
    )


def rewrite_texts(
    documents: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    *required_columns: str,
) -> DataFrame:
    """Replace ``text`` with the ``clean_text`` from ``clean_fn`` and update ``n_chars``, keeping all rows and columns.

    ``clean_fn`` sees only ``text`` and ``required_columns``, so it cannot overwrite any other column.
    """
    cleaned_df = clean_fn(
        documents.select("text", *required_columns, struct("*").alias("original_row"))
    )
    row = col("original_row")
    clean_text = col("clean_text")
    updates = {
        "text": clean_text,
        "n_chars": when(clean_text != col("text"), length(clean_text)).otherwise(
            row["n_chars"]
        ),
    }
    return cleaned_df.select(
        *(updates.get(name, row[name]).alias(name) for name in documents.columns)
    )
