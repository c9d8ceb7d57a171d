"""Connected components of a document graph.

Implements the alternating small-star/large-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), except that each task contracts all edges in its partition rather than those of one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from ratewright.llm.frames import aggregate_by_key
from ratewright.session import checkpoint

EDGES_PER_TASK = 500_000
_COMPONENT_SCHEMA = "doc_id long, component_id long"


def connected_components(
    edges_df: DataFrame, *, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component, as ``component_id``. Root nodes are omitted.

    ``edges_df`` has two id columns. The row count never grows between iterations, and each iteration is
    checkpointed. A graph with fewer than ``links_per_task`` edges is processed by one task in a single pass.
    """
    endpoints = [col(name).cast("long") for name in edges_df.columns]
    components_df = edges_df.select(
        greatest(*endpoints).alias("doc_id"), least(*endpoints).alias("component_id")
    )
    components_df = checkpoint(
        components_df.filter(col("doc_id") != col("component_id"))
    )
    num_partitions = components_df.count() // links_per_task + 1
    contract = partial(_contract_edges, 2 * links_per_task)
    if num_partitions == 1:
        return checkpoint(
            components_df.coalesce(1).mapInArrow(contract, _COMPONENT_SCHEMA)
        )
    while True:
        components_df = checkpoint(
            components_df.repartition(num_partitions, "doc_id").mapInArrow(
                contract, _COMPONENT_SCHEMA
            )
        )
        if _is_star_forest(components_df):
            return components_df
        parents_df = aggregate_by_key(
            components_df, "doc_id", F.min("component_id")
        ).toDF("component_id", "parent")
        grandparent = coalesce("parent", "component_id").alias("component_id")
        components_df = components_df.join(parents_df, "component_id", "left").select(
            "doc_id", grandparent
        )


def _is_star_forest(components_df: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints_df = components_df.selectExpr(
        "stack(2, doc_id, true, component_id, false) AS (node, points)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("links")
    )
    return nodes_df.filter(col("points") & (col("links") > 1)).count() == 0


def _contract_edges(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, buffering about ``most_links`` edges at a time."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= most_links:
            yield _stars(np.concatenate(buffer, axis=1))
            buffer, num_edges = [], 0
    if buffer:
        yield _stars(np.concatenate(buffer, axis=1))


def _stars(edges: np.ndarray) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"doc_id": node_ids[is_leaf], "component_id": node_ids[parent[is_leaf]]}
    )
