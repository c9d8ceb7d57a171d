"""An exact Jaccard similarity self-join on word shingles, using pigeonhole filtering of parity sketches.

If two sets differ in at most ``d`` shingles, their sketches agree on at least one of any ``d + 1``
segments. The join uses this property twice:

1. A text with more than ``d`` segments unique to it has no near duplicates. This prunes most texts.
2. The rest are joined on their ``d + 1`` rarest segments, so boilerplate does not generate candidates.

Texts that share a key are never expanded into pairs. They form a *star*, a candidate group identified
by its smallest id. Each star is split into blocks and compared in tiles (block pairs) of bounded size:
first by the Hamming distance of the bit sketches, and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ratewright.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    to_list_array,
    mix64,
    slice_by_size,
)
from ratewright.llm.components import connected_components
from ratewright.llm.frames import (
    SHARD_BYTES,
    annotate_documents,
    deduplicate_by_id,
    aggregate_by_key,
    unique_column_name,
    text_bytes,
    exclude_ids,
)
from ratewright.llm.parity import Similarity, build_bit_sketches, hamming_distances
from ratewright.session import checkpoint

TILE_BYTES = 1 << 20
# A text yields less than one segment per two bytes, so this bounds the memory of a counting task.
_TEXT_BYTES_PER_COUNT = 16 << 20
_TEXT_BYTES_PER_MESSAGE = 8 << 20
_HOT_KEY_THRESHOLD = 4
_MIN_WEIGHT = 1024


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, ignoring ASCII case. A null or blank text has no shingles and
    forms a singleton. Rows with a null id are dropped, rows are deduplicated by id, and other columns
    are ignored. The components are exact, but texts that are already connected are not compared, so the
    cost of a group of exact or near duplicates is linear rather than quadratic in its size.
    """
    join = _SimilarityJoin(documents, similarity, tile_bytes)

    # Hash each large star into blocks with two seeds. The blocks overlap, which connects densely linked texts.
    block = explode(
        array_distinct(array(*(_block_id("blocks", seed) for seed in (1, 2))))
    )
    blocks_df = join.stars.select(
        "*", block.alias("block"), col("doc_id").alias("component_id")
    )
    components_df = connected_components(
        join.compare(blocks_df.withColumn("partner", col("block")))
    )

    # Compare any texts still outside a large star's largest component with every block of that star.
    large_stars_df = join.stars.filter(col("blocks") > 1)
    if large_stars_df.count():
        members_df = _with_component_id(large_stars_df, components_df, "doc_id")
        sizes_df = members_df.groupBy("star", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        main_df = aggregate_by_key(
            sizes_df,
            "star",
            F.max(struct("weight", "component_id"))["component_id"].alias("main"),
            ceil(F.max("weight") / tile_bytes).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias(
                "stray_blocks"
            ),
        )
        is_main = col("component_id") == col("main")
        n_residual_blocks = col("stray_blocks")
        block = when(
            is_main, n_residual_blocks + _block_id("main_blocks", 3)
        ).otherwise(_block_id("stray_blocks", 3))
        n_partners = when(is_main, n_residual_blocks).otherwise(
            n_residual_blocks + col("main_blocks")
        )
        tiles_df = members_df.join(
            main_df.filter(n_residual_blocks > 0), "star"
        ).select("*", block.alias("block"), _explode_partner_blocks(n_partners))
        components_df = connected_components(
            components_df.union(join.compare(tiles_df))
        )

    return _with_component_id(join.documents(), components_df, "original_id").select(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts (``left_id < right_id``) and each document's ``original_id``.

    Exact duplicates are represented by their smallest id, so they are not expanded into pairs.
    Input rows are handled as in ``cluster_near_duplicates``.
    """
    join = _SimilarityJoin(documents, similarity, tile_bytes)
    singleton_id = col("doc_id").alias("component_id")
    tiles_df = join.stars.select(
        "*",
        singleton_id,
        _block_id("blocks", 1).alias("block"),
        _explode_partner_blocks(col("blocks")),
    )
    return join.compare(tiles_df, every_link=True).distinct(), join.documents()


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each near-duplicate cluster. Rows with a null id are dropped."""
    components_df = cluster_near_duplicates(documents, similarity)
    canonical_df = exclude_ids(
        documents, components_df.filter(col("doc_id") != col("component_id"))
    )
    n_rows, n_distinct_ids = documents.agg(
        count("doc_id"), count_distinct("doc_id")
    ).first()
    if n_rows == n_distinct_ids:
        return canonical_df
    rank_col = unique_column_name(documents, "turn")
    window = Window.partitionBy("doc_id").orderBy(xxhash64(text_bytes()).desc())
    return (
        canonical_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


class _SimilarityJoin:
    """Checkpointed state of a similarity join: exact duplicates, candidate texts and their stars."""

    def __init__(
        self, documents: DataFrame, similarity: Similarity, tile_bytes: int
    ) -> None:
        self._similarity = similarity
        digests_df = deduplicate_by_id(
            documents,
            digest=unhex(sha2(text_bytes(), 256)),
            n_bytes=length(text_bytes()),
        )
        digests_df = checkpoint(digests_df)
        originals_df = aggregate_by_key(
            digests_df, "digest", F.min("doc_id").alias("original_id")
        )
        self._copies = digests_df.join(originals_df, "digest").select(
            "doc_id", "original_id"
        )
        n_partitions = (
            digests_df.agg(F.sum("n_bytes")).first()[0] or 0
        ) // _TEXT_BYTES_PER_COUNT + 1

        # Both passes over the texts are in the same query plan, so they reuse one shuffle.
        original_ids_df = originals_df.select(col("original_id").alias("doc_id"))
        texts_df = deduplicate_by_id(documents, text=text_bytes()).join(
            original_ids_df.hint("merge"), "doc_id", "left_semi"
        )
        segments_schema = "part long, keys array<int>, ids array<long>"
        segments_df = texts_df.mapInArrow(
            partial(_partition_segments, similarity, n_partitions), segments_schema
        )
        shared_df = segments_df.groupBy("part").applyInArrow(
            _find_shared_segments, "doc_id long, odd boolean"
        )
        counts_df = shared_df.groupBy("doc_id").agg(
            array(count_if(~col("odd")), count_if("odd")).alias("shared")
        )
        joined_df = texts_df.join(counts_df.hint("merge"), "doc_id", "left")
        screened_df = annotate_documents(
            joined_df,
            partial(_screen_candidates, similarity),
            "n_shingles long, suspect boolean",
            col("shared"),
        )
        candidate_text = when(col("suspect"), col("text")).alias("text")
        self._screened = checkpoint(
            screened_df.select("doc_id", "n_shingles", candidate_text)
        )
        self._suspects = self._screened.filter(col("text").isNotNull()).select(
            "doc_id", "text"
        )
        self.stars = checkpoint(self._stars(tile_bytes))

    def _stars(self, tile_bytes: int) -> DataFrame:
        """Group candidates into stars, returning ``star``, ``doc_id``, text ``weight`` and the number of ``blocks``."""
        sketch_schema = "sketches array<struct<keys: array<long>, spare: int>>"
        weight = greatest(length("text"), lit(min(_MIN_WEIGHT, tile_bytes // 8))).alias(
            "weight"
        )
        annotated_df = annotate_documents(
            self._suspects, partial(_compute_sketches, self._similarity), sketch_schema
        )
        sketches_df = checkpoint(
            annotated_df.select(
                "doc_id", weight, posexplode("sketches").alias("band", "sketch")
            )
        )
        segments_df = sketches_df.select(
            "doc_id",
            "weight",
            "band",
            "sketch.spare",
            explode("sketch.keys").alias("key"),
        )
        key_counts_df = aggregate_by_key(
            segments_df,
            "key",
            count("*").alias("holders"),
            F.min("doc_id").alias("star"),
        )
        frequency_window = Window.partitionBy("doc_id", "band").orderBy(
            desc("holders"), desc("key")
        )
        ranked_df = segments_df.join(
            key_counts_df.filter(col("holders") > 1), "key"
        ).repartition("doc_id")
        ranked_df = ranked_df.withColumn("rank", row_number().over(frequency_window))
        members_df = checkpoint(
            ranked_df.filter(col("rank") > col("spare"))
            .select("star", "doc_id", "weight")
            .distinct()
        )
        n_blocks = ceil(F.sum("weight") / tile_bytes).alias("blocks")
        sizes_df = aggregate_by_key(
            members_df, "star", n_blocks, count("*").alias("texts")
        )
        return members_df.join(sizes_df.filter(col("texts") > 1), "star").drop("texts")

    def compare(self, tiles_df: DataFrame, *, every_link: bool = False) -> DataFrame:
        """Return the similarity edges between each star's ``block`` and its ``partner`` block."""
        block_pair = [
            func("block", "partner").alias(side)
            for func, side in ((least, "left"), (greatest, "right"))
        ]
        texts_df = tiles_df.select(
            "star", *block_pair, "block", "doc_id", "component_id"
        ).join(self._suspects, "doc_id")
        find_edges = partial(_find_tile_edges, self._similarity, every_link)
        by_tile = texts_df.groupBy("star", "left", "right")
        return by_tile.applyInArrow(
            lambda tile: find_edges(tile), "left_id long, right_id long"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the smallest id with identical text. Texts without words keep their own id."""
        sizes_df = self._screened.select(
            col("doc_id").alias("original_id"), "n_shingles"
        )
        original_id = when(col("n_shingles") > 0, col("original_id")).otherwise(
            col("doc_id")
        )
        return self._copies.join(sizes_df, "original_id").select(
            "doc_id", "n_shingles", original_id.alias("original_id")
        )


def _block_id(n_blocks_col: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(n_blocks_col))


def _explode_partner_blocks(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1)).alias("partner")


def _with_component_id(
    rows: DataFrame, components_df: DataFrame, join_key: str
) -> DataFrame:
    joined_df = rows.join(
        components_df.withColumnRenamed("doc_id", join_key), join_key, "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", join_key))


def _partition_segments(
    similarity: Similarity, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of keys per partition and multi-megabyte chunk. A key's lowest bit distinguishes a text's two bands."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for chunk in slice_by_size(sizes, _TEXT_BYTES_PER_MESSAGE):
            sketch_doc_ids, sketches = [], []
            for shard in slice_by_size(sizes[chunk], SHARD_BYTES):
                doc_ids, texts = batch[chunk][shard].to_pydict().values()
                for doc_id, shingles in zip(doc_ids, similarity.shingle_sets(texts)):
                    for band, _ in similarity.bands(len(shingles)):
                        sketch_doc_ids.append(doc_id)
                        sketches.append(
                            similarity.segment_keys(shingles, band) << 1 | band % 2
                        )
            if sketches:
                yield _partition_keys(
                    np.concatenate(sketches),
                    np.repeat(sketch_doc_ids, list(map(len, sketches))),
                    parts,
                )


def _partition_keys(
    keys: np.ndarray, doc_ids: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Partition keys by their high 32 bits into lists of their low 32 bits. Collisions only add false-positive candidates.

    Hot keys are already known to be shared, so their occurrences are salted across all partitions as key 0 or 1.
    One occurrence also goes to the key's own partition; counting it twice likewise only adds a false positive.
    """
    sorted_keys = np.sort(keys)
    hot_matches = pc.index_in(
        keys,
        value_set=pa.array(
            sorted_keys[_HOT_KEY_THRESHOLD:][
                sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
            ]
        ),
    )
    hot_indices = np.flatnonzero(hot_matches.is_valid().to_numpy(zero_copy_only=False))
    repeat_indices = np.delete(
        hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
    )
    salted_keys = (
        mix64(doc_ids[hot_indices] + hot_indices).view(np.int64) << 32
        | keys[hot_indices] & 1
    )
    keys = np.append(np.delete(keys, repeat_indices), salted_keys)
    doc_ids = np.append(np.delete(doc_ids, repeat_indices), doc_ids[hot_indices])

    partition_ids = ((keys >> 32) % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    offsets = np.append(
        np.flatnonzero(run_start_mask(partition_ids[order])), len(order)
    )
    list_columns = {
        "keys": to_list_array(keys.astype(np.int32)[order], offsets),
        "ids": to_list_array(doc_ids[order], offsets),
    }
    return pa.record_batch(
        {"part": partition_ids[order[offsets[:-1]]].astype(np.int64), **list_columns}
    )


def _find_shared_segments(rows: pa.Table) -> pa.Table:
    """Return the ``doc_id`` and band parity of each segment in a partition that also occurs in another text."""
    keys = flatten_list_array(rows["keys"])[0].to_numpy()
    doc_ids = flatten_list_array(rows["ids"])[0]
    entries = keys.astype(np.int64) << 32 | np.arange(len(keys))
    entries.sort()
    is_run_start = run_start_mask(entries >> 32)
    shared_indices = (
        entries[~(is_run_start & np.roll(is_run_start, -1)) | (entries >> 33 == 0)]
        & 0xFFFFFFFF
    )
    return pa.table(
        {"doc_id": doc_ids.take(shared_indices), "odd": keys[shared_indices] % 2 == 1}
    )


def _screen_candidates(
    similarity: Similarity, texts: list[bytes], shared: pa.Array
) -> tuple[list[int], list[bool]]:
    """Return each text's shingle count and whether it has few enough unshared segments to be a candidate."""

    def is_candidate(shingles: np.ndarray, counts: list[int]) -> bool:
        bands = similarity.bands(len(shingles))
        return any(
            len(similarity.segment_keys(shingles, band)) - counts[band % 2]
            <= max_distance
            for band, max_distance in bands
        )

    shingle_sets = similarity.shingle_sets(texts)
    return list(map(len, shingle_sets)), [
        is_candidate(shingles, counts or [0, 0])
        for shingles, counts in zip(shingle_sets, shared.to_pylist())
    ]


def _compute_sketches(similarity: Similarity, texts: list[bytes]) -> tuple[list]:
    """Return the segment keys for each text and band, and how many can be skipped by the pigeonhole principle."""

    def iter_band_sketches(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        for band, max_distance in similarity.bands(len(shingles)):
            keys = similarity.segment_keys(shingles, band, at_least=max_distance + 1)
            yield keys, len(keys) - max_distance - 1

    return (
        [
            list(iter_band_sketches(shingles))
            for shingles in similarity.shingle_sets(texts)
        ],
    )


def _find_tile_edges(
    similarity: Similarity, every_link: bool, tile: pa.Table
) -> pa.Table:
    """Return the edges between a tile's two blocks: all of them if ``every_link``, otherwise a spanning forest."""
    shingle_sets = similarity.shingle_sets(tile["text"].to_pylist())
    sketches = build_bit_sketches(shingle_sets)
    sizes = np.array(list(map(len, shingle_sets)))
    doc_ids = tile["doc_id"].to_numpy()
    component_ids = tile["component_id"].to_numpy().copy()
    left_mask, right_mask = (
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("left", "right")
    )
    right_mask, edges = right_mask.copy(), []
    for i in np.flatnonzero(left_mask):
        right_mask[i] = False
        candidates = np.flatnonzero(right_mask & (component_ids != component_ids[i]))
        distances = np.maximum(
            hamming_distances(sketches[candidates], sketches[i]),
            abs(sizes[candidates] - sizes[i]),
        )
        within_threshold = similarity.close_enough(
            sizes[candidates] + sizes[i], distances
        )
        for j in candidates[within_threshold][np.argsort(distances[within_threshold])]:
            if component_ids[j] != component_ids[i] and similarity.linked(
                shingle_sets[i], shingle_sets[j]
            ):
                edges.append(sorted((doc_ids[i], doc_ids[j])))
                if not every_link:
                    component_ids[component_ids == component_ids[j]] = component_ids[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["left_id", "right_id"]
    )
