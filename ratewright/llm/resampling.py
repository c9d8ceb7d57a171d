"""Select documents that resemble a target corpus using importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from ratewright.llm.arrays import run_start_mask, mix64, slice_by_size
from ratewright.llm.frames import SHARD_BYTES, annotate_documents, text_bytes
from ratewright.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    TokenizedTexts,
    window_hashes,
)
from ratewright.session import checkpoint

_REPEAT_MARKER = 1
_NOISE_STANDARD_ERRORS = 4
# A text counts as target-like if its mean log-likelihood ratio per n-gram is at least -_TOLERANCE nats.
_TOLERANCE = 0.1
_RADIX_BITS = 16


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    keep: int | None = None,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``keep`` documents without replacement, weighted by their target-to-raw likelihood ratio.

    The likelihoods come from bag-of-n-grams models of hashed unigrams and bigrams, fitted on all of
    ``target`` and ``documents``. Sampling uses the Gumbel top-k trick: add Gumbel noise to the log weights
    and take the largest results. ``keep`` defaults to the number of documents that the target model fits
    about as well as the raw model or better, so an entirely target-like corpus is not downsampled.

    Returns one row per input row with ``doc_id``, ``n_ngrams``, ``log_weight`` and ``kept``. Null or blank
    texts get a null weight and are never sampled. The noise is derived from the id, text and ``seed``, so
    task retries are deterministic. Duplicate rows tie, and all ties at the cutoff are kept.
    If the target is empty, all log weights are 0. Other columns are ignored.
    """
    log_ratios = _log_ratios(
        count_ngrams(target, buckets), count_ngrams(documents, buckets)
    )
    schema = "n_ngrams long, log_weight double, draw long"
    weighted_df = annotate_documents(
        documents,
        partial(_compute_importance_weights, log_ratios),
        schema,
        xxhash64("doc_id", lit(seed)),
    )
    weighted_df = checkpoint(
        weighted_df.select("doc_id", "n_ngrams", "log_weight", "draw")
    )
    if keep is None:
        keep = weighted_df.filter(
            col("log_weight") >= -_TOLERANCE * col("n_ngrams")
        ).count()
    cutoff = kth_largest(weighted_df, "draw", keep)
    return weighted_df.withColumn(
        "kept", coalesce(col("draw") >= lit(cutoff), lit(False))
    ).drop("draw")


def count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for shard in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + 1, SHARD_BYTES
            ):
                counts += np.bincount(
                    _hash_ngrams(batch["text"][shard].to_pylist(), buckets)[1],
                    minlength=buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), minlength=buckets
    )


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return an inclusive cutoff for the ``k`` largest non-null longs and their ties, or None if there are none.

    Uses radix selection: each pass builds a histogram of the next 16 bits of the remaining candidates.
    This avoids a global sort and collects at most 65,536 counts per pass.
    """
    value, prefix = col(column), None
    if k <= 0:
        return None
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        is_candidate = (
            value.isNotNull()
            if prefix is None
            else shiftright(value, shift + _RADIX_BITS) == prefix
        )
        counts = sorted(
            df.filter(is_candidate).groupBy(shiftright(value, shift)).count().collect(),
            reverse=True,
        )
        if not counts:
            return None
        for prefix, count in counts:
            if k <= count:
                break
            k -= count
        else:
            k = count
        if k == count:
            break
    return prefix << shift


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each bucket.

    Each ratio is shrunk towards the weighted median by up to its sampling noise. Without shrinkage, the
    weights would overfit to the specific texts and language mix of a small target corpus.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    expected = (raw_counts + 0.5) / (raw_counts + 0.5).sum() * target_counts.sum()
    log_ratios = np.log((target_counts + 0.5) / (expected + 0.5))
    median = np.quantile(log_ratios, 0.5, weights=target_counts, method="inverted_cdf")
    noise = _NOISE_STANDARD_ERRORS / np.sqrt(np.maximum(expected, target_counts) + 0.5)
    return log_ratios - np.clip(log_ratios - median, -noise, noise)


def _hash_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram of word and punctuation tokens.

    A token identical to the previous one is replaced with a marker, because a bag-of-n-grams model
    cannot otherwise distinguish repeated tokens from normal prose.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC_OR_PUNCTUATION)
    hashes = words.hashes()
    text_indices = words.owners()
    has_previous = ~run_start_mask(text_indices)
    hashes[has_previous & ~run_start_mask(hashes)] = _REPEAT_MARKER
    ngrams = np.concatenate([hashes, window_hashes(hashes, 2)[has_previous[1:]]])
    return np.concatenate([text_indices, text_indices[has_previous]]), (
        (ngrams >> 32) * np.uint64(buckets) >> 32
    ).view(np.int64)


def _compute_importance_weights(
    log_ratios: np.ndarray, texts: list[bytes], seeds: pa.Array
) -> tuple:
    text_indices, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    counts = np.bincount(text_indices, minlength=len(texts))
    log_weights = np.bincount(
        text_indices, log_ratios[bucket_ids], minlength=len(texts)
    ).astype(np.float64)
    uniform = (
        (mix64(seeds.to_numpy() ^ list(map(zlib.crc32, texts))) >> 12) + 0.5
    ) / 2.0**52
    bits = (log_weights - np.log(-np.log(uniform))).view(np.int64)
    # Flip the non-sign bits of negative doubles so that integer order matches floating-point order.
    sort_keys = bits ^ (bits >> 63 & np.iinfo(np.int64).max)
    return (
        counts,
        pa.array(log_weights, mask=counts == 0),
        pa.array(sort_keys, mask=counts == 0),
    )
