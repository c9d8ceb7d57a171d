"""Predefined corpus queries. Each applies one operator to a whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, lit, sha2, size, transform

from ratewright.llm.decontamination import decontaminate
from ratewright.llm.frames import sample_labelled_documents
from ratewright.llm.licenses import scan_licenses
from ratewright.llm.near_duplicates import cluster_near_duplicates
from ratewright.llm.packing import pack_pieces
from ratewright.llm.quality_rules import apply_quality_rules
from ratewright.llm.repeats import remove_repeats
from ratewright.llm.resampling import importance_resample
from ratewright.llm.secret_examples import generate_synthetic_findings
from ratewright.llm.secret_scan import fit_secret_forest, scan_secrets
from ratewright.llm.tokens import tokenize_documents, resolve_tokenizer_path
from ratewright.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
PASSAGE_WORDS = 50
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_target(
    spark: SparkSession, data_dir: str, max_labelled: int = 50_000
) -> DataFrame:
    """Sample up to ``max_labelled`` documents labelled as high quality to use as the target distribution."""
    positive_labels = read(spark, data_dir, "labels").filter(col("quality") == 1)
    return sample_labelled_documents(
        read(spark, data_dir, "documents"), positive_labels, "quality", max_labelled
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    return apply_url_rules(read(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count, matched items and spans."""
    annotated = decontaminate(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    n_matched_words = _array_sum(col("spans.n_words"))
    return annotated.select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_matched_words > 0).alias("contaminated"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate removal counts and whether it passes the quality filters."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    annotated = apply_quality_rules(read(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id", *metric_cols, "kept", "n_removed_lines", "n_removed_chars", "depleted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def masked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored secret candidates and its text with detected secrets masked."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(read(spark, data_dir, "documents"), forest, path="source")
    return scanned.select("doc_id", "n_secrets", "candidates", "clean_text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the terms they imply."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "terms", "notices"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate bytes removed, a digest of the remaining bytes and its repeated word count.

    ``n_repeated_words`` counts words in repeated passages of 50 words or more, even those with too few bytes to remove.
    """
    deduplicated = remove_repeats(
        read(spark, data_dir, "documents"), report_words=PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("word_spans").alias("n_repeated_words"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality target, and whether it is sampled."""
    return importance_resample(
        read(spark, data_dir, "documents"), quality_target(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the sequence id and offset of every piece."""
    return pack_pieces(
        tokenize_documents(
            read(spark, data_dir, "documents"),
            resolve_tokenizer_path(TOKENIZER),
            keep_ids=False,
        )
    )


def _total_span_length(spans_col: str) -> Column:
    return _array_sum(transform(spans_col, lambda span: span["end"] - span["start"]))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
