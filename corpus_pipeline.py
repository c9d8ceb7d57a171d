"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns
and update ``n_chars`` when the text changes. Empty input produces empty output. The first stage drops
rows with no id or no words, and the second drops duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.decontamination import decontaminate
from ratewright.llm.frames import rewrite_texts, exclude_ids
from ratewright.llm.near_duplicates import drop_near_duplicates
from ratewright.llm.packing import pack_pieces
from ratewright.llm.queries import TOKENIZER, quality_target, read
from ratewright.llm.resampling import importance_resample
from ratewright.llm.secret_examples import generate_synthetic_findings
from ratewright.llm.secret_scan import fit_secret_forest, scan_secrets
from ratewright.llm.tokens import tokenize_documents, resolve_tokenizer_path
from ratewright.session import build_session, new_workspace_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labelled good, using importance resampling."""
    return exclude_ids(
        docs,
        importance_resample(docs, quality_target(spark, sf_dir)).filter("NOT kept"),
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in the benchmark."""
    return rewrite_texts(
        docs, lambda texts_df: decontaminate(texts_df, read(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return rewrite_texts(
        docs, lambda texts_df: scan_secrets(texts_df, forest, path="source"), "source"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a 2,048-token sequence."""
    return pack_pieces(tokenize_documents(docs, resolve_tokenizer_path(TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to ``workspace`` and reading it back.

    ``workspace`` defaults to a new directory under ``spark.checkpoint.dir``. Existing output is never overwritten.
    """
    workspace = workspace or new_workspace_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
