"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

_SYLLABLES = "ka lo mi ne ru sa ti vo ña é".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "\x00 nul\x0bwords\x0c",
    "ÉTÉ été \u00a0 日本語 😀",
    "x" * 5000,
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words from random syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    """Create a multi-partition corpus. Document IDs start at 0 unless ``texts`` is keyed by ID."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, "doc_id long, text string", list(rows)).repartition(3)


def make_corpus_with_edge_case_ids(
    spark: SparkSession, text: str, other_text: str
) -> DataFrame:
    """Create a corpus with a duplicated row, a row with a null ID, and a row containing ``other_text``."""
    return table(
        spark,
        "doc_id long, text string",
        [(1, text), (1, text), (None, text), (2, other_text)],
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def read_sample_mapping(
    data_dir: str, table_name: str, key: str = "doc_id", value: str = "text"
) -> dict:
    """Read a sample table into a dict that maps the ``key`` column to the ``value`` column."""
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[key, value])
            .to_pydict()
            .values()
        )
    )
