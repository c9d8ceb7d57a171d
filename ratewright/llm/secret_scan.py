"""Detect and redact credentials: a broad regex finds candidates and a random forest filters out false positives.

The forest is trained with MLlib and compiled to one SQL expression, so scanning uses only built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratewright.llm import secret_words
from ratewright.llm.frames import let, evaluate_once, unique_column_name, text_or_empty
from ratewright.session import checkpoint

MASK = "[REDACTED]"
CONTEXT_CHARACTERS = 40

# A private key may start with header lines, and its newlines are escaped inside string literals.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?"
_KEY_HEADERS = r"(?:(?:\s|\\[rn]){1,16}(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]{1,200}+){0,8}"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}-----{_KEY_HEADERS}[A-Za-z0-9+/=\s\\]*+(?:-----END {_KEY_LABEL}-----)?"
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,32}:)[^\s/@]{4,128}+(?=@)"
_ASSIGNED_VALUE = r"""(?<=(?:[:=]|=>)[ \t]{0,3}["']?)[^\s"'<>,;=:/][^\s"'<>,;]{5,}+"""
_LONG_TOKEN = r"(?<![+/-])(?=[\w+/-]*?(?:[0-9]|[A-Za-z][A-Z]))[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}={0,2}"
_CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)
# Every candidate contains or follows a match of this pattern, which is much cheaper to evaluate.
_PREFILTER_PATTERN = r"[0-9:=A-Z](?<=[0-9:=]|[A-Za-z][A-Z])"


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over a feature array ``x``. Each returns 1 for a secret, otherwise 0."""

    trees: tuple[str, ...]

    def vote_shares(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in ``features_col``."""
        return expr(
            f"transform(`{features_col}`, x -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def fit_secret_forest(
    findings: DataFrame,
    *,
    max_findings: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on triaged findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses at most ``max_findings`` rows, sampled by hash. Rows with a null value or label are dropped, and other
    nulls become empty strings. With no training rows, the model classifies every candidate as a secret.
    """
    input_cols = ("value", "before", "after", "path")
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(xxhash64(*input_cols, "is_secret")).limit(
        max_findings
    )
    features = candidate_features(
        *(coalesce(col(name).cast("string"), lit("")) for name in input_cols)
    )
    label_expr = col("is_secret").cast("double").alias("label")
    train_df = checkpoint(
        sample_df.select(array_to_vector(features).alias("features"), label_expr)
    )
    labels = [int(label) for (label,) in train_df.select("label").distinct().collect()]
    if len(labels) < 2:
        return SecretForest((str(max(labels, default=1)),))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    )
    return SecretForest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in classifier.fit(train_df).trees
        )
    )


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    *,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score all candidate secrets in each full text, without a shuffle. ``path`` names the file path column.

    Adds these columns, overwriting any with the same name:

    - ``candidates``: each candidate's ``skipped`` (characters since the previous one), ``length`` and ``score``;
    - ``n_secrets``: the number of candidates scoring above ``threshold``;
    - ``clean_text``: the text with those candidates redacted.

    Rows are scored independently. A null text has no candidates and stays null. A null path is treated as empty.
    """
    split_col, features_col, scores_col = (
        unique_column_name(documents, name) for name in ("cut", "features", "scores")
    )
    values = col(split_col)["values"]
    gaps = col(split_col)["gaps"]

    def extract_features(value: Column, index: Column) -> Column:
        return let(
            _candidate_context(col(split_col), index),
            lambda context: candidate_features(
                value, context[0], context[1], _path_or_empty(path)
            ),
        )

    def build_candidate_struct(score: Column, index: Column) -> Column:
        skipped = F.length(gaps[index])
        length = F.length(values[index])
        return struct(
            skipped.alias("skipped"), length.alias("length"), score.alias("score")
        )

    def redact_candidate(score: Column, index: Column) -> Column:
        return concat(
            when(score > threshold, MASK).otherwise(values[index]), gaps[index + 1]
        )

    scored_df = documents.withColumn(split_col, _split_at_candidates()).withColumn(
        features_col, transform(values, extract_features)
    )
    scored_df = scored_df.withColumn(
        scores_col, evaluate_once(forest.vote_shares(features_col))
    )
    n_secrets = size(F.filter(scores_col, lambda score: score > threshold))
    redacted_text = when(
        n_secrets > 0,
        concat(gaps[0], array_join(transform(scores_col, redact_candidate), "")),
    )
    output_columns = {
        "candidates": transform(scores_col, build_candidate_struct),
        "n_secrets": n_secrets.cast("long"),
        "clean_text": redacted_text.otherwise(col("text")),
    }
    return scored_df.withColumns(output_columns).drop(
        split_col, features_col, scores_col
    )


def list_findings(scanned_df: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``start`` (0-based character offset), ``length`` and ``score``."""
    distinct_df = (
        scanned_df.select("doc_id", "candidates")
        .filter(size("candidates") > 0)
        .distinct()
    )
    candidates_df = distinct_df.select(
        "doc_id", xxhash64("candidates").alias("variant"), "candidates"
    )
    candidates_df = candidates_df.select(
        "doc_id", "variant", posexplode("candidates")
    ).select("doc_id", "variant", "pos", "col.*")
    end_offset = F.sum(col("skipped") + col("length")).over(
        Window.partitionBy("doc_id", "variant").orderBy("pos")
    )
    spans_df = candidates_df.select(
        "doc_id", (end_offset - col("length")).alias("start"), "length", "score"
    )
    return spans_df.filter(col("score") > threshold)


def list_candidates(documents: DataFrame, *, path: str | None = None) -> DataFrame:
    """Return one row per candidate for triage: ``doc_id``, ``value``, ``before``, ``after`` and ``path``.

    Add an ``is_secret`` column to use the result as training data for ``fit_secret_forest``. Candidates are
    extracted exactly as in a scan, and their values are not redacted. A null text produces no rows, a null
    path is treated as empty, and duplicate rows produce duplicate candidates. Other columns are ignored.
    """

    def with_context(value: Column, index: Column) -> Column:
        context = _candidate_context(col("cut"), index)
        return struct(
            value.alias("value"), context[0].alias("before"), context[1].alias("after")
        )

    split_df = documents.select(
        "doc_id",
        _path_or_empty(path).alias("path"),
        _split_at_candidates().alias("cut"),
    )
    return split_df.select(
        "doc_id", inline(transform("cut.values", with_context)), "path"
    )


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a feature array from a candidate's length, character transitions, dictionary coverage, path and context."""
    length = greatest(F.length(value), lit(1))
    key_name = lower(regexp_extract(before, r"([\w.-]+)\W{0,8}\z", 1))
    context = lower(concat_ws(" ", before, after))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = (
        length,
        match_rate(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_rate(r"[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        match_rate(r"[a-z](?=[A-Z])"),
        match_rate(r"(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"[0-9]"),
        1
        - F.length(
            regexp_replace(
                lower(value), _regex_alternation(secret_words.DICTIONARY), ""
            )
        )
        / length,
        value.rlike(f"^(?:{_regex_alternation(secret_words.ISSUER_PREFIXES)})"),
        lower(path).rlike(_regex_alternation(secret_words.SAMPLE_PATHS)),
        lower(path).rlike(_regex_alternation(secret_words.SETTINGS_PATHS)),
        before.rlike(r"""(?:[:=]|=>)[ \t]*["']?\z"""),
        key_name.rlike(_regex_alternation(secret_words.SECRET_NAMES))
        | before.rlike(r"://[^\s:/@]+:\z"),
        key_name.rlike(_regex_alternation(secret_words.PUBLIC_NAMES)),
        regexp_count(context, lit(_regex_alternation(secret_words.SECRET_NAMES))),
        regexp_count(context, lit(_regex_alternation(secret_words.PLACEHOLDER_WORDS))),
    )
    return array(*(feature.cast("double") for feature in features))


def _split_at_candidates() -> Column:
    """Split the text into candidate ``values`` and the ``gaps`` around them (null if there are no candidates)."""
    text = text_or_empty()

    def with_gaps(matches: Column) -> Column:
        return struct(
            matches.alias("values"),
            when(size(matches) > 0, split(text, _CANDIDATE_PATTERN)).alias("gaps"),
        )

    matches = when(
        text.rlike(_PREFILTER_PATTERN),
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0),
    ).otherwise(array())
    return evaluate_once(let(matches, with_gaps))


def _candidate_context(split_text: Column, index: Column) -> Column:
    """Return the text immediately before and after the candidate at ``index``."""
    values = split_text["values"]
    gaps = split_text["gaps"]
    before = concat_ws("", get(gaps, index - 1), get(values, index - 1), gaps[index])
    return array(
        F.right(before, lit(CONTEXT_CHARACTERS)),
        F.left(gaps[index + 1], lit(CONTEXT_CHARACTERS)),
    )


def _path_or_empty(column: str | None) -> Column:
    return coalesce(col(column).cast("string"), lit("")) if column else lit("")


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(words, key=len, reverse=True)))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in ``toDebugString`` output to SQL. MLlib has no other public API for tree nodes."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\d)\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"
