"""Score toxicity severity using ordinal regression on sparse word features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, lit, try_divide

from ratewright.llm.arrays import flatten_list_array, to_list_array
from ratewright.llm.frames import annotate_documents, sample_labelled_documents
from ratewright.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from ratewright.llm.words import ALPHANUMERIC, TokenizedTexts
from ratewright.session import checkpoint

MAX_GRADES = 32
# Word prefixes of these byte lengths act as stem features, so the model generalizes across inflections.
_STEM_BYTES = (3, 5)
_FEATURE_BITS = 40
_USUAL_WORDS, _PADDING_WORDS = 200, 50
# Feature selection requires a minimum document frequency and a highly significant association with the grade.
_MIN_DOCUMENTS, _MIN_CHI_SQUARE = 3, 15.0


@dataclass(frozen=True)
class SeverityModel:
    """Selected feature hashes, the grades seen in training, and the fitted ordinal regression."""

    features: pa.Array
    grades: np.ndarray
    regression: OrdinalModel


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    grade_col: str = "grade",
    max_labelled: int = 20_000,
    max_features: int = 1024,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model on ``labels``, which map document ids to integer grades: 0 is harmless, higher is more severe.

    Uses at most ``max_labelled`` labelled documents. Spark runs a chi-square test of each word and stem against
    the grade and selects the top ``max_features``; only those are collected to the driver for fitting.
    Null ids and grades are ignored, and duplicate rows count once. If all grades are equal, the model
    always predicts that grade. With no labels, it predicts 0.
    """
    grades_df = labels.select("doc_id", col(grade_col).cast("int").alias("grade"))
    sample_df = checkpoint(
        sample_labelled_documents(documents, grades_df, "grade", max_labelled)
    )
    grade_counts = dict(sorted(sample_df.groupBy("grade").count().collect()))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(
            f"The labels have {len(grade_counts)} different grades; an ordinal scale has at most {MAX_GRADES}"
        )
    n_docs = sum(grade_counts.values())
    doc_freq = col("holders")

    features_df = annotate_documents(
        sample_df, _present_features, "features array<long>"
    )
    squares = sum(
        (
            count_if(col("grade") == grade) ** 2 / size
            for grade, size in grade_counts.items()
        ),
        lit(0.0),
    )
    by_feature = features_df.select(
        "grade", explode("features").alias("feature")
    ).groupBy("feature")
    stats_df = by_feature.agg(count("*").alias("holders"), squares.alias("squares"))
    chi_square = try_divide(
        (col("squares") * n_docs - doc_freq**2) * n_docs, doc_freq * (n_docs - doc_freq)
    )
    significant_df = stats_df.filter(
        (doc_freq >= _MIN_DOCUMENTS) & (chi_square >= _MIN_CHI_SQUARE)
    )
    features = (
        significant_df.orderBy(chi_square.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .combine_chunks()
    )

    encoded_df = annotate_documents(
        sample_df,
        partial(_encode_features_as_lists, features),
        "columns array<int>, values array<float>",
    )
    table = (
        encoded_df.select("doc_id", "grade", "columns", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    (columns, offsets), (values, _) = flatten_list_array(
        table["columns"]
    ), flatten_list_array(table["values"])
    feature_matrix = SparseRows(
        n_docs,
        np.repeat(np.arange(n_docs), np.diff(offsets)),
        columns.to_numpy(),
        values.to_numpy(),
    )
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    grades = grades if n_docs else np.zeros(1, np.int32)
    return SeverityModel(
        features,
        grades,
        fit_ordinal(feature_matrix, levels, len(features), len(grades), penalty),
    )


def predict_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row's full text without a shuffle, adding or overwriting these columns:

    - ``expected_severity``: the mean of the predicted grade distribution;
    - ``grade``: the median of that distribution;
    - ``p_toxic`` and ``toxic``: the probability of a grade above 0, and whether it exceeds 0.5.

    A null or empty text has no features and gets the baseline prediction. Duplicate rows get identical scores.
    """
    schema = "expected_severity double, grade int, p_toxic double, toxic boolean"
    return annotate_documents(documents, partial(_predict_shard, model), schema)


def _hashed_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and stem."""
    text_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = [
        words.hashes(),
        *(
            ~words.hashes(stem_length)[lengths > stem_length]
            for stem_length in _STEM_BYTES
        ),
    ]
    rows = [
        text_indices,
        *(text_indices[lengths > stem_length] for stem_length in _STEM_BYTES),
    ]
    return np.concatenate(rows), (np.concatenate(hashes) >> 64 - _FEATURE_BITS).view(
        np.int64
    )


def _count_row_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_keys, counts = np.unique(
        rows << _FEATURE_BITS | features, return_counts=True
    )
    return packed_keys >> _FEATURE_BITS, packed_keys & (1 << _FEATURE_BITS) - 1, counts


def _present_features(texts: list[bytes]) -> tuple[pa.Array]:
    rows, features, _ = _count_row_features(
        *_hashed_features(TokenizedTexts(texts, ALPHANUMERIC))
    )
    return (to_list_array(features, np.searchsorted(rows, np.arange(len(texts) + 1))),)


def _encode_features(features: pa.Array, texts: list[bytes]) -> SparseRows:
    """Encode texts as square roots of normalized term frequencies, so length alone does not raise severity."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    rows, hashes = _hashed_features(words)
    columns = pc.index_in(hashes, value_set=features).fill_null(-1).to_numpy()
    rows, columns, counts = _count_row_features(
        rows[columns >= 0], columns[columns >= 0]
    )
    frequencies = counts * _USUAL_WORDS / (words.counts()[rows] + _PADDING_WORDS)
    return SparseRows(len(texts), rows, columns, np.sqrt(frequencies))


def _encode_features_as_lists(
    features: pa.Array, texts: list[bytes]
) -> tuple[pa.Array, pa.Array]:
    encoded = _encode_features(features, texts)
    offsets = np.searchsorted(encoded.rows, np.arange(len(texts) + 1))
    return to_list_array(encoded.columns.astype(np.int32), offsets), to_list_array(
        encoded.values.astype(np.float32), offsets
    )


def _predict_shard(model: SeverityModel, texts: list[bytes]) -> tuple:
    exceedance_probs = model.regression.exceedance(
        _encode_features(model.features, texts)
    )
    probabilities = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
    p_toxic = probabilities[:, model.grades > 0].sum(axis=1)
    return (
        probabilities @ model.grades,
        model.grades[(exceedance_probs > 0.5).sum(axis=1)],
        p_toxic,
        p_toxic > 0.5,
    )
