"""Tests for secret scanning. All credentials here are synthetic and grant no access."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import array, avg, col, length, lit

from ratewright.llm import queries
from ratewright.llm.secret_examples import generate_synthetic_findings
from ratewright.llm.secret_scan import (
    MASK,
    candidate_features,
    fit_secret_forest,
    list_candidates,
    list_findings,
    scan_secrets,
)
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
KEY_LINES = ["Zm9v4kQx7Lp2Tb9Rw1" * 3, "Hs3Jf0Gy5Ua+Eo7Ri/" * 3, "Xr2Tq7Lm=="]


def make_pem_block(label, *headers, newline="\n"):
    return newline.join(
        [f"-----BEGIN {label}-----", *headers, *KEY_LINES, f"-----END {label}-----"]
    )


SECRETS = {
    "password={}": "c7ced47da88d44a3b8",
    'token = "{}"': "93f225f22ac4fd8e52991f66d5fe2fb55b67009f",
    "the {} of": "AKIA" + "Q7RZW3MKX2PLV9TD",
    "see {}": "ghp_" + "R8kq2LmZx0Vb7TnW4cYp1HsJd9FgA3eUo6Ki",
    "AWS_SECRET_ACCESS_KEY={}": "p9Xr2Tq7Lm/Z4vKb8Nc1Wd6Hs3Jf0Gy5Ua+Eo7Ri",
    "postgres://app:{}@db/main": "t4Kz9qLw2Xv",
    "'password' => '{}',": "t4Kz9qLw2Xv",
    "key\n{}\ndone": make_pem_block("RSA PRIVATE KEY"),
    "locked\n{}\ndone": make_pem_block(
        "RSA PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,0F3A9C5E",
        "",
    ),
    "mail\n{}\ndone": make_pem_block(
        "PGP PRIVATE KEY BLOCK", "Version: 2", "", newline="\r\n"
    ),
    '"private_key": "{}\\n",': make_pem_block("PRIVATE KEY", newline="\\n"),
}
NON_SECRETS = (
    "commit 93f225f22ac4fd8e52991f66d5fe2fb55b67009f",
    "sha256: c7ced47da88d44a3b8c7ced47da88d44a3b8",
    "request_id=3f2b8c1e-77aa-4c0d-9e51-0a6d2f4b9c83",
    "api_key = YOUR_API_KEY_HERE",
    "password=xxxxxxxxxxxx",
    "token = getAccessToken",
    "paid with 4146510152328576 today",
)


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_masks_secrets_and_preserves_non_secrets(spark, forest):
    texts = [
        *(template.format(value) for template, value in SECRETS.items()),
        *NON_SECRETS,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        row
        for _, row in sorted(
            collect_by_id(scan_secrets(make_corpus(spark, texts), forest)).items()
        )
    ]
    assert [row.clean_text for row in rows] == [
        *(template.format(MASK) for template in SECRETS),
        *NON_SECRETS,
        *EDGE_CASE_TEXTS,
    ]
    assert all(row.candidates for row in rows[: -len(EDGE_CASE_TEXTS)])


def test_forest_accuracy_on_holdout_findings(spark, forest):
    holdout_df = generate_synthetic_findings(spark, per_shape=190).subtract(
        generate_synthetic_findings(spark)
    )
    features = array(
        candidate_features(*map(col, ("value", "before", "after", "path")))
    )
    is_correct = (forest.vote_shares("features")[0] > 0.5) == col("is_secret")
    assert (
        holdout_df.withColumn("features", features)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.97
    )


def test_query_masks_sample_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    scanned_df = queries.masked_secrets(spark, data_dir)
    scanned_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    secret_pattern = r'(?i)(?<=token = ")\w+|(?<=password=)\w+|AKIA[0-9A-Z]{16}'
    expected = {
        doc_id: re.subn(secret_pattern, MASK, text)
        for doc_id, text in read_sample_mapping(data_dir, "documents").items()
    }
    assert any(count for _, count in expected.values())
    assert {
        doc_id: (row.clean_text, row.n_secrets)
        for doc_id, row in collect_by_id(scanned_df).items()
    } == expected


def test_forest_learns_to_ignore_paths_without_secrets(spark):
    rng = Random(0)
    findings = [
        (rng.randbytes(8).hex(), "token=", None, path, path == ".env")
        for path in (".env", "tests/a") * 100
    ]
    custom_forest = fit_secret_forest(
        table(
            spark,
            FINDING_SCHEMA,
            [*findings, (None, "", "", "", True), ("a", "", "", "", None)],
        )
    )
    files_df = table(
        spark,
        "path string, text string",
        [(path, "token=0f3a9c5e71b2d846") for path in (".env", "tests/b")],
    )
    assert [
        row.n_secrets
        for row in scan_secrets(files_df, custom_forest, path="path").collect()
    ] == [1, 0]


def test_training_on_triaged_candidates_removes_false_positives(spark, forest):
    rng = Random(0)
    token_pairs = [
        (rng.randbytes(6).hex(), rng.randbytes(20).hex()) for _ in range(120)
    ]
    documents_df = make_corpus(
        spark,
        [
            f"page_token={page_token} and access_token={access_token}"
            for page_token, access_token in token_pairs
        ],
    )
    triaged_df = list_candidates(documents_df.where("doc_id < 100")).withColumn(
        "is_secret", length("value") == 40
    )
    holdout_df = documents_df.where("doc_id >= 100")
    assert not scan_secrets(holdout_df, forest).where("n_secrets = 2").isEmpty()
    for doc_id, row in collect_by_id(
        scan_secrets(holdout_df, fit_secret_forest(triaged_df))
    ).items():
        assert (
            row.clean_text
            == f"page_token={token_pairs[doc_id][0]} and access_token={MASK}"
        )


def test_list_candidates_handles_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a=123456; b", None),
        "cut",
        "value",
        "path",
    )
    assert list_candidates(documents_df).collect() == [
        (doc_id, "123456", "a=", "; b", "") for doc_id in (1, 1, None)
    ]
    assert list_candidates(make_corpus(spark, EDGE_CASE_TEXTS)).isEmpty()
    assert list_candidates(make_corpus(spark, [])).isEmpty()


def test_finding_offsets_are_correct_in_long_text(spark, forest):
    rng = Random(0)
    tokens = [rng.randbytes(20).hex() for _ in range(1500)]
    text = "".join(
        f"{generate_text(rng, 60)} commit {token[::-1]} and token={token} "
        for token in tokens
    )
    findings = (
        list_findings(scan_secrets(make_corpus(spark, [text]), forest))
        .orderBy("start")
        .collect()
    )
    assert [text[row.start : row.start + row.length] for row in findings] == tokens


def test_scan_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    untrained_forest = fit_secret_forest(table(spark, FINDING_SCHEMA, []))
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a=123456", None),
        "cut",
        "scores",
        "x",
        "n_secrets",
    )
    scanned_df = scan_secrets(
        documents_df.withColumn("path", lit(None)), untrained_forest, path="path"
    )
    assert scanned_df.select("clean_text", "n_secrets").collect() == [
        (f"a={MASK}", 1)
    ] * 3 + [(None, 0)]
    assert scanned_df.select("cut", "scores", "x").distinct().collect() == [
        ("mine",) * 3
    ]
    assert scan_secrets(make_corpus(spark, []), untrained_forest).isEmpty()
