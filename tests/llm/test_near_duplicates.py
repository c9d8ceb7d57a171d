"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

from __future__ import annotations

from random import Random

import pytest

from ratewright.llm import frames, queries
from ratewright.llm.components import connected_components
from ratewright.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from ratewright.llm.parity import Similarity
from tests.builders import table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    generate_text,
    read_sample_mapping,
    with_conflicting_columns,
    make_corpus_with_edge_case_ids,
)


def expected_clusters(texts, ngram_size=5, threshold_pct=80):
    component_ids = plain.components(
        texts, plain.jaccard_links(texts, ngram_size, threshold_pct)
    )
    return sorted(
        (doc_id, len(plain.shingles(text, ngram_size)), component_ids[doc_id])
        for doc_id, text in texts.items()
    )


@pytest.fixture(scope="module")
def texts():
    """Generate variants near the threshold and size-band boundaries, an edit chain, boilerplate and edge cases."""
    rng = Random(0)
    samples = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "a  B c\nd",
        "a b c d e",
    ]
    for n_words in (8, 9, 14, 36, 40, 68, 75, 140, 300):
        base_words = generate_text(rng, n_words).split()
        samples += [
            " ".join(base_words[: n_words - n_dropped])
            for n_dropped in {0, 1, (n_words - 4) // 5, (n_words - 4) // 5 + 1}
        ]
        samples += [
            apply_random_edits(
                rng, " ".join(base_words), rng.randint(1, n_words // 30 + 1)
            )
            for _ in range(6)
        ]
    cluster_text, chain_text = generate_text(rng, 120), generate_text(rng, 100)
    samples += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(120)
    ]
    samples += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(30)]
    samples += [
        f"{generate_text(rng, n_words)} {chain_text}" for n_words in range(5, 80, 5)
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(samples)), samples))


def test_near_duplicates_query_matches_reference(spark, data_dir):
    assert sorted(
        queries.near_duplicates(spark, data_dir).collect()
    ) == expected_clusters(read_sample_mapping(data_dir, "documents"))


@pytest.mark.parametrize(
    ("width", "percent", "tile_bytes"), [(5, 80, 4000), (2, 50, 1 << 20)]
)
def test_clusters_match_reference_regardless_of_tile_size(
    spark, texts, width, percent, tile_bytes
):
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), Similarity(width, percent), tile_bytes=tile_bytes
    )
    assert sorted(clusters_df.collect()) == expected_clusters(texts, width, percent)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    pairs_df, documents_df = find_similar_pairs(
        make_corpus(spark, texts), tile_bytes=20_000
    )
    original_ids = {row.doc_id: row.original_id for row in documents_df.collect()}
    assert all(
        texts[doc_id] == texts[original_id] and original_id <= doc_id
        for doc_id, original_id in original_ids.items()
    )
    assert sorted(pairs_df.collect()) == sorted(
        plain.jaccard_links({doc_id: texts[doc_id] for doc_id in original_ids.values()})
    )


def test_compares_long_texts_without_truncation(spark):
    rng = Random(0)
    prefix = generate_text(rng, 60_000)
    suffixes = [generate_text(rng, n_words) for n_words in (100, 200, 20_000)]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, [f"{prefix} {suffix}" for suffix in suffixes])
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    documents_df = with_conflicting_columns(
        make_corpus_with_edge_case_ids(spark, "a b c", "A B C"),
        "component_id",
        "turn",
        "digest",
    )
    assert drop_near_duplicates(documents_df).collect() == [
        (1, "a b c", "mine", "mine", "mine")
    ]
    assert cluster_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_merges_connected_components_across_tasks(spark):
    rng = Random(0)
    shuffled_ids = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((999, n) for n in range(300, 500)),
        (7, 7),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    actual = connected_components(
        table(spark, "a long, b long", edges), links_per_task=150
    ).collect()
    expected = plain.components(range(1000), edges)
    assert sorted(actual) == [
        (doc_id, component_id)
        for doc_id, component_id in expected.items()
        if doc_id != component_id
    ]
