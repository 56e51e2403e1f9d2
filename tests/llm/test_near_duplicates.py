"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from cardsentry.llm.components import connected_components
from cardsentry.llm.minhash import MinHash
from cardsentry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, prose, words


def apply_random_edits(original: list[str], seed: int, n_edits: int) -> list[str]:
    edit_positions = random.Random(seed).sample(range(len(original)), n_edits)
    return [
        f"edit{seed}x{position}" if position in edit_positions else word
        for position, word in enumerate(original)
    ]


def assert_groups_match_all_pairs(
    spark, texts: list[str | None], width: int, **options
) -> int:
    texts_by_id = dict(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    expected = plain.near_duplicate_groups(texts_by_id, width)
    groups_df = group_near_duplicates(
        documents(spark, texts_by_id.items()), MinHash(shingle_words=width), **options
    )
    assert_same_rows(groups_df.drop("text_hash"), expected)
    return sum(not is_kept for *_, is_kept in expected)


def test_grouping_handles_duplicates_chains_threshold_ties_and_edge_cases(spark):
    edit_chain = [words(1, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    long_doc = words(2, 60_000)
    threshold_cases = [words(3, 11), words(3, 9), words(4, 101), words(4, 80)]
    texts = [
        " ".join(tokens)
        for tokens in (
            *edit_chain,
            long_doc,
            apply_random_edits(long_doc, 0, 500),
            *threshold_cases,
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        prose(5),
        prose(5).replace(" ", "\t ").replace("a", "A"),
    ]
    assert (
        assert_groups_match_all_pairs(spark, texts, width=2) == 12 + 1 + 1 + 4 + 1 + 1
    )


def test_multi_block_group_preserves_edges_between_outliers(spark):
    original = words(1, 200)
    near_duplicates = [
        apply_random_edits(original, seed, seed % 3) for seed in range(60)
    ]
    outliers = [apply_random_edits(original, seed, 6) for seed in range(100, 130)]
    outlier_variants = [
        apply_random_edits(outlier, 200 + index, 1)
        for index, outlier in enumerate(outliers[:10])
    ]
    texts = [
        " ".join(tokens) for tokens in near_duplicates + outliers + outlier_variants
    ]
    assert (
        69 <= assert_groups_match_all_pairs(spark, texts, width=5, block_slots=16) < 90
    )


def test_finds_cross_block_edges_when_all_documents_share_buckets(spark, monkeypatch):
    paired_docs = [words(seed // 2, 50 + seed % 2) for seed in range(40)]
    single_star_df = create_df(
        spark, "pivot long, doc_id long", [(0, doc_id) for doc_id in range(40)]
    )
    monkeypatch.setattr(
        "cardsentry.llm.near_duplicates._stars", lambda originals: single_star_df
    )
    groups_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, paired_docs))), block_slots=8
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        [(doc_id, doc_id // 2 * 2) for doc_id in range(40)],
    )


def test_deduplication_keeps_one_row_per_group_without_broadcast_joins(
    spark, nothing_fits_a_broadcast
):
    expected_rows = [
        *dict.fromkeys(edge_case_rows(long_words=1_000)),
        (1, prose(10)),
        (1, prose(11)),
        (None, prose(10)),
    ]
    duplicate_rows = [
        (n, prose(10) + " too" * (n % 2)) for n in range(2, 400)
    ] + expected_rows[-4:]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows)),
        documents(spark, expected_rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_lsh_band_collisions_match_theoretical_rate():
    minhash = MinHash(shingle_words=1)

    def count_matching_bands(seed: int) -> int:
        tokens = [f"{seed}.{n}" for n in range(100)]
        left_bands, right_bands = (
            minhash.sketch(" ".join(subset).encode())[2]
            for subset in (tokens[:90], tokens[10:])
        )
        return (left_bands == right_bands).sum()

    match_counts = np.array([count_matching_bands(seed) for seed in range(2_000)])
    match_prob = 0.8**4
    assert (match_counts.mean(), match_counts.var()) == pytest.approx(
        (28 * match_prob, 28 * match_prob * (1 - match_prob)), rel=0.1
    )
    assert match_counts.min() >= 2 and minhash.miss_chance(0.8) < 1e-5


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 130))]
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(45)]
    roots = plain.components(range(260), edges)
    actual_df = connected_components(
        create_df(
            spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert_same_rows(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )
