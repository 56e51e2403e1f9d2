"""Tests that the filtered set join matches a brute-force sliding-window search of every document."""

import random
from fractions import Fraction

import numpy as np
import pytest

from cardsentry.llm.bloom import BloomFilter
from cardsentry.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)

QUESTION = words(100, 30)
ITEMS = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[15:] + words(101, 5))),
    (3, "Two words"),
    (4, "solo"),
    (5, "x " * 12),
    (None, "an item that has no id"),
    (6, None),
    (7, "?!"),
]


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


@pytest.mark.parametrize("containment", [Fraction(1), Fraction(3, 5)])
def test_hits_match_brute_force_search(spark, containment):
    rng = random.Random(0)
    texts = [
        " ".join(QUESTION[:9]),
        " ".join(QUESTION[:10]),
        "_-\n".join(QUESTION).replace("a", "A"),
        "x " * 3_000,
    ]
    texts += [
        "two, WORDS and solo solo",
        "two",
        "An item that has no id!",
        " ".join(QUESTION).upper(),
    ]
    for seed in range(60):
        passage = [
            word if rng.random() < 0.93 else "other"
            for word in QUESTION[rng.randrange(20) :][:22]
        ]
        texts.append(
            prose(seed, seed % 12) + " ".join(passage) + " " + prose(-seed, seed % 5)
        )
    rows = [
        *enumerate(texts),
        *edge_case_rows(50_000),
        (1, texts[1]),
        (1, "clean"),
        (None, texts[2]),
    ]
    actual_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, ITEMS),
        MatchConfig(containment=containment),
    )
    expected = plain.contamination(rows, ITEMS, containment)
    assert_same_rows(actual_df, expected)
    assert expected[2][3] == ["10", "9"] and bool(expected[0][2]) == (containment < 1)


def test_drops_widespread_contamination_without_broadcast_joins(
    spark, nothing_fits_a_broadcast
):
    clean_rows = [*edge_case_rows(1_000), (1, "the same id, but clean")]
    contaminated_rows = [(n, prose(n, 5) + " ".join(QUESTION[:12])) for n in range(500)]
    actual_df = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows), benchmark(spark, ITEMS)
    )
    assert_same_rows(actual_df, documents(spark, clean_rows))


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark, ITEMS)).isEmpty()
    assert_same_rows(
        find_contamination(documents(spark, [(1, "solo")]), benchmark(spark, [])),
        [(1, 1, [], [])],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 101_000)
    matched_indices = BloomFilter.of(
        create_df(spark, "hash long", zip(hashes[:1_000].tolist())), "hash"
    ).admitted(hashes)
    assert (
        matched_indices[:1_000].tolist() == list(range(1_000))
        and len(matched_indices) < 1_050
    )
