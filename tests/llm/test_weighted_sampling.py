"""Tests for consistent weighted sampling against the exact generalised Jaccard similarity."""

import math
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from ledgerloom.llm.weighted_sampling import (
    SAMPLES,
    as_hex,
    estimate_jaccard_similarity,
    compute_weighted_minhash,
)
from tests.llm.support import EDGE_CASE_ROWS, table, with_conflicting_columns
from tests.support.plans import assert_scalable

# Pairs of word-count vectors. The first three pairs share the same words and differ only in weight.
WEIGHTS = [
    ([1], [4]),
    ([9, 1], [1, 9]),
    ([300, 2, 5], [200, 2, 1]),
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([5, 3, 1, 0, 2], [2, 3, 0, 7, 1]),
    ([2, 0], [0, 2]),
    ([3, 1], [3, 1]),
]
TRIALS = 150


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (
            f"{case} {trial} {side}",
            "".join(f"w{trial}x{i} " * n for i, n in enumerate(counts)),
        )
        for case, pair in enumerate(WEIGHTS)
        for trial in range(TRIALS)
        for side, counts in enumerate(pair)
    ]
    result = compute_weighted_minhash(table(spark, rows, "doc_id string, text string"))
    signatures = dict(result.collect())
    assert_scalable(result)
    for case, (left, right) in enumerate(WEIGHTS):
        exact = sum(map(min, left, right)) / sum(map(max, left, right))
        collision_rate = mean(
            a == b
            for trial in range(TRIALS)
            for a, b in zip(*(signatures[f"{case} {trial} {side}"] for side in (0, 1)))
        )
        assert abs(collision_rate - exact) <= 4 * math.sqrt(
            exact * (1 - exact) / (TRIALS * SAMPLES)
        )


def test_frequent_words_are_not_oversampled_in_long_text(spark):
    rare_words = " ".join(f"w{number}" for number in range(60_000))
    rows = [
        (1, rare_words),
        (
            2,
            f"{rare_words} " + " ".join(f"x{number % 600}" for number in range(60_000)),
        ),
    ]
    left, right = (
        row.signature
        for row in compute_weighted_minhash(table(spark, rows), 400).collect()
    )
    assert 0.4 < mean(a == b for a, b in zip(left, right, strict=True)) < 0.6


def test_computes_signatures_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "b a  A"),
        (2, "a\nB a"),
        (3, "a b"),
        (3, "other text"),
    ]
    result = compute_weighted_minhash(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    signatures = dict(result)
    assert signatures[-(2**63)] == signatures[-7] == signatures[-6] != signatures[-5]
    assert signatures[1] == signatures[2] != signatures[3]
    assert compute_weighted_minhash(table(spark, []), samples=2).isEmpty()


def test_signatures_are_compared_and_hex_encoded_elementwise(spark):
    left = F.lit([1, 2, 255, 4])
    right = F.lit([1, 3, 255, 2])
    row = (
        spark.range(1)
        .select(estimate_jaccard_similarity(left, right), as_hex(left))
        .first()
    )
    assert tuple(row) == (0.5, "0000000100000002000000ff00000004")
