"""Tests for the CRF against brute-force enumeration and for the classifier on held-out labels."""

import shutil
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.chain_crf import ChainCrf, ChainBatch
from ledgerloom.llm.quality import QualityModel, filter_by_quality, score_quality
from ledgerloom.llm.queries import quality_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"
LENGTHS = np.array([1, 5, 3])
FEATURES = np.random.default_rng(0).normal(size=(9, 3))
VALUES = np.random.default_rng(1).normal(size=7)


def field(params):
    return ChainCrf(params[:3], params[3:].reshape(2, 2))


def enumerate_labellings(crf, features):
    """Return all possible label sequences for one chain and their probabilities."""
    labels = np.array(list(product([0, 1], repeat=len(features))))
    scores = labels @ features @ crf.weights + crf.transitions[
        labels[:, :-1], labels[:, 1:]
    ].sum(1)
    return labels, np.exp(scores) / np.exp(scores).sum()


def generate_corrupted_prose(seed, words):
    """Generate low-quality text by uppercasing prose and inserting symbols."""
    return generate_prose(seed, words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            "\n".join(
                (generate_prose if n % 3 else generate_corrupted_prose)(
                    (n, line), 5 + n % 30
                )
                for line in range(4)
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 0),
        (None, 1),
        (2, None),
        (4, 7),
    ]
    return QualityModel.fit(
        with_conflicting_columns(table(spark, texts)),
        table(spark, labels * 2, LABELS_SCHEMA),
    )


def test_marginals_and_likelihood_match_brute_force():
    crf = field(VALUES)
    chains = ChainBatch(LENGTHS)
    observed = np.array([1, 0, 0, 1, 1, 0, 1, 1, 0])
    marginals, likelihood = [], 1
    for start, length in zip(chains.starts, LENGTHS):
        labels, probabilities = enumerate_labellings(
            crf, FEATURES[start : start + length]
        )
        marginals.extend(probabilities @ labels)
        likelihood *= probabilities[
            (labels == observed[start : start + length]).all(axis=1)
        ].item()
    loss, gradient = crf.loss(FEATURES, observed, chains)
    assert crf.marginals(FEATURES, chains) == pytest.approx(marginals)
    assert loss == pytest.approx(-np.log(likelihood))
    perturbed_losses = [
        field(VALUES + step).loss(FEATURES, observed, chains)[0]
        for step in 1e-6 * np.eye(7)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_labels_lines_and_weights_scores_by_length(spark, model):
    lines = [
        generate_prose(1, 90),
        generate_prose(2, 20),
        generate_prose(3, 20),
        generate_corrupted_prose(4, 10),
        generate_corrupted_prose(5, 10),
        generate_corrupted_prose(6, 10),
    ]
    (row,) = score_quality(table(spark, [(1, "\n".join(lines))]), model).collect()
    assert row.good_lines == [True] * 3 + [False] * 3
    weights = [len(line) + 1 for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=weights))


def test_scores_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "\n".join([generate_corrupted_prose(1, 5)] * 5000))]
    documents = with_conflicting_columns(table(spark, rows))
    scores = score_quality(documents, model).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert (
        scores[-(2**63)] == pytest.approx(scores[-7])
        and scores[1] < 0.1 < 0.9 < scores[None]
    )
    expected = [(*row, *CONFLICTING_COLUMNS) for row in rows if scores[row[0]] >= 0.7]
    assert_same_rows(filter_by_quality(documents, model), expected)
    assert score_quality(table(spark, []), model).isEmpty()


def test_model_without_labels_returns_neutral_score(spark):
    documents = table(spark, [(1, "One.\nTwo.\nThree.")])
    for labels, max_lines in ([], 10), ([(1, 1)], 2):
        model = QualityModel.fit(
            documents, table(spark, labels, LABELS_SCHEMA), max_lines=max_lines
        )
        assert score_quality(documents, model).first().score == pytest.approx(0.5)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    scored = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    assert all(scored[row["doc_id"]].held_out == (row in held_out) for row in labels)
    for quality, min_recall in (1, 0.98), (0, 0.8):
        predictions = [
            scored[r["doc_id"]].predicted for r in held_out if r["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert_same_rows(quality_scores(spark, str(tmp_path)), scored.values())
