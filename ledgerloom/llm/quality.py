"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.chain_crf import ChainCrf, ChainBatch
from ledgerloom.llm.corpus import sanitize_text
from ledgerloom.llm.line_features import FEATURE_COUNT, extract_line_features
from ledgerloom.llm.workers import map_batches, ship_library, iter_slices
from ledgerloom.operators.skew import broadcast_if_small

THRESHOLD = 0.7

_DOCUMENTS_PER_CHAIN = 2


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF with the mean and standard deviation used to standardise line features."""

    crf: ChainCrf
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6_000,
        max_lines: int = 200_000,
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

        Lines inherit their document's label. Documents are concatenated in pairs so that the CRF
        also sees label transitions within a chain. Other label values and ids with conflicting
        labels are ignored. If there are no labels, every score is 0.5.

        Args:
            max_documents: Maximum number of training documents, sampled by id hash.
            max_lines: Maximum number of lines in the sample. Documents are never truncated.
        """
        sample = _collect_training_sample(documents, labels, max_documents, max_lines)
        if not len(sample):
            crf = ChainCrf(np.zeros(3 * FEATURE_COUNT + 3), np.zeros((2, 2)))
            return cls(crf, np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT))
        line_counts = sample["lines"].to_numpy()
        line_features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, FEATURE_COUNT)
        )
        mean = line_features.mean(axis=0)
        std = np.maximum(line_features.std(axis=0), 0.05)
        chains = ChainBatch(
            np.add.reduceat(
                line_counts, np.arange(0, len(line_counts), _DOCUMENTS_PER_CHAIN)
            )
        )
        features = _add_context_features((line_features - mean) / std, chains)
        line_labels = np.repeat(sample["quality"].to_numpy(), line_counts)
        return cls(ChainCrf.fit(features, line_labels, chains), mean, std)

    def assess(self, texts: list[str]) -> pa.StructArray:
        """Return the `score` and `line_scores` for each text."""
        line_counts, line_lengths, line_features = extract_line_features(texts)
        chains = ChainBatch(line_counts)
        good_probs = self.crf.marginals(
            _add_context_features((line_features - self.mean) / self.spread, chains),
            chains,
        )
        weights = line_lengths + 1
        score = np.add.reduceat(good_probs * weights, chains.starts)
        score /= np.add.reduceat(weights, chains.starts)
        line_scores = pa.ListArray.from_arrays(
            np.append(chains.starts, len(good_probs)), good_probs
        )
        return pa.StructArray.from_arrays(
            [score.clip(0, 1), line_scores], ["score", "line_scores"]
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's `doc_id`, `score`, and per-line `line_scores` and `good_lines`.

    A line's score is the forward-backward probability that it is good. The document score is the
    mean of its line scores, weighted by line length plus one. A null or empty text counts as one
    empty line. Scores depend only on the text, and no shuffle is required.
    """
    scored = documents.select(
        "doc_id", _build_quality_column(documents, model).alias("assessment")
    )
    good_lines = F.transform("assessment.line_scores", lambda score: score >= 0.5)
    return scored.select("doc_id", "assessment.*", good_lines.alias("good_lines"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`."""
    return documents.filter(
        _build_quality_column(documents, model)["score"] >= threshold
    )


def _build_quality_column(documents: DataFrame, model: QualityModel) -> Column:
    ship_library(documents.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.assess(chunk.to_pylist()) for chunk in iter_slices(texts)]
        )

    return_type = "struct<score: double, line_scores: array<double>>"
    return F.arrow_udf(score_batch, return_type)(sanitize_text())


def _add_context_features(line_features: np.ndarray, chains: ChainBatch) -> np.ndarray:
    """Append the previous and next lines' features, chain boundary flags and a bias term."""
    has_previous = (chains.positions > 0)[:, None]
    has_next = np.roll(has_previous, -1)
    previous_features = np.roll(line_features, 1, axis=0)
    next_features = np.roll(line_features, -1, axis=0)
    columns = [
        line_features,
        previous_features * has_previous,
        next_features * has_next,
        ~has_previous,
        ~has_next,
    ]
    return np.hstack([*columns, np.ones_like(has_next)], dtype=np.float32)


def _collect_training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the `quality` label, number of `lines` and `features` of each sampled document."""
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality", F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", sanitize_text()).join(
        broadcast_if_small(sampled_labels, max_documents), "doc_id"
    )

    def extract_batch_features(batch: pa.RecordBatch) -> list:
        line_counts, _, features = extract_line_features(batch["text"].to_pylist())
        offsets = FEATURE_COUNT * np.append(0, line_counts.cumsum())
        document_features = pa.ListArray.from_arrays(offsets, features.ravel())
        return [batch["turn"], batch["quality"], line_counts, document_features]

    schema = "turn long, quality int, lines long, features array<float>"
    cumulative_window = Window.orderBy("turn", "features").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        map_batches(texts, extract_batch_features, schema)
        .filter(F.col("lines") <= max_lines)
        .distinct()
        .withColumn("lines_so_far", F.sum("lines").over(cumulative_window))
        .filter(F.col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("lines_so_far")
    )
