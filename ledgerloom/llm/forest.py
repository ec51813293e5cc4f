"""A random forest trained with MLlib and evaluated as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """Decision trees as nested SQL conditionals on the `{features}` array, each voting 0 or 1."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, training_df: DataFrame, num_trees: int, max_depth: int) -> Forest:
        """Train a forest to predict the boolean `label` from the `features` array."""
        vectors = training_df.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        # With the default feature subset size, most trees would miss a rare but predictive feature.
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        ).fit(vectors)
        tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
        return cls(tuple(_tree_to_sql(iter(lines)) for lines in tree_dumps))

    def votes(self, features_expr: str) -> str:
        """Return SQL for the fraction of trees voting 1. Unlike a model, it works in a lambda."""
        return f"({' + '.join(self.trees).format(features=features_expr)}) / {len(self.trees)}"


def _tree_to_sql(lines: Iterator[str]) -> str:
    line = next(lines)
    if not (split := _SPLIT_PATTERN.search(line)):
        return "1" if line.endswith("Predict: 1.0") else "0"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if({{features}}[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
