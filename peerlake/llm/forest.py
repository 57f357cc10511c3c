"""A random forest trained with Spark ML and compiled to a single SQL expression for inference."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.runtime import cached

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as SQL strings over a feature array `x`, for easy serialization."""

    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the mean tree prediction (0 to 1) for each feature array in an array column."""
        sum_sql = " + ".join(self.trees)
        return F.expr(
            f"transform({features_col}, x -> ({sum_sql}) / {len(self.trees)})"
        )


def fit_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> Forest:
    """Fit a random forest to `examples` (features array<double>, label 0 or 1).

    Empty input produces a forest that always predicts 1. With binary labels, regression splits
    are equivalent to Gini impurity splits, and leaves hold the fraction of positive examples.
    """
    training_data = examples.select(
        array_to_vector("features").alias("features"), "label"
    )
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    with cached(training_data):
        if training_data.isEmpty():
            return Forest(("1D",))
        tree_dumps = [tree.toDebugString for tree in regressor.fit(training_data).trees]
    return Forest(
        tuple(_tree_to_sql(iter(dump.splitlines()[1:])) for dump in tree_dumps)
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next subtree from `toDebugString` lines and convert it to SQL."""
    line = next(line.strip() for line in lines if not line.strip().startswith("Else"))
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = _SPLIT_PATTERN.fullmatch(line).groups()
    return f"if(x[{feature}] <= {threshold}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"
