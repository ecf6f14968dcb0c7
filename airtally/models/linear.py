"""Ridge regression via the normal equations: one aggregation pass, then a small fixed-size solve."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import aggregate, array, literal
from airtally.sources import files

RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept, a weight per feature column, and the training RMSE."""

    intercept: float
    weights: dict[str, float]
    rmse: float

    @property
    def prediction(self) -> str:
        """The SQL expression for a row's prediction."""
        terms = [
            f"{literal(weight)} * {feature}" for feature, weight in self.weights.items()
        ]
        return f"({' + '.join([literal(self.intercept), *terms])})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model."""
        text = files.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        return cls(**json.loads(text))


def fit_linear(df: DataFrame, feature_cols: Sequence[str], target: str) -> LinearModel:
    """Fit a ridge regression for the ``target`` expression. On empty input, the model predicts zero."""
    sums = aggregate(df, sums=_cross_product_sums_expr(feature_cols, target)).collect()[
        0
    ]["sums"]
    return _solve_ridge([sums], feature_cols)


def fit_cross_validation_models(
    df: DataFrame, feature_cols: Sequence[str], target: str, n_folds: int
) -> list[LinearModel]:
    """Fit one model per value of the zero-based ``fold`` column, training on all the other folds."""
    sums = sorted(
        aggregate(
            df, "fold", sums=_cross_product_sums_expr(feature_cols, target)
        ).collect()
    )
    return [
        _solve_ridge(
            [fold_sums for fold, fold_sums in sums if fold != held_out], feature_cols
        )
        for held_out in range(n_folds)
    ]


def _cross_product_sums_expr(feature_cols: Sequence[str], target: str) -> str:
    terms = ["1D", *feature_cols, f"({target})"]
    pairs = zip(*np.triu_indices(len(terms)), strict=True)
    return array(f"coalesce(sum({terms[i]} * {terms[j]}), 0)" for i, j in pairs)


def _solve_ridge(
    partial_sums: Sequence[Sequence[float]], feature_cols: Sequence[str]
) -> LinearModel:
    size = len(feature_cols) + 2
    gram = np.zeros((size, size))
    for sums in partial_sums:
        gram[np.triu_indices(size)] += sums
    gram += np.triu(gram, 1).T

    n_rows = max(gram[0, 0], 1)
    means = gram[0, 1:] / n_rows
    scatter = gram[1:, 1:] - n_rows * np.outer(means, means)
    penalty = RIDGE_PENALTY * np.eye(len(feature_cols))
    weights = np.linalg.solve(scatter[:-1, :-1] + penalty, scatter[:-1, -1])
    residual_coefs = np.append(-weights, 1)
    return LinearModel(
        intercept=float(residual_coefs @ means),
        weights=dict(zip(feature_cols, weights.tolist(), strict=True)),
        rmse=math.sqrt(max(residual_coefs @ scatter @ residual_coefs, 0) / n_rows),
    )
