"""Per-group linear models, fitted in a single pass with support for missing features.

MLlib fits one model per job and requires complete rows. Here each task computes partial sums of
cross products, Spark aggregates them by model, and each model is solved from its small Gram
matrix. Models are stored as table rows, so they can be saved, loaded and joined like other data.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from renalflow.operators.joins import skew_join
from renalflow.sources.versioned_table import VersionedTable

# Each feature contributes its value times its weight, or its `when_missing` entry if null.
MODEL_SCHEMA = (
    "model string, inputs array<string>, examples bigint, intercept double, "
    "weights array<double>, when_missing array<double>"
)


def model_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, MODEL_SCHEMA)


def fit_models(
    train_df: DataFrame, feature_cols: Sequence[str], ridge: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of `label` on `feature_cols` for each value of the `model` column.

    Features must be finite or null. Nulls are mean-imputed and get a missing-indicator term.
    `ridge` shrinks the standardized weights toward zero, like that many pseudo-observations.
    """
    feature_cols = list(feature_cols)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            partial_sums = [
                (model, _cross_products(group, feature_cols))
                for model, group in batch.groupby("model")
            ]
            yield pd.DataFrame(partial_sums, columns=["model", "cells"])

    def solve_model(gram_pdf: pd.DataFrame) -> pd.DataFrame:
        flat_gram = gram_pdf.sort_values("cell")["total"].to_numpy()
        return pd.DataFrame(
            [
                (
                    gram_pdf["model"].iloc[0],
                    feature_cols,
                    *_solve(flat_gram, len(feature_cols), ridge),
                )
            ]
        )

    return (
        train_df.where("model IS NOT NULL AND label IS NOT NULL")
        .selectExpr(
            "model",
            *(f"double({column}) AS {column}" for column in [*feature_cols, "label"]),
        )
        .mapInPandas(compute_partial_sums, "model string, cells array<double>")
        .selectExpr("model", "posexplode(cells) AS (cell, total)")
        .groupBy("model", "cell")
        .agg(expr("sum(total) AS total"))
        .groupBy("model")
        .applyInPandas(solve_model, MODEL_SCHEMA)
    )


def with_estimates(
    df: DataFrame, models: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add an `estimate` column using each row's `model`, or null if that model was not fitted."""
    terms = (
        f"coalesce({column} * weights[{i}], when_missing[{i}])"
        for i, column in enumerate(feature_cols)
    )
    matching_models = models.where(col("inputs") == lit(list(feature_cols)))
    return skew_join(df, matching_models, ["model"], "left").selectExpr(
        *df.columns, f"intercept + {' + '.join(terms)} AS estimate"
    )


def fit_and_estimate(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    ridge: float = 1.0,
) -> DataFrame:
    """Fit models on `train_df`, save them to `path`, and reload them to score `inference_df`."""
    table = model_table(train_df.sparkSession, path)
    table.replace(fit_models(train_df, feature_cols, ridge))
    return with_estimates(inference_df, table.read(), feature_cols)


def _cross_products(pdf: pd.DataFrame, feature_cols: list[str]) -> np.ndarray:
    """Return the flattened Gram matrix of the intercept, features, missing indicators and label."""
    values = pdf[feature_cols].to_numpy()
    is_missing = np.isnan(values)
    matrix = np.column_stack(
        [np.ones(len(pdf)), np.where(is_missing, 0, values), is_missing, pdf["label"]]
    )
    return np.einsum("ri,rj->ij", matrix, matrix).ravel()


def _solve(flat_gram: np.ndarray, num_features: int, ridge: float) -> tuple:
    """Solve the normal equations and return `examples`, `intercept`, `weights`, `when_missing`."""
    size = 2 * num_features + 2
    count = flat_gram[0]
    moments = flat_gram.reshape(size, size) / count
    value_idx = np.arange(1, num_features + 1)
    indicator_idx = np.arange(num_features + 1, 2 * num_features + 1)

    non_null_rate = 1 - moments[0, indicator_idx]
    means = np.divide(
        moments[0, value_idx],
        non_null_rate,
        out=np.zeros(num_features),
        where=non_null_rate > 0,
    )
    imputation_matrix = np.eye(size)
    imputation_matrix[indicator_idx, value_idx] = means
    moments = imputation_matrix.T @ moments @ imputation_matrix

    column_means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(column_means, column_means)
    variances = covariance.diagonal()[:-1]
    nonconstant_idx = np.flatnonzero(variances > 1e-12 * moments.diagonal()[1:-1])
    std = np.sqrt(variances[nonconstant_idx])
    correlation = covariance[np.ix_(nonconstant_idx, nonconstant_idx)] / np.outer(
        std, std
    )
    regularized = correlation + max(ridge / count, 1e-9) * np.eye(len(nonconstant_idx))
    coefs = np.zeros(2 * num_features)
    coefs[nonconstant_idx] = (
        np.linalg.solve(regularized, covariance[nonconstant_idx, -1] / std) / std
    )

    weights = coefs[:num_features]
    offsets = coefs[num_features:]
    return (
        int(count),
        column_means[-1] - column_means[:-1] @ coefs,
        weights,
        weights * means + offsets,
    )
