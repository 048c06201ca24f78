"""Ordinary least squares from one distributed aggregate.

The normal equations need only the cross products of the features, so one
aggregate over the whole table (partial sums per task) produces the
(p+1) x (p+1) Gram matrix and the feature-target products; only those
numbers reach the driver, where the small system is solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NotIdentifiable(ValueError):
    """The least-squares solution is not unique (the features are collinear)."""


def least_squares(df: DataFrame, features: Sequence[str], target: str,
                  rcond: float = 1e-10) -> dict[str, float]:
    """Weights minimising the sum of squared errors, with an intercept named 'intercept'."""
    names = ["intercept", *features]
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    p = len(cols)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"g{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    gram = np.zeros((p, p))
    rhs = np.zeros(p)
    for i in range(p):
        rhs[i] = row[f"b{i}"] or 0.0
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"] or 0.0
    scale = np.sqrt(np.diag(gram))
    if np.any(scale == 0):
        raise NotIdentifiable("a feature is zero on every row")
    scaled = gram / np.outer(scale, scale)
    singular = np.linalg.svd(scaled, compute_uv=False)
    if singular[-1] <= rcond * singular[0]:
        raise NotIdentifiable("the features are collinear; the fit is not unique")
    weights = np.linalg.solve(scaled, rhs / scale) / scale
    return dict(zip(names, (float(w) for w in weights)))


RISK_FEATURES = ("crime_rate", "earthquake_rate", "fire_rate", "flood_freq", "condition_level",
                 "building_age", "main_road_distance", "fire_station_distance", "river_distance", "systems")


def risk_weight_fit(features: DataFrame) -> DataFrame:
    """Fit the house risk factors to the observed claim counts; one row per weight."""
    weights = least_squares(features, RISK_FEATURES, "claim_count")
    return features.sparkSession.createDataFrame(list(weights.items()), "feature string, weight double")
