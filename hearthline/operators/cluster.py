"""Customer segments by k-means over age, credit, education and policy mix.

Built from Spark ML stages, so fitting is distributed: features are
assembled per customer, scaled to unit variance, and clustered with
k-means|| initialisation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.derived import DEFAULT_AS_OF, age_expr
from hearthline.functions.text import category
from hearthline.session import ensure_checkpoint_dir

MAX_COVERAGES = 10_000  # the coverage catalogue is a fixed lookup table


def customer_features(customers: DataFrame, policies: DataFrame, case_coverage: DataFrame,
                      coverage_ids: list[int], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: age, credit score, education and the share of each coverage in its policies."""
    held = (case_coverage.select("case_id", "coverage_id").distinct()
            .join(policies.select("case_id", "customer_id").filter(F.col("customer_id").isNotNull()), "case_id"))
    mix = held.groupBy("customer_id").pivot("coverage_id", coverage_ids).agg(F.count(F.lit(1)))
    share_cols = [str(c) for c in coverage_ids]
    total = sum((F.coalesce(F.col(f"`{c}`"), F.lit(0)) for c in share_cols), F.lit(0))
    mix = mix.select("customer_id", *[(F.coalesce(F.col(f"`{c}`"), F.lit(0)) / F.greatest(total, F.lit(1)))
                                      .alias(f"cov_{c}") for c in share_cols])
    base = customers.select("customer_id", age_expr("birth_date", as_of).cast("double").alias("age"),
                            F.col("credit_score").cast("double").alias("credit"),
                            F.coalesce(category("highest_education"), F.lit("unknown")).alias("education"))
    return base.join(mix, "customer_id", "left").fillna(0.0, subset=[f"cov_{c}" for c in share_cols])


def customer_clusters(customers: DataFrame, policies: DataFrame, case_coverage: DataFrame,
                      coverages: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign each customer to one of ``k`` segments; returns (customer_id, cluster)."""
    catalogue = coverages.select("coverage_id").filter(F.col("coverage_id").isNotNull()).distinct()
    ids = sorted(r[0] for r in catalogue.limit(MAX_COVERAGES + 1).collect())
    if len(ids) > MAX_COVERAGES:
        raise ValueError("coverage catalogue is larger than expected")
    feats = customer_features(customers, policies, case_coverage, ids)
    mix_cols = [f"cov_{c}" for c in ids]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age", "credit"], outputCols=["age_f", "credit_f"], strategy="median"),
        StringIndexer(inputCol="education", outputCol="edu_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["edu_ix"], outputCols=["edu_vec"]),
        VectorAssembler(inputCols=["age_f", "credit_f", "edu_vec", *mix_cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    # Every stage of the fit reads the features again, and so does the result.
    ensure_checkpoint_dir(customers.sparkSession)
    feats = feats.checkpoint()
    return pipeline.fit(feats).transform(feats).select("customer_id", F.col("cluster").cast("int").alias("cluster"))
