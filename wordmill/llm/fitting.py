"""Logistic regression on a bounded sample, and tables kept between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.storage import run_folder


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until the driver's heap is collected, which may take long.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once to the session's shared folder and read from there."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(labels: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``per_class`` rows of each label 0 and 1, chosen by a hash of the id."""
    rows = labels.select("doc_id", F.col(label_col).alias("label")).where("doc_id IS NOT NULL")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    return rows.where("label = 0").orderBy(*order).limit(per_class).union(rows.where("label = 1").orderBy(*order).limit(per_class))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights, bias last, of a ridge-penalised logistic regression found by Newton's method.

    Without rows of both labels, all weights are 0.
    """
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    if len(np.unique(labels)) < 2:
        return weights
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
