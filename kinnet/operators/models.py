"""Logistic models of pair relations: fitting, checking, scoring.

Four models are fitted: {relation, type} x {undirected, directed}. Each is a
plain logistic regression without intercept or feature scaling, minimising

    mean_i log(1 + exp(-(2 y_i - 1) w . x_i)) + 0.005 |w|^2,

which is Spark ML's objective with ``regParam=0.01`` and
``elasticNetParam=0``. Spark fits it with L-BFGS; each iteration's gradient is
a distributed tree aggregate, so only the k-vector reaches the driver.

Scoring uses the fitted coefficients as literal column arithmetic, so it stays
inside whole-stage code generation and needs no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_TOPICS = 9
REG_PARAM = 0.01
MAX_ITER = 500
TOL = 1e-8
THRESHOLD = 0.2

MODEL_NAMES = ("relation_undirected", "relation_directed", "type_undirected", "type_directed")


def feature_names(view: str, k: int = N_TOPICS) -> list[str]:
    names = [f"f_{i}" for i in range(k)]
    return names + ["brand", "price"] if view == "directed" else names


class ModelInputError(ValueError):
    """Raised when a model's training rows fail the input checks."""


@dataclass
class PairModel:
    """A fitted model: its name, feature names and coefficients."""

    name: str
    features: list[str]
    coefficients: list[float]

    def margin(self, features: Column | str) -> Column:
        """w . x as column arithmetic over an array<double> column."""
        x = F.col(features) if isinstance(features, str) else features
        total = None
        for i, w in enumerate(self.coefficients):
            term = F.lit(float(w)) * x[i]
            total = term if total is None else total + term
        return total

    def probability(self, features: Column | str) -> Column:
        """p = 1 / (1 + exp(-w . x)), the probability of class 1."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def coefficient_rows(self) -> list[tuple[str, str, float]]:
        return [(self.name, f, float(c)) for f, c in zip(self.features, self.coefficients)]


def check_training_rows(rows: DataFrame, features: str = "features", label: str = "label",
                        width: int | None = None) -> dict:
    """Check a model's input in one pass: both classes present, all values finite,
    and every feature vector of the expected width. Raises ModelInputError."""
    finite = F.forall(features, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < F.lit(float("inf"))))
    stats = rows.agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1.0).alias("n_pos"),
        F.count_if(F.col(label) == 0.0).alias("n_neg"),
        F.count_if(~finite).alias("n_bad_values"),
        F.count_if(~F.col(label).isin(0.0, 1.0) | F.col(label).isNull()).alias("n_bad_labels"),
        F.min(F.size(features)).alias("min_width"),
        F.max(F.size(features)).alias("max_width"),
    ).first().asDict()
    problems = []
    if stats["n_pos"] == 0 or stats["n_neg"] == 0:
        problems.append(f"needs both classes (positives {stats['n_pos']}, negatives {stats['n_neg']})")
    if stats["n_bad_values"]:
        problems.append(f"{stats['n_bad_values']} rows with non-finite values")
    if stats["n_bad_labels"]:
        problems.append(f"{stats['n_bad_labels']} rows with a label other than 0 or 1")
    if width is not None and stats["n"] and (stats["min_width"] != width or stats["max_width"] != width):
        problems.append(f"feature width {stats['min_width']}..{stats['max_width']}, expected {width}")
    if problems:
        raise ModelInputError("; ".join(problems))
    return stats


def fit_pair_model(rows: DataFrame, name: str, names: list[str], features: str = "features",
                   label: str = "label", check: bool = True,
                   max_iter: int = MAX_ITER, tol: float = TOL) -> PairModel:
    """Fit one logistic model on (features array<double>, label double) rows."""
    if check:
        check_training_rows(rows, features, label, width=len(names))
    data = rows.select(array_to_vector(features).alias("features"),
                       F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                            standardization=False, regParam=REG_PARAM, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(data)
    coefs = [float(c) for c in model.coefficients.toArray()]
    if not all(math.isfinite(c) for c in coefs):
        raise ModelInputError(f"{name}: fit gave non-finite coefficients")
    return PairModel(name, names, coefs)


def save_model(model: PairModel, path: str) -> None:
    """Store a model's coefficients as a table at ``path``, in place of an earlier one."""
    rows = [(k, feature, value) for k, (_, feature, value) in enumerate(model.coefficient_rows())]
    table = SparkSession.active().createDataFrame(rows, "position int, feature string, coefficient double")
    table.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str, name: str) -> PairModel:
    """The model stored at ``path``, read through ``spark``."""
    rows = spark.read.parquet(path).orderBy("position").collect()
    return PairModel(name, [r.feature for r in rows], [r.coefficient for r in rows])


def relation_weight(p_undirected: Column, p_directed: Column) -> Column:
    """Strength of a relation: the product of the two models' probabilities."""
    return p_undirected * p_directed


def variance_weight(p_undirected: Column, p_directed: Column) -> Column:
    """Alternative weight p_u (1 - p_u) p_d (1 - p_d); at most 0.0625."""
    return p_undirected * (F.lit(1.0) - p_undirected) * p_directed * (F.lit(1.0) - p_directed)


def reverse_directed(directed: str = "directed", k: int = N_TOPICS) -> Column:
    """The directed vector of the reversed pair: topic differences and price
    negated, brand code unchanged."""
    x = F.col(directed)
    return F.array(*([-x[i] for i in range(k)] + [x[k], -x[k + 1]]))
