"""Model jobs over labelled pair examples: fitting, scoring, errors, stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.operators import examples as ex
from kinnet.operators.models import (
    MODEL_NAMES, THRESHOLD, ModelInputError, PairModel, load_model, save_model,
)
from kinnet.plans.text_jobs import term_vocabulary_job
from kinnet.session import run_dir, shared_dir
from kinnet.sources import storage
from kinnet.sources.tables import PAIR_EXAMPLES, read_table

N_TOPICS = 9


def examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAIR_EXAMPLES)


def read_pair_examples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each example row as one feature vector and label, missing values as 0."""
    return ex.read_pair_examples(examples(spark, base_dir))


def align_pair_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undirected and directed rows of each pair in one row."""
    return ex.align_pair_features(examples(spark, base_dir))


def pair_likelihood_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of the nine undirected features of each type pair."""
    return ex.pair_likelihood(examples(spark, base_dir))


def _coefficients(spark: SparkSession, model: PairModel, with_model: bool = False) -> DataFrame:
    rows = model.coefficient_rows()
    df = spark.createDataFrame(rows, "model string, feature string, coefficient double")
    return df if with_model else df.select("feature", "coefficient")


def default_model_dir(spark: SparkSession) -> str:
    """Where fitted models are kept, one folder per model name, for later jobs to load."""
    return f"{shared_dir(spark).rstrip('/')}/kinnet-models"


def _fit_one(spark, base_dir, task, view, model_dir=None) -> DataFrame:
    model = ex.fit_example_model(examples(spark, base_dir), task, view, N_TOPICS)
    path = f"{model_dir or default_model_dir(spark)}/{model.name}"
    save_model(model, path)
    print(f"model saved: {path}")
    return _coefficients(spark, model)


def fit_relation_undirected_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of the undirected relation model; the model is saved."""
    return _fit_one(spark, base_dir, "relation", "undirected", model_dir)


def fit_relation_directed_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of the directed relation model; the model is saved."""
    return _fit_one(spark, base_dir, "relation", "directed", model_dir)


def fit_type_undirected_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of the undirected type model; the model is saved."""
    return _fit_one(spark, base_dir, "type", "undirected", model_dir)


def fit_type_directed_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of the directed type model; the model is saved."""
    return _fit_one(spark, base_dir, "type", "directed", model_dir)


def fit_all_models(spark: SparkSession, exdf: DataFrame, model_dir: str) -> tuple[dict, dict]:
    """Fit, check and save the four models. A model whose input fails the checks
    is reported (not saved) and the others still run."""
    models, failures = {}, {}
    for name, m in ex.fit_many(exdf, list(MODEL_NAMES), N_TOPICS).items():
        if isinstance(m, ModelInputError):
            failures[name] = str(m)
            continue
        save_model(m, f"{model_dir}/{name}")
        models[name] = m
    return models, failures


def fit_all_models_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of all four models, fitted and saved in one run."""
    model_dir = model_dir or default_model_dir(spark)
    models, failures = fit_all_models(spark, examples(spark, base_dir), model_dir)
    for name, why in failures.items():
        print(f"model {name} not fitted: {why}")
    rows = [r for name in MODEL_NAMES if name in models for r in models[name].coefficient_rows()]
    return spark.createDataFrame(rows, "model string, feature string, coefficient double")


def load_models(spark: SparkSession, model_dir: str, names=MODEL_NAMES) -> dict[str, PairModel]:
    """The models that an earlier run stored in ``model_dir``."""
    return {name: load_model(spark, f"{model_dir}/{name}", name) for name in names}


def saved_models(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> dict[str, PairModel]:
    """All four models as stored in ``model_dir``; without one they are fitted, stored and read back first."""
    if model_dir is None:
        model_dir = f"{run_dir(spark, 'models')}/models"
        _, failures = fit_all_models(spark, examples(spark, base_dir), model_dir)
        if failures:
            raise ModelInputError("; ".join(f"{k}: {v}" for k, v in failures.items()))
    return load_models(spark, model_dir)


def _models(spark, base_dir, names=MODEL_NAMES) -> dict[str, PairModel]:
    out = ex.fit_many(examples(spark, base_dir), list(names), N_TOPICS)
    for m in out.values():
        if isinstance(m, Exception):
            raise m
    return out


def relation_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both relation models' probabilities and their product for every aligned pair."""
    models = _models(spark, base_dir, ("relation_undirected", "relation_directed"))
    return ex.relation_weights(ex.align_pair_features(examples(spark, base_dir), task="relation"), models)


def classify_relation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Related-or-not calls at the 0.2 threshold, compared with the labels."""
    return ex.classify_relation(relation_weights_job(spark, base_dir), THRESHOLD)


def relation_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training error of the relation models at the 0.2 threshold."""
    return ex.relation_error(relation_weights_job(spark, base_dir), THRESHOLD)


def variance_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alternative, variance-based relation weight."""
    return ex.variance_weights(relation_weights_job(spark, base_dir))


def inspect_predictions_job(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The unrelated pairs the relation models most wrongly call related."""
    return ex.inspect_predictions(relation_weights_job(spark, base_dir), n)


def relation_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which way each relation should be recommended."""
    models = _models(spark, base_dir, ("relation_undirected", "relation_directed"))
    return ex.relation_direction(ex.align_pair_features(examples(spark, base_dir), task="relation"),
                                 models, N_TOPICS)


def classify_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Substitute-or-complement calls for aligned type pairs."""
    models = _models(spark, base_dir, ("type_undirected", "type_directed"))
    return ex.classify_type(ex.align_pair_features(examples(spark, base_dir), task="type"), models)


def type_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training error of the type models."""
    return ex.type_error(classify_type_job(spark, base_dir))


def _fit_and_save(exdf: DataFrame, task: str, out_dir: str) -> dict:
    models = ex.fit_many(exdf, [f"{task}_undirected", f"{task}_directed"], N_TOPICS)
    for name, m in models.items():
        if isinstance(m, Exception):
            raise m
        save_model(m, f"{out_dir}/models/{name}")
    return models


def train_relation_model(spark: SparkSession, exdf: DataFrame, out_dir: str) -> dict:
    """Fit and save both relation models, write scores above 0.2, report the error."""
    models = _fit_and_save(exdf, "relation", out_dir)
    aligned = ex.align_pair_features(exdf, task="relation")
    weights = ex.relation_weights(aligned, models)
    err = ex.relation_error(weights, THRESHOLD).first()
    scores = weights.where(F.col("weight") > THRESHOLD).select("asin_1", "asin_2", "weight")
    storage.write_table(scores, f"{out_dir}/relation_scores")
    return {"models": models, "error": err, "scores": f"{out_dir}/relation_scores"}


def train_relation_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relation scores above 0.2 written by the relation training run."""
    out_dir = out_dir or run_dir(spark, "train-relation")
    result = train_relation_model(spark, examples(spark, base_dir), out_dir)
    print(f"relation training error: {result['error'].error_pct}% of {result['error'].n} pairs")
    return storage.read_table(spark, result["scores"])


def train_type_model(spark: SparkSession, exdf: DataFrame, out_dir: str) -> dict:
    """Fit and save both type models, write each pair's predicted type, report the error."""
    models = _fit_and_save(exdf, "type", out_dir)
    types = ex.classify_type(ex.align_pair_features(exdf, task="type"), models)
    err = ex.type_error(types).first()
    storage.write_table(types.select("asin_1", "asin_2", "type"), f"{out_dir}/type_predictions")
    return {"models": models, "error": err, "types": f"{out_dir}/type_predictions"}


def train_type_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted types written by the type training run."""
    out_dir = out_dir or run_dir(spark, "train-type")
    result = train_type_model(spark, examples(spark, base_dir), out_dir)
    print(f"type training error: {result['error'].error_pct}% of {result['error'].n} pairs")
    return storage.read_table(spark, result["types"])


def relation_type_graph_from_examples_job(spark: SparkSession, base_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Relation scores above 0.2 joined with type predictions into typed edges."""
    out_dir = out_dir or run_dir(spark, "train-graph")
    exdf = examples(spark, base_dir)
    rel = train_relation_model(spark, exdf, out_dir)
    typ = train_type_model(spark, exdf, out_dir)
    print(f"relation training error: {rel['error'].error_pct}%; type training error: {typ['error'].error_pct}%")
    scores = storage.read_table(spark, rel["scores"])
    types = storage.read_table(spark, typ["types"])
    edges = scores.join(types, ["asin_1", "asin_2"]).select(
        F.col("asin_1").alias("src"), F.col("asin_2").alias("dst"), "weight", "type")
    storage.write_table(edges, f"{out_dir}/edges")
    return storage.read_table(spark, f"{out_dir}/edges")


def save_and_reload_models_job(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Relation weights computed with models saved and loaded back in a new session.

    The vocabulary of product terms, which topic features come from, is kept beside the models.
    """
    model_dir = model_dir or default_model_dir(spark)
    exdf = examples(spark, base_dir)
    models, failures = fit_all_models(spark, exdf, model_dir)
    if failures:
        raise ModelInputError("; ".join(f"{k}: {v}" for k, v in failures.items()))
    storage.write_table(term_vocabulary_job(spark, base_dir), f"{model_dir}/vocabulary")
    fresh = spark.newSession()
    reloaded = load_models(fresh, model_dir)
    aligned = ex.align_pair_features(examples(fresh, base_dir), task="relation")
    return ex.relation_weights(aligned, reloaded)
