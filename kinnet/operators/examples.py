"""Labelled pair-feature rows: reading, aligning the two views, training and scoring.

A pair-example row carries one view of one pair: ``undirected`` rows hold the
k topic products, ``directed`` rows the k topic differences plus brand and
price codes. The two views of a pair are matched by pair identity
(task, asin_1, asin_2), never by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnet.operators.models import (
    N_TOPICS, THRESHOLD, ModelInputError, PairModel, feature_names, fit_pair_model,
    relation_weight, reverse_directed, variance_weight,
)


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def feature_array(view: str, k: int = N_TOPICS) -> F.Column:
    """f_0..f_{k-1} (plus brand, price for the directed view), nulls read as 0.0."""
    return F.array(*[_zero(c) for c in feature_names(view, k)])


def read_pair_examples(examples: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """One row per example: ids (null read as ''), label, and the view's feature vector."""
    feats = F.when(F.col("view") == "directed", feature_array("directed", k)).otherwise(
        feature_array("undirected", k))
    return examples.select(
        "task", "view",
        F.coalesce("asin_1", F.lit("")).alias("asin_1"),
        F.coalesce("asin_2", F.lit("")).alias("asin_2"),
        F.col("relation").cast("double").alias("label"),
        feats.alias("features"),
    )


def training_rows(examples: DataFrame, task: str, view: str, k: int = N_TOPICS) -> DataFrame:
    """Distinct example rows of one task and view as (features, label).

    Exact repeats count once, so adding a copy of a row never changes a model.
    Rows with a null asin_2 are kept: they still carry a labelled feature vector.
    """
    rows = examples.where((F.col("task") == task) & (F.col("view") == view)).distinct()
    return rows.select(feature_array(view, k).alias("features"),
                       F.col("relation").cast("double").alias("label"))


def fit_example_model(examples: DataFrame, task: str, view: str, k: int = N_TOPICS,
                      check: bool = True) -> PairModel:
    rows = training_rows(examples, task, view, k)
    return fit_pair_model(rows, f"{task}_{view}", feature_names(view, k), check=check)


def fit_many(examples: DataFrame, names, k: int = N_TOPICS, check: bool = True) -> dict:
    """Fit several models at once: each fit is a series of small Spark jobs, so
    submitting them from threads keeps the cluster busy. Returns name ->
    PairModel, or name -> ModelInputError for a model whose input failed."""
    from concurrent.futures import ThreadPoolExecutor

    def one(name):
        task, view = name.split("_")
        try:
            return name, fit_example_model(examples, task, view, k, check)
        except ModelInputError as err:
            return name, err

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(pool.map(one, names))


def align_pair_features(examples: DataFrame, k: int = N_TOPICS, task: str | None = None) -> DataFrame:
    """Join each pair's undirected row to its directed row on (task, asin_1, asin_2).

    Exact repeats count once; rows with a null asin_2 are left out. A pair
    with only one view gives no row.
    """
    rows = examples.where(F.col("asin_2").isNotNull())
    if task is not None:
        rows = rows.where(F.col("task") == task)
    rows = rows.distinct()
    und = rows.where(F.col("view") == "undirected").select(
        "task", "asin_1", "asin_2", F.col("relation").cast("double").alias("label"),
        feature_array("undirected", k).alias("undirected"))
    dirc = rows.where(F.col("view") == "directed").select(
        "task", "asin_1", "asin_2", feature_array("directed", k).alias("directed"))
    return und.join(dirc, ["task", "asin_1", "asin_2"]).select(
        "task", "asin_1", "asin_2", "label", "undirected", "directed")


def score_aligned(aligned: DataFrame, undirected: PairModel, directed: PairModel) -> DataFrame:
    """Add p_undirected, p_directed and weight = their product."""
    scored = aligned.select(
        "*",
        undirected.probability("undirected").alias("p_undirected"),
        directed.probability("directed").alias("p_directed"),
    )
    return scored.withColumn("weight", relation_weight(F.col("p_undirected"), F.col("p_directed")))


def relation_weights(aligned: DataFrame, models: dict[str, PairModel]) -> DataFrame:
    rel = aligned.where(F.col("task") == "relation")
    scored = score_aligned(rel, models["relation_undirected"], models["relation_directed"])
    return scored.select("asin_1", "asin_2", "label", "p_undirected", "p_directed", "weight")


def classify_relation(weights: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """predicted = 1 when weight is strictly above the threshold; correct when it equals the label."""
    predicted = (F.col("weight") > F.lit(threshold)).cast("int")
    return weights.select(
        "asin_1", "asin_2", "weight", predicted.alias("predicted"),
        (predicted.cast("double") == F.col("label")).alias("correct"))


def classify_type(aligned: DataFrame, models: dict[str, PairModel],
                  threshold: float = THRESHOLD) -> DataFrame:
    """type = 1 (substitute) when p_u * p_d of the type models is strictly above the threshold."""
    typ = aligned.where(F.col("task") == "type")
    scored = score_aligned(typ, models["type_undirected"], models["type_directed"])
    return scored.select(
        "asin_1", "asin_2", "label", F.col("weight").alias("score"),
        (F.col("weight") > F.lit(threshold)).cast("int").alias("type"))


def error_summary(rows: DataFrame, wrong: F.Column) -> DataFrame:
    """One row: n, n_wrong and error_pct (null when n is 0)."""
    return rows.agg(F.count("*").alias("n"), F.count_if(wrong).alias("n_wrong")).select(
        "n", "n_wrong", F.try_divide(F.col("n_wrong") * 100.0, F.col("n")).alias("error_pct"))


def relation_error(weights: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return error_summary(classify_relation(weights, threshold), ~F.col("correct"))


def type_error(types: DataFrame) -> DataFrame:
    return error_summary(types, F.col("type").cast("double") != F.col("label"))


def variance_weights(weights: DataFrame) -> DataFrame:
    return weights.select("asin_1", "asin_2", variance_weight(
        F.col("p_undirected"), F.col("p_directed")).alias("variance_weight"))


def relation_direction(aligned: DataFrame, models: dict[str, PairModel], k: int = N_TOPICS) -> DataFrame:
    """Which way to recommend: the directed model on the pair and on its reverse.

    signed_weight is +weight when p_forward > p_reverse (recommend asin_2 to
    buyers of asin_1), -weight when lower, 0 when equal.
    """
    rel = aligned.where(F.col("task") == "relation")
    scored = score_aligned(rel, models["relation_undirected"], models["relation_directed"])
    d = models["relation_directed"]
    out = scored.select(
        "asin_1", "asin_2", "weight",
        F.col("p_directed").alias("p_forward"),
        d.probability(reverse_directed("directed", k)).alias("p_reverse"))
    sign = (F.when(F.col("p_forward") > F.col("p_reverse"), 1.0)
            .when(F.col("p_forward") < F.col("p_reverse"), -1.0).otherwise(0.0))
    return out.withColumn("signed_weight", F.col("weight") * sign)


def pair_likelihood(examples: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """Product of the k undirected topic features of each type pair (nulls read as 0)."""
    rows = examples.where((F.col("task") == "type") & (F.col("view") == "undirected")).distinct()
    f = feature_array("undirected", k)
    return rows.select(
        F.coalesce("asin_1", F.lit("")).alias("asin_1"),
        F.coalesce("asin_2", F.lit("")).alias("asin_2"),
        F.aggregate(f, F.lit(1.0), lambda acc, x: acc * x).alias("likelihood"))


def inspect_predictions(weights: DataFrame, n: int = 20, label: float = 0.0) -> DataFrame:
    """The n pairs of the given label with the highest weight (ties by ids)."""
    return (weights.where(F.col("label") == label)
            .orderBy(F.desc("weight"), F.asc("asin_1"), F.asc("asin_2")).limit(n)
            .select("asin_1", "asin_2", "weight", "label"))


def cap_training_pairs(pairs: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible cap on the type models' input: the first n related pairs
    ordered by h(seed ':' src ':' dst), then src, dst."""
    from kinnet.functions.hashing import seeded_hash

    rel = pairs.where(F.col("related") == 1)
    keyed = rel.select("src", "dst", "type", seeded_hash(seed, F.col("src"), F.col("dst")).alias("h"))
    return keyed.orderBy("h", "src", "dst").limit(n).select("src", "dst", "type")
