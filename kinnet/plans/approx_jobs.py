"""Approximate jobs: distinct reviewers, heavy terms, nearest topic neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.functions.hashing import standin_topics
from kinnet.operators import sketches as sk
from kinnet.operators.neighbors import nearest_neighbors
from kinnet.operators.text import stop_list
from kinnet.plans.text_jobs import fragments, stop_words
from kinnet.session import run_dir
from kinnet.sources.tables import CATALOG, REVIEWS, read_table


def approx_reviewers_per_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers of every product."""
    reviews = read_table(spark, base_dir, REVIEWS, "asin", "reviewer_id")
    est = sk.approx_distinct_per_key(reviews, "asin", "reviewer_id")
    return est.select("asin", F.col("estimate").alias("approx_reviewers"))


def approx_heavy_terms_job(spark: SparkSession, base_dir: str, phi: float = 0.001,
                           eps: float = 0.0001) -> DataFrame:
    """Frequent terms of the corpus with approximate counts."""
    stops = stop_list(stop_words(spark, base_dir))
    return sk.heavy_terms(fragments(spark, base_dir), stops, run_dir(spark, "heavy-terms"), phi, eps)


def approx_topic_neighbors_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each catalog product's approximate nearest products by stand-in topic mixture."""
    ids = read_table(spark, base_dir, CATALOG, "asin").distinct()
    vectors = ids.select(F.col("asin").alias("id"), standin_topics(F.col("asin")).alias("vec"))
    return nearest_neighbors(vectors, k).withColumnRenamed("id", "asin")
