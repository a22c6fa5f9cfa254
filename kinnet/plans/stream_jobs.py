"""Streaming jobs run to completion over the data present now.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
finish and returns the table it maintains. Run again with the same folders,
a job resumes from its checkpoint and applies only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinnet.session import run_dir
from kinnet.sources.tables import STOP_WORDS, read_table
from kinnet.streaming import catalog as sc
from kinnet.streaming import reviews as sr


def stream_catalog_upserts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalog maintained from a stream of crawled records."""
    out_dir = out_dir or run_dir(spark, "stream-catalog")
    q = sc.start_catalog_upserts(spark, base_dir, f"{out_dir}/catalog", f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return sc.read_catalog(spark, f"{out_dir}/catalog")


def stream_link_updates_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product link table maintained from a stream of crawled records."""
    out_dir = out_dir or run_dir(spark, "stream-links")
    q = sc.start_link_updates(spark, base_dir, f"{out_dir}/links", f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return sc.read_links(spark, f"{out_dir}/links")


def stream_review_term_counts_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-product term counts maintained from the review stream."""
    out_dir = out_dir or run_dir(spark, "stream-terms")
    stops = read_table(spark, base_dir, STOP_WORDS, "word")
    q = sr.start_review_term_counts(spark, base_dir, stops, f"{out_dir}/term_counts",
                                    f"{out_dir}/_checkpoint")
    q.awaitTermination()
    return sr.read_term_counts(spark, f"{out_dir}/term_counts")


def stream_review_volume_watermark_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                       lateness: str = "30 days") -> DataFrame:
    """Closed days of per-product review counts from the review stream."""
    out_dir = out_dir or run_dir(spark, "stream-volume")
    q = sr.start_review_volume(spark, base_dir, f"{out_dir}/daily_volume", f"{out_dir}/_checkpoint",
                               lateness)
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/daily_volume")
