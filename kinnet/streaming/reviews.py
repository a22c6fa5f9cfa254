"""Streaming review jobs: per-product term counts and daily review volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.operators.text import fragment_term_counts
from kinnet.sources.tables import REVIEWS, stream_table
from kinnet.streaming.batches import read_batches, write_batch


def add_term_counts(batch: DataFrame, stop_words: DataFrame, table: str, batch_id: int) -> None:
    """Add one batch's (asin, term, count), made by the rules for whole documents, to the count table."""
    frags = batch.where(F.col("review_text").isNotNull()).select(
        "asin", F.col("review_text").alias("text"))
    write_batch(fragment_term_counts(frags, stop_words).select("asin", "term", "count"), table, batch_id)


def start_review_term_counts(spark: SparkSession, base_dir: str, stop_words: DataFrame, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the terms of reviews into the count table; returns the running query."""
    stream = stream_table(spark, base_dir, REVIEWS, max_files_per_trigger).select("asin", "review_text")
    stops = stop_words.cache()
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: add_term_counts(batch, stops, table, batch_id)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_term_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts of all batches added up."""
    rows = read_batches(spark, table, "asin string, term string, count long")
    return rows.groupBy("asin", "term").agg(F.sum("count").alias("count"))


def daily_review_volume(reviews: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Reviews per product and day; a day closes once the watermark (the latest
    review time seen minus ``lateness``) passes it, and later rows for a closed
    day are dropped."""
    timed = reviews.select("asin", F.col("review_time").cast("timestamp").alias("ts"))
    return (timed.withWatermark("ts", lateness)
            .groupBy(F.window("ts", "1 day").alias("day"), "asin")
            .agg(F.count("*").alias("n_reviews"))
            .select(F.col("day.start").cast("date").alias("day"), "asin", "n_reviews"))


def start_review_volume(spark: SparkSession, base_dir: str, sink: str, checkpoint: str,
                        lateness: str = "30 days", max_files_per_trigger: int | None = None):
    stream = stream_table(spark, base_dir, REVIEWS, max_files_per_trigger)
    return (daily_review_volume(stream, lateness).writeStream.format("parquet")
            .outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
