"""Review operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ("reviewer_id", "asin", "reviewer_name", "helpful_votes", "total_votes",
                  "review_text", "overall", "summary", "review_time")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review row (all columns, nulls equal) with its copy count.

    Grouping on every column spreads even a very popular product over many
    reducers, and partial aggregation collapses copies before the shuffle.
    """
    cols = [c for c in REVIEW_COLUMNS if c in reviews.columns]
    return reviews.groupBy(*cols).agg(F.count("*").alias("copies"))
