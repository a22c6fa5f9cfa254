"""Exact duplicates found by progressive refinement.

Rows are grouped by text length, the groups with company by a hash of the first
characters, and what then still has company by SHA-256 of the whole text. Each step
only keeps the keys that occur more than once, so later steps handle fewer rows, and
only narrow keys are ever shuffled: texts stay in the scan. A group may hold any share
of the rows; keys are counted on the map side before they move.

Texts are equal when identical after lower-casing A-Z. A null text counts as empty,
and empty texts are copies of each other. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.storage import written
from kinnet.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The key values that more than one row has."""
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 64) -> DataFrame:
    """(id, size, prefix, sha256) of every row, written as a table, so that each text is read and hashed once."""
    text = normalised(F.col(text_col))
    return written(docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"), F.sha2(text, 256).alias("sha256")), "text-keys")


def duplicate_groups(keys: DataFrame) -> DataFrame:
    """(sha256, keep_id, group_size) of every text that several rows of ``text_keys`` have.

    The row with the largest id is the one to keep.
    """
    by_size = keys.select("size", "prefix").join(_shared(keys.select("size"), "size"), "size")
    by_prefix = _shared(by_size, "size", "prefix")
    return (keys.join(by_prefix, ["size", "prefix"]).groupBy("sha256")
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256."""
    keys = text_keys(docs, id_col, text_col)
    keep = F.coalesce("keep_id", "id")
    return keys.join(duplicate_groups(keys), "sha256", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the equal documents stays, for every document."""
    return mark_duplicates(read_table(spark, base_dir, "documents", "doc_id", "text"))
