"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The positives of an anchor are the rows of its own label with the highest inner products. For each of them
the negatives are the highest-scoring rows of other labels whose score lies between a share of the positive's
score and that score. Both come from an exact search in a tree of split points (``split_tree.py``).

Each search runs twice: first in the leaf that an anchor lies in, which bounds the scores worth looking for,
then in all leaves that can hold such scores. Rows with a null id, label or vector, or with a null or
non-finite entry, take no part. Equal scores are ordered by id. Rows that repeat an id are never each other's
positive or negative. An anchor without positives, or a positive without negatives, gives no rows. Columns
other than the id, the label and the vector are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnet.llm.split_tree import LARGEST, VectorIndex, build_index
from kinnet.llm.storage import written


def _best(index: VectorIndex, queries: DataFrame, take: int, same_label: bool) -> DataFrame:
    """The best rows of every window, each search started from what the query's own leaf has."""
    found = index.search(queries, take, same_label, near_only=True)
    # Where a window is full already, nothing below its last score is of use.
    full = (found.where(F.col("rank") == take).groupBy("query_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached")))
    raised = F.transform("low", lambda low, k: F.greatest(low, F.coalesce(F.element_at("reached", k), low)))
    return index.search(queries.join(full, "query_id", "left").withColumn("low", raised), take, same_label)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """Positives and negatives of the rows of ``vectors`` (vec_id, label, embedding) for which ``anchors`` holds.

    Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score, with scores as inner
    products of vectors in fixed point.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = usable.select("vec_id", "label", "embedding")
    index = build_index(rows, scale)
    asked = written(index.queries(usable.where(anchors).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")), "anchors")
    everything = asked.withColumn("low", F.array(F.lit(-LARGEST))).withColumn("high", F.array(F.lit(LARGEST)))
    near = written(_best(index, everything, positives, same_label=True), "positives")
    # The least whole number that is no less than the given share of the positive's score.
    share = least_percent * F.col("score")
    low = ((share + F.pmod(-share, F.lit(100))) / 100).cast("long")
    windows = near.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(
        "rank", low.alias("low"), F.col("score").alias("high")))).alias("windows"))
    filled = lambda name, none: F.slice(F.concat(f"windows.{name}", F.array_repeat(F.lit(none).cast("long"), positives)), 1, positives)
    queries = asked.join(windows, "query_id").select("query_id", "label", "x", filled("low", LARGEST).alias("low"),
                                                     filled("high", -LARGEST).alias("high"))
    found = _best(index, queries, negatives, same_label=False)
    pairs = near.select("query_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(pairs, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
