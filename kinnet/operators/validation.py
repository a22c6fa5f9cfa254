"""Measures of models on pairs that they were not fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnet.functions.hashing import md5_prefix_int
from kinnet.operators.models import THRESHOLD

SLICES = 4096


def fold_of(src: Column, dst: Column, folds: int = 5) -> Column:
    """The fold of a pair, by a hash of both ids; a null id counts as empty."""
    text = lambda c: F.coalesce(c, F.lit(""))
    return F.pmod(md5_prefix_int(F.concat(text(src), F.lit(":"), text(dst))), F.lit(folds)).cast("int")


def area_under_curve(scored: DataFrame, *groups: str) -> DataFrame:
    """(groups, auc): the share of label-1 and label-0 row combinations in which the label-1 row scores higher.

    ``scored`` has the groups, ``label`` and ``score`` (0 to 1). Equal scores count half. The rows are counted by
    score, and the counts summed up by slices of the score and then inside each slice, so no combination is made
    and no task holds a whole group. Without one of the labels the share is null.
    """
    by_score = scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1.0).alias("ones"), F.count_if(F.col("label") == 0.0).alias("zeros")).withColumn(
        "slice", F.floor(F.col("score") * SLICES))
    before = lambda w: F.coalesce(F.sum("zeros").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = by_score.groupBy(*groups, "slice").agg(F.sum("zeros").alias("zeros"))
    slices = slices.withColumn("below", before(Window.partitionBy(*groups).orderBy("slice"))).drop("zeros")
    inside = by_score.withColumn("beside", before(Window.partitionBy(*groups, "slice").orderBy("score")))
    won = F.col("ones") * (F.col("below") + F.col("beside") + F.col("zeros") / 2.0)
    return inside.join(slices, [*groups, "slice"]).groupBy(*groups).agg(
        F.try_divide(F.sum(won), F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))


def fold_errors(scored: DataFrame, tasks: list[str], folds: int = 5, threshold: float = THRESHOLD) -> DataFrame:
    """(task, fold, n, error_pct, auc) of ``scored`` (task, fold, label, score), with a row for every task and fold."""
    spark = scored.sparkSession
    every = spark.createDataFrame([(t, f) for t in tasks for f in range(folds)], "task string, fold int")
    wrong = F.count_if((F.col("score") > threshold) != (F.col("label") == 1.0))
    errors = scored.groupBy("task", "fold").agg(F.count("*").alias("n"), wrong.alias("wrong"))
    return (every.join(errors, ["task", "fold"], "left").join(area_under_curve(scored, "task", "fold"), ["task", "fold"], "left")
            .select("task", "fold", F.coalesce("n", F.lit(0)).alias("n"),
                    F.try_divide(F.col("wrong") * 100.0, F.col("n")).alias("error_pct"), "auc"))
