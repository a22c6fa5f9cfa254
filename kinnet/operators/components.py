"""Connected components of an undirected graph given as an edge table.

Min-label propagation with pointer jumping: every vertex starts with the
smallest id among itself and its neighbours; each round a vertex takes the
smallest label of its neighbours and then the label of its label. Rounds are
joins and partial aggregates; lineage is cut every round with a reliable
``checkpoint()`` in the session's checkpoint folder, so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnet.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of (src, dst) edges; the component is
    the smallest vertex id (code-point order) reachable from the vertex."""
    shared_dir(edges.sparkSession)
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    adj = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    vertices = both.select(F.col("a").alias("v")).distinct()
    first = adj.groupBy("a").agg(F.min("b").alias("m"))
    labels = (vertices.join(first.withColumnRenamed("a", "v"), "v", "left")
              .select("v", F.least("v", F.coalesce("m", "v")).alias("label"))).checkpoint()
    changed = 1
    while changed:  # labels only ever fall, so this ends
        offered = (adj.join(labels.withColumnRenamed("v", "a"), "a")
                   .groupBy("b").agg(F.min("label").alias("offer")))
        step = (labels.join(offered.withColumnRenamed("b", "v"), "v", "left")
                .select("v", F.least("label", F.coalesce("offer", "label")).alias("label")))
        parent = step.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("v", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  ).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
