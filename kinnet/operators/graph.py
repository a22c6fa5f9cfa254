"""The product graph: typed, weighted edges, vertices, lookups and rankings.

Edges are keyed by the product ids themselves (strings), never by a hash, so
two products can never merge. A numeric ``vertex_id`` exists only for export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinnet.operators.catalog import current_catalog

# Relation names printed by search and sentences, spelled exactly as the
# existing consumers of these outputs expect them.
COMPLEMENT_NAME = "complementry"
SUBSTITUTE_NAME = "supplementry"
NO_TYPE_NAME = "Type of relation is N/A"
NO_RESULT_MESSAGE = "There is no related product to: "


def pair_weights(valid: DataFrame) -> DataFrame:
    """(src, dst, weight): the largest valid relation value of each ordered pair."""
    return (valid.where(F.col("kind") == "relation")
            .groupBy("src", "dst").agg(F.max("value").alias("weight")))


def pair_types(valid: DataFrame) -> DataFrame:
    """(src, dst, type): the largest valid type value of each ordered pair."""
    return (valid.where(F.col("kind") == "type")
            .groupBy("src", "dst").agg(F.max("value").cast("int").alias("type")))


def build_edges(weights: DataFrame, types: DataFrame) -> DataFrame:
    """Pairs present on both sides become edges; a pair on one side only is dropped."""
    return weights.join(types, ["src", "dst"], "inner").select("src", "dst", "weight", "type")


def edges_from_scored(valid: DataFrame) -> DataFrame:
    """Edges from parsed score lines in one aggregation: per ordered pair, the
    largest relation value and the largest type value; pairs missing either
    side are dropped. Equivalent to ``build_edges(pair_weights, pair_types)``
    but with a single shuffle."""
    per_pair = valid.groupBy("src", "dst").agg(
        F.max(F.when(F.col("kind") == "relation", F.col("value"))).alias("weight"),
        F.max(F.when(F.col("kind") == "type", F.col("value"))).alias("tv"),
    )
    return per_pair.where(F.col("weight").isNotNull() & F.col("tv").isNotNull()).select(
        "src", "dst", "weight", F.col("tv").cast("int").alias("type"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of the edges, each with a unique 64-bit id.

    ``monotonically_increasing_id`` is unique by construction (partition
    number in the high bits), so no two products ever share a vertex id.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("product_id")).distinct()
    return ids.select("product_id", F.monotonically_increasing_id().alias("vertex_id"))


def relation_name(type_col: str = "type") -> F.Column:
    t = F.col(type_col)
    return (F.when(t.isNull(), F.lit(NO_TYPE_NAME))
            .when(t == 0, F.lit(COMPLEMENT_NAME)).otherwise(F.lit(SUBSTITUTE_NAME)))


def label_relation(weights: DataFrame, types: DataFrame) -> DataFrame:
    """Every weighted pair with its type (null when none) and the type's name."""
    joined = weights.join(types, ["src", "dst"], "left")
    return joined.select("src", "dst", "weight", "type", relation_name().alias("relation"))


def graph_triplets(edges: DataFrame, meta: DataFrame) -> DataFrame:
    """Edges with title, brand and price of both ends (null for unknown ends)."""
    attrs = current_catalog(meta, "title", "brand", "price")
    src = attrs.select(F.col("asin").alias("src"), F.col("title").alias("src_title"),
                       F.col("brand").alias("src_brand"), F.col("price").alias("src_price"))
    dst = attrs.select(F.col("asin").alias("dst"), F.col("title").alias("dst_title"),
                       F.col("brand").alias("dst_brand"), F.col("price").alias("dst_price"))
    return edges.join(src, "src", "left").join(dst, "dst", "left").select(
        "src", "dst", "weight", "type", "src_title", "src_brand", "src_price",
        "dst_title", "dst_brand", "dst_price")


def rank_related(edges: DataFrame, top_k: int | None = 5) -> DataFrame:
    """Number each product's outgoing edges by weight (desc), then dst; keep rank <= top_k.

    With a rank filter Spark plans a ``WindowGroupLimit`` that keeps only the
    top rows per product before the shuffle, so a product with a huge number
    of edges does not load one task.
    """
    w = Window.partitionBy("src").orderBy(F.desc("weight"), F.asc("dst"))
    ranked = edges.withColumn("rank", F.row_number().over(w).cast("int"))
    if top_k is not None:
        ranked = ranked.where(F.col("rank") <= top_k)
    return ranked.select("src", "dst", "weight", "type", "rank")


def out_edges(edges: DataFrame, product_id: str) -> DataFrame:
    """Edges leaving one product (incoming edges are ignored)."""
    return edges.where(F.col("src") == F.lit(product_id))


def search_related(edges: DataFrame, product_id: str) -> DataFrame:
    """Products related to ``product_id``, strongest first, with the relation's name."""
    hits = out_edges(edges, product_id)
    w = Window.partitionBy("src").orderBy(F.desc("weight"), F.asc("dst"))
    return hits.select(
        "dst", "weight", "type", relation_name().alias("relation"),
        F.row_number().over(w).cast("int").alias("rank"))


def search_many(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Products related to each distinct ``product_id`` of ``ids``, strongest first.

    An id that no edge leaves has one row with nulls. Only edges of ids asked for are ranked,
    and both joins and the ranking share one partitioning by the source product.
    """
    asked = ids.select("product_id").distinct()
    hits = edges.join(asked.withColumnRenamed("product_id", "src"), "src", "left_semi")
    ranked = rank_related(hits, None).withColumn("relation", relation_name())
    return asked.join(ranked.withColumnRenamed("src", "product_id"), "product_id", "left").select(
        "product_id", "dst", "weight", "type", "relation", "rank")


def _edge_group(place: F.Column) -> F.Column:
    """The group of a product's edges that holds the one at ``place``: the first has 32 edges, each next one twice as many."""
    return F.length(F.bin(F.floor((place - 1) / 32) + 1))


def reviewer_paths(own: DataFrame, edges: DataFrame, top_k: int) -> DataFrame:
    """(reviewer_id, dst, path): the edges from each reviewer's products that can bring one of ``top_k`` recommendations.

    Of a product's edges, strongest first, a reviewer of n products needs the first ``top_k`` + n only:
    at most n of them lead to known products, and the others come before all later ones. So a popular
    product with many edges doesn't bring each of its reviewers all of them.
    """
    strongest = Window.partitionBy("src").orderBy(-F.col("weight"), "dst")
    placed = edges.withColumn("place", F.row_number().over(strongest)).withColumn("group", _edge_group(F.col("place")))
    needed = own.withColumn("last", F.count("*").over(Window.partitionBy("reviewer_id")) + top_k).withColumn(
        "group", F.explode(F.sequence(F.lit(1), _edge_group(F.col("last")))))
    return needed.withColumnRenamed("asin", "src").join(placed, ["src", "group"]).where("place <= last").select(
        "reviewer_id", "dst", F.struct((-F.col("weight")).alias("order"), "src", "type").alias("path"))


def recommend_for_reviewers(reviews: DataFrame, edges: DataFrame, top_k: int = 10) -> DataFrame:
    """The ``top_k`` products most strongly related to those that each reviewer has reviewed.

    Products that the reviewer has reviewed are left out. ``via`` is the reviewed product that
    leads to the recommended one by the strongest edge (smallest id on ties).
    """
    own = reviews.select("reviewer_id", "asin").distinct()
    known = own.where("reviewer_id is not null").select("reviewer_id", F.col("asin").alias("dst"), F.lit(True).alias("known"))
    # Dealt out by reviewer once, for the aggregate and the ranking. The smallest (-weight, src) is the strongest edge.
    found = (reviewer_paths(own, edges, top_k).unionByName(known, allowMissingColumns=True)
             .repartition("reviewer_id").groupBy("reviewer_id", "dst")
             .agg(F.min("path").alias("best"), F.max("known").alias("known")).where("known is null"))
    w = Window.partitionBy("reviewer_id").orderBy("best.order", "dst")
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_k).select(
        "reviewer_id", "dst", (-F.col("best.order")).alias("score"), "best.type", F.col("best.src").alias("via"), "rank")


def no_result_message(product_id: str) -> str:
    return NO_RESULT_MESSAGE + product_id


def describe_related(edges: DataFrame) -> DataFrame:
    """One readable sentence per edge.

    The weight is written with exactly 4 decimals, rounded half away from
    zero: a cast to decimal(38, 4) rounds the shortest decimal form of the
    double that way and never prints an exponent. Weights beyond that type have
    no decimals to round and are written in full.
    """
    w = F.when(F.abs("weight") < 1e30, F.col("weight").cast("decimal(38,4)").cast("string")).otherwise(
        F.expr("format_number(weight, '0.0000')"))
    t = F.col("type").cast("double").cast("string")
    msg = F.concat(
        F.lit("The product: '"), F.col("src"), F.lit("' is '"), relation_name(),
        F.lit("' to product "), F.col("dst"), F.lit(" the relation strong by "), w,
        F.lit(" and secound wight "), t)
    return edges.select("src", "dst", msg.alias("message"))


def products_without_results(meta: DataFrame, edges: DataFrame) -> DataFrame:
    """Catalog products that are the source of no edge."""
    ids = meta.select("asin").distinct()
    return ids.join(edges.select(F.col("src").alias("asin")), "asin", "left_anti")


def strong_edges(edges: DataFrame, min_weight: float = 0.7) -> DataFrame:
    """Edges with weight at least ``min_weight`` (inclusive)."""
    return edges.where(F.col("weight") >= F.lit(min_weight)).select("src", "dst", "weight", "type")


def related_pairs(valid: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Valid relation lines with value strictly above the threshold, one row per line."""
    return valid.where((F.col("kind") == "relation") & (F.col("value") > F.lit(threshold))).select(
        "src", "dst", F.col("value").alias("weight"))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The edges that differ between two graphs (src, dst, weight, type, directed).

    An edge in both has changed when its directed features have. Applying the rows to the old edges gives the new ones.
    """
    a, b = (e.select("src", "dst", F.struct("weight", "type", "directed").alias(name)) for e, name in ((old, "a"), (new, "b")))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(
        F.col("a.directed") != F.col("b.directed"), "changed")
    return a.join(b, ["src", "dst"], "full").withColumn("change", change).where("change is not null").select(
        "src", "dst", "change", F.col("a.weight").alias("old_weight"), F.col("b.weight").alias("new_weight"),
        F.col("a.type").alias("old_type"), F.col("b.type").alias("new_type"))


def partial_scores(valid: DataFrame) -> DataFrame:
    """(src, dst, weight, type) of scored pairs, with null for a side that has no valid line."""
    best = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("value")))
    return valid.groupBy("src", "dst").agg(best("relation").alias("weight"), best("type").cast("int").alias("type"))


def edge_counts(parsed: DataFrame) -> DataFrame:
    """Lines and valid lines per kind; both kinds always appear."""
    agg = parsed.agg(
        F.count_if(F.col("kind") == "relation").alias("nr"),
        F.count_if((F.col("kind") == "relation") & F.col("valid")).alias("vr"),
        F.count_if(F.col("kind") == "type").alias("nt"),
        F.count_if((F.col("kind") == "type") & F.col("valid")).alias("vt"),
    )
    rows = agg.selectExpr("stack(2, 'relation', nr, vr, 'type', nt, vt) AS (kind, n_lines, n_valid)")
    return rows.select("kind", F.col("n_lines").cast("long"), F.col("n_valid").cast("long"))


def two_hop(edges: DataFrame) -> DataFrame:
    """Products two edges away, scored by the strongest path, excluding direct relations.

    The path join is on the middle product. A middle product with many
    incoming and outgoing edges is a skewed join key; adaptive execution splits
    such partitions. The best path per (src, dst) is chosen with a partial
    ``max_by`` aggregate, ties broken by the smallest middle id.
    """
    first = edges.select(F.col("src"), F.col("dst").alias("mid"), F.col("weight").alias("w1"))
    second = edges.select(F.col("src").alias("mid"), F.col("dst"), F.col("weight").alias("w2"))
    paths = first.join(second, "mid").where(F.col("src") != F.col("dst")).select(
        "src", "dst", "mid", (F.col("w1") * F.col("w2")).alias("score"))
    # The smallest (-score, mid) is the largest score and, on ties, the smallest mid.
    best = paths.groupBy("src", "dst").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("mid").alias("mid"))).alias("b"))
    scored = best.select("src", "dst", (-F.col("b.neg")).alias("score"), F.col("b.mid").alias("via"))
    direct = edges.select("src", "dst")
    return scored.join(direct, ["src", "dst"], "left_anti").select("src", "dst", "score", "via")
