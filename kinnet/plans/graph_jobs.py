"""Graph jobs over stored relation weights and type predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.operators import graph as g
from kinnet.session import run_dir
from kinnet.sources import storage
from kinnet.sources.scored import parse_scored_lines, rejected_scored_lines, valid_scored_lines
from kinnet.sources.tables import CATALOG, REVIEWS, SCORED_LINES, SEARCH_IDS, read_table


def _lines(spark, base_dir):
    return read_table(spark, base_dir, SCORED_LINES, "line_id", "kind", "line")


def edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.edges_from_scored(valid_scored_lines(_lines(spark, base_dir)))


def parse_scored_lines_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid score lines as typed rows; invalid lines are written to a rejects table."""
    lines = _lines(spark, base_dir)
    out_dir = out_dir or run_dir(spark, "scored")
    storage.write_table(rejected_scored_lines(lines), f"{out_dir}/rejected_lines")
    return valid_scored_lines(lines)


def build_product_graph(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict:
    """Parse, quarantine, count, join and store the graph under ``out_dir``."""
    parsed = parse_scored_lines(lines).persist()
    try:
        counts = {r.kind: (r.n_lines, r.n_valid) for r in g.edge_counts(parsed).collect()}
        storage.write_table(parsed.where(~F.col("valid")).select("line_id", "kind", "line"),
                            f"{out_dir}/rejected_lines")
        valid = parsed.where("valid").select("line_id", "kind", "src", "dst", "value")
        storage.write_table(g.edges_from_scored(valid), f"{out_dir}/edges_unbucketed")
    finally:
        parsed.unpersist()
    e = storage.read_table(spark, f"{out_dir}/edges_unbucketed")
    storage.write_graph(e, g.graph_vertices(e), f"{out_dir}/graph")
    return {"counts": counts, "graph": f"{out_dir}/graph"}


def build_product_graph_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Directed, weighted, typed edges from stored score lines; the graph is written."""
    out_dir = out_dir or run_dir(spark, "graph")
    result = build_product_graph(spark, _lines(spark, base_dir), out_dir)
    for kind, (n, v) in sorted(result["counts"].items()):
        print(f"{kind} lines read: {n}, valid: {v}")
    e, _ = storage.read_graph(spark, result["graph"])
    return e


def add_scores(spark: SparkSession, lines: DataFrame, folder: str, run: int) -> None:
    """Add a scoring run to the graph stored in ``folder``, or start one.

    The best scores of every run are kept beside the graph, as a pair's weight and type may come in different runs.
    Stored vertices keep their ids. Adding a run again changes nothing.
    """
    storage.write_table(g.partial_scores(valid_scored_lines(lines)), f"{folder}/scores/run={run}")
    own = storage.read_table(spark, f"{folder}/scores/run={run}").select("src", "dst")
    found = (storage.read_table(spark, f"{folder}/scores").join(own, ["src", "dst"], "left_semi")
             .groupBy("src", "dst").agg(F.max("weight").alias("new_weight"), F.max("type").alias("new_type"))
             .where("new_weight is not null and new_type is not null"))
    storage.write_table(found, f"{folder}/changes/run={run}")
    found = storage.read_table(spark, f"{folder}/changes/run={run}")
    if run == 1:
        e = found.select("src", "dst", F.col("new_weight").alias("weight"), F.col("new_type").alias("type"))
        storage.write_graph(e, g.graph_vertices(e), f"{folder}/graph")
    else:
        _, vertices = storage.read_graph(spark, f"{folder}/graph")
        storage.add_vertices(vertices, found).write.mode("append").parquet(f"{folder}/graph/vertices")
        storage.update_edges(found, f"{folder}/graph")


def add_scores_to_graph_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The graph after a second scoring run was added to that of the first, with vertex ids before and after.

    Blocks of ten lines belong to the two runs in turn.
    """
    out_dir = out_dir or run_dir(spark, "growing-graph")
    lines, second = _lines(spark, base_dir), F.floor(F.col("line_id") / 10) % 2 == 1
    add_scores(spark, lines.where(~second), out_dir, 1)
    # Kept as they were, since adding to the graph writes to the vertex table.
    storage.write_table(storage.read_graph(spark, f"{out_dir}/graph")[1], f"{out_dir}/first_vertices")
    add_scores(spark, lines.where(second), out_dir, 2)
    e, vertices = storage.read_graph(spark, f"{out_dir}/graph")
    for table, prefix in ((vertices, ""), (storage.read_table(spark, f"{out_dir}/first_vertices"), "old_")):
        for end in ("src", "dst"):
            ids = table.select(F.col("product_id").alias(end), F.col("vertex_id").alias(f"{prefix}{end}_id"))
            e = e.join(ids, end, "left")
    return e.select("src", "dst", "weight", "type", "src_id", "dst_id", "old_src_id", "old_dst_id")


def edge_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and valid lines per kind."""
    return g.edge_counts(parse_scored_lines(_lines(spark, base_dir)))


def graph_vertices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products at the ends of the edges, with unique numeric ids."""
    return g.graph_vertices(edges(spark, base_dir))


def graph_triplets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges with catalog attributes of both ends."""
    meta = read_table(spark, base_dir, CATALOG, "asin", "title", "brand", "price", "crawled_at")
    return g.graph_triplets(edges(spark, base_dir), meta)


def label_relation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weighted pair with the name of its relation type."""
    valid = valid_scored_lines(_lines(spark, base_dir))
    return g.label_relation(g.pair_weights(valid), g.pair_types(valid))


def rank_related_top_k_job(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    """The strongest top_k outgoing edges of every product."""
    return g.rank_related(edges(spark, base_dir), top_k)


def describe_related_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One readable sentence per edge."""
    return g.describe_related(edges(spark, base_dir))


def busiest_source(edge_df: DataFrame) -> str | None:
    """The product with the most outgoing edges, smallest id on ties."""
    row = (edge_df.groupBy("src").count()
           .orderBy(F.desc("count"), F.asc("src")).limit(1).first())
    return None if row is None else row.src


def search_related_products_job(spark: SparkSession, base_dir: str,
                                product_id: str | None = None, graph_dir: str | None = None) -> DataFrame:
    """Products related to one product, strongest first (the busiest source by default).

    With ``graph_dir``, a stored graph is searched; for a given product only its bucket is read.
    """
    if graph_dir is None:
        e = edges(spark, base_dir)
    elif product_id is None:
        e, _ = storage.read_graph(spark, graph_dir)
    else:
        e = storage.lookup_edges(spark, graph_dir, product_id)
    product_id = product_id if product_id is not None else busiest_source(e)
    result = g.search_related(e, product_id or "")
    if result.limit(1).count() == 0:
        print(g.no_result_message(product_id or ""))
    return result


def search_related_products_for_ids_job(spark: SparkSession, base_dir: str,
                                        graph_dir: str | None = None) -> DataFrame:
    """Products related to each id of a table; ids without results have a row of nulls.

    A stored graph is searched: that in ``graph_dir``, or one built from the score lines first.
    """
    if graph_dir is None:
        graph_dir = f"{run_dir(spark, 'graph-search')}/graph"
        e = edges(spark, base_dir)
        storage.write_graph(e, g.graph_vertices(e), graph_dir)
    stored, _ = storage.read_graph(spark, graph_dir)
    return g.search_many(stored, read_table(spark, base_dir, SEARCH_IDS, "product_id"))


def recommend_for_reviewers_job(spark: SparkSession, base_dir: str, top_k: int = 10) -> DataFrame:
    """Products that each reviewer does not know yet, by their relation to reviewed ones."""
    return g.recommend_for_reviewers(read_table(spark, base_dir, REVIEWS, "reviewer_id", "asin"),
                                     edges(spark, base_dir), top_k)


def products_without_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products that search would find nothing for."""
    return g.products_without_results(read_table(spark, base_dir, CATALOG, "asin"), edges(spark, base_dir))


def strong_edges_job(spark: SparkSession, base_dir: str, min_weight: float = 0.7) -> DataFrame:
    """Edges whose weight reaches min_weight."""
    return g.strong_edges(edges(spark, base_dir), min_weight)


def related_pairs_job(spark: SparkSession, base_dir: str, threshold: float = 0.2) -> DataFrame:
    """Relation lines with weight strictly above the threshold."""
    return g.related_pairs(valid_scored_lines(_lines(spark, base_dir)), threshold)


def two_hop_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products two relations away, scored by the strongest path."""
    return g.two_hop(edges(spark, base_dir))


def write_and_reload_graph_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store edges (bucketed by source) and vertices, and read the edges back in a new session."""
    out_dir = out_dir or run_dir(spark, "graph-store")
    e = edges(spark, base_dir)
    storage.write_graph(e, g.graph_vertices(e), f"{out_dir}/graph")
    back, _ = storage.read_graph(spark.newSession(), f"{out_dir}/graph")
    return back
