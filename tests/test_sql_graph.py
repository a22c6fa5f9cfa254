"""Graph, pair-example and document jobs against reference SQL."""

import os

import pytest

from kinnet.plans import graph_jobs as gj
from kinnet.plans import model_jobs as mj
from kinnet.plans import sql
from kinnet.plans import text_jobs as tj
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    ("parse_scored_lines", gj.parse_scored_lines_job, sql.PARSE_SCORED_LINES_SQL),
    ("build_product_graph", gj.build_product_graph_job, sql.BUILD_PRODUCT_GRAPH_SQL),
    ("edge_counts", gj.edge_counts_job, sql.EDGE_COUNTS_SQL),
    ("label_relation", gj.label_relation_job, sql.LABEL_RELATION_SQL),
    ("related_pairs", gj.related_pairs_job, sql.RELATED_PAIRS_SQL),
    ("strong_edges", gj.strong_edges_job, sql.STRONG_EDGES_SQL),
    ("products_without_results", gj.products_without_results_job, sql.PRODUCTS_WITHOUT_RESULTS_SQL),
    ("rank_related_top_k", gj.rank_related_top_k_job, sql.RANK_RELATED_TOP_K_SQL),
    ("graph_triplets", gj.graph_triplets_job, sql.GRAPH_TRIPLETS_SQL),
    ("two_hop_recommendations", gj.two_hop_recommendations_job, sql.TWO_HOP_RECOMMENDATIONS_SQL),
    ("search_related_products_for_ids", gj.search_related_products_for_ids_job, sql.SEARCH_RELATED_PRODUCTS_FOR_IDS_SQL),
    ("recommend_for_reviewers", gj.recommend_for_reviewers_job, sql.RECOMMEND_FOR_REVIEWERS_SQL),
    ("read_pair_examples", mj.read_pair_examples_job, sql.READ_PAIR_EXAMPLES_SQL),
    ("align_pair_features", mj.align_pair_features_job, sql.ALIGN_PAIR_FEATURES_SQL),
    ("pair_likelihood", mj.pair_likelihood_job, sql.PAIR_LIKELIHOOD_SQL),
    ("build_product_documents", tj.build_product_documents_job, sql.BUILD_PRODUCT_DOCUMENTS_SQL),
    ("tokenize_documents", tj.tokenize_documents_job, sql.TOKENIZE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, query):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, base)
    cols = got.columns
    assert_same(spark_rows(got, cols, digits=12), duck_rows(base, query, cols, digits=12), name)
