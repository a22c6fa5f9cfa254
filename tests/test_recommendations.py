"""Recommendations: the whole chain from product texts, and those for reviewers."""

import os
import random

from kinnet.operators.catalog import isolated_products, product_links
from kinnet.operators.graph import recommend_for_reviewers, reviewer_paths


def test_reviewers_of_popular_products_read_only_the_edges_they_need(spark):
    pick = random.Random(3)
    edges = {(f"p{s}", f"p{d}"): (pick.randrange(20) / 20, pick.randrange(2))
             for s, n in ((0, 600), (1, 600), (2, 90), (3, 5)) for d in pick.sample(range(700), n) if s != d}
    own = {f"r{k}": {f"p{k % 4}", "p0"} for k in range(200)}
    # One reviewer knows most of the products that edges lead to.
    own["r0"] = {f"p{k}" for k in range(0, 650)}
    reviews = spark.createDataFrame([(r, p) for r, ps in own.items() for p in sorted(ps)] * 2, "reviewer_id string, asin string")
    graph = spark.createDataFrame([(*e, *v) for e, v in edges.items()], "src string, dst string, weight double, type int")
    want = set()
    for r, ps in own.items():
        best = {}
        for (src, dst), (weight, kind) in edges.items():
            if src in ps and dst not in ps:
                best[dst] = min(best.get(dst, (1, "", 0)), (-weight, src, kind))
        for rank, (dst, (order, src, kind)) in enumerate(sorted(best.items(), key=lambda x: (x[1][0], x[0]))[:10], 1):
            want.add((r, dst, -order, kind, src, rank))
    assert {tuple(r) for r in recommend_for_reviewers(reviews, graph, 10).collect()} == want
    few = reviews.where("reviewer_id != 'r0'").distinct()
    assert reviewer_paths(few, graph, 10).count() <= few.count() * 12
