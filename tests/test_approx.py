"""Approximate jobs checked against exact brute-force answers within their error bounds."""

import hashlib
import os
from collections import Counter

import numpy as np
import pandas as pd

from kinnet.plans import approx_jobs as aj
from kinnet.plans import text_jobs as tj


def test_reviewers_within_bounds(spark, sf001):
    rev = pd.read_parquet(os.path.join(sf001, "product_reviews.parquet"))
    exact = rev.groupby("asin").reviewer_id.nunique()
    got = {r.asin: r.approx_reviewers for r in aj.approx_reviewers_per_product_job(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for a, n in exact.items():
        tol = 1 if n < 10 else 0.1 * n
        assert abs(got[a] - n) <= tol, (a, n, got[a])


def test_heavy_terms_guarantee(spark, sf001, scratch):
    counts = tj.mine_document_terms_job(spark, sf001, scratch).toPandas()
    exact = counts.groupby("term")["count"].sum()
    n = exact.sum()
    phi, eps = 0.001, 0.0001
    got = {r.term: r.approx_count for r in aj.approx_heavy_terms_job(spark, sf001).collect()}
    for t, c in exact.items():
        if c >= phi * n:
            assert t in got
        if c < (phi - eps) * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= eps * n


def test_heavy_terms_small_capacity(spark):
    # made-up fragments: one dominant word among many rare ones
    from kinnet.operators.sketches import heavy_terms
    rows = [("p", "bottle " * 50)] + [("q", f"rare{i}x") for i in range(300)]
    df = spark.createDataFrame(rows, "asin string, text string").repartition(4)
    import tempfile
    got = {r.term: r.approx_count for r in heavy_terms(df, [], tempfile.mkdtemp(), phi=0.1, eps=0.05).collect()}
    assert set(got) == {"bottl"}
    assert abs(got["bottl"] - 50) <= 0.05 * 350


def test_neighbor_recall(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ids = sorted(set(pd.read_parquet(os.path.join(base, "product_meta.parquet"), columns=["asin"]).asin))
    X = []
    for a in ids:
        b = hashlib.md5(a.encode()).digest()[:9]
        s = sum(x + 1 for x in b)
        X.append([(x + 1) / s for x in b])
    X = np.array(X)
    d2 = ((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d2, np.inf)
    true = set()
    for i in range(len(ids)):
        order = sorted(range(len(ids)), key=lambda j: (d2[i, j], ids[j]))[:10]
        true.update((ids[i], ids[j]) for j in order)
    got = aj.approx_topic_neighbors_job(spark, base).toPandas()
    assert (got.groupby("asin").size() <= 10).all()
    assert (got.asin != got.neighbor).all()
    found = set(zip(got.asin, got.neighbor))
    recall = len(found & true) / len(true)
    assert recall >= 0.9, recall
    idx = {a: i for i, a in enumerate(ids)}
    sample = got.head(500)
    for a, b, d in zip(sample.asin, sample.neighbor, sample.distance):
        assert abs(d - np.sqrt(((X[idx[a]] - X[idx[b]]) ** 2).sum())) < 1e-12
