"""Model queries and their predictions on unseen pairs, against plain numpy and pandas."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from kinnet.operators.catalog import isolated_products
from kinnet.plans import graph_jobs as gj
from kinnet.plans import model_jobs as mj
from kinnet.sources.storage import read_graph
from tests.test_models import FEATS, newton

IDS = ["asin_1", "asin_2"]


def example_rows(base):
    return pd.read_parquet(os.path.join(base, "pair_examples.parquet")).drop_duplicates()


def solve(rows, task, view):
    rows = rows[(rows.task == task) & (rows["view"] == view)]
    if not len(rows):
        return np.zeros(len(FEATS[view]))
    return newton(rows[FEATS[view]].fillna(0.0).to_numpy(float), rows.relation.to_numpy(float))


def aligned(rows, task):
    """The pairs with rows of both views: ids, label and both feature matrices."""
    own = rows[(rows.task == task) & rows.asin_2.notna()]
    both = own[own["view"] == "undirected"].merge(own[own["view"] == "directed"], on=IDS, suffixes=("", "_d"))
    directed = [f"{c}_d" for c in FEATS["directed"]]
    return both[IDS], both.relation.to_numpy(), both[FEATS["undirected"]].fillna(0.0).to_numpy(), both[directed].fillna(0.0).to_numpy(float)


def probability(x, w):
    return 1 / (1 + np.exp(-(x @ w)))


@pytest.fixture(scope="module")
def scored(sf001):
    """Plain results of both tasks: ids, label and both models' probabilities for every pair."""
    rows, out = example_rows(sf001), {}
    for task in ("relation", "type"):
        ids, label, u, d = aligned(rows, task)
        out[task] = ids.assign(label=label, pu=probability(u, solve(rows, task, "undirected")),
                               pd=probability(d, solve(rows, task, "directed")))
        out[task]["weight"] = out[task].pu * out[task].pd
    return out


def same(found, expected, columns, key=IDS):
    """Equal rows; numbers up to what the solver leaves open."""
    a, b = (t[columns].sort_values([*key, columns[-1]]).reset_index(drop=True) for t in (found, expected))
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=1e-5, atol=1e-6)


def test_all_models_equal_newton(spark, sf001, scratch):
    found = mj.fit_all_models_job(spark, sf001, scratch)
    mj.fit_all_models_job(spark, sf001, scratch)  # replaces the first copies
    rows = example_rows(sf001)
    got = {(r.model, r.feature): r.coefficient for r in found.collect()}
    want = {(f"{task}_{view}", f): c for task in ("relation", "type") for view in FEATS
            for f, c in zip(FEATS[view], solve(rows, task, view))}
    assert got == pytest.approx(want, rel=1e-5, abs=1e-6)
    saved = mj.load_models(spark.newSession(), scratch)
    assert {(m.name, f): c for m in saved.values() for f, c in zip(m.features, m.coefficients)} == got


def test_types_errors_and_variance(spark, sf001, scored):
    types = scored["type"].assign(score=scored["type"].weight, type=(scored["type"].weight > 0.2).astype(int))
    same(mj.classify_type_job(spark, sf001).toPandas(), types, [*IDS, "label", "type", "score"])
    error = mj.type_error_job(spark, sf001).first()
    assert (error.n, error.n_wrong) == (len(types), (types.type != types.label).sum())
    assert error.error_pct == pytest.approx(100 * error.n_wrong / error.n)
    own = scored["relation"]
    variance = own.assign(variance_weight=own.pu * (1 - own.pu) * own.pd * (1 - own.pd))
    same(mj.variance_weights_job(spark, sf001).toPandas(), variance, [*IDS, "variance_weight"])


def test_most_wrongly_related_pairs(spark, sf001, scored):
    own = scored["relation"]
    want = own[own.label == 0].sort_values(["weight", *IDS], ascending=[False, True, True]).head(20)
    got = mj.inspect_predictions_job(spark, sf001).toPandas()
    assert got.weight.tolist() == pytest.approx(want.weight.tolist(), rel=1e-5) and (got.label == 0).all()


def test_trained_edges(spark, sf001, scratch, scored):
    rel, typ = scored["relation"], scored["type"].assign(type=(scored["type"].weight > 0.2).astype(int))
    rel = rel[rel.weight > 0.2]
    same(mj.train_relation_model_job(spark, sf001, f"{scratch}/a").toPandas(), rel, [*IDS, "weight"])
    same(mj.train_type_model_job(spark, sf001, f"{scratch}/b").toPandas(), typ, [*IDS, "type"])
    edges = rel[[*IDS, "weight"]].merge(typ[[*IDS, "type"]], on=IDS).rename(columns={"asin_1": "src", "asin_2": "dst"})
    same(mj.relation_type_graph_from_examples_job(spark, sf001, f"{scratch}/c").toPandas(), edges,
         ["src", "dst", "type", "weight"], ["src", "dst"])


def scores(rows, undirected, directed):
    weight, kind = (probability(undirected, solve(rows, t, "undirected")) * probability(directed, solve(rows, t, "directed"))
                    for t in ("relation", "type"))
    return weight, (kind > 0.2).astype(int)


def plain_folds(rows):
    fold = lambda a, b: int(hashlib.md5(f"{a or ''}:{b or ''}".encode()).hexdigest()[:8], 16) % 5
    folds = np.array([fold(a, b) for a, b in zip(rows.asin_1, rows.asin_2)])
    for task in ("relation", "type"):
        for k in range(5):
            ids, label, u, d = aligned(rows[folds == k], task)
            rest = rows[folds != k]
            score = probability(u, solve(rest, task, "undirected")) * probability(d, solve(rest, task, "directed"))
            ones, zeros = score[label == 1], score[label == 0]
            auc = np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]) if len(ones) and len(zeros) else None
            yield task, k, len(score), 100 * np.mean((score > 0.2) != (label == 1)) if len(score) else None, auc


def test_a_growing_graph_keeps_its_ids(spark, sf001, scratch):
    got = gj.add_scores_to_graph_job(spark, sf001, scratch).collect()
    want = {(r.src, r.dst, r.weight, r.type) for r in gj.build_product_graph_job(spark, sf001).collect()}
    assert {(r.src, r.dst, r.weight, r.type) for r in got} == want and len(got) == len(want)
    ids, old = {}, {}
    for r in got:
        for product, new_id, old_id in ((r.src, r.src_id, r.old_src_id), (r.dst, r.dst_id, r.old_dst_id)):
            assert ids.setdefault(product, new_id) == new_id is not None and old_id in (None, new_id)
            old[product] = old_id
    assert len(set(ids.values())) == len(ids) and None in old.values() and set(old.values()) != {None}
    lines = spark.read.parquet(f"{sf001}/scored_lines.parquet")
    gj.add_scores(spark, lines.where("floor(line_id / 10) % 2 = 1"), scratch, 2)
    edges, vertices = read_graph(spark, f"{scratch}/graph")
    assert {tuple(r) for r in edges.collect()} == want and vertices.count() == vertices.select("product_id").distinct().count()
