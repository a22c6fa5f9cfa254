"""Model jobs against a numpy Newton solve of the same objective, and score laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from kinnet.operators import examples as ex
from kinnet.operators.models import ModelInputError
from kinnet.plans import model_jobs as mj

FEATS = {"undirected": [f"f_{i}" for i in range(9)],
         "directed": [f"f_{i}" for i in range(9)] + ["brand", "price"]}


def newton(X, y, lam=0.005, iters=100):
    w = np.zeros(X.shape[1])
    s = 2 * y - 1
    for _ in range(iters):
        m = X @ w
        p = 1 / (1 + np.exp(s * m))
        grad = -(X * (s * p)[:, None]).mean(axis=0) + 2 * lam * w
        q = p * (1 - p)
        H = (X * q[:, None]).T @ X / len(y) + 2 * lam * np.eye(X.shape[1])
        step = np.linalg.solve(H, grad)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def expected_model(base, task, view):
    df = pd.read_parquet(os.path.join(base, "pair_examples.parquet"))
    df = df[(df.task == task) & (df.view == view)].drop_duplicates()
    X = df[FEATS[view]].fillna(0.0).to_numpy(float)
    y = df["relation"].to_numpy(float)
    return newton(X, y)


@pytest.mark.parametrize("task,view", [("relation", "undirected"), ("relation", "directed"),
                                       ("type", "undirected"), ("type", "directed")])
def test_fit_matches_newton(spark, sf001, task, view):
    job = getattr(mj, f"fit_{task}_{view}_job")
    got = {r.feature: r.coefficient for r in job(spark, sf001).collect()}
    want = expected_model(sf001, task, view)
    assert list(got) == FEATS[view]
    np.testing.assert_allclose([got[f] for f in FEATS[view]], want, rtol=1e-6, atol=1e-7)


def test_relation_weights_and_laws(spark, sf001):
    w = mj.relation_weights_job(spark, sf001).toPandas()
    assert ((w.weight > 0) & (w.weight < 1)).all()
    np.testing.assert_allclose(w.weight, w.p_undirected * w.p_directed, rtol=1e-12)
    cls = ex.classify_relation(spark.createDataFrame(w), 0.2).toPandas()
    assert ((cls.predicted == 1) == (cls.weight > 0.2)).all()
    err = ex.relation_error(spark.createDataFrame(w), 0.2).first()
    assert err.n == len(w)
    assert err.n_wrong == int((~cls.correct).sum())
    if err.n:
        assert math.isclose(err.error_pct, 100.0 * err.n_wrong / err.n)


def test_repeated_rows_change_nothing(spark, sf001):
    exdf = mj.examples(spark, sf001)
    a = ex.fit_example_model(exdf, "relation", "undirected").coefficients
    b = ex.fit_example_model(exdf.unionByName(exdf.limit(50)), "relation", "undirected").coefficients
    assert a == b


def test_one_class_input_is_rejected(spark, sf001):
    exdf = mj.examples(spark, sf001).where("relation = 1.0")
    with pytest.raises(ModelInputError):
        ex.fit_example_model(exdf, "relation", "undirected")


def test_save_and_reload_gives_same_bits(spark, sf001, scratch):
    got = mj.save_and_reload_models_job(spark, sf001, scratch).toPandas()
    fresh = mj.relation_weights_job(spark, sf001).toPandas()
    key = ["asin_1", "asin_2", "label"]
    a = got.sort_values(key + ["weight"]).reset_index(drop=True)
    b = fresh.sort_values(key + ["weight"]).reset_index(drop=True)
    assert (a.weight.to_numpy() == b.weight.to_numpy()).all()


def test_direction_sign(spark, sf001):
    d = mj.relation_direction_job(spark, sf001).toPandas()
    sign = np.sign(d.p_forward - d.p_reverse)
    np.testing.assert_array_equal(d.signed_weight, d.weight * sign)


def test_pair_likelihood_zero_on_null(spark):
    df = spark.createDataFrame(
        [("a", "b", "type", "undirected") + tuple([0.5] * 9) + (None, None, 1.0),
         ("a", None, "type", "undirected") + tuple([0.5] * 8 + [None]) + (None, None, 0.0)],
        "asin_1 string, asin_2 string, task string, view string, " +
        ", ".join(f"f_{i} double" for i in range(9)) + ", brand double, price double, relation double")
    got = {(r.asin_1, r.asin_2): r.likelihood for r in ex.pair_likelihood(df).collect()}
    assert got == {("a", "b"): 0.5 ** 9, ("a", ""): 0.0}


def test_a_saved_model_replaces_the_one_before(spark, scratch):
    from kinnet.operators.models import fit_pair_model, load_model, save_model

    for sign in (1.0, -1.0):
        rows = [([sign * x, 1.0], float(x > 0)) for x in (-2.0, -1.0, 1.0, 2.0)] * 5
        model = fit_pair_model(spark.createDataFrame(rows, "features array<double>, label double"), "m", ["x", "one"])
        save_model(model, f"{scratch}/m")
    assert load_model(spark.newSession(), f"{scratch}/m", "m") == model
