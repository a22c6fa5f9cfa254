"""Whitened embeddings and hard negatives against plain numpy, on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinnet.llm.hard_negatives import mine_hard_negatives
from kinnet.llm.split_tree import choose_splits
from kinnet.llm.whitening import fit_whitening, leading_eigenvectors, pack_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_eigenvectors_of_close_and_of_dominant_values():
    random = np.random.default_rng(3)
    for values in (np.linspace(1.0, 1.2, 60), np.append(np.linspace(1.0, 1.1, 59), 1e5), np.repeat([0.0, 2.0, 3.0], 20),
                   np.append(np.zeros(59), 1.0), np.arange(1.0, 4.0)):
        basis = np.linalg.qr(random.normal(size=(len(values), len(values))))[0]
        matrix = basis * values @ basis.T
        k = min(5, len(values))
        found, axes = leading_eigenvectors(lambda q: matrix @ q, len(values), k)
        assert found == pytest.approx(np.sort(values)[::-1][:k], rel=1e-12, abs=1e-10)
        assert np.abs(matrix @ axes - axes * found).max() < 1e-10 * values.max()
        assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-12


def test_whitening_equals_a_dense_solver(spark):
    random = np.random.default_rng(1)
    x = (random.normal(size=(3000, 40)) * np.linspace(3, 1, 40) + 50).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    rows += [(9001, None, 0), (9002, [1.0, None] * 20, 0), (9003, [float("inf")] * 40, 0), (9004, [float("nan")] * 40, 0)]
    model = fit_whitening(pack_vectors(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "n").repartition(7)), 6)
    fixed = np.floor(1024 * x.astype(float)).astype(np.int64)
    values, axes = np.linalg.eigh(np.cov(fixed.T, bias=True))
    assert model.variances == pytest.approx(values[::-1][:6], rel=1e-10)
    assert model.trace == pytest.approx(values.sum(), rel=1e-10) and model.identity_error < 1e-9
    expected = (fixed - fixed.mean(0)) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    found, apart = np.zeros((3000, 6)), np.zeros(3000, object)
    for r in whiten(model).collect():
        found[r.vec_id, r.component - 1], apart[r.vec_id] = r.whitened, r.deviation
    assert np.abs(found * np.sign((found * expected).sum(0)) - expected).max() < 1e-8
    exact = ((fixed.astype(object) * 3000 - fixed.astype(object).sum(0)) ** 2).sum(1)
    assert (apart == exact).all()


def test_whitening_of_tables_with_little_in_them(spark):
    count = lambda rows: whiten(fit_whitening(pack_vectors(spark.createDataFrame(rows, SCHEMA)))).count()
    assert count([]) == count([(1, None, 0)]) == count([(1, [], 0)]) == count([(1, [2.0, 3.0], 0)] * 4) == 0
    # Two distinct vectors vary in one direction; the shorter one is filled up with a zero.
    assert count([(1, [2.0, 3.0], 0), (1, [2.0, 3.0], 0), (2, [5.0], 0)]) == 3
    assert count([(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0)]) == 2


def expected_negatives(rows, anchors):
    """(anchor, positive, rank, negative, scores) by comparing all pairs, for rows that are all usable."""
    x = np.floor(256 * np.array([v + [0.0] * (max(len(w) for _, w, _ in rows) - len(v)) for _, v, _ in rows]))
    score, out = (x @ x.T).astype(int).tolist(), set()
    for a in anchors:
        ranked = sorted(range(len(rows)), key=lambda k: (-score[a][k], rows[k][0]))
        for p in [k for k in ranked if rows[k][2] == rows[a][2] and rows[k][0] != rows[a][0]][:5]:
            negatives = [k for k in ranked if rows[k][2] != rows[a][2] and 80 * score[a][p] <= 100 * score[a][k] <= 100 * score[a][p]]
            out |= {(rows[a][0], rows[p][0], r, rows[k][0], score[a][p], score[a][k]) for r, k in enumerate(negatives[:5], 1)}
    return out


def test_hard_negatives_equal_all_pairs(spark):
    random = np.random.default_rng(4)
    # Ten tight groups, a third of all rows in one of them, with exact copies, zeros and one shorter vector.
    centres = random.normal(size=(10, 16))
    group = np.where(random.random(1500) < 0.3, 0, random.integers(0, 10, 1500))
    x = (centres[group] + 0.1 * random.normal(size=(1500, 16))).astype(np.float32)
    x[100:160], x[200:210] = x[100], 0
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(x, random.integers(0, 3, 1500)))]
    rows[7] = (7, [1.0, 2.0], 1)
    rows.append((5000, x[0].tolist(), 9))  # no other row has this label
    odd = [(6000, None, 1), (6001, [float("nan")] * 16, 1), (6002, [None] * 16, 1), (None, x[0].tolist(), 1), (6003, x[0].tolist(), None)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).withColumn("score", F.lit("x")).repartition(5)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    expected = expected_negatives(rows, [k for k, r in enumerate(rows) if r[0] % 50 == 0])
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_split_tree_passes_over_far_subtrees_only():
    random = np.random.default_rng(6)
    centres = 3000 * random.normal(size=(40, 12))
    x = np.floor(centres[random.integers(0, 40, 8000)] + 100 * random.normal(size=(8000, 12)))
    tree = choose_splits(x[:2000], 6, 2)
    leaf, passed = tree.descend(x)
    passed = np.column_stack([(x * x).sum(1), passed])
    places = [(k, p, passed[leaf == k, p].min(), passed[leaf == k, p].max()) for k in np.unique(leaf) for p in range(passed.shape[1])]
    tree = tree.with_ranges(*(np.array(v) for v in zip(*places)))
    queries = x[:50]
    score = queries @ x.T
    best = np.sort(score, 1)
    for low, high in ((best[:, -20], best[:, -1]), (best[:, 4000], best[:, 4010]), (best[:, 0], best[:, 3])):
        open_ = tree.candidates(queries, low, high)
        q, r = np.nonzero((score >= low[:, None]) & (score <= high[:, None]))
        assert open_[q, leaf[r]].all()
    assert tree.candidates(queries, best[:, -20], best[:, -1]).mean() < 0.3
