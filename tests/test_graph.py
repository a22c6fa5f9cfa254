"""Graph jobs against a plain-Python parse of the score lines and brute-force answers."""

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kinnet.operators import graph as g
from kinnet.plans import graph_jobs as gj
from kinnet.sources import storage
from kinnet.sources.scored import valid_scored_lines

ID = r"u?'([^'\"]+)'"
REL = re.compile(rf"\(({ID}), ({ID}), ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)")
TYP = re.compile(rf"\(({ID}), ({ID}), ([01])\)")


def python_valid(base):
    df = pd.read_parquet(os.path.join(base, "scored_lines.parquet"))
    out = []
    for lid, kind, line in zip(df.line_id, df.kind, df.line):
        m = (REL if kind == "relation" else TYP).fullmatch(line.strip())
        if m and math.isfinite(float(m.group(5))):
            out.append((int(lid), kind, m.group(2), m.group(4), float(m.group(5))))
    return out


def python_edges(base):
    w, t = {}, {}
    for _, kind, s, d, v in python_valid(base):
        tgt = w if kind == "relation" else t
        tgt[(s, d)] = max(tgt.get((s, d), -math.inf), v)
    return {k: (w[k], int(t[k])) for k in w if k in t}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_parse(spark, base):
    got = sorted(tuple(r) for r in gj.parse_scored_lines_job(spark, base).collect())
    assert got == sorted(python_valid(base))


def test_edges(spark, base, scratch):
    got = {(r.src, r.dst): (r.weight, r.type) for r in gj.build_product_graph_job(spark, base, scratch).collect()}
    assert got == python_edges(base)


def test_write_and_reload(spark, base, scratch):
    got = {(r.src, r.dst): (r.weight, r.type) for r in gj.write_and_reload_graph_job(spark, base, scratch).collect()}
    assert got == python_edges(base)


def test_search_of_a_stored_graph_reads_one_bucket(spark, base, scratch):
    gj.write_and_reload_graph_job(spark, base, scratch)
    expected = gj.search_related_products_job(spark, base)
    product = gj.busiest_source(gj.edges(spark, base))
    found = gj.search_related_products_job(spark, base, product, graph_dir=f"{scratch}/graph")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    read = storage.lookup_edges(spark, f"{scratch}/graph", product)
    assert len({r.f.rsplit("/", 1)[0] for r in read.select(F.input_file_name().alias("f")).collect()}) == 1
    assert "PartitionFilters: [isnotnull(src_bucket" in read._jdf.queryExecution().toString()


def test_rank_top_k(spark, base):
    edges = python_edges(base)
    by = {}
    for (s, d), (w, t) in edges.items():
        by.setdefault(s, []).append((-w, d.encode(), d, w, t))
    want = set()
    for s, lst in by.items():
        for r, (_, _, d, w, t) in enumerate(sorted(lst)[:5], 1):
            want.add((s, d, w, t, r))
    got = {tuple(r) for r in gj.rank_related_top_k_job(spark, base).collect()}
    assert got == want


def test_search_and_describe(spark, base):
    edges = python_edges(base)
    counts = {}
    for s, _ in edges:
        counts[s] = counts.get(s, 0) + 1
    pid = sorted(counts, key=lambda s: (-counts[s], s.encode()))[0]
    got = [tuple(r) for r in gj.search_related_products_job(spark, base).orderBy("rank").collect()]
    lst = sorted(((-w, d.encode(), d, w, t) for (s, d), (w, t) in edges.items() if s == pid))
    names = {0: "complementry", 1: "supplementry"}
    assert got == [(d, w, t, names[t], i) for i, (_, _, d, w, t) in enumerate(lst, 1)]
    msgs = {(r.src, r.dst): r.message for r in gj.describe_related_job(spark, base).collect()}
    for (s, d), (w, t) in edges.items():
        wtxt = str(Decimal(repr(w)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        assert msgs[(s, d)] == (f"The product: '{s}' is '{names[t]}' to product {d} the relation "
                                f"strong by {wtxt} and secound wight {float(t)}")


def test_two_hop(spark, base):
    edges = python_edges(base)
    out = {}
    for (s, m), (w1, _) in edges.items():
        for (m2, d), (w2, _) in edges.items():
            if m2 != m or d == s or (s, d) in edges:
                continue
            cand = (w1 * w2, m)
            cur = out.get((s, d))
            if cur is None or cand[0] > cur[0] or (cand[0] == cur[0] and m.encode() < cur[1].encode()):
                out[(s, d)] = cand
    got = {(r.src, r.dst): (r.score, r.via) for r in gj.two_hop_recommendations_job(spark, base).collect()}
    assert got == out


def test_vertices_unique(spark, base):
    v = gj.graph_vertices_job(spark, base).toPandas()
    ids = {x for k in python_edges(base) for x in k}
    assert set(v.product_id) == ids
    assert v.vertex_id.is_unique


def test_small_fixture(spark):
    # made-up score lines for the test, including a kept trailing u and a tie at 0.2
    lines = spark.createDataFrame([
        (0, "relation", "(u'a1', u'a2', 0.7)"), (1, "relation", "(u'a1', u'a3', 0.7)"),
        (2, "relation", "(u'a1', u'menu', 0.9)"), (3, "relation", "(u'a1', u'a5', 0.4)"),
        (4, "relation", "(u'a2', u'a1', 0.2)"), (5, "type", "(u'a1', u'a2', 1)"),
        (6, "type", "(u'a1', u'a3', 0)"), (7, "type", "(u'a1', u'menu', 1)"),
        (8, "type", "(u'a2', u'a1', 1)"), (9, "relation", "('x', 'y', nan)"),
        (10, "type", "(u'x' u'y' 1)")], "line_id long, kind string, line string")
    valid = valid_scored_lines(lines)
    assert valid.count() == 9
    kept = g.related_pairs(valid, 0.2)
    assert sorted(r.dst for r in kept.collect()) == ["a2", "a3", "a5", "menu"]
    edges = g.edges_from_scored(valid)
    hits = [(r.dst, r.relation) for r in g.search_related(edges, "a1").orderBy("rank").collect()]
    assert hits == [("menu", "supplementry"), ("a2", "supplementry"), ("a3", "complementry")]
    labels = {r.dst: r.relation for r in g.label_relation(g.pair_weights(valid), g.pair_types(valid))
              .where("src = 'a1'").collect()}
    assert labels["a5"] == "Type of relation is N/A"


def test_large_weights_are_described(spark):
    from kinnet.operators.graph import describe_related

    rows = [("a", "b", 1e35, 1), ("a", "c", 0.25, 1)]
    said = [r.message for r in describe_related(spark.createDataFrame(rows, "src string, dst string, weight double, type int")).collect()]
    assert "by 1" + "0" * 35 + ".0000 and" in said[0] and "by 0.2500 and" in said[1]


def test_stored_graph_is_updated_by_bucket(spark, scratch):
    rows = [(f"s{k}", f"d{k % 5}", k / 100, k % 2) for k in range(90)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double, type int")
    storage.write_graph(edges, g.graph_vertices(edges), f"{scratch}/g", 7)
    for product in ("s3", "s88", "none"):
        assert [tuple(r) for r in storage.lookup_edges(spark, f"{scratch}/g", product).collect()] == [
            r for r in rows if r[0] == product]
    bucket = {r.src for r in edges.where(storage.src_bucket(edges.src, 7) == 2).collect()}
    changes = [(s, d, None, None) for s, d, _, _ in rows if s in bucket] + [("s1", "d1", 0.5, 1), ("new", "d1", 0.7, 0)]
    changes = [c for c in dict((c[:2], c) for c in changes).values()]
    for _ in range(2):  # a second time changes nothing
        storage.update_edges(spark.createDataFrame(changes, "src string, dst string, new_weight double, new_type int"), f"{scratch}/g")
        want = {r[:2]: r for r in rows} | {c[:2]: c for c in changes}
        found, _ = storage.read_graph(spark, f"{scratch}/g")
        assert sorted(tuple(r) for r in found.collect()) == sorted(r for r in want.values() if r[2] is not None)
