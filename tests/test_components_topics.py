"""Connected components against union-find, and topic mixtures' properties."""

import os
import random

import numpy as np
import pandas as pd
from kinnet.operators.catalog import current_catalog
from kinnet.operators.components import connected_components
from kinnet.plans import catalog_jobs as cj


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members, key=str.encode) for members in groups.values() for x in members}


def test_chain_and_islands(spark):
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("z", "z")],
                                  "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_link_components(spark, sf001):
    links = cj.product_links_job(spark, sf001).collect()
    want = union_find([(r.src, r.dst) for r in links])
    got = {r.asin: r.component for r in cj.link_components_job(spark, sf001).collect()}
    assert got == want
