"""Exact search by inner product in a tree of split points that knows how far its subtrees are apart.

Every inner node has several split points, and a vector goes to the subtree of the nearest one, so
subtrees are separated by hyperplanes. Each split point keeps the range of its distances to the vectors
of every sibling subtree. A search for scores in a window looks for vectors whose distance from the
query lies in an annulus; by the triangle inequality a subtree is passed over when the annulus cannot
meet one of its ranges. Vectors of the leaves that remain are all compared, so nothing is missed.

Vectors are taken in fixed point, ``floor(scale * entry)``, cut off at 2^24, which makes scores whole
numbers and ties exact. Null vectors and those with null or non-finite entries are left out; shorter
ones count as filled up with zeros. The split points come from a bounded sample, and all vectors are
indexed. The index is a table of blocks of one leaf each; a leaf may hold any share of all vectors, as
its blocks are dealt out to several groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinnet.llm.storage import written
from kinnet.llm.vectors import finite_vectors, longest

#: Rows of a block of the index, and of a block of queries that is compared with it at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 1024
#: Blocks of one leaf that one task compares with the queries for it.
GROUP_BLOCKS = 16
LARGEST = 1 << 62


def fixed_point(column: pa.Array, width: int, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of whole numbers) of the usable vectors."""
    for rows, values in finite_vectors(column, width):
        yield rows, np.clip(np.floor(scale * values), -2.0**24, 2.0**24).astype(np.int32)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``, in the smallest type that holds every partial sum."""
    size = lambda x: float(np.sqrt(np.square(x, dtype=np.float64).sum(1).max(initial=0)))
    most = size(a) * size(b)
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


@dataclass(frozen=True)
class SplitTree:
    """Children of node k are k * ways + 1 and up; the last level's children are leaves.

    ``near[k, i, j]`` and ``far[k, i, j]`` bound the distance of split point i from the vectors of subtree j;
    ``small`` and ``large`` bound the squared lengths of the vectors of each subtree.
    """
    splits: np.ndarray
    depth: int
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    small: np.ndarray | None = None
    large: np.ndarray | None = None

    @property
    def ways(self) -> int:
        return self.splits.shape[1]

    def distances(self, x: np.ndarray, node: int) -> np.ndarray:
        points = self.splits[node]
        square = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T
        return np.sqrt(np.maximum(square, 0))

    def descend(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's leaf, and its distances from all split points on its way there."""
        node, passed = np.zeros(len(x), np.int64), np.zeros((len(x), self.depth, self.ways))
        for level in range(self.depth):
            for k in np.unique(node):
                own = np.flatnonzero(node == k)
                passed[own, level] = self.distances(x[own], k)
            node = node * self.ways + 1 + passed[:, level].argmin(1)
        return node - len(self.splits), passed.reshape(len(x), -1)

    def with_ranges(self, leaf: np.ndarray, place: np.ndarray, least: np.ndarray, most: np.ndarray) -> SplitTree:
        """The tree with ranges from those of its leaves: place 0 is the squared length, the others are as in ``descend``."""
        inner, ways = len(self.splits), self.ways
        near, far = np.full((inner, ways, ways), np.inf), np.full((inner, ways, ways), -np.inf)
        small, large = np.full((inner, ways), np.inf), np.full((inner, ways), -np.inf)
        child = leaf + inner
        for level in reversed(range(self.depth)):
            node, j = (child - 1) // ways, (child - 1) % ways
            square = place == 0
            np.minimum.at(small, (node[square], j[square]), least[square])
            np.maximum.at(large, (node[square], j[square]), most[square])
            own = (place - 1) // ways == level
            own &= place > 0
            at = node[own], (place[own] - 1) % ways, j[own]
            np.minimum.at(near, at, least[own])
            np.maximum.at(far, at, most[own])
            child = node
        return replace(self, near=near, far=far, small=small, large=large)

    def candidates(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each row and leaf, whether the leaf can hold a vector with a score from ``low`` to ``high``."""
        open_, first = np.ones((len(x), 1), bool), 0
        square = (x * x).sum(1)[:, None]
        for _ in range(self.depth):
            below = np.zeros((len(x), open_.shape[1] * self.ways), bool)
            for k in range(open_.shape[1]):
                rows, node = np.flatnonzero(open_[:, k]), first + k
                from_splits = self.distances(x[rows], node)[:, :, None]
                # The annulus around each query that holds all vectors of subtree j with such scores.
                inner = np.sqrt(np.maximum(square[rows] + self.small[node] - 2.0 * high[rows, None], 0))[:, None]
                outer = square[rows] + self.large[node] - 2.0 * low[rows, None]
                some, outer = outer >= 0, np.sqrt(np.maximum(outer, 0))[:, None]
                slack = 1e-6 * (1 + from_splits)
                meets = ((self.far[node] + slack >= np.maximum(from_splits - outer, inner - from_splits))
                         & (self.near[node] - slack <= from_splits + outer)).all(1)
                below[rows, k * self.ways:(k + 1) * self.ways] = some & meets
            first += open_.shape[1]
            open_ = below
        return open_


def choose_splits(sample: np.ndarray, ways: int, depth: int) -> SplitTree:
    """Split points for every node: of some candidates, those that lie farthest from one another."""
    width, inner = sample.shape[1], sum(ways**level for level in range(depth))
    tree = SplitTree(np.zeros((inner, ways, width)), depth)
    own = {0: sample.astype(np.float64)}
    for node in range(inner):
        rows = own.pop(node)
        if len(rows):
            some = rows[np.linspace(0, len(rows) - 1, min(len(rows), 4 * ways)).astype(int)]
            chosen, apart = [0], np.full(len(some), np.inf)
            for _ in range(ways - 1):
                apart = np.minimum(apart, np.square(some - some[chosen[-1]]).sum(1))
                chosen.append(int(apart.argmax()))
            tree.splits[node] = some[chosen]
        nearest = tree.distances(rows, node).argmin(1)
        own |= {node * ways + 1 + j: rows[nearest == j] for j in range(ways)}
    return tree


@dataclass(frozen=True)
class VectorIndex:
    """Blocks (leaf, part, ids, labels, x), the tree, and how many parts the blocks of each leaf are dealt to."""
    blocks: DataFrame
    tree: SplitTree
    width: int
    scale: float
    parts: list[int]

    def queries(self, vectors: DataFrame) -> DataFrame:
        """(query_id, label, x) of the usable ones of ``vectors`` (id, label, vector)."""
        width, scale = self.width, self.scale

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, x in fixed_point(batch.column(2), width, scale):
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                        pa.array([v.tobytes() for v in x], pa.binary())], ["query_id", "label", "x"])

        return vectors.mapInArrow(run, "query_id long, label long, x binary")

    def search(self, queries: DataFrame, take: int, same_label: bool, near_only: bool = False) -> DataFrame:
        """(query_id, window, id, score): the ``take`` best vectors in each window of every query.

        ``queries`` has query_id, label, x, and the windows as arrays ``low`` and ``high`` of one length. Only other
        ids count, with the query's label or, if not ``same_label``, with another one. Higher scores come first, then
        smaller ids. With ``near_only`` each query looks at its own leaf alone, for a first bound on its scores.
        """
        tree, width, parts = self.tree, self.width, self.parts

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), QUERY_ROWS):
                    ids, label, x, low, high = batch.slice(first, QUERY_ROWS).columns
                    x = np.frombuffer(b"".join(x.to_pylist()), np.int32).reshape(len(ids), width)
                    low, high = (v.flatten().to_numpy().reshape(len(ids), -1) for v in (low, high))
                    if near_only:
                        open_ = tree.descend(x.astype(np.float64))[0][:, None] == np.arange(len(parts))
                    else:
                        open_ = tree.candidates(x.astype(np.float64), low.min(1), high.max(1))
                    for leaf in np.flatnonzero(open_.any(0) & (np.array(parts) > 0)).tolist():
                        own, n = np.flatnonzero(open_[:, leaf]), parts[leaf]
                        listed = lambda v: pa.array([v[own].ravel()] * n, pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_arrays([
                            pa.array([leaf] * n, pa.int32()), pa.array(range(n), pa.int32()), listed(ids.to_numpy()),
                            listed(label.to_numpy()), pa.array([x[own].tobytes()] * n, pa.binary()), listed(low), listed(high)],
                            ["leaf", "part", "query_ids", "query_labels", "query_x", "low", "high"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_ids, query_labels, query_x, low, high, ids, labels, x in zip(*batch.columns):
                    own, kinds, low, high, ids, labels = (v.values.to_numpy() for v in (
                        query_ids, query_labels, low, high, ids, labels))
                    matrix = lambda v: np.frombuffer(v.as_buffer(), np.int32).reshape(-1, width)
                    score = inner_products(matrix(query_x), matrix(x))
                    low, high = low.reshape(len(own), -1), high.reshape(len(own), -1)
                    # Limits beyond what the scores' type holds exactly are beyond every score as well.
                    most = {"f": 2.0**24 if score.dtype == np.float32 else 2.0**53, "i": LARGEST}[score.dtype.kind]
                    limit = lambda v: np.clip(v, -most, most).astype(score.dtype)[:, None]
                    q, r = np.nonzero((score >= limit(low.min(1))) & (score <= limit(high.max(1)))
                                      & ((kinds[:, None] == labels) == same_label))
                    found = score[q, r].astype(np.int64)
                    order = np.lexsort((ids[r], -found, q))
                    order = order[own[q[order]] != ids[r[order]]]
                    q, r, found = q[order], r[order], found[order]
                    for window in range(low.shape[1]):
                        inside = np.flatnonzero((found >= low[q, window]) & (found <= high[q, window]))
                        place = np.arange(len(inside)) - np.searchsorted(q[inside], q[inside])
                        best = inside[place < take]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(own[q[best]]), pa.array(np.full(len(best), window, np.int32)), pa.array(ids[r[best]]),
                            pa.array(found[best])], ["query_id", "window", "id", "score"])

        asked = queries.select("query_id", "label", "x", "low", "high").mapInArrow(
            route, "leaf int, part int, query_ids array<long>, query_labels array<long>, query_x binary, "
                   "low array<long>, high array<long>")
        found = (asked.join(self.blocks, ["leaf", "part"])
                 .select("query_ids", "query_labels", "query_x", "low", "high", "ids", "labels", "x")
                 .mapInArrow(compare, "query_id long, window int, id long, score long"))
        first = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= take)


def build_index(vectors: DataFrame, scale: float = 256.0, ways: int = 8, sample_rows: int = 4000) -> VectorIndex:
    """An index of ``vectors`` (id, label, vector), all of them with a label."""
    id_col, _, vector_col = vectors.columns
    width, n = longest(vectors, vector_col), vectors.count()
    chosen = vectors.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows).select(vector_col).toArrow().column(0)
    sample = [x for part in chosen.chunks for _, x in fixed_point(part, width, scale)]
    depth = int(np.clip(np.log(n / BLOCK_ROWS + 1) / np.log(ways), 1, 3))
    tree = choose_splits(np.concatenate([np.zeros((0, width), np.int32), *sample]), ways, depth)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows_held = [], 0
        for batch in batches:
            for rows, x in fixed_point(batch.column(2), width, scale):
                held.append((batch.column(0).to_numpy()[rows], batch.column(1).to_numpy()[rows], x))
                rows_held += len(x)
                if rows_held * width >= 1 << 23:
                    yield from blocks_of(held)
                    held, rows_held = [], 0
        if held:
            yield from blocks_of(held)

    def blocks_of(held: list) -> Iterator[pa.RecordBatch]:
        ids, labels, x = (np.concatenate(v) for v in zip(*held))
        wide = x.astype(np.float64)
        leaf, passed = tree.descend(wide)
        passed = np.column_stack([(wide * wide).sum(1), passed])
        order = np.argsort(leaf, kind="stable")
        for k in np.unique(leaf).tolist():
            own = order[np.searchsorted(leaf[order], k):np.searchsorted(leaf[order], k, "right")]
            for first in range(0, len(own), BLOCK_ROWS):
                some = own[first:first + BLOCK_ROWS]
                one = lambda v, kind: pa.array([v], pa.list_(kind))
                yield pa.RecordBatch.from_arrays([
                    pa.array([k], pa.int32()), one(ids[some], pa.int64()), one(labels[some], pa.int64()),
                    pa.array([x[some].tobytes()], pa.binary()), one(passed[some].min(0), pa.float64()),
                    one(passed[some].max(0), pa.float64())], ["leaf", "ids", "labels", "x", "near", "far"])

    usable = vectors.select(F.col(id_col).cast("long"), F.col(vectors.columns[1]).cast("long"), vector_col)
    blocks = written(usable.mapInArrow(
        pack, "leaf int, ids array<long>, labels array<long>, x binary, near array<double>, far array<double>"), "leaf-blocks")
    ranges = (blocks.select("leaf", F.posexplode(F.arrays_zip("near", "far"))).groupBy("leaf", "pos")
              .agg(F.min("col.near"), F.max("col.far"), F.count("*")).collect())
    leaf, place, least, most, count = (np.array(v) for v in zip(*ranges)) if ranges else [np.zeros(0, int)] * 5
    parts = np.zeros(ways**depth, int)
    parts[leaf] = -(-count // GROUP_BLOCKS)
    part: Column = F.pmod(F.xxhash64("ids"), F.get(F.lit(np.maximum(parts, 1).tolist()), F.col("leaf"))).cast("int")
    return VectorIndex(blocks.select("leaf", part.alias("part"), "ids", "labels", "x"),
                       tree.with_ranges(leaf, place, least, most), width, scale, parts.tolist())
