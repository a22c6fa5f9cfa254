"""Document quality from statistics of the text, by gradient-boosted trees.

Each text gives a row of statistics (lengths, shares of character classes, repeated words
and lines). Trees are grown on histograms of binned statistics from a bounded sample of
labelled rows. A grown forest is a few flat arrays; scoring walks all documents of a batch
down each tree at once. Scores depend on the text alone, over its whole length.

Null and empty texts are scored as a text without words, and repeated rows each for itself.
Other columns pass through, except for one that has the name of the score: the score takes
its place. When no row is labelled, every document gets a score of 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.hashing import NOT_SPACE, span_hashes, spans, text_blocks
from kinnet.sources.tables import read_table

_BYTES = np.arange(256)
_IS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": ~NOT_SPACE,
    "other": _BYTES >= 128,
    "stop": np.isin(_BYTES, [33, 44, 46, 63]),
}
_IS["sign"] = ~np.any(list(_IS.values()), axis=0)


def _share_distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0
                     for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    rows = [np.zeros((0, 16))]
    for _, _, data, offsets in text_blocks(column):
        def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            return np.diff(total[bounds])

        size = np.diff(offsets)
        starts, ends, bounds = spans(NOT_SPACE[data], offsets)
        words, length, hashes = np.diff(bounds), ends - starts, span_hashes(data, starts, ends)
        some = np.maximum(words, 1)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[bounds[:-1][words > 0]] = False  # a text's first word follows none
        line_starts, line_ends, line_bounds = spans(data != 10, offsets)
        mean = per_text(length, bounds) / some
        rows.append(np.column_stack([
            np.log1p(size), np.log1p(words), mean,
            np.sqrt(np.maximum(per_text(length * length, bounds) / some - mean * mean, 0)),
            *[per_text(table[data], offsets) / np.maximum(size, 1) for table in _IS.values()],
            per_text(_IS["upper"][data[starts]], bounds) / some, per_text(again, bounds) / some,
            _share_distinct(hashes, bounds), np.log1p(words / np.maximum(np.diff(line_bounds), 1)),
            _share_distinct(span_hashes(data, line_starts, line_ends), line_bounds)]))
    return np.concatenate(rows)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth: node k has the children 2k + 1 and 2k + 2."""
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, inner = np.full(len(x), self.base), self.feature.shape[1]
        row = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
               rate: float = 0.15, smooth: float = 5.0) -> Forest:
    """Trees that minimise the logistic loss, each split found on histograms of binned columns."""
    inner, leaves = 2 ** depth - 1, 2 ** depth
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    edges = [np.unique(np.quantile(c, np.arange(1, bins) / bins)) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, total = np.zeros((trees, leaves)), np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.zeros(count)
            for f, e in enumerate(edges):
                slot = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(slot, w, count * bins).reshape(count, bins).cumsum(1) for w in (pull, weight))
                gain = (g ** 2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smooth))[:, :len(e)]
                if len(e):
                    at = gain.argmax(1)
                    for k in np.flatnonzero(gain[np.arange(count), at] > best + 1e-9):
                        best[k], feature[t, first + k], limit[t, first + k] = gain[k, at[k]], f, e[at[k]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (pull, weight))
        value[t] = rate * g / (h + smooth)
        total += value[t][node - inner]
    return Forest(feature, limit, value, base)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Forest | None:
    """A forest for ``labels`` (doc_id, quality) over ``docs`` (doc_id, text).

    Learns from about ``sample_rows`` labelled rows, chosen by a hash of the id; held-out
    documents are left out.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text_statistics(batch.column(1)).tolist(), pa.list_(pa.float64()))],
                ["quality", "x"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("double"), "text")
            .mapInArrow(run, "quality double, x array<double>").collect())
    if not rows:
        return None
    rows.sort()  # the order of the tasks' rows must not change the forest
    return fit_forest(np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, forest: Forest | None, score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col``; higher means better text."""
    docs = docs.drop(score_col)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = forest.score(text_statistics(batch.column(place))) if forest else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, score_col])

    return docs.mapInArrow(run, docs.withColumn(score_col, F.lit(0.0)).schema)


def quality_job(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    forest = fit_quality(docs, read_table(spark, base_dir, "labels", "doc_id", "quality"))
    return score_quality(docs, forest).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
