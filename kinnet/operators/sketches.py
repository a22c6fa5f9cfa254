"""Approximate operators: distinct reviewers and heavy terms.

Each trades exactness for bounded memory per task and a small shuffle:

* distinct counts use HyperLogLog++ sketches merged map-side;
* heavy terms use Misra-Gries summaries, one per partition, merged once.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kinnet.functions.text import stem_token, tokens

# --- distinct reviewers -------------------------------------------------------


def approx_distinct_per_key(df: DataFrame, key: str, value: str, precision: int = 12) -> DataFrame:
    """(key, estimate) from HyperLogLog sketches with 2^``precision`` registers.

    Sketches are merged map-side, so a key with a large share of all rows
    costs one small sketch per task, not a large set of ids. Few distinct
    values are counted exactly.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(precision))).cast("long").alias("estimate"))


# --- heavy hitters ------------------------------------------------------------

_SUMMARY_SCHEMA = StructType([
    StructField("term", StringType()),
    StructField("count", LongType()),
    StructField("total", LongType()),
])


def _misra_gries(capacity: int, stop: frozenset):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf["token"].value_counts()
            if stop:
                counts = counts[~counts.index.isin(stop)]
            terms = counts.index.map(stem_token)
            counts.index = terms
            keep = [len(t) > 1 and not (t.isascii() and t.isdigit()) for t in terms]
            counts = counts[keep].groupby(level=0).sum()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = int(summary.nlargest(capacity + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"term": summary.index.astype(object), "count": summary.values.astype("int64"),
                            "total": pd.Series([None] * len(summary), dtype="Int64")})
        yield from _chunks(out)
        yield pd.DataFrame({"term": [None], "count": pd.Series([0], dtype="int64"),
                            "total": pd.Series([total], dtype="Int64")})
    return run


def _chunks(pdf: pd.DataFrame, size: int = 4096) -> Iterator[pd.DataFrame]:
    """Yield a frame in slices, keeping each Arrow batch small."""
    for start in range(0, len(pdf), size):
        yield pdf.iloc[start:start + size].reset_index(drop=True)


def heavy_terms(fragments: DataFrame, stop_words: list[str], work_dir: str, phi: float = 0.001,
                eps: float = 0.0001) -> DataFrame:
    """Terms whose share of all term occurrences is at least ``phi``, with counts
    under-estimated by at most ``eps`` times the total.

    Each partition keeps a Misra-Gries summary of ceil(1/eps) counters over its
    term stream (stemming each distinct word once per task). The summaries are
    merged by adding counters and subtracting the (k+1)-th largest sum once,
    which keeps the error below N / (k + 1) <= eps * N. Terms whose estimate
    reaches (phi - eps) * N are reported: every term with a true count of at
    least phi * N is among them, none below (phi - eps) * N is.

    The summaries (at most k rows per partition) are written to ``work_dir``
    so the merge reads them instead of re-running the scan.
    """
    spark = fragments.sparkSession
    capacity = int(math.ceil(1.0 / eps))
    toks = fragments.select(F.explode(tokens(F.col("text"))).alias("token"))
    stop = frozenset(w.lower() for w in stop_words)
    toks.mapInPandas(_misra_gries(capacity, stop), _SUMMARY_SCHEMA) \
        .write.mode("overwrite").parquet(f"{work_dir}/term_summaries")
    summaries = spark.read.parquet(f"{work_dir}/term_summaries")
    n_total = summaries.agg(F.sum("total")).first()[0] or 0
    merged = (summaries.where(F.col("term").isNotNull())
              .groupBy("term").agg(F.sum("count").alias("count")))
    ranked = merged.orderBy(F.desc("count")).limit(capacity + 1).select("count").collect()
    cut = int(ranked[-1][0]) if len(ranked) > capacity else 0
    result = merged.select("term", (F.col("count") - F.lit(cut)).alias("approx_count"))
    result = result.where((F.col("approx_count") > 0)
                          & (F.col("approx_count") >= F.lit((phi - eps) * n_total)))
    return result.select("term", F.col("approx_count").cast("long").alias("approx_count"))
