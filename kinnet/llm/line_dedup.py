"""Removal of line passages that repeat across documents.

Every line is looked up by its hash, and so is every pair of successive lines. The same
passage is therefore found from its first line to its last wherever it stands, however short
its lines are. Of equal lines the one in the document with the smallest id always stays. The
others are removed where they form a passage of at least ``min_words`` words: successive lines
that follow each other elsewhere, too. Lines count as equal only after their bytes have been
compared.

Shorter passages stay, so common short lines are no reason to change a text, even beside a
repeated passage. Blank lines neither end a passage nor begin one. A null or empty text has
no lines and stays as it is. Rows that repeat an id are treated alike.
Other columns pass through, except that ``n_chars`` follows the new text where it exists and
that the number of removed words takes the place of a column with its name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.columns import free_name
from kinnet.llm.hashing import NOT_SPACE, span_hashes, spans, text_blocks
from kinnet.llm.storage import written
from kinnet.sources.tables import read_table


def text_lines(column: pa.Array) -> Iterator[tuple[int, int, bytes, int, int]]:
    """(text number, line number, bytes, hash, words) of every line, line ends included in the bytes."""
    for first, _, data, offsets in text_blocks(column):
        # Every line with the line break that ends it, empty lines as well.
        cut = np.zeros(len(data) + 1, bool)
        cut[np.flatnonzero(data == 10) + 1] = True
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        words = np.diff(np.searchsorted(spans(NOT_SPACE[data], offsets)[0], cuts))
        # The break after the last line of a text is no part of the line.
        hashes = span_hashes(data, starts, ends - (data[ends - 1] == 10)) if len(starts) else np.zeros(0, np.uint64)
        text = np.searchsorted(offsets, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, offsets)[text]
        whole = data.tobytes()
        for k, n, a, b, key, count in zip(*(x.tolist() for x in (
                first + text, number, starts, ends, hashes.view(np.int64), words))):
            yield k, n, whole[a:b], key, count


def without_passages(lines: list[tuple[int, bytes, int]], again: set[int], min_words: int) -> tuple[bytes, int]:
    """The text without long repeated passages, and how many words they had.

    ``lines`` has the number, bytes and words of each line. ``again`` holds twice the number of
    every repeated line, and one more than that where it is followed by the same line as elsewhere.
    """
    passages: list[list[tuple[int, bytes, int]]] = [[]]
    last = -1
    for line in lines:
        if line[2]:
            if not {2 * last, 2 * last + 1, 2 * line[0]} <= again:
                passages.append([])
            last = line[0]
        passages[-1].append(line)
    kept, gone = [], 0
    for passage in passages:
        words = sum(line[2] for line in passage)
        if words >= min_words and 2 * passage[0][0] in again:
            gone += words
            passage = passage[1 + max(k for k, line in enumerate(passage) if line[2]):]
        kept += [line[1] for line in passage]
    return b"".join(kept), gone


def dedup_lines(docs: DataFrame, min_words: int = 20, removed_col: str = "removed_words") -> DataFrame:
    """``docs`` (doc_id, text, ...) without repeated passages, and the number of words removed from each."""
    docs = docs.drop(removed_col)
    mark = free_name(docs, "_again")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, last = [], (-1, 0, 0)
            for k, n, text, key, words in text_lines(batch.column(1)):
                if words:
                    if last[0] == k:  # what follows what is looked up like a line without text
                        rows.append((k, 2 * last[1] + 1, b"", hash((last[2], key))))
                    rows.append((k, 2 * n, text.removesuffix(b"\n"), key))
                    last = k, n, key
            k, place, text, key = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(k, pa.int64())), pa.array(place, pa.int32()),
                pa.array(key, pa.int64()), pa.array(text, pa.binary())], ["doc_id", "place", "key", "line"])

    kind = dict(docs.dtypes)["doc_id"]
    lines = docs.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, place int, key long, line binary")
    place = F.struct("doc_id", "place")
    repeated = written(
        lines.groupBy("key").agg(F.count("*").alias("n"), F.min("line").alias("least"), F.max("line").alias("most"),
                                  F.min(place).alias("stays"))
        .where("n > 1 and least = most").select("key", "stays"), "repeated-lines")
    again = (lines.select("doc_id", "place", "key").join(repeated, "key").where(place != F.col("stays"))
             .groupBy("doc_id").agg(F.collect_set("place").alias(mark)))
    joined = docs.join(again, "doc_id", "left").select(*docs.columns, mark)
    names = joined.columns
    out = docs.withColumn(removed_col, F.lit(0))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            again, texts = batch.column(names.index(mark)), batch.column(names.index("text"))
            changed = np.flatnonzero(again.is_valid().to_numpy(zero_copy_only=False))
            text, gone = texts.to_pylist(), np.zeros(len(batch), np.int32)
            for at, own in groupby(text_lines(texts.take(pa.array(changed))), lambda line: line[0]):
                k = int(changed[at])
                rest, gone[k] = without_passages([(n, line, words) for _, n, line, _, words in own],
                                                 set(again[k].as_py()), min_words)
                text[k] = rest.decode()
            columns = {n: c for n, c in zip(names, batch.columns) if n != mark}
            columns["text"] = pa.array(text, pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(gone)], [*columns, removed_col])

    result = joined.mapInArrow(cleaned, out.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col(removed_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
        result = result.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return result


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return dedup_lines(read_table(spark, base_dir, "documents", "doc_id", "text"))
