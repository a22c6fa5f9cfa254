"""Token ids of documents in ORC files, in ascending document order.

ORC keeps a column of integers as run-length encoded stripes with an index of row groups
and Bloom filters on the document id. A reader takes whole stripes in parallel, and looks
up single documents by skipping the stripes and row groups that cannot hold them.

Texts are cut where white space begins and where a letter is followed by a sign, as a byte-level
tokenizer never joins characters across such a place. Each distinct segment is encoded once by the
tokenizer library itself and remembered, so the ids are those of the whole text. Every document ends with an
end id, also an empty or null text. Repeated document ids are kept as rows of their own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinnet.llm.hashing import text_blocks
from kinnet.llm.segments import distinct_runs, take_runs, text_chars
from kinnet.llm.storage import written
from kinnet.session import run_dir
from kinnet.sources.tables import read_table

#: Characters with Unicode's White_Space property, as the tokenizer's split pattern has them.
SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_IS_SPACE = np.zeros(0x110000, bool)
_IS_SPACE[SPACE] = True
#: Letters and signs between which every byte-level split pattern cuts.
_IS_LETTER, _IS_SIGN = np.zeros((2, 0x110000), bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]] = True
_IS_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


class SegmentEncoder:
    """The tokenizer library with a memory of segments that it has encoded before.

    Segments are found by hash and then compared character by character. Beyond ``most`` segments the half
    that was not met for longest goes, which changes no result.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = True
        self.most, self.now = most, 0
        # Sorted hashes and the place of each one's segment in the other arrays, which are in order of arrival.
        self.hashes, self.place, self.met = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.chars, self.char_at = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.ids, self.id_at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _known(self, hashes: np.ndarray, bounds: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The place of each segment in the memory, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        equal, at = self.hashes[at] == hashes, self.place[at]
        size = np.diff(bounds)
        same = np.flatnonzero(equal & (self.char_at[at + 1] - self.char_at[at] == size))
        differs = take_runs(chars, bounds, same)[0] != take_runs(self.chars, self.char_at, at[same])[0]
        known = np.full(len(hashes), -1)
        known[same] = at[same]
        if differs.any():
            known[same[np.repeat(np.arange(len(same)), size[same])[differs]]] = -1
        return known

    def _encoded(self, bounds: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of segments by the library, and their offsets."""
        text, at = chars.tobytes().decode("utf-32-le"), bounds.tolist()
        parts, sizes = [text[a:b] for a, b in zip(at[:-1], at[1:])], [0]
        ids: list[np.ndarray] = [np.zeros(0, np.int32)]
        for start in range(0, len(parts), 20_000):
            found = [e.ids for e in self.library.encode_batch_fast(parts[start:start + 20_000], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(ids), np.cumsum(sizes)

    def _remember(self, hashes: np.ndarray, bounds: np.ndarray, chars: np.ndarray) -> None:
        """Adds segments, given in order of their hashes."""
        if len(self.met) + len(hashes) > self.most:
            # What the block at hand needs stays in any case.
            keep = np.flatnonzero((self.met == self.now) | (self.met > np.median(self.met)))
            self.chars, self.char_at = take_runs(self.chars, self.char_at, keep)
            self.ids, self.id_at = take_runs(self.ids, self.id_at, keep)
            own = np.isin(self.place, keep)
            self.hashes, self.place, self.met = self.hashes[own], np.searchsorted(keep, self.place[own]), self.met[keep]
        ids, id_at = self._encoded(bounds, chars)
        at = np.searchsorted(self.hashes, hashes)
        self.place = np.insert(self.place, at, len(self.met) + np.arange(len(hashes)))
        self.hashes = np.insert(self.hashes, at, hashes)
        self.met = np.append(self.met, np.full(len(hashes), self.now))
        self.char_at = np.append(self.char_at, bounds[1:] + len(self.chars))
        self.id_at = np.append(self.id_at, id_at[1:] + len(self.ids))
        self.chars, self.ids = np.append(self.chars, chars), np.append(self.ids, ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts ``data[offsets[k]:offsets[k + 1]]``, each with an end id, and the texts' offsets."""
        self.now += 1
        chars, at = text_chars(data, offsets)
        space = _IS_SPACE[chars]
        cut = np.ones(len(chars) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1] | _IS_LETTER[chars[:-1]] & _IS_SIGN[chars[1:]]
        cut[at] = True
        cuts = np.flatnonzero(cut)
        code, hashes, bounds, symbols = distinct_runs(chars, cuts)
        known = self._known(hashes, bounds, symbols)
        self.met[known[known >= 0]] = self.now
        new = np.flatnonzero(known < 0)
        if len(new):
            some, some_at = take_runs(symbols, bounds, new)
            self._remember(hashes[new], some_at, some)
            known = self._known(hashes, bounds, symbols)
        ids, id_at = self.ids, self.id_at
        if (known < 0).any():  # two segments with one hash
            ids, id_at = self._encoded(bounds, symbols)
            known = np.arange(len(known))
        # The end id is one more segment, put after the last one of every text.
        last = np.searchsorted(cuts, at[1:])
        runs = np.insert(known[code], last, len(id_at) - 1)
        flat, out = take_runs(np.append(ids, np.int32(end_id)), np.append(id_at, len(ids) + 1), runs)
        return flat, out[np.concatenate([[0], last + np.arange(1, len(last) + 1)])]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_file: str) -> SegmentEncoder:
    """The encoder of a file; a worker process keeps it and its memory from task to task."""
    return SegmentEncoder(tokenizer_file)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(tokenizer_file)
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1), 4 << 20):
            ids, at = encoder.encode(data, offsets, end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(
                at.astype(np.int32), ids)], ["doc_id", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      stripe_mb: int = 64) -> None:
    """Writes (doc_id, ids) of ``docs`` (doc_id, text) as ORC files whose names follow document order."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (docs.mapInArrow(lambda batches: _encoded(batches, tokenizer_file, end_id), "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_mb << 20)
     .option("orc.row.index.stride", 10_000).orc(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        values, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(at), pa.int64()), pa.array(crc, pa.int64())],
            ["file", "doc_id", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole run of ids, read from the files.

    Columns doc_id, start (ids of all documents before it), n_tokens and ids_crc32.
    """
    tokens = spark.read.orc(path).select(F.input_file_name().alias("file"), "doc_id", "ids")
    # Stored once, as both the files' totals and the documents' places come from it.
    rows = written(tokens.mapInArrow(_checksums, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-rows")
    # One row per file: the ids in the files before it.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "ids_crc32")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + inside - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Encodes all documents, writes the files and returns their index as read back."""
    path = out_dir or run_dir(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, base_dir, "documents", "doc_id", "text"), path, f"{folder}/byte_bpe_50k.json")
    return token_index(spark, path)
