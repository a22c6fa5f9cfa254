"""SentencePiece BPE encoding and decoding in numpy, many words at a time.

All distinct words of a block of texts lie in one flat array of symbols. Each round finds
for every word the best-ranked pair of neighbours, merges its occurrences from the left in
all words at once and closes the gaps, until no word has a pair left. Results equal the
library's for BPE models with identity normalisation and byte fallback, without sampling
and without begin or end ids.

A null or empty text has no ids and decodes to an empty text. Words of any length are
merged whole. Repeated rows are encoded each for itself, other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinnet.llm.segments import distinct_segments, take_runs, text_lists
from kinnet.sources.tables import read_table

SPACE = "▁"
#: No piece continues after the end of a word or holds a line break.
segments_of = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
_NONE = np.int32(2**31 - 1)


class PieceModel:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = library.get_piece_size()
        plain = {}
        self.bytes: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        for k in range(self.size):
            piece = library.id_to_piece(k)
            if library.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(k):
                self.bytes.append(b"")
            elif library.is_unknown(k):
                self.bytes.append(" ⁇ ".encode())
            else:
                plain[piece] = k
                self.bytes.append(piece.replace(SPACE, " ").encode())
        # Symbols are piece ids; a character without a piece is the vocabulary's size plus its code.
        self.of_char = np.arange(0x110000, dtype=np.int32) + np.int32(self.size)
        for piece, k in plain.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = k
        scores = np.unique([-library.get_score(k) for k in plain.values()])
        rank = {k: int(np.searchsorted(scores, -library.get_score(k))) for k in plain.values()}
        symbol = lambda s: int(self.of_char[ord(s)]) if len(s) == 1 else plain.get(s)
        pairs = {}
        for piece, k in plain.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = k
        self.pairs = np.array(sorted(pairs), np.int64)
        self.into = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.rank = np.full(self.size, _NONE, np.int32)
        self.rank[list(rank)] = list(rank.values())
        # Pieces that a neighbour can extend to one of the same or a better rank: after such a
        # merge the next best pair may be the new one, so they are merged one at a time.
        self.alone = np.zeros(self.size, bool)
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            known = side < self.size
            part = side[known]
            self.alone[part[self.rank[self.into[known]] <= self.rank[part]]] = True

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.into[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the words' offsets in it."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts, word = np.cumsum(size) - size, np.arange(len(words))
        # The piece and the rank of each symbol joined with the next one of its word.
        last = np.zeros(len(symbols), bool)
        last[starts + size - 1] = True
        piece = np.full(len(symbols), -1, np.int32)
        piece[:-1] = self._joined(symbols[:-1], symbols[1:])
        piece[last] = -1
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            rank = np.where(piece >= 0, self.rank[piece], _NONE)
            best = np.minimum.reduceat(rank, starts)
            over = best == _NONE
            if over.any():
                ended = np.repeat(over, size)
                done.append((word[over], size[over], symbols[ended]))
                symbols, piece, last, rank = (x[~ended] for x in (symbols, piece, last, rank))
                word, size, best = word[~over], size[~over], best[~over]
                starts = np.cumsum(size) - size
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping pairs every other one counts from the left.
            new_run = np.diff(hit, prepend=-2) != 1
            run = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            take = (np.arange(len(hit)) - run) % 2 == 0
            owner = np.searchsorted(starts, hit, "right") - 1
            first = np.diff(owner, prepend=-1) != 0
            single = self.alone[piece[hit[first]]][np.cumsum(first) - 1]
            hit, owner = hit[take & (first | ~single)], owner[take & (first | ~single)]
            symbols[hit] = piece[hit]
            last[hit] = last[hit + 1]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, piece, last = symbols[keep], piece[keep], last[keep]
            at = hit - np.arange(len(hit))
            size = size - np.bincount(owner, minlength=len(size))
            starts = np.cumsum(size) - size
            # Only pairs with a merged symbol have changed.
            near = np.concatenate([at, at[at > 0] - 1])
            inner = near[~last[near]]
            piece[near] = -1
            piece[inner] = self._joined(symbols[inner], symbols[inner + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        word, size, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word)
        flat, offsets = take_runs(symbols, np.concatenate([[0], np.cumsum(size)]), order)
        return self._with_bytes(flat, offsets)

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece replaced by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, offsets
        raw = [chr(c - self.size).encode() for c in symbols[odd].tolist()]
        width = np.ones(len(symbols), np.int64)
        width[odd] = [len(r) for r in raw]
        at = np.concatenate([[0], np.cumsum(width)])
        out = np.repeat(symbols, width)
        out[np.repeat(symbols >= self.size, width)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, at[offsets]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the texts' offsets in it."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes, bounds, words = distinct_segments(marked, segments_of)
        ids, offsets = self.encode_words(words)
        flat, at = take_runs(ids, offsets, codes)
        return flat, at[bounds]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        raw = b"".join(map(self.bytes.__getitem__, ids))
        return (raw[1:] if raw[:1] == b" " else raw).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of ``docs`` (doc_id, text); ids may be of any type."""
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            for first, end, texts in text_lists(batch.column(1), 4 << 20):
                ids, at = model.encode(texts)
                decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(
                    at.astype(np.int32), ids), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), to compare encodings without moving them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        digits = [str(k) for k in range(model.size)]
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            for first, end, texts in text_lists(batch.column(1), 4 << 20):
                ids, at = model.encode(texts)
                rows = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([sha(",".join(map(digits.__getitem__, r))) for r in rows]),
                    pa.array([sha(model.decode(r)) for r in rows])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_digests(read_table(spark, base_dir, "documents", "doc_id", "text"), f"{folder}/piece_bpe_32k.model")
