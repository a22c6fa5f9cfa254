"""Token counts of texts under a SentencePiece BPE model, without keeping the tokens.

Texts become one flat array of characters. It is cut into pre-tokens wherever no piece of the
vocabulary holds the two neighbouring characters, as no merge can cross such a place. The
distinct pre-tokens of a block lie in one ragged array, and in each round every one of them has
its lowest-ranked pair merged, all at the same time. What survives when no pair is left are its
tokens; a character without a piece counts as its UTF-8 bytes. Counts equal the library's for
BPE models with identity normalisation and byte fallback, without begin and end tokens.

A null or empty text has 0 bytes and 0 tokens. Texts are counted whole, whatever their length.
Repeated rows stay rows of their own, an empty table gives an empty result, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.hashing import text_blocks
from kinnet.llm.segments import distinct_runs, text_chars
from kinnet.sources.tables import read_table

MARK = ord("▁")
_NO_PAIR = np.iinfo(np.int32).max
#: Slots for pairs of neighbouring characters. Pairs that share a slot only leave a cut out.
_SLOTS = 1 << 22


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B)) >> np.uint32(10)


class MergeRanks:
    """Which symbols merge, into which symbol and in what order, for one model file.

    Symbols are characters by their code, and longer pieces by numbers above all codes.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda k: library.is_byte(k) or library.is_control(k) or library.is_unknown(k) or library.is_unused(k)
        score = {library.id_to_piece(k): library.get_score(k) for k in range(library.get_piece_size()) if not special(k)}
        order = {s: rank for rank, s in enumerate(sorted(set(score.values()), reverse=True))}
        symbol = {piece: ord(piece) if len(piece) == 1 else 0x110000 + k for k, piece in enumerate(score)}
        merges = []
        self.together = np.zeros(_SLOTS, bool)
        for piece in score:
            codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
            self.together[_slot(codes[:-1], codes[1:])] = True
            for cut in range(1, len(piece)):
                # A single character takes part in merges even when it is no piece itself.
                left, right = (symbol.get(s, ord(s) if len(s) == 1 else None) for s in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    merges.append((left << 32 | right, order[score[piece]], symbol[piece]))
        merges.sort()
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))
        # Where a new symbol can merge again at the same or a lower rank, that merge comes before
        # the same pair further right, so such pairs are merged one by one.
        rank_of = np.full(0x110000 + len(score), -1)
        rank_of[[symbol[p] for p in score]] = [order[s] for s in score.values()]
        self.one_by_one = np.zeros(len(rank_of), bool)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.one_by_one[part[self.ranks <= rank_of[part]]] = True
        # Tokens that a surviving symbol stands for.
        codes = np.arange(0x110000)
        self.tokens = np.ones(len(rank_of), np.int64)
        self.tokens[:0x110000] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        self.tokens[[symbol[p] for p in score]] = 1

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols; the rank of a pair that never merges is the largest."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = self.pairs[at] == pair
        return np.where(known, self.ranks[at], _NO_PAIR), self.merged[at]

    def surviving(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of tokens of each sequence ``symbols[bounds[k]:bounds[k + 1]]``, none of them empty."""
        symbols, tokens = symbols.astype(np.int64), np.zeros(len(bounds) - 1, np.int64)
        running, size = np.arange(len(tokens)), np.diff(bounds)
        while len(running):
            starts = np.cumsum(size) - size
            rank, merged = np.full(len(symbols), _NO_PAIR), np.zeros(len(symbols), np.int64)
            rank[:-1], merged[:-1] = self.look_up(symbols[:-1], symbols[1:])
            rank[starts + size - 1] = _NO_PAIR
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == _NO_PAIR
            tokens[running[ended]] = np.add.reduceat(self.tokens[symbols], starts)[ended]
            hit = np.flatnonzero((rank == np.repeat(lowest, size)) & np.repeat(~ended, size))
            owner = np.repeat(np.arange(len(size)), size)[hit]
            leftmost = np.diff(owner, prepend=-1) != 0
            # In a run of overlapping pairs, every other one is merged.
            fresh = leftmost | (np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            take = leftmost | (place % 2 == 0) & ~self.one_by_one[merged[hit]]
            hit, owner = hit[take], owner[take]
            symbols[hit] = merged[hit]
            stay = np.repeat(~ended, size)
            stay[hit + 1] = False
            symbols = symbols[stay]
            size = (size - np.bincount(owner, minlength=len(size)))[~ended]
            running = running[~ended]
        return tokens

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text; text ``k`` is the UTF-8 ``data[offsets[k]:offsets[k + 1]]``."""
        chars, at = text_chars(data, offsets)
        # A mark stands for every space and before every text that is not empty.
        some = np.flatnonzero(np.diff(at))
        chars = np.insert(np.where(chars == 32, np.uint32(MARK), chars), at[some], MARK)
        if not len(chars):
            return np.zeros(len(offsets) - 1, np.int64)
        cut = np.ones(len(chars) + 1, bool)
        cut[1:-1] = ~self.together[_slot(chars[:-1], chars[1:])]
        first = at[some] + np.arange(len(some))
        cut[first] = True
        cuts = np.flatnonzero(cut)
        code, _, bounds, symbols = distinct_runs(chars, cuts)
        total = np.concatenate([[0], np.cumsum(self.surviving(symbols, bounds)[code])])
        counts = np.zeros(len(offsets) - 1, np.int64)
        counts[some] = np.diff(total[np.searchsorted(cuts, np.append(first, len(chars)))])
        return counts


@lru_cache(maxsize=1)
def ranks_of(model_file: str) -> MergeRanks:
    """The tables of a model file; a worker process builds them once, not for every task."""
    return MergeRanks(model_file)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_of(model_file)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets), pa.int64()),
                     pa.array(ranks.count(data, offsets))], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None,
                     limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, base_dir, "documents", "doc_id", "text"), f"{folder}/piece_bpe_32k.model")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
