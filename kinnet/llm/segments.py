"""Distinct pieces of many texts, so that costly work is done once for each of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from kinnet.llm.hashing import span_hashes


def text_lists(column: pa.Array, block_chars: int = 8 << 20) -> Iterator[tuple[int, int, list[str]]]:
    """(first row, end row, texts) of successive rows with about ``block_chars`` characters; null is empty."""
    first, size, texts = 0, 0, []
    for k, text in enumerate(column):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= block_chars:
            yield first, k + 1, texts
            first, size, texts = k + 1, 0, []
    if texts:
        yield first, first + len(texts), texts


def distinct_segments(texts: list[str], split: Callable[[str], list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The texts' segments as indexes of distinct ones, the texts' bounds among them, and the distinct ones."""
    parts = [split(t) for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    coded = pa.array(chain.from_iterable(parts), pa.string(), size=int(bounds[-1])).dictionary_encode()
    return coded.indices.to_numpy(), bounds, coded.dictionary.to_pylist()


def take_runs(values: np.ndarray, offsets: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[r]:offsets[r + 1]]`` for each r in ``runs``, joined, and their offsets."""
    size = np.diff(offsets)[runs]
    out = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    at = np.repeat(offsets[:-1][runs] - out[:-1], size) + np.arange(out[-1])
    return values[at], out


def text_chars(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 texts as codes, and the texts' offsets among them."""
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return chars, np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]


def distinct_runs(chars: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs between successive cuts as numbers of distinct ones; and hashes, bounds and characters of those."""
    starts, size = cuts[:-1], np.diff(cuts)
    hashes = span_hashes(chars, starts, cuts[1:])
    _, first, code = np.unique(hashes, return_index=True, return_inverse=True)
    # Runs of one hash must be equal; in the rare other case every run stands for itself.
    like = first[code]
    if not (np.array_equal(size, size[like]) and np.array_equal(take_runs(chars, cuts, like)[0], chars)):
        first = np.argsort(hashes, kind="stable")
        code = np.argsort(first)
    symbols, bounds = take_runs(chars, cuts, first)
    return code, hashes[first], bounds, symbols
