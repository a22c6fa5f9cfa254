"""Text rules shared by the batch and streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from kinnet.functions.porter import stem

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Words the stemmer applies to: only the letters a-z.
STEMMABLE_PATTERN = r"^[a-z]+$"
# Terms dropped after stemming: all digits.
DIGITS_PATTERN = r"^[0-9]+$"
# Characters that make a document blank when nothing else is present.
BLANK_DOCUMENT_PATTERN = r"\A[ \t\r\n]*\z"


def tokens(text: Column) -> Column:
    """Lower-case tokens of a text column, in order, repeats kept (null -> empty)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def keep_term(t: Column) -> Column:
    """True for terms that survive the final clean-up: longer than one
    character and not made only of digits."""
    return (F.length(t) > 1) & ~t.rlike(DIGITS_PATTERN)


_STEMMABLE = re.compile(STEMMABLE_PATTERN)
_DIGITS = re.compile(DIGITS_PATTERN)
# TOKEN_PATTERN in Python's syntax, which has no classes of Unicode letters and digits.
_TOKEN = re.compile(r"[^\W_]+")


@lru_cache(maxsize=1 << 17)
def stem_token(token: str) -> str:
    """The stem of an a-z token; any other token is returned unchanged.

    Cached per Python worker, so a frequent word is stemmed about once per
    worker however often it occurs.
    """
    return stem(token) if _STEMMABLE.match(token) else token


@F.arrow_udf(ArrayType(StringType()))
def porter_stem_array(token_lists: pa.Array) -> pa.Array:
    """Stemming of token arrays, keeping length and order.

    Only the distinct tokens of a batch become Python strings; the rest stays in Arrow's memory.
    """
    lengths = pc.fill_null(pc.list_value_length(token_lists), 0).to_numpy()
    found = token_lists.flatten().dictionary_encode()
    stems = pa.array([stem_token(t) for t in found.dictionary.to_pylist()], pa.string())
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), stems.take(found.indices))


def text_terms(stop: list[str]) -> Callable[..., Column]:
    """A function that turns texts into arrays of terms: the stems of their tokens, without stop words, short and
    all-digit ones.

    Texts are cut at spaces in Arrow's memory. No token goes across a space, so each distinct piece of a batch
    is tokenised and stemmed once. Tokens are those of ``tokens``, except that Python may know letters of newer
    Unicode versions than Java does.
    """
    stop_words = frozenset(stop)

    def terms_of(piece: str) -> list[str]:
        stems = [stem_token(token) for token in _TOKEN.findall(piece.lower()) if token not in stop_words]
        return [s for s in stems if len(s) > 1 and not _DIGITS.match(s)]

    @F.arrow_udf(ArrayType(StringType()))
    def terms(texts: pa.Array) -> pa.Array:
        pieces = pc.split_pattern(texts.fill_null(""), " ")
        found = pieces.flatten().dictionary_encode()
        by_piece = pa.array([terms_of(p) for p in found.dictionary.to_pylist()], pa.list_(pa.string())).take(found.indices)
        ends = np.append(0, np.cumsum(pc.list_value_length(by_piece).to_numpy()))
        last = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))
        return pa.ListArray.from_arrays(ends[last].astype(np.int32), by_piece.flatten())

    return terms
