"""Benchmark questions found in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names (capitalised words) and units of measure
become typed slots, other words are lower-cased. A capitalised word that opens a sentence may
be a name or not, so it is tried as both. Windows of ``window`` template words are joined by
hash, and so are windows of the plain words, which find word-for-word copies however many
numbers and names they hold. Matches of one document and one benchmark item that lie at the
same distance form one copy; it counts when it covers ``min_words`` words (or the whole item,
if shorter) and the same value of the item has nearly always been replaced by the same value.
An item with fewer words than a window has to stand in the document whole and word for word.

A filter of fixed size with the benchmark's window hashes is sent to every task, so only the
few windows that may match are shuffled. Null and empty texts match nothing. Rows that repeat
an id count as one document, other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinnet.llm.hashing import LOWER, span_hashes, spans, text_blocks, window_hashes
from kinnet.sources.tables import read_table

UNITS = ("cm", "days", "dollars", "euros", "feet", "ft", "grams", "hours", "inches", "kg", "kilometers", "kilometres",
         "km", "lbs", "litres", "liters", "meters", "metres", "mg", "miles", "minutes", "ml", "mm", "months", "mph",
         "percent", "pounds", "seconds", "weeks", "yards", "years")
#: Words that open sentences and are no names.
OPENERS = ("a", "after", "all", "an", "and", "are", "as", "at", "before", "both", "but", "by", "can", "did", "do", "does",
           "during", "each", "every", "find", "for", "from", "he", "her", "his", "how", "if", "in", "is", "it", "its",
           "many", "my", "no", "now", "of", "on", "one", "or", "our", "she", "since", "so", "some", "that", "the",
           "their", "then", "there", "these", "they", "this", "those", "to", "two", "we", "what", "when", "where",
           "which", "while", "who", "why", "with", "you", "your")
FILTER_BITS = 1 << 24
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_WORD = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, [10, 33, 46, 58, 63])


def _hashes_of(words: tuple[str, ...]) -> np.ndarray:
    return np.array([span_hashes(np.frombuffer(w.encode(), np.uint8), np.zeros(1, np.int64), np.array([len(w)]))[0]
                     for w in words])


def word_bytes(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: letters, digits and the separators of a number (1,200 or 3.5)."""
    inside, digit = _WORD[raw], np.append(_DIGIT[raw], np.zeros(5, bool))
    marks = np.flatnonzero((raw == 44) | (raw == 46))
    text = np.searchsorted(offsets, marks, "right")
    after = [digit[marks + k] & (marks + k < offsets[text]) for k in range(1, 5)]
    within = digit[marks - 1] & (marks > offsets[text - 1]) & after[0]
    # A comma separates thousands, or else the numbers of a list.
    inside[marks[within & ((raw[marks] == 46) | after[1] & after[2] & ~after[3])]] = True
    return inside


def template_windows(column: pa.Array, window: int, short: Iterable[int] = ()) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, position, words of the text, hash and slot values (a row each) of windows.

    A window with slots holds at least as many plain words. Slot values are 0 for plain words.
    Windows of the lengths in ``short`` have plain words only.
    """
    units, openers = _hashes_of(UNITS), _hashes_of(OPENERS)
    for first, _, raw, offsets in text_blocks(column):
        data = LOWER[raw]
        accented = np.flatnonzero((raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[:-1] == 0xC3)) + 1
        data[accented] += 32
        starts, ends, bounds = spans(word_bytes(raw, offsets), offsets)
        if not len(starts):
            continue
        words = span_hashes(data, starts, ends)
        stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
        opens = np.ones(len(starts), bool)
        opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
        opens[bounds[:-1][bounds[:-1] < len(starts)]] = True
        second = np.minimum(starts + 1, ends - 1)
        capital = _UPPER[raw[starts]] | ((raw[starts] == 0xC3) & (raw[second] <= 0x9E))
        name = capital & ~_UPPER[raw[second]] & (ends - starts > 1)
        typed = np.where(_DIGIT[raw[starts]], 1, np.where(np.isin(words, units), 2, 0))
        inner = np.where((typed == 0) & name & ~opens, 3, typed)
        every = np.where((typed == 0) & name & ~(opens & np.isin(words, openers)), 3, typed)
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))

        def held(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[window:] - total[:-window]

        plain = np.zeros_like(typed)
        readings = [(window, inner, held(inner > 0) <= window // 2),
                    (window, every, (held(every > 0) <= window // 2) & (held(every != inner) > 0)),
                    (window, plain, held(inner > 0) > 0), *((size, plain, True) for size in short)]
        for size, slot, wanted in readings:
            hashes = window_hashes(np.where(slot > 0, slot.astype(np.uint64), words), size)
            at = np.flatnonzero((of[:len(hashes)] == of[size - 1:]) & wanted)
            values = np.where(slot > 0, words, np.uint64(0)).view(np.int64)
            yield first + of[at], at - bounds[of[at]], np.diff(bounds)[of[at]], hashes[at], values, at, size


def _windows(texts: DataFrame, key: str, window: int, short: Iterable[int],
             filter_words: np.ndarray | None = None) -> DataFrame:
    """(key, at, size, of_words, hash, slots) of the windows of ``texts`` (key, text) that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of, at, total, hashes, values, begin, size in template_windows(batch.column(1), window, short):
                if filter_words is not None:
                    slot = hashes % np.uint64(FILTER_BITS)
                    some = np.flatnonzero(filter_words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                    of, at, total, hashes, begin = of[some], at[some], total[some], hashes[some], begin[some]
                slots = values[begin[:, None] + np.arange(size)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(of)), pa.array(at.astype(np.int64)),
                    pa.array(np.full(len(of), size, np.int64)), pa.array(total.astype(np.int64)), pa.array(hashes.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(of) + 1, dtype=np.int32) * size, slots.ravel())],
                    [key, "at", "size", "of_words", "hash", "slots"])

    kind = dict(texts.dtypes)[key]
    return texts.select(key, "text").mapInArrow(
        run, f"{key} {kind}, at long, size long, of_words long, hash long, slots array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13,
               consistent: float = 0.5) -> DataFrame:
    """(doc_id, item_id, words, changed) for each benchmark item found in a document.

    ``words`` is how many words of the item the longest copy has, ``changed`` how many slot values
    were replaced.
    """
    items = (_windows(benchmark, "item_id", window, range(1, window)).where(F.col("size").isin(window, F.col("of_words")))
             .withColumnsRenamed({"at": "item_at", "slots": "item_slots", "of_words": "item_words"}))
    slot = F.pmod("hash", F.lit(FILTER_BITS))
    # pmod of the signed hash equals the unsigned remainder, as the filter's size is a power of two.
    rows = (items.groupBy(F.shiftright(slot, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {FILTER_BITS}) % 64 as int))")).alias("bits"),
                 F.collect_set("size").alias("sizes")).collect())
    short = sorted({size for r in rows for size in r["sizes"]} - {window})
    filter_words = np.zeros(FILTER_BITS // 64, np.int64)
    filter_words[[r["word"] for r in rows]] = [r["bits"] for r in rows]
    found = _windows(docs, "doc_id", window, short, filter_words.view(np.uint64)).drop("size", "of_words").join(items, "hash")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    covered = F.expr("aggregate(array_sort(places), struct(0L as upto, 0L as words), (done, at) -> struct("
                     "at + size as upto, done.words + at + size - greatest(done.upto, at) as words)).words")
    copies = (found.groupBy("doc_id", "item_id", "item_words", "size", (F.col("at") - F.col("item_at")).alias("distance"))
              .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
              .withColumn("words", covered))
    changed = F.size(F.filter("pairs", lambda p: p["item_slots"] != p["slots"]))
    return (copies.where(F.col("words") >= F.least(F.lit(min_words), "item_words"))
            .where(F.size(F.array_distinct(F.col("pairs.item_slots"))) >= consistent * F.size("pairs"))
            .groupBy("doc_id", "item_id").agg(F.max("words").alias("words"), F.min(changed).alias("changed")))


def decontaminate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(spark, base_dir, "documents", "doc_id", "text"),
                      read_table(spark, base_dir, "benchmark", "item_id", "text"))
