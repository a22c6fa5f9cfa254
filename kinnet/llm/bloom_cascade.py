"""Exact set membership from a cascade of small Bloom filters, in Spark expressions.

The first filter encodes the listed keys. Some other keys of the corpus pass it by
chance; the second filter encodes those, the third the listed keys that pass the second,
and so on until nothing passes by chance. For every key of the corpus the first filter
that rejects it then tells exactly whether it is listed, without a join. All levels
together take a few bytes per listed key, however large the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinnet.llm.storage import written


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` positions of 64-bit ``words``, ``hashes`` per key."""
    number: int
    bits: int
    hashes: int
    words: str

    def _positions(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(F.lit(self.number), F.lit(k), key), F.lit(self.bits))
                         for k in range(self.hashes)])

    def passes(self, key: Column) -> Column:
        # A literal that the optimiser folds into one array, shared by all rows of a task.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for k in range(self.hashes):
            at = F.pmod(F.xxhash64(F.lit(self.number), F.lit(k), key), F.lit(self.bits))
            found = found & (F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1)
        return found


def _level(number: int, keys: DataFrame, false_rate: float) -> Level | None:
    n = keys.count()
    if not n:
        return None
    hashes = max(1, round(math.log2(1 / false_rate)))
    empty = Level(number, 64 * math.ceil(max(64, 1.4427 * n * hashes) / 64), hashes, "")
    at = keys.select(F.explode(empty._positions(F.col("key"))).alias("at"))
    rows = (at.groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    words = ["0"] * (empty.bits // 64)
    for row in rows:
        words[row["word"]] = str(row["bits"])
    return Level(number, empty.bits, hashes, ",".join(words))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus, or a listed one, is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, corpus: DataFrame, corpus_size: int) -> Cascade:
    """A cascade for the ``key`` column of ``listed``, exact on every ``key`` of ``corpus``.

    ``corpus_size`` is about the number of corpus keys; it sets the first filter's error
    rate so that about as many keys pass by chance as are listed. Nulls are no keys.
    """
    listed = written(listed.where("key is not null").select("key").distinct(), "listed")
    n = listed.count()
    first = _level(0, listed, min(0.5, 0.7 * n / max(1, corpus_size)) if n else 0.5)
    if first is None:
        return Cascade(())
    passed = corpus.where(first.passes(F.col("key"))).select("key", F.lit(False).alias("is_listed"))
    wrong = written(passed.unionByName(listed.withColumn("is_listed", F.lit(True)))
                    .groupBy("key").agg(F.max("is_listed").alias("is_listed")).where("not is_listed")
                    .select("key"), "passed-by-chance")
    levels, encode, other = [first], wrong, listed
    while (level := _level(len(levels), encode, 0.5)) is not None:
        levels.append(level)
        encode, other = other.where(level.passes(F.col("key"))), encode
    return Cascade(tuple(levels))
