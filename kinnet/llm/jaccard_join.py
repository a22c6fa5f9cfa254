"""Similarity join of texts on their five-word shingles, with adaptive multi-match prefixes.

Two texts link when the Jaccard similarity of their shingle sets reaches ``percent``. Sorted
by one order that puts frequent shingles last, sets this similar must share at least k
shingles among the first few, for every k, when "few" grows by one with k. Each text takes
the k that makes its estimated number of candidates cheapest: texts with frequent shingles
get longer prefixes and in return need more shared shingles before anything is compared. For
a pair, both sizes are known, and only as much of each prefix counts as they call for.

Pairs are not formed within a group of copies. Equal sets become one member. Shingles that
the same members share, as those of a repeated passage, count as one row with a number. For
each, the member most typical of its kind is compared first with all others; what
links to it forms a part, and only pairs between different parts remain to be tried.
Candidates are cut down with parity sketches, then with small bit maps; neither ever rejects a
true link. The rest is decided on the full sets. Texts themselves are never shuffled.

The result is groups, not links: as pairs inside a part are never compared, neither the links
nor their number for each text are known.

Words are separated by ASCII white space and A-Z is lower-cased. A text with fewer than five
words is one shingle; null or empty texts have none and link with nothing. Rows that repeat
an id are treated alike. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinnet.llm.hashing import mixed, text_blocks, word_shingles
from kinnet.llm.storage import written
from kinnet.operators.components import connected_components
from kinnet.sources.tables import read_table

SKETCH_BITS = 23
FILTER_BITS = 1 << 24
MAX_MATCHES = 4
PARITY = tuple(f"parity_{k}" for k in range(8))


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_blocks(column):
        for shingles in word_shingles(data, offsets, size):
            yield np.unique(shingles)


def set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    total = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0] >> np.uint64(1))


def bit_map(shingles: np.ndarray) -> bytes:
    """The set's hashes folded to a power of two of bits, at least four for each."""
    bits = 1 << max(6, int(4 * len(shingles) - 1).bit_length())
    flags = np.zeros(bits, bool)
    flags[shingles & np.uint64(bits - 1)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def parities(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of the set's hashes falls on each of 64 bits for every name in PARITY.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    slots = 64 * len(PARITY)
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % slots, minlength=slots) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64).tolist()


def may_link(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """False only when the bit maps prove that too many shingles differ."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[:len(x) // 2] | x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] | y[len(y) // 2:]
    shared = min(size_a - int(np.bitwise_count(x & ~y).sum()), size_b - int(np.bitwise_count(y & ~x).sum()))
    return 100 * shared >= percent * (size_a + size_b - shared)


def prefix_length(size: int, percent: int) -> int:
    """How many first shingles hold at least one that every linked set shares."""
    return size + (-percent * size) // 100 + 1


def _members(docs: DataFrame) -> DataFrame:
    """(doc_id, n, member, bits, parities) per document, and (slot, count) of shingle hashes.

    Every task reports the slots that hold more than usual; which are frequent shows in their sums.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1)):
                np.add.at(counts, (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
                rows.append((bit_map(shingles), len(shingles), set_key(shingles), *parities(shingles)))
            bits, *numbers = zip(*rows) if rows else [()] * (3 + len(PARITY))
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary()), none, none,
                                              *(pa.array(x, pa.int64()) for x in numbers)], names)
        slots = np.flatnonzero(counts > counts.mean() + 1)
        none = pa.nulls(len(slots), pa.int64())
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(slots), key), pa.nulls(len(slots), pa.binary()), pa.array(slots),
            pa.array(counts[slots].astype(np.int64)), *[none] * (2 + len(PARITY))], names)

    names = ["doc_id", "bits", "slot", "count", "n", "member", *PARITY]
    kind = dict(docs.dtypes)["doc_id"]
    key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, bits binary, " + ", ".join(f"{name} long" for name in names[2:]))


def _prefixes(docs: DataFrame, slots: np.ndarray, counts: np.ndarray, percent: int) -> DataFrame:
    """(shingle, at, part, frequent, member, n, matches, typical) for the prefix of every text."""
    names = ["shingle", "at", "part", "frequent", "member", "n", "matches", "typical"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(1 << SKETCH_BITS, np.int64)
        frequency[slots] = counts
        for batch in batches:
            found: list[tuple] = []
            for shingles in shingle_sets(batch.column(0)):
                n = len(shingles)
                if not n:
                    continue
                often = frequency[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.lexsort((shingles, often))
                shingles, often = shingles[order], often[order]
                first = prefix_length(n, percent)
                most = min(MAX_MATCHES, n - first + 1)
                # Joined rows, and comparisons at ten times their cost that grow fewer with more matches.
                rows = np.cumsum(1 + often)[first - 1:first - 1 + most]
                matches = 1 + int(np.argmin(rows * (1 + 10 / np.arange(1, most + 1) ** 2)))
                end, member = first + matches - 1, set_key(shingles)
                found.append((shingles[:end].view(np.int64), often[:end], member, n, matches,
                              int(1000 * (often > 0).mean())))
                if len(found) == 2000:
                    yield rows_of(found)
                    found = []
            yield rows_of(found)

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        size = [len(f[0]) for f in found]
        often = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
        member, n, matches, typical = (np.repeat(np.array([f[k] for f in found], np.int64), size) for k in (2, 3, 4, 5))
        # A frequent shingle is spread over parts, so that no task gets all of its rows.
        part = np.where(often > 0, member % (1 + often // 1000), 0)
        at = np.concatenate([np.arange(k) for k in size]) if found else often
        columns = [np.concatenate([f[0] for f in found]) if found else often, at, part, often > 0, member, n, matches, typical]
        return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names)

    return docs.select("text").mapInArrow(
        run, "shingle long, at int, part int, frequent boolean, member long, n int, matches int, typical int")


def _linked(docs: DataFrame, members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The (a, b, n_a, n_b) in ``pairs`` of members whose sets are similar enough."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([may_link(*row, percent) for row in zip(*(
                batch.column(k).to_pylist() for k in (4, 5, 2, 3)))], pa.bool_())).select(["a", "b", "n_a", "n_b"])

    bits = members.select(F.col("member"), "bits", "doc_id")
    pairs = written(
        pairs.join(bits.select(F.col("member").alias("a"), F.col("bits").alias("bits_a")), "a")
        .join(bits.select(F.col("member").alias("b"), F.col("bits").alias("bits_b")), "b")
        .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
        .mapInArrow(likely, "a long, b long, n_a int, n_b int"), "likely-pairs")
    asked = pairs.select(F.col("a").alias("member")).union(pairs.select("b")).distinct()
    # A filter of fixed size tells tasks which texts' sets are asked for; the join below is exact.
    slot = F.pmod("member", F.lit(FILTER_BITS))
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for row in (asked.groupBy(F.shiftright(slot, 6).alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(member, {FILTER_BITS}) % 64 as int))")).alias("bits"))
                .toLocalIterator()):
        words[row["word"]] = row["bits"]
    words = words.view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(0)):
                member = set_key(shingles)
                slot = member % FILTER_BITS
                if len(shingles) and int(words[slot >> 6]) >> (slot & 63) & 1:
                    rows.append((member, shingles.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["member", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    full = written(docs.select("text").mapInArrow(sets, "member long, shingles binary").dropDuplicates(["member"]),
                   "asked-sets")
    return (pairs.join(full.select(F.col("member").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("member").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def similar_texts(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to, the document's own included. Links
    themselves are not returned.
    """
    profile = written(_members(docs), "members")
    own = profile.where("n is not null").select("doc_id", "n", "member")
    members = (profile.where("n > 0").groupBy("member")
               .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("bits", *PARITY))))
    # Fewer than half of the slots can hold twice the usual number.
    usual = (profile.agg(F.sum("n")).first()[0] or 0) / (1 << SKETCH_BITS)
    frequent = (profile.where("slot is not null").groupBy("slot").agg(F.sum("count").alias("count"))
                .where(F.col("count") > 2 * usual + 3).toArrow())

    group = Window.partitionBy("shingle", "part")
    shared = written(
        _prefixes(docs, frequent["slot"].to_numpy(), frequent["count"].to_numpy(), percent)
        .withColumns({"least": F.min("member").over(group), "most": F.max("member").over(group)})
        .where("frequent or least != most").drop("least", "most", "part", "frequent").distinct(), "shared-prefixes")
    sharers = (shared.groupBy("shingle").agg(F.bit_xor(F.xxhash64("member")).alias("sharers"), F.count("*").alias("k"))
               .where("k > 1").drop("k"))
    prefixes = written(
        shared.join(sharers, "shingle").groupBy("sharers", "member", "n", "matches", "typical")
        .agg(F.min("at").alias("at"), F.count("*").alias("times")), "prefixes")

    # Sets of these sizes that link share at least ``need`` shingles.
    need = f"(({percent} * (n_a + n_b) + {99 + percent}) div {100 + percent})"

    def candidates(pairs: DataFrame) -> DataFrame:
        # ``matches`` of the shared ones lie among the first n - need + matches of either set.
        return (pairs.where(f"{need} <= least(n_a, n_b)")
                .where(f"at_a < n_a - {need} + matches and at_b < n_b - {need} + matches")
                .groupBy("a", "b", "n_a", "n_b").agg(F.sum("times").alias("shared"), F.min("matches").alias("matches"))
                .where("shared >= matches").select("a", "b", "n_a", "n_b"))

    # First the most typical of the members that share something with each of the others.
    typical = prefixes.groupBy("sharers").agg(F.max(F.struct("typical", "member", "n", "matches", "at")).alias("t"))
    star = prefixes.join(typical, "sharers").where("t.member != member").select(
        "times", F.col("t.member").alias("a"), F.col("member").alias("b"), F.col("t.n").alias("n_a"), F.col("n").alias("n_b"),
        F.col("t.at").alias("at_a"), F.col("at").alias("at_b"), F.least("t.matches", "matches").alias("matches"))
    links = written(_linked(docs, members, candidates(star), percent), "first-links")
    # Members that link to the same one are connected; of several, the one with most links counts.
    busy = links.groupBy("a").count()
    parts = links.join(busy, "a").select(F.col("b").alias("member"), "count", F.col("a").alias("part")).union(
        busy.select(F.col("a").alias("member"), "count", F.col("a").alias("part"))) \
        .groupBy("member").agg(F.max_by("part", F.struct("count", "part")).alias("part"))

    # Then what shares shingles across parts; rows of the typical member's part, which may be
    # most of all, are never paired with each other.
    labelled = prefixes.join(parts, "member", "left") \
        .withColumn("part", F.coalesce("part", "member"))
    mixed_up = labelled.groupBy("sharers").agg(
        F.max_by("part", F.struct("typical", "member")).alias("main"), F.min("part").alias("least"),
        F.max("part").alias("most")).where("least != most").select("sharers", "main")
    rows = written(labelled.join(mixed_up, "sharers").join(members.select("member", *PARITY), "member"), "open-prefixes")
    side = lambda rows, name: rows.select("sharers", "main", "times", *[
        F.col(c).alias(f"{c}_{name}") for c in ("n", "at", "matches", "part", *PARITY)], F.col("member").alias(name))
    differing = " + ".join(f"bit_count({c}_a ^ {c}_b)" for c in PARITY)
    across = (side(rows.where("part != main"), "a").join(side(rows, "b").drop("main", "times"), "sharers")
              .where("part_a != part_b and (part_b = main or a < b)")
              .where(f"{differing} <= n_a + n_b - 2 * {need}")
              .withColumn("matches", F.least("matches_a", "matches_b"))
              # Which side a member is on differs by group of sharers; a pair is counted in one order.
              .withColumns({x: F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)) for u, v in ("ab", "ba")
                            for x, y in ((u, v), (f"n_{u}", f"n_{v}"), (f"at_{u}", f"at_{v}"))}))
    links = links.union(_linked(docs, members, candidates(across), percent))
    parts = written(connected_components(written(links, "all-links").toDF("src", "dst")), "components")

    own = own.join(parts.withColumnRenamed("vertex", "member"), "member", "left") \
        .withColumn("component", F.coalesce("component", "member"))
    smallest = own.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return own.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return similar_texts(read_table(spark, base_dir, "documents", "doc_id", "text"))
