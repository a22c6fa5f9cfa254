"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components are eigenvectors of the covariance matrix V, found by Chebyshev-filtered
subspace iteration. V itself is never built: each step is one pass over the vectors, in which
every task multiplies its centred rows X into XᵀXQ for a thin block Q. A recurrence of such
steps is a polynomial of V that is small on the unwanted part of the spectrum and grows fast
above it. QR and a Rayleigh-Ritz step then turn the block into approximate eigenvectors, and
rounds go on until the residual |Vq - eq| of each wanted one is at the limit of double precision.

Vectors are taken in fixed point, ``floor(scale * entry)``, so that their number and
sums are exact in whichever order tasks end. Null vectors and those with null or non-finite
entries are left out; shorter vectors count as filled up with zeros, and entries are cut off at
2^40 in fixed point. Repeated ids stay rows of their own. Directions in which the vectors do not
vary give no component, so there may be fewer than asked for, and none for an empty table or one
distinct vector. Columns other than the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinnet.llm.storage import written
from kinnet.llm.vectors import finite_vectors, longest

#: Tasks that add up what the tasks of a pass found; the session's driver receives as many matrices.
ADDERS = 8


@dataclass(frozen=True)
class Packed:
    """Vectors in blocks of many rows, with their exact number and sums."""
    blocks: DataFrame
    width: int
    n: int
    sums: list[int]

    def centring(self) -> Callable[[pa.Scalar], np.ndarray]:
        """Turns a block into rows less the mean; the large part is taken off as whole numbers, before any rounding."""
        n, width = max(self.n, 1), self.width
        near = np.array([s // n for s in self.sums], np.int64)
        rest = np.array([(s % n) / n for s in self.sums])
        return lambda block: (_matrix(block, width) - near).astype(np.float64) - rest

    def total(self, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of the matrices that ``of_rows`` makes of centred rows, in one pass over all rows."""
        centred = self.centring()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    part = of_rows(centred(block))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [sum(np.frombuffer(x.as_py()) for x in batch.column(0)) for batch in batches if len(batch)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([sum(found).tobytes()], pa.binary())], ["total"])

        parts = self.blocks.select("x").mapInArrow(add, "total binary").repartition(ADDERS).mapInArrow(merge, "total binary")
        return sum(np.frombuffer(row["total"]) for row in parts.collect())


def _matrix(block: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def pack_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 1024.0) -> Packed:
    """The usable vectors in fixed point, written as blocks of at most about a million entries."""
    width = longest(vectors, vector_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in finite_vectors(batch.column(1), width):
                x = np.clip(np.floor(scale * values), -2.0**40, 2.0**40).astype(np.int64)
                ids = batch.column(0).take(pa.array(rows))
                sums = [Decimal(int(s)) for s in x.sum(0)]
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([x.tobytes()], pa.binary()),
                    pa.array([len(ids)], pa.int64()), pa.array([sums], pa.list_(pa.decimal128(38, 0)))], ["ids", "x", "n", "sums"])

    kind = vectors.schema[id_col].dataType.simpleString()
    blocks = written(vectors.select(id_col, vector_col).mapInArrow(
        pack, f"ids array<{kind}>, x binary, n long, sums array<decimal(38,0)>"), "packed-vectors")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    found = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    return Packed(blocks, width, n, [int(row[1]) for row in found])


def growth(at: float, low: float, high: float) -> float:
    """By how much a degree more of the Chebyshev polynomial for [low, high] grows at a place above it."""
    x = max(1.0, (2 * at - low - high) / (high - low))
    return x + np.sqrt(x * x - 1)


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], width: int, k: int, degree: int = 12,
                         tolerance: float = 1e-14, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of V and their eigenvectors as columns; ``multiply`` gives V times a block.

    The block has four columns for each wanted one. One column more goes along with every step for a Lanczos
    recurrence, which finds the lower end of the spectrum without passes of its own.
    """
    random = np.random.default_rng(0)
    q = np.linalg.qr(random.normal(size=(width, min(width, 4 * k))))[0]
    lanczos, diagonal, beside, low = [np.full(width, width ** -0.5)], [], [], 0.0

    def step(block: np.ndarray) -> np.ndarray:
        nonlocal low
        out = multiply(np.column_stack([block, lanczos[-1]]))
        if len(lanczos) < width and (not beside or beside[-1] > 0):
            rest, basis = out[:, -1], np.array(lanczos)
            diagonal.append(float(lanczos[-1] @ rest))
            for _ in range(2):
                rest = rest - basis.T @ (basis @ rest)
            size = float(np.linalg.norm(rest))
            ends = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
            low = max(0.0, ends[0] - size)
            beside.append(size if size > 1e-10 * ends[-1] else 0.0)
            if beside[-1]:
                lanczos.append(rest / size)
        return out[:, :-1]

    vq = step(q)
    for _ in range(rounds):
        inner = q.T @ vq
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * values, axis=0)[:k]
        if residual.max() <= tolerance * width * max(values[0], 0.0):
            return values[:k], q[:, :k]
        # Damp all below the block's last value, or a little below the last wanted one where the two are as good
        # as equal. A degree that lets the first direction outgrow the others by more than rounding allows would
        # lose them.
        high = max(min(values[-1], 0.9 * values[k - 1] + 0.1 * low), 1e-9 * values[0])
        start = min(low, 0.99 * high)
        most = np.log(1e7) / np.log(growth(values[0], start, high) * (1 + 1e-9))
        centre, half = (high + start) / 2, (high - start) / 2
        before, now = q, (vq - centre * q) / half
        for _ in range(int(np.clip(most, 1, degree)) - 1):
            before, now = now, 2 * (step(now) - centre * now) / half - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
        vq = step(q)
    raise ArithmeticError(f"residual {residual.max()} after {rounds} rounds")


@dataclass(frozen=True)
class Whitening:
    """Components as columns, their variances and the sum of all variances, and how far the covariance of the
    whitened values is from the identity."""
    vectors: Packed
    trace: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float


def fit_whitening(vectors: Packed, components: int = 8) -> Whitening:
    """The leading components of packed vectors, in falling order of variance."""
    n, width = vectors.n, vectors.width
    trace = float(np.sum(vectors.total(lambda x: np.array([(x * x).sum()])))) / n if n else 0.0
    if trace <= 0:
        return Whitening(vectors, trace, np.zeros(0), np.zeros((width, 0)), 0.0)
    multiply = lambda q: vectors.total(lambda x: (x.T @ (x @ q)).ravel()).reshape(q.shape) / n
    values, axes = leading_eigenvectors(multiply, width, min(components, width))
    some = values > 1e-12 * values[0]
    values, axes = values[some], axes[:, some]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(values))])

    def products(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([x @ axes / np.sqrt(values), np.ones(len(x))])
        return (z.T @ z).ravel()

    second = vectors.total(products).reshape(len(values) + 1, -1) / n
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    return Whitening(vectors, trace, values, axes, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of every vector and component.

    ``deviation`` is the vector's squared distance from the mean times the squared number of vectors, exact;
    null where it is no long. ``explained`` is the component's share of all variance, ``n`` the number of vectors,
    and ``identity_error`` how far the covariance of all whitened values is from the identity.
    """
    packed, n, width = model.vectors, model.vectors.n, model.vectors.width
    k, scaled = len(model.variances), model.components / np.sqrt(model.variances)
    centring = packed.centring()
    # Whole numbers wrap around at 2^64, which leaves every sum below 2^63 right.
    sums = np.array([s % 2**64 for s in packed.sums], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column(0), batch.column(1)):
                x, centred = _matrix(block, width), centring(block)
                apart = x * np.int64(n) - sums
                exact = (apart * apart).sum(1)
                large = (centred * centred).sum(1) * float(n) ** 2 >= 2.0**63
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(exact[rows], pa.int64(), mask=large[rows]),
                    pa.array((centred @ scaled).ravel())],
                    [id_col, "component", "deviation", "whitened"])

    kind = packed.blocks.schema["ids"].dataType.elementType.simpleString()
    values = packed.blocks.select("ids", "x").mapInArrow(
        run, f"{id_col} {kind}, component int, deviation long, whitened double")
    explained = F.get(F.lit((model.variances / max(model.trace, 1e-300)).tolist() or [0.0]), F.col("component") - 1)
    return values.select(id_col, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
