"""Whiten vectors with principal components whose variances come from an exact characteristic polynomial.

Vectors are first rounded to a grid of whole numbers. The scatter of the distinct ones is then an exact matrix of
integers. Its characteristic polynomial is computed modulo many primes, a share of them in each task, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. All its roots are real, so the number of roots
above a point is the number of sign changes of the polynomial moved there; halving intervals by that number gives each
root to any precision, equal roots included. Inverse iteration with such a root finds its component.

The work outside Spark's tasks depends on the number of dimensions alone, never on the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS = 50  # of the decimal arithmetic for roots and components
_SAFE = 2.0**53  # whole numbers below this are exact as doubles


@dataclass
class Whitening:
    """What `fit` learned: `count` distinct vectors with `sums` per dimension, and up to k components with the
    variance of each. `error` is how far the covariance of the whitened vectors is from the identity."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float


# Vectors on the grid


def _grid(column: pa.Array, scale: int) -> tuple[list[np.ndarray], list[np.ndarray], list[int]]:
    """Places, grid values and lengths of the usable vectors: not null or empty, every entry finite and, once scaled,
    within 53 bits. Vectors of one length come as one matrix."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten()
    values = np.floor(scale * flat.cast(pa.float64()).to_numpy(zero_copy_only=False)) + 0.0
    good = np.abs(values) < _SAFE  # not true of values that aren't finite
    present = column.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(present, lengths, 0)
    starts = np.cumsum(lengths) - lengths
    bad = np.concatenate([[0], np.cumsum(~good)])
    usable = (lengths > 0) & (bad[starts + lengths] == bad[starts])
    rows, matrices, sizes = [], [], np.unique(lengths[usable]).tolist()
    for size in sizes:
        own = np.flatnonzero(usable & (lengths == size))
        rows.append(own)
        matrices.append(values[starts[own][:, None] + np.arange(size)].astype(np.int64))
    return rows, matrices, sizes


def _packed(df: DataFrame, column: str, scale: int) -> DataFrame:
    """One binary value per usable vector, equal for equal ones: two bytes an entry where all fit, otherwise eight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix, size in zip(*_grid(batch.column(0), scale)[1:], strict=True):
                short = (np.abs(matrix) < 2**15).all(axis=1)
                for part, kind in ((matrix[short], "<i2"), (matrix[~short], "<i8")):
                    if len(part):
                        width = part.shape[1] * int(kind[2])
                        data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(part), [None, pa.py_buffer(part.astype(kind).tobytes())])
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), size), pa.int32()), data.cast(pa.binary())], names=["size", "vector"])

    return df.select(column).mapInArrow(run, "size int, vector binary")


def _products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all columns, as Python integers where doubles could round."""
    most = float(np.abs(x).max(initial=1)) ** 2
    if most * len(x) < _SAFE:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    if most < _SAFE / 64 and len(x) > 1:
        half = len(x) // 2
        return _products(x[:half]) + _products(x[half:])
    x = x.astype(object)
    return x.T @ x


def _scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and sums of products of the vectors of the most frequent length (of equal ones, the greatest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes, packed = batch.column("size").to_numpy(), batch.column("vector")
            widths = pc.binary_length(packed).to_numpy()
            for size, width in np.unique(np.stack([sizes, widths]), axis=1).T.tolist():
                own = packed.filter(pa.array((sizes == size) & (widths == width)))
                x = np.frombuffer(b"".join(own.to_pylist()), f"<i{width // size}").astype(np.int64).reshape(-1, size)
                x = np.hstack([np.ones((len(x), 1), np.int64), x])  # the first row of products holds count and sums
                totals[size] = totals.get(size, 0) + _products(x)
        for size, total in totals.items():
            row, col = np.triu_indices(size + 1)
            cells = [Decimal(int(v)) for v in total[row, col]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), size), pa.int32()), pa.array(row, pa.int32()), pa.array(col, pa.int32()), pa.array(cells, pa.decimal128(38, 0))],
                names=["size", "row", "col", "value"])

    cells = vectors.mapInArrow(run, "size int, row int, col int, value decimal(38,0)").groupBy("size", "row", "col").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    if found.empty:
        return 0, [], []
    _, size = max((int(n), size) for n, size in found.loc[(found.row == 0) & (found.col == 0), ["value", "size"]].itertuples(index=False))
    full = [[0] * (size + 1) for _ in range(size + 1)]
    for row, col, value in found.loc[found["size"] == size, ["row", "col", "value"]].itertuples(index=False):
        full[row][col] = full[col][row] = int(value)
    return full[0][0], full[0][1:], [line[1:] for line in full[1:]]


# The characteristic polynomial


def _is_prime(n: int) -> bool:
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):  # enough for every number below 3.2 thousand million
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(bits: float) -> list[int]:
    """Primes below 2**31 whose product has more than `bits` bits."""
    found, n = [], 2**31 - 1
    while bits >= 0:
        if _is_prime(n):
            found.append(n)
            bits -= math.log2(n)
        n -= 2
    return found


def polynomials_mod(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, from the constant one up. All primes are worked on at once."""
    size, p = len(matrix), np.array(primes, np.int64)
    h = np.array([[[v % q for v in line] for line in matrix] for q in primes], np.int64)
    every, wide = np.arange(len(p)), p[:, None]
    for k in range(1, size - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k].copy()
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k].copy()
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k, k - 1], primes, strict=True)], np.int64)
        factors = h[:, k + 1 :, k - 1] * inverse[:, None] % wide
        h[:, k + 1 :] = (h[:, k + 1 :] - factors[:, :, None] * h[:, None, k] % wide[:, :, None]) % wide[:, :, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factors[:, None] % wide[:, :, None]).sum(axis=2)) % wide
    leading = np.zeros((size + 1, len(p), size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, :, 0] = 1
    for k in range(size):
        new = -h[:, k, k, None] * leading[k] % wide
        new[:, 1:] += leading[k, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (below * h[:, i, k] % p)[:, None] * leading[i] % wide
        leading[k + 1] = new % wide
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), from the constant one up, for a symmetric matrix of whole numbers without
    negative eigenvalues. Spark's tasks share out the primes."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    primes = _primes(size * math.log2(2 + trace // size) + 2)  # no coefficient is above (1 + trace / size) ** size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            for at in range(0, len(own), 64):
                part = own[at : at + 64]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(polynomials_mod(matrix, part).tolist(), pa.list_(pa.int64()))], names=["prime", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism, 1 + size**3 * len(primes) // 10**8)
    source = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
    rests = {r.prime: r.rest for r in source.mapInArrow(run, "prime long, rest array<long>").collect()}
    product = math.prod(primes)
    whole = [0] * (size + 1)
    for q in primes:
        others = product // q
        unit = others * pow(others, -1, q)
        whole = [v + unit * rest for v, rest in zip(whole, rests[q], strict=True)]
    return [(v + product // 2) % product - product // 2 for v in whole]


# Roots and components


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots, each as often as it occurs, lie above `at`. All roots must be real."""
    moved = list(coefficients)
    for i in range(len(moved) - 1):
        for k in range(len(moved) - 2, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [v > 0 for v in moved if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], k: int, bits: int = 150) -> list[Decimal]:
    """The k largest roots above 0, falling and each as often as it occurs, to a relative error of about 2**-bits."""
    positive, found = _roots_above(coefficients, 0), []
    while len(found) < min(k, positive):
        rank, scaled, shift, alone = len(found) + 1, coefficients, 0, False
        low, high = 0, 1  # the root of this rank is above `low` and not above `high`
        while _roots_above(scaled, high) >= rank:
            low, high = high, 2 * high
        while high - low > 1 or low.bit_length() < bits:
            if high - low == 1:
                scaled = [v << (64 * (len(scaled) - 1 - i)) for i, v in enumerate(scaled)]
                low, high, shift = low << 64, high << 64, shift + 64
            alone = alone or _roots_above(scaled, low) - _roots_above(scaled, high) == 1
            middle = (low + high) // 2
            if alone:  # then the sign tells the side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                higher = value != 0 and (value < 0) == (rank % 2 == 1)
            else:
                higher = _roots_above(scaled, middle) >= rank
            low, high = (middle, high) if higher else (low, middle)
        with localcontext() as context:
            context.prec = DIGITS
            root = Decimal(high) / Decimal(2**shift)
        found += [root] * (_roots_above(scaled, low) - _roots_above(scaled, high))
    return found[:k]


def _null_vectors(matrix: np.ndarray, root: Decimal, many: int, seed: int) -> np.ndarray:
    """`many` orthonormal vectors that `matrix` stretches by `root`, by inverse iteration."""
    size = len(matrix)
    a = matrix - np.diag(np.full(size, root))
    draw = np.random.default_rng(seed)
    x = np.array([[Decimal(float(v)) for v in line] for line in draw.normal(size=(size, many))], object)
    order, floor = list(range(size)), abs(root) * Decimal(10) ** (3 - DIGITS)
    for k in range(size):  # factors of `a`, in place
        pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], order[k], order[pivot] = a[[pivot, k]], order[pivot], order[k]
        if abs(a[k, k]) < floor:
            a[k, k] = floor
        a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    for _ in range(3):
        x = x[order]
        for k in range(size):
            x[k + 1 :] -= np.outer(a[k + 1 :, k], x[k])
        for k in range(size - 1, -1, -1):
            x[k] = x[k] / a[k, k]
            x[:k] -= np.outer(a[:k, k], x[k])
        for _ in range(2):  # once more for what the first pass leaves
            for i in range(many):
                for j in range(i):
                    x[:, i] -= x[:, j] * (x[:, i] @ x[:, j])
                x[:, i] = x[:, i] / (x[:, i] @ x[:, i]).sqrt()
    return x


def fit(vectors: DataFrame, k: int = 4, column: str = "embedding", scale: int = 256) -> Whitening | None:
    """Learn up to `k` components from the distinct vectors of `vectors`, each entry c taken as floor(scale * c).

    Vectors that are null, empty or hold a null or non-finite entry (or one beyond 53 bits once scaled) take no part, nor do those
    of another length than most. Components without variance are left out, so equal vectors alone give none. Without
    any usable vector there is nothing to learn: None. Components of equal variance are any orthonormal ones.
    """
    count, sums, products = _scatter(_packed(vectors, column, scale).distinct())
    if not count:
        return None
    size = len(sums)
    # count**2 times the covariance, centred before anything is rounded
    scatter = [[count * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), k) if trace else []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(v) for v in line] for line in scatter], object)
        found = [_null_vectors(exact, root, roots.count(root), i) for i, root in enumerate(roots) if root not in roots[:i]]
        components = np.hstack(found).astype(float) if found else np.empty((size, 0))
        variances = [root / count**2 for root in roots]
        used = np.array([[Decimal(v) for v in line] for line in components], object).reshape(size, len(roots))
        covariance = used.T @ exact @ used / count**2
        error = max((abs(covariance[i, j] / (variances[i] * variances[j]).sqrt() - (i == j)) for i in range(len(roots)) for j in range(len(roots))), default=0)
        explained = [float(root / trace) for root in roots]
    return Whitening(count, sums, components, np.array(variances, float), np.array(explained), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, keep: list[str], column: str = "embedding", scale: int = 256) -> DataFrame:
    """The columns `keep` of every usable vector, as struct `kept`, with its values on the components, `whitened`, and
    `deviation`: the squared distance from the mean times the squared number of learned vectors, exact."""
    from pyspark.sql.pandas.types import to_arrow_schema

    out = vectors.select(F.struct(*keep).alias("kept"), F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")).schema
    if model is None:
        return vectors.sparkSession.createDataFrame([], out)
    arrow, sums = to_arrow_schema(out), np.array(model.sums, object)
    small = max(map(abs, model.sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x, size in zip(*_grid(batch.column("vector"), scale), strict=True):
                if size != len(sums):
                    continue
                bound = int(np.abs(x).max()) * model.count + small
                if bound * bound * int(size) < 2**63:
                    away = model.count * x - sums.astype(np.int64)
                    deviation = pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:
                    away = model.count * x.astype(object) - sums
                    deviation = pa.array([Decimal(int(v)) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))
                values = (away.astype(float) / model.count) @ model.components / np.sqrt(model.variances)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                kept = batch.column("kept").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([kept.cast(arrow.field("kept").type), deviation, pa.ListArray.from_arrays(offsets, values.ravel())], schema=arrow)

    return vectors.select(F.struct(*keep).alias("kept"), F.col(column).alias("vector")).mapInArrow(run, out)
