"""Whitening: vectors as uncorrelated components of unit variance, the strongest first.

Spark sums up the covariance of the distinct vectors. Its leading eigenvectors
come from FEAST contour integration: solves with the covariance, shifted to
points on a circle around an interval, leave of a random block only what belongs
to eigenvalues in that interval. Rayleigh-Ritz reads the eigenvectors off that
block. The inertia of the covariance, shifted to the interval's ends, tells how
many there must be.

Vectors hold whole numbers, so that sums are exact in any order and a repeated
task changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_columns
from shiftwatch.session import new_folder

#: Points on the upper half of each circle. Every pass shrinks what lies outside by many decimals.
QUADRATURE_POINTS = 12
PASSES = 10
#: Eigenvalues in one interval. Intervals that hold more, or whose values aren't all found, are cut in two.
VALUES_AT_ONCE = 32
#: Relative width at which an interval's eigenvalues count as one and it isn't cut.
NARROW = 1e-9


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below `shift`, by elimination with pivots of one or two rows."""
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        across = np.abs(np.triu(rest, 1))
        one, two = int(diagonal.argmax()), np.unravel_index(across.argmax(), across.shape)
        if diagonal[one] == 0 and across[two] == 0:
            break
        pivot = [one] if diagonal[one] >= 0.64 * across[two] else list(map(int, two))
        below += 1 if len(pivot) == 2 else int(rest[one, one] < 0)  # a pivot of two rows has one value on each side
        others = np.delete(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(others, others)] - rest[np.ix_(others, pivot)] @ np.linalg.solve(rest[np.ix_(pivot, pivot)], rest[np.ix_(pivot, others)])
        rest = (rest + rest.T) / 2
    return below


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, columns: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The `count` eigenvalues in (low, high) and their unit eigenvectors as columns, from a block of `columns`.

    None if they aren't all found, as happens where many others lie close to the ends.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max())
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(0).standard_normal((size, min(size, columns)))
    for _ in range(PASSES):
        inside = sum(w * (t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, block)).real for w, t in zip(weights, turns, strict=True))
        basis = np.linalg.qr(inside)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mix
        if columns >= size:  # the block holds all eigenvectors
            nearest = np.argsort(np.abs(values - middle))[:count]
            return values[nearest], block[:, nearest]
        wrong = np.linalg.norm(matrix @ block - block * values, axis=0)
        good = (values > low) & (values < high) & (wrong <= 1e-15 * size * scale)
        if good.sum() == count:
            return values[good], block[:, good]
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Fewer than `count` if the others are zero up to rounding.
    """
    size, top = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    zero = top * size * np.finfo(float).eps * 8
    count_above = lambda value: size - count_below(matrix, value)
    above = count_above(zero) if top else 0
    wanted = min(count, above)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    low, high = zero, top  # at least `wanted` eigenvalues are above low, fewer above high
    while above > wanted and high - low > NARROW * high:
        middle = (low * high) ** 0.5
        upper = count_above(middle)
        low, high, above = (middle, high, upper) if upper >= wanted else (low, middle, above)
    parts, found = [(low, top, above)], []
    while parts:
        low, high, inside = parts.pop()
        narrow = high - low <= NARROW * high
        if inside <= VALUES_AT_ONCE or narrow:
            pairs = eigenpairs_between(matrix, low, high, inside, size if narrow else 2 * inside + 4) if inside else None
            if pairs:
                found.append(pairs)
            if pairs or not inside:
                continue
        middle = (low * high) ** 0.5
        upper = count_above(middle) - count_above(high)
        parts += [(low, middle, inside - upper), (middle, high, upper)]
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([v for _, v in found], axis=1)
    order = np.argsort(-values)[:wanted]
    return values[order], np.linalg.qr(vectors[:, order])[0]  # parts are orthogonal to each other up to rounding


class Whitening(NamedTuple):
    """What whitening learnt from `n` distinct vectors."""

    n: int
    sums: list[int]
    #: A column for each component: how a centred vector is projected and scaled.
    projection: np.ndarray
    #: Each component's share of the whole variance.
    explained: list[float]
    #: Largest entry by which the covariance of the whitened vectors departs from the identity.
    identity_error: float


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _total(rows: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of measure(matrix) over all rows, cell by cell; a task sends one number a cell."""

    def start():
        def convert(vectors: pa.Array) -> list:
            cells = measure(_matrix(vectors, width)).ravel()
            return [np.arange(len(cells)).tolist(), cells.tolist()]

        return convert

    parts = map_columns(rows.select("vector"), f"cell int, value {kind}", start)
    return [r.total for r in parts.groupBy("cell").agg(F.sum("value").alias("total")).orderBy("cell").collect()]


def _products(matrix: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns; by floating point, which is faster, where that is exact, too."""
    exact = float(np.abs(matrix).max(initial=0)) ** 2 * len(matrix) < 2**53
    m = matrix.astype(np.float64) if exact else matrix
    return (m.T @ m).astype(np.int64)


def learn_whitening(vectors: DataFrame, components: int = 16, vector: str = "vector") -> Whitening | None:
    """Learn from each distinct vector once; None if there is none.

    The column `vector` holds arrays of whole numbers; null vectors take no part,
    and a shorter one ends in zeros. Fewer components come back if the vectors vary in fewer directions.
    """
    spark, folder = vectors.sparkSession, new_folder(vectors.sparkSession, "distinct-vectors")
    found = vectors.where(F.col(vector).isNotNull()).select(F.col(vector).cast("array<bigint>").alias("vector"))
    width = found.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    found.select(padded.alias("vector")).distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    n = rows.count()
    sums = _total(rows, width, lambda m: m.sum(axis=0), "bigint")
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    rest = [int(s) - n * int(c) for s, c in zip(sums, centre, strict=True)]  # what rounding the mean leaves
    products = _total(rows, width, lambda m: _products(m - centre), "bigint")
    covariance = np.array([[(n * products[i * width + j] - rest[i] * rest[j]) / n**2 for j in range(width)] for i in range(width)]).reshape(width, width)
    values, directions = leading_eigenpairs(covariance, components)
    projection = directions / np.sqrt(values)
    offset = np.array([r / n for r in rest])

    def whitened_products(m: np.ndarray) -> np.ndarray:
        white = ((m - centre) - offset) @ projection
        return white.T @ white

    error = 0.0
    if len(values):
        spread = np.array(_total(rows, width, whitened_products, "double")).reshape(len(values), -1) / n
        error = float(np.abs(spread - np.eye(len(values))).max())
    whole = float(np.trace(covariance))
    return Whitening(n, sums, projection, [float(v) / whole for v in values], error)


def whiten(vectors: DataFrame, learnt: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Rows (key, deviation, whitened), one for each row whose vector isn't null.

    `deviation` is the squared distance of n times the vector from the sum of all
    learnt vectors, exact. `whitened` lists the vector's components, the strongest first.
    """
    n, width, sums = learnt.n, len(learnt.sums), np.array(learnt.sums, np.int64)

    def start():
        def convert(keys: pa.Array, found: pa.Array) -> list:
            apart = n * _matrix(found, width) - sums
            small = float(np.abs(apart).max(initial=0)) ** 2 * max(width, 1) < 2**63
            exact = apart if small else apart.astype(object)
            return [keys, pa.array([str(v) for v in (exact * exact).sum(axis=1)], pa.string()), (apart / n @ learnt.projection).tolist()]

        return convert

    rows = vectors.where(F.col(vector).isNotNull()).select(key, F.col(vector).cast("array<bigint>").alias("vector"))
    found = map_columns(rows, f"`{key}` {vectors.schema[key].dataType.simpleString()}, deviation string, whitened array<double>", start)
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
