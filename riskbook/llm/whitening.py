"""Whiten embeddings along the principal components of their exact covariance.

Entries are scaled to whole numbers, so the scatter of the vectors is an exact
integer matrix, whatever the order in which it was summed. Its characteristic
polynomial is computed modulo many primes, one matrix each: reduction to
Hessenberg form, then the recurrence over its leading blocks. The remainders
give the integer coefficients. All roots of a scatter's polynomial are real, so
the sign changes of the shifted polynomial count the roots beyond any
point exactly; bisection isolates each root to hundreds of bits, and inverse
iteration in fixed-point numbers of that precision gives its null space.
Repeated roots get as many orthogonal components as they count for.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.llm.storage import scratch, stored

SCALE = 256
COMPONENTS = 4
ROOT_BITS = 320
PRIME_BATCH = 16
_DIGIT = 1 << 30


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``(x - mean) @ axes.T / sqrt(values)``; ``values`` fall."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray


# --- exact linear algebra over one small matrix ------------------------------

def primes_below(top: int):
    """Odd primes below ``top``, falling."""
    small = [p for p in range(3, isqrt(top) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    small = np.array(small)
    for p in range(top - 1 - top % 2, 2, -2):
        if (p % small[small < p]).all():
            yield p


def characteristic_mod(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, highest power first."""
    h, d = matrix % p, len(matrix)
    for k in range(d - 2):  # clear what lies below the first subdiagonal
        found = np.flatnonzero(h[k + 1:, k])
        if not len(found):
            continue
        pivot = k + 1 + int(found[0])
        if pivot > k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)  # by row, the polynomial of each leading block, lowest power first
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        row = np.zeros(d + 1, np.int64)
        row[1:] = blocks[k - 1, :-1]
        weights, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k] = (row - (weights[:, None] * blocks[:k] % p).sum(0)) % p
    return blocks[d, ::-1].tolist()


def _digits(matrix: list[list[int]]) -> list[np.ndarray]:
    """A matrix of integers of any size as arrays of 30-bit digits, lowest first; negative ones are split as such."""
    rest, out = np.array(matrix, object), []
    while (rest != 0).any():
        sign = np.where(rest < 0, -1, 1)
        out.append((abs(rest) % _DIGIT * sign).astype(np.int64))
        rest = abs(rest) // _DIGIT * sign
    return out or [np.zeros(rest.shape, np.int64)]


def characteristic_polynomial(spark, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients of ``det(x - matrix)`` for a positive semidefinite matrix, highest power first.

    The primes are shared out over Spark's tasks; each brings back one number per row of the matrix.
    """
    trace = sum(row[i] for i, row in enumerate(matrix))
    # The coefficients are sums of products of roots, so none exceeds (1 + trace / d) ** d.
    bound, product, primes = 2 * (2 + trace // len(matrix)) ** len(matrix) + 1, 1, []
    for p in primes_below(2**31):
        if product > bound:
            break
        primes.append(p)
        product *= p
    digits = _digits(matrix)

    def remainders(batches):
        for batch in batches:
            for p in batch["prime"].to_pylist():
                own = np.zeros(digits[0].shape, np.int64)
                for digit in digits[::-1]:
                    own = (own * (_DIGIT % p) + digit) % p
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([characteristic_mod(own, p)])], ["prime", "coefficients"])

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(max(1, len(primes) // PRIME_BATCH))
    found = table.mapInArrow(remainders, "prime long, coefficients array<long>").toArrow().to_pylist()
    total = [0] * (len(matrix) + 1)
    for row in found:
        p, others = row["prime"], product // row["prime"]
        weight = others * pow(others % p, -1, p)
        total = [t + weight * c for t, c in zip(total, row["coefficients"], strict=True)]
    centred = (t % product for t in total)
    return [c - product if 2 * c > product else c for c in centred]


def roots_above(polynomial: list[int], top: int, bits: int) -> int:
    """How many roots, counted as often as they repeat, exceed ``top / 2**bits``; all roots must be real."""
    c = [a << (bits * i) for i, a in enumerate(polynomial)]  # the polynomial whose roots are 2**bits times as large
    for end in range(len(c), 1, -1):  # its coefficients around top
        for i in range(1, end):
            c[i] += top * c[i - 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], at: int, bits: int) -> int:
    """The sign of the polynomial at ``at / 2**bits``."""
    value = 0
    for i, a in enumerate(polynomial):
        value = value * at + (a << (bits * i))
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots as ``(root * 2**bits, times)``, largest first.

    Each is rounded up, and roots that agree in all those bits are one.
    """
    found, seen = [], 0
    positive = roots_above(polynomial, 0, 0)
    while seen < min(count, positive):
        # The largest root that is left lies above low and not above high; no root exceeds the sum of all.
        low, high, at = 0, 1 - polynomial[1], 0
        while high - low > 1 or at < bits:
            if high - low == 1:
                if roots_above(polynomial, low, at) == seen + 1:
                    break
                low, high, at = 2 * low, 2 * high, at + 1
            middle = (low + high) // 2
            if roots_above(polynomial, middle, at) > seen:
                low = middle
            else:
                high = middle
        times = roots_above(polynomial, low, at) - seen
        low, high = low << bits - at, high << bits - at
        beyond = -1 if seen % 2 else 1
        while high - low > 1:  # a root that is alone: the sign tells on which side of it a point is
            middle = (low + high) // 2
            if _sign(polynomial, middle, bits) in (0, beyond):
                high = middle
            else:
                low = middle
        found.append((high, times))
        seen += times
    return found


def null_vectors(matrix: list[list[int]], root: int, times: int, bits: int) -> np.ndarray:
    """``times`` orthogonal unit vectors that ``matrix`` stretches by ``root / 2**bits``, by inverse iteration."""
    d, one = len(matrix), 1 << bits
    # Just beside the root, so that the matrix can be solved for; the rounding of the root is smaller.
    m = np.array([[a << bits for a in row] for row in matrix], object)
    for i in range(d):
        m[i, i] -= root + (one >> bits // 2)
    scale = max(abs(m).max() >> bits, 1)
    start = np.random.default_rng(7).integers(-2**30, 2**30, (times, d)).astype(object) * (one >> 30)
    work = np.concatenate([m // scale, start.T], axis=1)
    vectors = start
    for _ in range(2):
        work[:, d:] = vectors.T
        solved = _solve(work.copy(), d, bits)
        vectors = _orthogonal(solved.T, bits)
    return np.array([[a / one for a in v] for v in vectors])


def _solve(work: np.ndarray, d: int, bits: int) -> np.ndarray:
    """Solve for the columns behind the first ``d``, in fixed-point numbers."""
    for k in range(d):
        pivot = k + int(np.argmax(abs(work[k:, k])))
        work[[k, pivot]] = work[[pivot, k]]
        if work[k, k] == 0:
            work[k, k] = 1
        factor = (work[k + 1:, k] << bits) // work[k, k]
        work[k + 1:, k:] -= factor[:, None] * work[k, k:] >> bits
    out = work[:, d:]
    for k in range(d - 1, -1, -1):
        out[k] = ((out[k] - (work[k, k + 1:d, None] * out[k + 1:] >> bits).sum(0)) << bits) // work[k, k]
    return out


def _orthogonal(vectors: np.ndarray, bits: int) -> np.ndarray:
    out = []
    for v in vectors:
        v = (v << bits) // max(abs(v).max(), 1)
        for _ in range(2):
            for u in out:
                v = v - (u * ((u * v).sum() >> bits) >> bits)
        out.append((v << bits) // max(isqrt((v * v).sum()), 1))
    return np.array(out, object)


# --- the vectors ---------------------------------------------------------------

def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: entries times ``SCALE``, rounded down, of every vector whose entries are all finite numbers."""
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall("_e", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.select("vec_id", entry.alias("_e")).filter(F.col("_e").isNotNull() & finite)
            .select("vec_id", F.transform("_e", lambda c: F.floor(c * SCALE)).alias("x")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows of one width, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` in a type in which ``rows`` products of two of them add up exactly."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values.astype(float if most * most * rows < 2**53 else object)


def scatter(fit: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, their sum, and the sum of their products with themselves, exactly.

    Each task sends one row per dimension; their sums are decimals of 38 digits.
    """
    def add(batches):
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                x = _matrix(batch["x"].slice(at, 4096), width)
                x = _exact(np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1), len(x))
                part = x.T @ x
                total = total + (part.astype(np.int64).astype(object) if part.dtype == float else part)
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays([pa.array(range(width + 1)), pa.array([[str(v) for v in row] for row in total])], ["i", "sums"])

    parts = (fit.select("x").mapInArrow(add, "i long, sums array<string>")
             .select("i", F.posexplode("sums").alias("j", "s")).groupBy("i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")))
    total = np.zeros((width + 1, width + 1), object)
    for row in parts.toArrow().to_pylist():
        total[row["i"], row["j"]] = int(row["s"])
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:].tolist()


def fitted(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the vectors ``x`` of ``fit``; None without any spread.

    Only a matrix of one number per pair of dimensions reaches the driver.
    """
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    n, sums, products = scatter(fit, width) if width else (0, [], [])
    centred = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(centred[i][i] for i in range(width))
    if not trace:
        return None
    axes, roots = [], []
    for root, times in largest_roots(characteristic_polynomial(fit.sparkSession, centred), components, ROOT_BITS):
        axes += list(null_vectors(centred, root, times, ROOT_BITS))
        roots += [root] * times
    one, roots = 1 << ROOT_BITS, roots[:components]
    return Whitening(n, sums, np.array(axes[:components]), np.array([r / (one * n * n) for r in roots]),
                     np.array([r / (one * trace) for r in roots]))


def whitened(vectors: DataFrame, by: Whitening) -> DataFrame:
    """``vectors`` (with ``x``) with ``deviation`` and the array ``whitened`` added.

    ``deviation`` is the exact sum of squares of ``n * x - sums``.
    """
    width, (n, sums) = len(by.sums), (by.n, by.sums)
    # Whole and broken part of the mean apart, so that large means cost no precision.
    whole = np.array([s // n for s in sums], np.int64)
    part = np.array([s % n / n for s in sums])
    axes = by.axes.T / np.sqrt(by.values)
    left = np.array([s % n for s in sums], np.int64)

    names = vectors.columns

    def project(batches):
        for batch in batches:
            x = _matrix(batch["x"], width) - whole
            away = x.astype(object) * n - left if len(x) and int(abs(x).max()) * n * isqrt(width + 1) * 2 > 2**31 else x * n - left
            projected = (x - part) @ axes
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(by.values), projected.ravel())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array([str(v) for v in (away * away).sum(1)], pa.string()), lists],
                                             [*names, "deviation", "whitened"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(project, f"{kinds}, deviation string, whitened array<double>").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)"))


def identity_error(fit: DataFrame, by: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors of ``fit`` misses the identity."""
    k = len(by.values)
    value = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = whitened(fit.select("x"), by).agg(*(F.covar_pop(value(i), value(j)) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(row, pairs, strict=True))


def whitening_report(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vec_id, embedding`` and component, learned from all distinct vectors.

    Columns ``vec_id, component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (null beyond 64 bits), ``whitened``,
    ``explained`` and ``identity_error``. Null vectors and vectors with null or
    non-finite entries are left out; missing entries of shorter vectors count as
    zero. Directions without any spread are no components, so a table of
    equal vectors, like an empty one, gives no rows.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    with scratch(whole_vectors(vectors), "whole-vectors") as every, scratch(every.select("x").distinct(), "distinct-vectors") as fit:
        by = fitted(fit, components)
        if by is None:
            return spark.createDataFrame([], schema)
        error = identity_error(fit, by)
        explained = F.array(*(F.lit(float(e)) for e in by.explained))
        rows = (whitened(every, by).select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
                .select(F.col("vec_id").cast("long").alias("vec_id"), (F.col("_i") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"),
                        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        F.get(explained, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error")))
        return stored(rows, "whitened-vectors")
