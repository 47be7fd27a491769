"""Whitening of embeddings along their principal components, with eigenvalues from exact arithmetic.

The scatter matrix of whole-number vectors is a whole-number matrix, and so are the coefficients of its characteristic
polynomial. Tasks compute them modulo many primes, by reduction to Hessenberg form; Chinese remaindering puts the exact
numbers together. All roots are real, so counting sign changes isolates them to any precision. Each component is the null
space of the scatter minus its eigenvalue, found by inverse iteration with long decimals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import materialize

DIGIT = 20  # bits: products of two digits add up exactly as floating-point numbers over STEP rows
STEP = 4096
ROOT_BITS = 160  # binary places of the eigenvalues
DECIMAL_PLACES = 80


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def exact_products(x: np.ndarray) -> np.ndarray:
    """The whole numbers ``x.T @ x``, exact for any entries; at most STEP rows."""
    digits, rest = [], x
    while np.abs(rest).max(initial=0) >= 1 << DIGIT:
        digits.append((rest & ((1 << DIGIT) - 1)).astype(float))
        rest = rest >> DIGIT
    digits.append(rest.astype(float))
    total = np.zeros((x.shape[1],) * 2, object)
    for i, low in enumerate(digits):
        for j, high in enumerate(digits):
            total += (low.T @ high).astype(np.int64).astype(object) << DIGIT * (i + j)
    return total


def _with_ones(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)


def _scatter_parts(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                total += exact_products(_with_ones(_whole(batch.column("v").slice(start, STEP), width)))
        sums = [Decimal(int(v)) for v in total[np.triu_indices(width + 1)]]
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.decimal128(38, 0)))], ["sums"])
    return add


def scatter(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, their sum, and their count squared times their covariance: all exact."""
    parts = vectors.mapInArrow(_scatter_parts(width), "sums array<decimal(38, 0)>")
    sums = parts.select(F.posexplode("sums").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v"))
    flat = {r["at"]: int(r["v"]) for r in sums.collect()}  # as many rows as a matrix of the vectors' width has entries
    whole = np.zeros((width + 1,) * 2, object)
    for at, (i, j) in enumerate(zip(*np.triu_indices(width + 1))):
        whole[i, j] = whole[j, i] = flat[at]
    n, total = whole[-1, -1], whole[-1, :-1]
    return n, total, n * whole[:-1, :-1] - np.outer(total, total)


# ---------------------------------------------------------------- characteristic polynomial

def primes_over(product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds the given number."""
    def prime(n: int) -> bool:  # Miller-Rabin; these bases decide all numbers of this size
        twos = (n - 1 & 1 - n).bit_length() - 1
        for base in (2, 3, 5, 7):
            power = pow(base, n - 1 >> twos, n)
            if power != 1 and all(pow(power, 1 << i, n) != n - 1 for i in range(twos)):
                return False
        return True

    found, reached, n = [], 1, 2**31 - 1
    while reached <= product:
        if prime(n):
            found.append(n)
            reached *= n
        n -= 2
    return found


def characteristic_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, highest power first, of the matrix's characteristic polynomial modulo each prime."""
    size, count = len(matrix), len(primes)
    every, p = np.arange(count), primes[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(1, size - 1):  # empty the column k - 1 below the row k
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k].copy()
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k].copy()
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, k, k - 1], primes)])
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % p
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, k, None] % p[:, None]) % p[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    polynomials = np.zeros((size + 1, count, size + 1), np.int64)  # of the leading parts of h, lowest power first
    polynomials[0, :, 0] = 1
    for k in range(size):
        new = np.roll(polynomials[k], 1, axis=1) - h[:, k, k, None] * polynomials[k] % p
        below = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new -= (h[:, i, k] * below % primes)[:, None] * polynomials[i] % p
        polynomials[k + 1] = new % p
    return polynomials[size][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, highest power first, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # the absolute coefficients add up to the product of 1 + eigenvalue
    primes = primes_over((1 + -(-int(np.trace(matrix)) // size)) ** size)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch["prime"].to_numpy()[start:start + 64]
                yield pd.DataFrame({"prime": some, "rest": list(characteristic_polynomials(shared.value, some))})

    rows = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(-(-len(primes) // 16))
    product = math.prod(primes)
    found = [0] * (size + 1)
    for prime, rests in rows.mapInPandas(reduce, "prime long, rest array<long>").collect():
        others = product // prime
        unit = others * pow(others, -1, prime)
        for k, rest in enumerate(rests):  # every second coefficient is negative: keep their absolute values
            found[k] += (rest if k % 2 == 0 else -rest % prime) * unit
    return [(-1) ** k * (c % product) for k, c in enumerate(found)]


# ---------------------------------------------------------------- eigenvalues and components

def roots_over(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes of the polynomial moved there, as all roots are real."""
    moved = list(polynomial)
    for stop in range(len(moved), 1, -1):
        for i in range(1, stop):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """Up to ``most`` largest positive roots times ``2**ROOT_BITS``, falling, repeated ones repeated."""
    scaled = [c << ROOT_BITS * k for k, c in enumerate(polynomial)]
    top = -scaled[1] + 1
    seen = {0: roots_over(scaled, 0), top: 0}

    def sign(at: int) -> bool:
        value = 0
        for c in scaled:
            value = value * at + c
        return value > 0

    found = []
    for k in range(1, min(most, seen[0]) + 1):
        low = max(at for at, over in seen.items() if over >= k)
        high = min(at for at, over in seen.items() if over < k)
        while high - low > 1 + (high >> ROOT_BITS - 40):
            middle = (low + high) // 2
            if seen[low] - seen[high] == 1:  # one root between them: a sign tells on which side
                over = k if sign(middle) != sign(high) else k - 1
            else:
                over = roots_over(scaled, middle)
            seen[middle] = over
            low, high = (middle, high) if over >= k else (low, middle)
        found.append(high)
    return found


def null_vector(matrix: np.ndarray, root: int, earlier: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``matrix`` only stretches by the root, orthogonal to the earlier ones."""
    size = len(matrix)
    number = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])
    shifted = number(matrix)
    shifted[np.diag_indices(size)] -= Decimal(root) / 2**ROOT_BITS
    vector = number(np.random.default_rng(size).integers(1, 1000, size))
    steps = []
    tiny = max(abs(shifted).max(), Decimal(1)).scaleb(-DECIMAL_PLACES)
    for i in range(size):
        pivot = i + int(abs(shifted[i:, i]).argmax())
        shifted[[i, pivot]] = shifted[[pivot, i]]
        if not shifted[i, i]:
            shifted[i, i] = tiny
        factors = shifted[i + 1:, i] / shifted[i, i]
        shifted[i + 1:, i:] -= np.outer(factors, shifted[i, i:])
        steps.append((pivot, factors))
    for _ in range(3):
        for other in earlier:
            vector = vector - other * (other @ vector)
        for i, (pivot, factors) in enumerate(steps):
            vector[[i, pivot]] = vector[[pivot, i]]
            vector[i + 1:] -= factors * vector[i]
        for i in range(size - 1, -1, -1):
            vector[i] = (vector[i] - shifted[i, i + 1:] @ vector[i + 1:]) / shifted[i, i]
        vector = vector / abs(vector).max()
    for other in earlier:
        vector = vector - other * (other @ vector)
    return vector / (vector @ vector).sqrt()


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """Up to ``most`` positive eigenvalues of the scatter, falling, and their components as columns."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), most) if np.trace(matrix) else []
    found: list[np.ndarray] = []
    with localcontext(Context(prec=DECIMAL_PLACES)):
        for root in roots:
            found.append(null_vector(matrix, root, found))
        values = [float(Decimal(root) / 2**ROOT_BITS) for root in roots]
    return values, np.array(found, float).T


# ---------------------------------------------------------------- whitening

def _whitener(n: int, total: np.ndarray, axes: np.ndarray):
    width = len(total)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                x = _whole(part.column("v"), width)
                if (int(np.abs(x).max(initial=0)) * n * 2) ** 2 * width >= 2**63:
                    x = x.astype(object)  # Python's numbers, which don't overflow
                apart = x * n - total.astype(x.dtype)
                deviation = [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(deviation, pa.int64()), pa.array(list(apart.astype(float) @ axes), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])
    return whiten


def _float_products(size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2)
        for batch in batches:
            rows = _with_ones(batch.column("whitened").flatten().to_numpy().reshape(-1, size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])
    return add


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Project every vector on the principal components of all, scaled to unit variance.

    ``vectors`` has ``id`` and ``v`` (whole numbers); other columns are ignored. Returns for each vector and component, from
    1 by falling variance: ``id``, ``component``, ``n`` (vectors), ``deviation`` (squared distance from the mean times n
    squared, exact; null if it doesn't fit into 64 bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (the largest difference between the covariance of all ``whitened`` and the identity).

    A component's sign is arbitrary, but the same in all rows; of equal variances, any orthogonal components are taken.
    Directions in which the vectors don't vary have no component, so there may be fewer of them, and none for equal vectors
    or an empty table. Null and empty vectors take no part; shorter ones count as filled up with zeros. Repeated rows and
    null ids count and return like any row. The driver holds a few matrices of the vectors' width, and never a vector.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = vectors.select(F.col("id").cast("long").alias("id"), F.col("v").cast("array<long>").alias("v")).where("size(v) > 0")
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return empty
    n, total, matrix = scatter(vectors, width)
    values, axes = principal_components(spark, matrix, components)
    if not values:
        return empty
    rows = materialize(vectors.mapInArrow(_whitener(n, total, axes / np.sqrt(values)), "id long, deviation long, whitened array<double>"), "whitened")

    size = len(values)
    parts = rows.mapInArrow(_float_products(size), "sums array<double>").select(F.posexplode("sums").alias("at", "v"))
    sums = {r["at"]: r["v"] for r in parts.groupBy("at").agg(F.sum("v").alias("v")).collect()}
    second = np.array([sums[i] for i in range((size + 1) ** 2)]).reshape(size + 1, size + 1) / n
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    explained = F.array(*[F.lit(v / float(np.trace(matrix))) for v in values])
    return rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(np.abs(covariance - np.eye(size)).max())).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whiten all embeddings whose components are finite, as whole numbers in steps of 1/1024, along eight components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = spark.read.parquet(f"{base}/embeddings.parquet").where(F.forall("embedding", finite))
    whole = lambda x: F.floor(x.cast("double") * 1024) + 100_000
    return whiten(rows.select(F.col("vec_id").alias("id"), F.transform("embedding", whole).alias("v")), 8).withColumnRenamed("id", "vec_id")
