"""Whiten embeddings: project them on the directions in which they vary most, each scaled to variance 1.

The directions are the leading eigenvectors of the covariance. How many eigenvalues lie above
a value is the number of positive pivots in the LDLᵀ factors of the covariance less that
value (Sylvester's law of inertia), so halving a range isolates the k-th eigenvalue. Rayleigh
quotient iteration then converges to it cubically, and counts on both sides of the result
certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.session import written

COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
BOUND = 2.0**40  # entries beyond it count as it, so that sums stay whole numbers
EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(q, diagonal, off): a = q t qᵀ for a tridiagonal t, by Householder reflections.

    The pivots of a shifted tridiagonal matrix keep their signs under rounding; those of a
    full one need not.
    """
    t, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = t[k + 1:, k].copy()
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        size = v @ v
        if size:
            t[k + 1:] -= np.outer(2 * v / size, v @ t[k + 1:])
            t[:, k + 1:] -= np.outer(t[:, k + 1:] @ v, 2 * v / size)
            q[:, k + 1:] -= np.outer(q[:, k + 1:] @ v, 2 * v / size)
    return q, np.diag(t).copy(), np.diag(t, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are larger than ``shift``: the positive pivots of its shifted LDLᵀ factors."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for d, e in zip((diagonal - shift).tolist(), [0.0, *(off * off).tolist()], strict=True):
        pivot = d - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenvectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out. Equal ones get vectors at
    right angles, like all others.
    """
    q, diagonal, off = tridiagonal(a)
    size = np.abs(diagonal).max(initial=0) + 2 * np.abs(off).max(initial=0)
    slack = 4 * EPS * size * len(a)
    above = lambda shift: count_above(diagonal, off, shift)
    values, vectors = [], np.zeros((len(a), 0))
    for k in range(min(most, above(slack)) if size else 0):
        low, high = 0.0, values[-1] + slack if values else size + slack
        rng = np.random.default_rng(k)
        while True:
            # above(high) <= k < above(low); halve until no other eigenvalue lies between, or none can be told apart.
            while above(low) - above(high) > 1 and high - low > slack:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) > k else (low, middle)
            v, shift = rng.standard_normal(len(a)), (low + high) / 2
            for _ in range(12):
                v -= vectors @ (vectors.T @ v)
                v /= np.sqrt(v @ v)
                try:
                    longer = np.linalg.solve(a - shift * np.eye(len(a)), v)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    longer = np.linalg.solve(a - (shift + slack) * np.eye(len(a)), v)
                longer -= vectors @ (vectors.T @ longer)
                v = longer / np.sqrt(longer @ longer)
                value = v @ a @ v
                left = a @ v - value * v
                if left @ left <= slack * slack:
                    break
                shift = min(max(value, low), high)
            if above(value + slack) <= k < above(value - slack) or high - low <= slack:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > k else (low, middle)
        values.append(float(value))
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Entries as whole numbers, floor(64 c) + 1,000,000; shorter vectors are filled up with entries of 0."""
    offset = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)[offset[0]:offset[-1]]
    out = np.full((len(column), width), SHIFT, np.int64)
    size = np.diff(offset)
    place = np.arange(len(flat)) - np.repeat(offset[:-1] - offset[0], size)
    out[np.repeat(np.arange(len(column)), size), place] = np.clip(np.floor(SCALE * flat), -BOUND, BOUND).astype(np.int64) + SHIFT
    return out


def _centred(whole: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """x - S/n, rounded once: the whole part of the mean is taken off exactly."""
    mean = [divmod(s, n) for s in total]
    return (whole - np.array([m for m, _ in mean])) - np.array([r / n for _, r in mean])


def _products(fit: DataFrame, width: int, centred) -> np.ndarray:
    """The mean product of each pair of columns that ``centred`` makes of the fit list's vectors.

    Each task adds up its own rows; the sums are then added by pair, not collected by task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = centred(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, width))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            a, b = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "product"])

    rows = fit.mapInArrow(run, "a long, b long, product double").groupBy("a", "b").agg(F.sum("product").alias("product")).toArrow()
    a, b, product = (rows[c].to_numpy() for c in ("a", "b", "product"))
    out = np.zeros((int(a.max()) + 1, int(a.max()) + 1))
    out[a, b] = out[b, a] = product
    return out


OUT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id and, for each of its leading components, where the vector lies on it.

    Rows whose vector is null or holds null or non-finite entries are dropped. Each other
    entry c becomes the whole number x = floor(64 c) + 1,000,000. Mean and covariance are those of the
    distinct vectors, so copies weigh nothing. ``n`` counts these, ``deviation`` is the sum of
    (n x - S)² with their sums S, ``whitened`` the place on the component in standard
    deviations, ``explained`` the component's share of all variance, and ``identity_error``
    how far the covariance of the whitened vectors is from the identity.

    Shorter vectors are filled up with zeros. Components without variance are left out, so a
    table with one distinct vector, or none, gives no rows. Repeated rows are answered once
    each. Entries beyond 2**34 in size count as that. Other columns are not read.
    """
    spark = embeddings.sparkSession
    good = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    rows = embeddings.where(good).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    empty = spark.createDataFrame([], f"vec_id {id_type}, {OUT}")
    if not width:
        return empty

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _whole(batch.column(0), width).astype("<i8")], pa.binary())], names=["x"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(x.sum(0)), pa.array(np.full(width, len(x)))], names=["dimension", "total", "n"])

    fit = written(rows.select("embedding").mapInArrow(distinct, "x binary").distinct())
    found = fit.mapInArrow(sums, "dimension long, total long, n long").groupBy("dimension").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("dimension").collect()
    n, total = found[0]["n"], [int(r["total"]) for r in found]
    covariance = _products(fit, width, lambda x: _centred(x, n, total)) / n
    values, vectors = leading_eigenvectors(covariance, components)
    if not len(values):
        return empty
    project = vectors / np.sqrt(values)
    explained = values / np.trace(covariance)
    error = float(np.abs(_products(fit, width, lambda x: _centred(x, n, total) @ project) / n - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = _whole(batch.column(1), width), len(values)
            size = float(np.abs(x - np.array([s // n for s in total])).max() + 1) * n
            exact = np.int64 if size * size * width < 2**63 else object
            off = x.astype(exact) * n - np.array(total, exact)
            deviation = pa.array([int(d) for d in (off * off).sum(1)], pa.decimal128(38, 0))
            at = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(at), n)),
                deviation.take(pa.array(at)), pa.array((_centred(x, n, total) @ project).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(at), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, f"vec_id {id_type}, {OUT}")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding on the 16 components that explain most."""
    found = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
