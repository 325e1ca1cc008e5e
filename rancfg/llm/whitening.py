"""Whitening of embeddings by their leading principal components.

The covariance matrix is never built. It is only applied to a block of
vectors, as a distributed pass over the centred rows, and a Chebyshev filter of
such passes turns the block towards the leading components. What returns to the
driver is one number per dimension and vector of the block, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancfg.llm.storage import stored

#: Entries are rounded down to multiples of one part in this many.
SCALE = 256
#: Vectors filtered together. More of them take fewer passes over the data.
BLOCK = 32
#: Residual of a component, against the largest eigenvalue: sought, and good
#: enough where rounding lets it fall no further.
SOUGHT, ENOUGH = 1e-14, 1e-11

Product = Callable[[np.ndarray], np.ndarray]


def fixed_point(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: each entry as the whole number ``floor(256 * entry)``.

    Rows whose vector is NULL or empty, or has NULL or non-finite entries, are
    left out, and so are vectors shorter than the longest one, which lack entries.
    """
    numbers = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall("v", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = vectors.select("vec_id", numbers.alias("v")).where(F.coalesce(sound, F.lit(False)) & (F.size("v") > 0))
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    return rows.where(F.size("v") == longest).select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long lists, as whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, object]:
    """The sum over all ``rows`` of the arrays that ``part`` gives for a batch
    of vectors, as ``{place: value}``. Each task adds up its own batches first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(_matrix(batch.column("x"))).ravel()
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    found = rows.select("x").mapInArrow(run, f"place long, value {kind}")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value")
    return dict(found.groupBy("place").agg(total).collect())


def _lower_bound(product: Product, dims: int, steps: int = 12) -> float:
    """A number below nearly all eigenvalues: the least one of a few Lanczos
    steps, less its residual."""
    basis = [np.random.default_rng(1).normal(size=dims)]
    basis[0] /= np.linalg.norm(basis[0])
    band = np.zeros((steps, steps))
    for i in range(steps):
        w = product(basis[i][:, None])[:, 0]
        band[i, i] = basis[i] @ w
        for _ in range(2):  # twice, so that rounding leaves no trace of earlier vectors
            w = w - np.stack(basis, axis=1) @ (np.stack(basis) @ w)
        rest = np.linalg.norm(w)
        if i + 1 == steps or rest <= 1e-12 * abs(band[0, 0]):
            break
        band[i, i + 1] = band[i + 1, i] = rest
        basis.append(w / rest)
    values, vectors = np.linalg.eigh(band[: i + 1, : i + 1])
    return max(0.0, float(values[0] - rest * abs(vectors[-1, 0])))


def leading_components(product: Product, dims: int, count: int, block: int = BLOCK, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors
    (columns) of the symmetric matrix that ``product`` applies.

    Each round damps the spectrum below the block's least Ritz value by a
    Chebyshev polynomial, orthonormalises the block and solves the small
    problem within it (Rayleigh-Ritz), until the residuals certify every
    component. If they don't within ``rounds``, because eigenvalues lie too
    close together, the block is doubled; one of full width is exact at once.
    """
    block = min(dims, max(block, 2 * count))
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, block)))[0]
    low = _lower_bound(product, dims) if block < dims else 0.0
    image, last = product(q), math.inf
    for turn in range(1, rounds + 1):
        small = q.T @ image
        values, turned = np.linalg.eigh((small + small.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        q, image = q @ turned, image @ turned
        residual = np.linalg.norm(image[:, :count] - q[:, :count] * values[:count], axis=0).max(initial=0)
        if block == dims or residual <= SOUGHT * values[0] or last / 2 <= residual <= ENOUGH * values[0]:
            return values[:count], q[:, :count]
        last = residual
        half = max((values[-1] - low) / 2, 1e-3 * values[0])
        middle = values[-1] - half
        # The largest component grows 10**10-fold at most, so the others stay visible beside it.
        degree = int(np.clip(math.log(2e10) / math.acosh(max(1.001, (values[0] - middle) / half)), 2, 12))
        before, now = q, (image - middle * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (product(now) - middle * now) / half - before
        q = np.linalg.qr(now)[0]
        image = product(q)
    return leading_components(product, dims, count, 2 * block, rounds)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained,
    identity_error)`` for each sound row of ``vectors`` and each leading component.

    The covariance is that of the distinct fixed-point vectors (see
    ``fixed_point``), ``n`` in number. ``deviation`` is the exact squared
    distance of ``n`` times the vector from the sum of all, ``whitened`` the
    centred vector along the component in standard deviations, ``explained``
    the component's share of the variance, and ``identity_error`` how far the
    covariance of all whitened values is from the identity. Components without
    variance are left out, so equal vectors, a single one or an empty table give no rows.
    Repeated rows each have theirs; a NULL ``vec_id`` stays.
    """
    rows = fixed_point(vectors)
    fit = stored(rows.select("x").distinct(), "vectors")
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double"
    counted = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, dims = int(counted.get(len(counted) - 1, 0)), len(counted) - 1
    sums = [int(counted[i]) for i in range(dims)]
    mean = np.array([s / n for s in sums])

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        found = _summed(fit, part, "double")
        return np.array([found[i] for i in range(q.size)]).reshape(q.shape) / n

    variance = _summed(fit, lambda x: np.square(x - mean).sum(keepdims=True), "double")[0] / n if n else 0.0
    values, axes = leading_components(product, dims, min(components, dims)) if variance > 0 else (np.zeros(0), np.zeros((0, 0)))
    some = values > 1e-12 * variance
    values, axes = values[some], axes[:, some] / np.sqrt(values[some])
    k = len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return white.T @ white

    error = max((abs(v / n - (i % (k + 1) == 0)) for i, v in _summed(fit, spread, "double").items()), default=0.0) if k else 0.0

    def distances(x: np.ndarray) -> pa.Array:
        reach = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums))
        if dims * reach**2 < 2**63:
            return pa.array(np.square(n * x - np.array(sums)).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = [sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
        return pa.array([Decimal(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _matrix(batch.column("x"))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                number = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))
                columns = [batch.column("vec_id").take(each), number, distances(x).take(each), pa.array(((x - mean) @ axes).ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / variance)) for v in values], F.lit(0.0))
    return rows.mapInArrow(project, kind).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
