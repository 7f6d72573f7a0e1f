"""Whitened embeddings: leading components of a covariance that is only ever multiplied, never formed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrospark.session import materialize

BLOCK_VALUES = 2_000_000  # entries of a stored block
LARGEST = 2**24           # grid steps an entry may lie from zero
EXTRA = 8                 # directions of the search beside the wanted ones
INNER_STEPS = 2           # products per correction
RESTART = 6               # the search starts anew from its best directions beyond this many times the wanted ones
MOST_ROUNDS = 500
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """Components (unit columns) with their variances, falling, and the stored vectors they were fitted on."""

    blocks: DataFrame
    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _stored_blocks(steps: int):
    """Vectors on the grid, in blocks of one width with the sums of their entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["vector"].is_valid())
            widths = pc.list_value_length(batch["vector"]).to_numpy()
            flat = np.floor(steps * pc.cast(batch["vector"].flatten(), pa.float64()).to_numpy(zero_copy_only=False))
            row = np.repeat(np.arange(len(widths)), widths)
            usable = np.bincount(row[~(np.abs(flat) < LARGEST)], minlength=len(widths)) == 0
            for width in np.unique(widths[usable & (widths > 0)]).tolist():
                own = usable & (widths == width)
                ids, values = batch["vec_id"].filter(pa.array(own)), flat[own[row]].reshape(-1, width)
                step = max(1, BLOCK_VALUES // width)
                for at in range(0, len(values), step):
                    part = values[at:at + step].astype("<i4")
                    yield pa.record_batch(
                        [pa.array([width], pa.int32()), pa.array([len(part)], pa.int64()),
                         pa.array([ids[at:at + step].to_pylist()], pa.list_(pa.int64())), pa.array([part.tobytes()], pa.binary()),
                         pa.array([part.sum(axis=0, dtype=np.int64)], pa.list_(pa.int64()))],
                        ["width", "rows", "ids", "entries", "sums"])
    return run


def _centred(entries: pa.Scalar, mean: np.ndarray) -> np.ndarray:
    return np.frombuffer(entries.as_py(), "<i4").reshape(-1, len(mean)) - mean


def _covariance_times(blocks: DataFrame, rows: int, mean: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """Function that multiplies the covariance with some columns in one pass over the vectors, and gives its trace."""
    def product(columns: np.ndarray) -> tuple[np.ndarray, float]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, spread = np.zeros(columns.shape), 0.0
            for batch in batches:
                for entries in batch["entries"]:
                    part = _centred(entries, mean)
                    found += part.T @ (part @ columns)
                    spread += np.einsum("ij,ij", part, part)
            values = np.append(found.ravel(), spread)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        summed = (blocks.select("entries").mapInArrow(run, "place bigint, value double")
                  .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
        values = np.zeros(columns.size + 1)
        values[summed["place"].to_numpy()] = summed["value"].to_numpy() / rows
        return values[:-1].reshape(columns.shape), float(values[-1])
    return product


def _corrections(product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of P (A - value) P t = -residual for all columns at once, P projecting ``found`` out.

    Each solution has the least residual in the Krylov space of INNER_STEPS products, as MINRES gives it.
    """
    def projected(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    directions, images = [], []
    new = residuals
    for _ in range(INNER_STEPS):
        for _ in range(2):
            for old in directions:
                new = new - old * (old * new).sum(axis=0)
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
        directions.append(new)
        new = projected(product(new) - new * values)
        images.append(new)
    steps = np.empty_like(residuals)
    for i in range(residuals.shape[1]):
        weights = np.linalg.lstsq(np.stack([m[:, i] for m in images], axis=1), -residuals[:, i], rcond=None)[0]
        steps[:, i] = sum(w * d[:, i] for w, d in zip(weights, directions))
    return steps


def _new_directions(steps: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``steps`` add to the orthonormal ``basis``."""
    steps = steps / np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        steps = steps - basis @ (basis.T @ steps)
        left, sizes, _ = np.linalg.svd(steps, full_matrices=False)
        steps = left[:, sizes > 1e-10][:, :len(basis) - basis.shape[1]]
    return steps


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix given by its products.

    Block Jacobi-Davidson: Rayleigh-Ritz on a growing basis; pairs whose residual has reached double precision are locked,
    which means that they stay in the basis and get no further correction.
    """
    count = min(count, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, count + EXTRA))))[0]
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found = basis @ turn[:, :count]
        residuals = images @ turn[:, :count] - found * values[:count]
        inexact = np.linalg.norm(residuals, axis=0) > 4 * size * _EPS * abs(values).max()
        if basis.shape[1] == size or not inexact.any():
            return values[:count], found / np.linalg.norm(found, axis=0)
        if basis.shape[1] >= RESTART * (count + EXTRA):
            basis, images = basis @ turn[:, :count + EXTRA], images @ turn[:, :count + EXTRA]
        new = _new_directions(_corrections(product, found, values[:count][inexact], residuals[:, inexact]), basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"eigenvectors are not exact after {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
                  steps: int = 64) -> Whitening | None:
    """Fit the leading components of all vectors, with entries rounded down to multiples of 1 / ``steps``.

    Vectors are stored once as blocks of whole numbers, so means are exact. Every product with the covariance is one pass over
    the blocks in which each task centres its own vectors; only matrices of dimensions by components reach the driver.
    Vectors that are null, empty, or hold a null, non-finite or huge entry (LARGEST steps or more) are left out, and so
    are those of another length than most have (the longer one on a tie). Repeated rows count as often as they occur. Components without variance
    are left out. Gives None if no vector remains.
    """
    blocks = materialize(vectors.select(vectors[id_col].cast("bigint").alias("vec_id"), vectors[vector_col].alias("vector"))
                         .mapInArrow(_stored_blocks(steps), "width int, rows bigint, ids array<bigint>, entries binary, sums array<bigint>"))
    most = blocks.groupBy("width").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("width")).first()
    if most is None:
        return None
    width, rows = most
    blocks = blocks.where(F.col("width") == width)
    sums = [r[1] for r in blocks.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum")).orderBy("at").collect()]
    product = _covariance_times(blocks, rows, np.array([s / rows for s in sums]))
    values, found = leading_eigenpairs(lambda columns: product(columns)[0], width, components)
    # A last pass with the finished components measures their variances and how far the result is from white.
    images, total = product(found)
    with_variance = values > 16 * width * _EPS * max(total, np.finfo(float).tiny)
    found, values, images = found[:, with_variance], values[with_variance], images[:, with_variance]
    scale = np.sqrt(values)
    gap = (found.T @ images) / scale / scale[:, None] - np.eye(len(values))
    return Whitening(blocks, rows, sums, found, values, total, float(np.abs(gap).max(initial=0.0)))


def _deviations(entries: np.ndarray, rows: int, sums: list[int]) -> list[Decimal]:
    """Exact sums of (rows * entry - sum)^2 per vector."""
    base = np.array([s // rows for s in sums])
    rest = [s % rows for s in sums]
    near = entries - base
    high, low = near @ np.array([r >> 20 for r in rest]), near @ np.array([r & 0xFFFFF for r in rest])
    constant = sum(r * r for r in rest)
    return [Decimal(rows * (rows * square - 2 * ((h << 20) + l)) + constant)
            for square, h, l in zip((near * near).sum(axis=1).tolist(), high.tolist(), low.tolist())]


def whitened(model: Whitening) -> DataFrame:
    """The fitted vectors in the model's components: vec_id, deviation, whitened.

    ``whitened`` holds the centred vector's length along each component over that component's standard deviation.
    ``deviation`` is the exact squared distance from the mean, in grid steps, times the squared number of rows.
    """
    rows, sums, scaled = model.rows, model.sums, model.scaled
    mean = np.array([s / rows for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, entries in zip(batch["ids"], batch["entries"]):
                values = _centred(entries, mean) @ scaled
                exact = np.frombuffer(entries.as_py(), "<i4").reshape(-1, len(sums)).astype(np.int64)
                starts = np.arange(0, values.size + 1, values.shape[1]) if values.shape[1] else np.zeros(len(values) + 1)
                yield pa.record_batch([ids.values, pa.array(_deviations(exact, rows, sums), pa.decimal128(38, 0)),
                                       pa.ListArray.from_arrays(starts.astype(np.int32), values.ravel())],
                                      ["vec_id", "deviation", "whitened"])

    return model.blocks.select("ids", "entries").mapInArrow(run, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
