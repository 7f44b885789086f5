"""PCA whitening of embeddings using an exact covariance matrix.

Components are quantized to integers by rounding down, then centred. Spark computes the sum of
squares of each dimension and of each pairwise sum of dimensions. By the polarisation identity,

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2,

these variances give all covariances. In floating point the subtraction would suffer catastrophic
cancellation. Integer arithmetic is exact, so the fit does not depend on row order, partitioning or
task retries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, forall, transform

from macroloom.llm.arrays import to_list_array
from macroloom.llm.columns import expand_struct
from macroloom.options import OptionError, parse_count
from macroloom.sources.scratch import materialize_with_metric

NUM_COMPONENTS = 16

_MAX_INT64 = 2**63 - 1
# Exact sums are passed through Spark as two decimals: the quotient and remainder by this base.
_CARRY_BASE = 2**64
# Approximate number of vector components a task processes at a time.
_MAX_BATCH_CELLS = 2**16

BatchIterator = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class QuantizationGrid:
    """Maps a component ``c`` to the integer ``floor(scale * c) + zero_point``."""

    scale: float = 2**20
    zero_point: int = 0

    def holds(self, vector: Column | str) -> Column:
        """Check that every component is a number that fits in 61 bits after scaling."""
        limit = 2.0**61 / self.scale
        return forall(vector, lambda component: F.abs(component.cast("double")) < limit)

    def point(self, vector: Column | str) -> Column:
        """Quantize a vector to integers. The vector must satisfy ``holds``."""
        return transform(
            vector,
            lambda component: floor(component.cast("double") * self.scale)
            + self.zero_point,
        )


DEFAULT_GRID = QuantizationGrid()


@dataclass(frozen=True, eq=False)
class ExactMean:
    """The exact mean of ``count`` points, stored as integer ``origin`` plus ``rest / count``."""

    grid: QuantizationGrid
    count: int
    origin: np.ndarray
    rest: np.ndarray

    def offsets(self, points: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield ``points - origin`` in chunks, padded or truncated to the origin's dimensions."""
        n_dims = len(self.origin)
        chunk_size = 1 + _MAX_BATCH_CELLS // (1 + n_dims)
        for start in range(0, len(points), chunk_size):
            chunk = points.slice(start, chunk_size)
            lengths = chunk.value_lengths().to_numpy()
            matrix = np.full(
                (len(chunk), max(n_dims, lengths.max())), self.grid.zero_point
            )
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
                chunk.flatten().to_numpy()
            )
            yield matrix[:, :n_dims] - self.origin

    def centred(self, offsets: np.ndarray) -> np.ndarray:
        """Convert offsets from the origin to mean-centred floating-point values."""
        return offsets - self.rest / max(self.count, 1)

    def deviations(self, offsets: np.ndarray) -> pa.Int64Array:
        """Return squared distances from the mean times ``count ** 2``; null on int64 overflow."""
        bound = self.count * (int(np.abs(offsets).max(initial=0)) + 1)
        scaled = (
            _widen_to_avoid_overflow(offsets, len(self.origin) * bound**2) * self.count
            - self.rest
        )
        sums = (scaled * scaled).sum(axis=1)
        fits_int64 = sums <= _MAX_INT64
        return pa.array(
            np.where(fits_int64, sums, 0).astype(np.int64), mask=~fits_int64
        )


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A fitted whitening transform, with one entry or column per component by descending variance.

    ``explained`` is each component's explained variance ratio. ``identity_error`` is the maximum
    absolute difference between the identity matrix and the measured covariance of the whitened
    training vectors. Zero-variance components cannot be scaled: they have a ratio of 0, whiten to
    0, and are excluded from ``identity_error``.
    """

    centre: ExactMean
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add the ``whitened`` components and exact ``deviation`` of each ``embedding``.

        The deviation is the sum of ``(n * x - S) ** 2`` over all dimensions, for ``n`` training
        vectors with sums ``S``; it is null on int64 overflow. Rows that ``fit_whitening`` treats as
        invalid are dropped. All others are kept, including duplicates and null ids, and there is no
        shuffle. Vectors are zero-padded or truncated to the fitted dimensions. Other columns pass
        through, but any with the same name as an output column are overwritten.
        """
        mean, projection = self.centre, self.projection

        @arrow_udf("whitened array<double>, deviation bigint")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for points in batches:
                for offsets in mean.offsets(points):
                    values = mean.centred(offsets) @ projection
                    whitened = to_list_array(
                        np.arange(len(values) + 1) * values.shape[1], values.ravel()
                    )
                    fields = [whitened, mean.deviations(offsets)]
                    yield pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        valid_vectors = vectors.where(mean.grid.holds("embedding"))
        return expand_struct(valid_vectors, whiten(mean.grid.point("embedding")))


def fit_whitening(
    vectors: DataFrame,
    n_components: int = NUM_COMPONENTS,
    grid: QuantizationGrid = DEFAULT_GRID,
) -> WhiteningModel:
    """Fit PCA whitening on ``embedding``, keeping at most the top ``n_components`` components.

    The number of components is capped at the number of dimensions. Vectors are deduplicated after
    quantization, so duplicates cannot bias the fit or cause skew. A vector is dropped if it is null
    or has a component that is null, non-finite or too large for the grid. Shorter and empty vectors
    are zero-padded. Components with equal variance have an arbitrary rotation, and each component's
    sign is chosen so that its largest-magnitude entry is positive. Empty input produces a model
    with no components.

    The driver collects one sum per pair of dimensions, regardless of the row count.
    """
    parse_count(n_components, "components")
    if not (0 < grid.scale < math.inf and abs(grid.zero_point) <= 2**60):
        raise OptionError(
            f"a grid needs a positive scale and a 60-bit zero point, not {grid}"
        )
    quantized = vectors.where(grid.holds("embedding")).select(
        grid.point("embedding").alias("point")
    )
    points, n_dims = materialize_with_metric(
        quantized.distinct(), F.max(F.size("point"))
    )
    mean = _compute_mean(points, grid, n_dims or 0)
    covariance = _compute_covariance(points, mean)
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    for eigenvector in eigenvectors.T:
        eigenvector *= np.sign(eigenvector[np.abs(eigenvector).argmax()])
    # Eigenvalues below this tolerance are rounding error and are treated as zero.
    has_variance = variances > len(covariance) * np.finfo(float).eps * variances.max(
        initial=0
    )
    projection = eigenvectors / np.sqrt(np.where(has_variance, variances, np.inf))
    explained = np.where(has_variance, variances, 0) / (np.trace(covariance) or 1)
    error = _compute_identity_error(points, mean, projection[:, has_variance])
    return WhiteningModel(mean, projection, explained, error)


def _compute_mean(points: DataFrame, grid: QuantizationGrid, n_dims: int) -> ExactMean:
    """Compute the exact mean as its nearest integers plus the remainders of the sums."""
    zero_mean = ExactMean(
        grid, 0, np.full(n_dims, grid.zero_point), np.zeros(n_dims, np.int64)
    )

    def sums_and_count(offsets: np.ndarray) -> np.ndarray:
        bound = len(offsets) * int(np.abs(offsets).max(initial=0))
        return np.append(
            _widen_to_avoid_overflow(offsets, bound).sum(axis=0), len(offsets)
        )

    totals = _compute_exact_sums(points, zero_mean, sums_and_count, n_dims + 1)
    sums, count = totals[:-1], totals[-1]
    rounded = (sums + count // 2) // max(count, 1)
    remainder = sums - rounded * count
    return ExactMean(
        grid,
        count,
        zero_mean.origin + rounded.astype(np.int64),
        remainder.astype(np.int64),
    )


def _compute_covariance(points: DataFrame, mean: ExactMean) -> np.ndarray:
    """Compute the population covariance matrix (divisor n), rounding each entry only once."""
    n_dims = len(mean.origin)
    count = max(mean.count, 1)
    rows, cols = np.triu_indices(n_dims, 1)

    def sum_squares(offsets: np.ndarray) -> np.ndarray:
        """Return the sum of squares of each dimension, followed by that of each pairwise sum."""
        bound = len(offsets) * (2 * int(np.abs(offsets).max(initial=0))) ** 2
        dims = _widen_to_avoid_overflow(np.ascontiguousarray(offsets.T), bound)
        pair_sums = (dims[i] + dims[i + 1 :] for i in range(n_dims))
        return np.concatenate(
            [np.vecdot(dims, dims), *(np.vecdot(s, s) for s in pair_sums)]
        )

    squared_sums = _compute_exact_sums(points, mean, sum_squares, n_dims + len(rows))
    # Re-centring from the origin to the exact mean gives each variance scaled by n squared.
    variances = count * squared_sums - sum_squares(mean.rest[None]).astype(object)
    dim_vars = variances[:n_dims]
    pair_vars = variances[n_dims:]
    covariance = np.diag((dim_vars / count**2).astype(float))
    off_diagonal = (pair_vars - dim_vars[rows] - dim_vars[cols]) / (2 * count**2)
    covariance[rows, cols] = covariance[cols, rows] = off_diagonal
    return covariance


def _compute_exact_sums(
    points: DataFrame,
    mean: ExactMean,
    terms_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum, as Python integers, the ``size`` values ``terms_fn`` returns per chunk of offsets."""

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        totals = np.zeros(size, object)
        for batch in batches:
            for offsets in mean.offsets(batch["point"]):
                totals += terms_fn(offsets).astype(object)
        nonzero = np.flatnonzero(totals)
        digits = (totals[nonzero] // _CARRY_BASE, totals[nonzero] % _CARRY_BASE)
        high, low = (pa.array(part.tolist(), pa.decimal128(38)) for part in digits)
        yield pa.record_batch({"entry": nonzero, "high": high, "low": low})

    partials = points.mapInArrow(
        sum_partition, "entry bigint, high decimal(38), low decimal(38)"
    )
    sums = np.zeros(size, object)
    for entry, high, low in partials.groupBy("entry").sum("high", "low").collect():
        sums[entry] = int(high) * _CARRY_BASE + int(low)
    return sums


def _compute_identity_error(
    points: DataFrame, mean: ExactMean, projection: np.ndarray
) -> float:
    size = projection.shape[1]

    def compute_gram_matrix(batches: BatchIterator) -> BatchIterator:
        gram = np.zeros((size, size))
        for batch in batches:
            for offsets in mean.offsets(batch["point"]):
                whitened = mean.centred(offsets) @ projection
                gram += whitened.T @ whitened
        yield pa.record_batch(
            {"entry": np.arange(size * size), "product": gram.ravel()}
        )

    identity = (col("entry") % (size + 1) == 0).cast("int")
    error = F.abs(F.sum("product") / max(mean.count, 1) - identity).alias("error")
    partials = points.mapInArrow(compute_gram_matrix, "entry bigint, product double")
    return partials.groupBy("entry").agg(error).agg(F.max("error")).first()[0] or 0.0


def _widen_to_avoid_overflow(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast to Python integers if a result as large as ``bound`` would overflow int64."""
    return values if bound <= _MAX_INT64 else values.astype(object)
