"""PCA whitening: project embeddings onto their principal components, each scaled to unit variance.

One pass sums the vectors, and a second sums the outer products of the centred vectors. Only these
aggregates are collected to the driver. The scatter matrix is factored as ``L @ L.T`` by pivoted
Cholesky, which also finds its rank. One-sided Jacobi rotations then orthogonalize the columns of ``L``:
their squared norms are the eigenvalues, and their directions the components. Unlike standard solvers,
this gives small eigenvalues to full relative precision regardless of how dimensions are scaled (Demmel and
Veselić, "Jacobi's Method is More Accurate than QR", 1992).

A vector is *valid* unless it is null or has a null, NaN or infinite element. Short vectors are
zero-padded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, forall, posexplode, size, when
from pyspark.sql.types import IntegralType

from tractloom.errors import InputError
from tractloom.llm.arrays import to_list_column
from tractloom.llm.matrices import to_matrix, aggregate_vectors
from tractloom.storage.scratch import materialize_and_measure, releasing_steps

# A dimension is treated as linearly dependent if its residual is at most this fraction of its variance.
_RANK_TOLERANCE = 1e-11
_MAX_SWEEPS = 60


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` distinct vectors.

    ``totals`` holds the per-dimension sums, which are exact for integer input. The rows of ``components``
    are unit eigenvectors of the population covariance (divisor ``n``), ordered by descending ``variances``;
    each one's largest-magnitude element is positive. ``total_variance`` is the trace of the covariance.
    ``identity_error`` is the measured maximum deviation of the whitened covariance from the identity.
    """

    n: int
    totals: list[Decimal | float]
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_valid_vector(vector: Column) -> Column:
    """Return true for a valid vector and false (never null) otherwise."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def to_fixed_point(vector: Column, scale: int = 256) -> Column:
    """Quantize each element to an integer in units of ``1 / scale``, rounding down and saturating at 64 bits."""
    return F.transform(vector, lambda x: floor(x.cast("double") * scale))


@releasing_steps()
def fit_whitening(
    embeddings: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    max_dimensions: int = 4096,
) -> WhiteningModel:
    """Fit a model to the valid vectors in ``column``, deduplicated so that frequent vectors do not bias it.

    Zero-variance directions are dropped, so there may be fewer than ``n_components``; with fewer
    than two distinct vectors there are none. Repeated eigenvalues get an arbitrary orthogonal basis.
    A vector longer than ``max_dimensions`` raises an error, which bounds the data collected and
    broadcast. Other columns are ignored.
    """
    valid_df = embeddings.select(col(column).alias("vector")).filter(
        is_valid_vector(col("vector"))
    )
    vectors, n, width = _deduplicate_and_pad(valid_df, max_dimensions)
    totals = _totals(vectors)
    mean = np.array([float(total / n) for total in totals])
    scatter = _scatter_matrix(vectors, width, lambda matrix: matrix - mean, width)
    eigenvalues, components = eigenpairs(scatter)
    variances = eigenvalues[:n_components] / n
    components = components[:n_components]

    project = _build_projection(vectors, mean, components, variances)
    errors = _scatter_matrix(vectors, width, project, len(variances)) / n - np.eye(
        len(variances)
    )
    total_variance = np.trace(scatter) / max(n, 1)
    return WhiteningModel(
        n,
        totals,
        mean,
        components,
        variances,
        total_variance,
        float(np.abs(errors).max(initial=0)),
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add the whitened vectors as the array column ``output_column``, replacing it if it exists.

    The result is null for a vector that is invalid or longer than every training vector. All rows and
    other columns are preserved.
    """
    project = _build_projection(
        embeddings, model.mean, model.components, model.variances
    )
    width = len(model.mean)

    @arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        scores = project(to_matrix(vectors, width))
        return pc.if_else(
            vectors.is_valid(),
            to_list_column(scores.ravel(), np.full(*scores.shape)),
            None,
        )

    vector = col(column)
    return embeddings.withColumn(
        output_column,
        whiten_batch(when(is_valid_vector(vector) & (size(vector) <= width), vector)),
    )


def _deduplicate_and_pad(
    vectors: DataFrame, max_dimensions: int
) -> tuple[DataFrame, int, int]:
    """Materialize the distinct vectors, zero-padded to equal length, and return them with their count and length."""
    distinct_df, metrics = materialize_and_measure(
        vectors.distinct(),
        n="count(*)",
        shortest="nvl(min(size(vector)), 0)",
        width="nvl(max(size(vector)), 0)",
    )
    if metrics["width"] > max_dimensions:
        raise InputError(
            f"a vector has {metrics['width']} dimensions, more than the {max_dimensions} allowed"
        )
    if metrics["shortest"] == metrics["width"]:
        return distinct_df, metrics["n"], metrics["width"]
    padded_sql = (
        f"concat(vector, array_repeat(0, {metrics['width']} - size(vector))) AS vector"
    )
    return _deduplicate_and_pad(distinct_df.selectExpr(padded_sql), max_dimensions)


def _totals(vectors: DataFrame) -> list[Decimal | float]:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    elements = vectors.select(posexplode("vector"))
    sums = elements.groupBy("pos").agg(
        F.sum(col("col").cast("decimal(28)" if is_integral else "double"))
    )
    return [total for _, total in sorted(sums.collect())]


def _build_projection(
    df: DataFrame, mean: np.ndarray, components: np.ndarray, variances: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    projection_broadcast = df.sparkSession.sparkContext.broadcast(
        components.T / np.sqrt(variances)
    )
    return lambda matrix: (matrix - mean) @ projection_broadcast.value


def _scatter_matrix(
    vectors: DataFrame,
    width: int,
    transform: Callable[[np.ndarray], np.ndarray],
    output_width: int,
) -> np.ndarray:
    """Compute the scatter matrix after ``transform``. A column of ones measures the residual mean due to rounding."""

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), transform(matrix)])
        return augmented.T @ augmented

    moments = aggregate_vectors(
        vectors, width, compute_moments, (output_width + 1, output_width + 1)
    )
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a scatter matrix's positive eigenvalues in descending order, and their unit eigenvectors as rows."""
    columns = _jacobi_orthogonalize(_pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=1)
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in columns])
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns * (signs / norms)[:, None])[order]


def _pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the columns of the Cholesky factor ``L`` as rows. The factor is triangular in pivot order."""
    columns = np.zeros_like(scatter)
    diagonal = np.diag(scatter)
    residual = np.diag(scatter).copy()
    unused = diagonal > 0
    for rank in range(len(scatter)):
        independent = np.flatnonzero(unused & (residual > _RANK_TOLERANCE * diagonal))
        if not len(independent):
            return columns[:rank]
        pivot = independent[residual[independent].argmax()]
        columns[rank] = (
            unused
            * (scatter[pivot] - columns[:rank, pivot] @ columns[:rank])
            / np.sqrt(residual[pivot])
        )
        residual -= columns[rank] ** 2
        unused[pivot] = False
    return columns


def _jacobi_orthogonalize(columns: np.ndarray) -> np.ndarray:
    """Rotate pairs of rows until all are orthogonal. Round-robin ordering rotates each round's disjoint pairs at once."""
    n_columns = len(columns)
    tolerance = (columns.shape[1] + 2) * np.finfo(float).eps
    order = np.arange(n_columns + n_columns % 2)
    for _ in range(_MAX_SWEEPS):
        n_rotations = 0
        for _ in range(len(order) - 1):
            pairs = np.stack([order, order[::-1]])[:, : len(order) // 2]
            n_rotations += _apply_jacobi_rotations(
                columns, *pairs[:, pairs.max(axis=0) < n_columns], tolerance
            )
            order[1:] = np.roll(order[1:], 1)
        if not n_rotations:
            return columns
    raise ArithmeticError(
        f"the Jacobi rotations did not settle in {_MAX_SWEEPS} sweeps"
    )


def _apply_jacobi_rotations(
    columns: np.ndarray, first: np.ndarray, second: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each non-orthogonal pair in place using the smallest angle. Return the number of rotations."""
    a, b = columns[first], columns[second]
    aa, bb, ab = (
        np.einsum("ij,ij->i", *factors) for factors in ((a, a), (b, b), (a, b))
    )
    needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = ((bb - aa)[needs_rotation] / (2 * ab[needs_rotation]))[:, None]
    tangent = np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    a, b, cosine = a[needs_rotation], b[needs_rotation], 1 / np.hypot(1, tangent)
    columns[first[needs_rotation]], columns[second[needs_rotation]] = cosine * (
        a - tangent * b
    ), cosine * (tangent * a + b)
    return len(tangent)
