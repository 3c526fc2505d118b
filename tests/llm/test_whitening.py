import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, read_table_rows
from tractloom.errors import InputError
from tractloom.llm import queries
from tractloom.llm.whitening import eigenpairs, fit_whitening, whiten

INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, 0.0, -math.inf]]


def make_embeddings_table(vectors):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = {
        name: pa.array([name] * len(vectors), pa.string())
        for name in ("vector", "x", "whitened")
    }
    return pa.table(columns | conflicting_columns)


def embeddings(spark, vectors):
    return spark.createDataFrame(make_embeddings_table(vectors)).repartition(3)


def reference_report(rows):
    valid_rows = [
        row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    n_dims = max(len(row["embedding"]) for row in valid_rows)
    vectors = [
        (*(math.floor(256 * c) for c in row["embedding"]), *[0] * n_dims)[:n_dims]
        for row in valid_rows
    ]
    unique_vectors = np.array(sorted(set(vectors)))
    variances, axes = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    for row, vector in zip(valid_rows, vectors):
        deviation = sum(
            (len(unique_vectors) * x - int(total)) ** 2
            for x, total in zip(vector, unique_vectors.sum(axis=0))
        )
        for component in range(1, 1 + min(4, (variances > 1e-9).sum())):
            axis = axes[:, -component]
            variance = variances[-component]
            score = (
                (vector - unique_vectors.mean(axis=0))
                @ axis
                * np.sign(max(axis, key=abs))
                / math.sqrt(variance)
            )
            yield row["vec_id"], component, len(unique_vectors), deviation, float(
                score
            ), float(variance / variances.sum()), 0.0


@pytest.mark.parametrize(
    "n_rows, width", [(50, 1), (50, 2), (50, 7), (300, 64), (5, 12)]
)
def test_eigenpairs_match_numpy_solver(n_rows, width):
    rows = np.random.default_rng(width).normal(size=(n_rows, width))
    scatter_matrix = rows.T @ rows
    values, vectors = eigenpairs(scatter_matrix)
    assert values == pytest.approx(
        np.linalg.eigvalsh(scatter_matrix)[::-1][: min(n_rows, width)], rel=1e-12
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors.T * values @ vectors == pytest.approx(scatter_matrix, abs=1e-10)


def test_small_eigenvalues_keep_precision_in_ill_conditioned_matrix():
    rows = np.random.default_rng(0).normal(size=(40, 6))
    scales = 10.0 ** np.array([-30, 6, -18, 30, -6, 18])
    values, _ = eigenpairs(rows.T @ rows * np.outer(scales, scales))
    assert len(values) == 6 and np.prod(values) == pytest.approx(
        np.linalg.det(rows.T @ rows), rel=1e-12
    )


def test_repeated_eigenvalues_have_orthogonal_eigenvectors():
    values, vectors = eigenpairs(np.eye(4) + 1)
    assert values == pytest.approx(
        [5, 1, 1, 1]
    ) and vectors @ vectors.T == pytest.approx(np.eye(4))


def test_whitened_vectors_are_uncorrelated_despite_large_mean_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 1e9).tolist()
    model = fit_whitening(
        embeddings(spark, vectors + vectors[:1] * 300 + INVALID_VECTORS)
    )
    scores = np.array(
        [row.whitened for row in whiten(embeddings(spark, vectors), model).collect()]
    )
    assert (
        model.n == 400
        and model.explained.sum() == pytest.approx(1)
        and model.identity_error < 1e-9
    )
    assert np.cov(scores.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_invalid_and_oversized_vectors_yield_null_without_dropping_rows(spark):
    model = fit_whitening(embeddings(spark, [[0.0, 0.0, 5.0], [2.0, 0.0, 5.0]]))
    result_df = whiten(
        embeddings(spark, [[3.0], [], [1.0] * 4, *INVALID_VECTORS]), model
    )
    assert result_df.columns == make_embeddings_table([]).column_names
    scores = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert scores == [pytest.approx([2]), pytest.approx([-1]), *[None] * 5]
    with pytest.raises(InputError, match="4 dimensions"):
        fit_whitening(result_df, max_dimensions=3)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[]], [[1.0, 2.0], [1.0, 2.0]]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    pq.write_table(make_embeddings_table(vectors), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_report_handles_rank_deficient_data_and_edge_case_rows(spark, tmp_path):
    coplanar_vectors = [
        [a / 256, b / 256, (a - 2 * b) / 256, 0.0]
        for a in range(-3, 9)
        for b in range(a, 11)
    ]
    pq.write_table(
        make_embeddings_table(
            [*coplanar_vectors, *coplanar_vectors[:9], [-0.0], *INVALID_VECTORS]
        ),
        tmp_path / "embeddings.parquet",
    )
    report = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {row.component for row in report} == {1, 2}
    assert_same_rows(report, reference_report(read_table_rows(tmp_path, "embeddings")))


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    pq.write_table(
        make_embeddings_table([[3e38, 1.0], [-3e38, 1.0]]),
        tmp_path / "embeddings.parquet",
    )
    report_df = queries.whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "whitened"
    )
    assert_same_rows(report_df, [(0, None, 1.0), (1, None, -1.0)])


def test_report_matches_brute_force(spark, data_dir):
    report_df = queries.whitened_embeddings(spark, data_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_same_rows(
        report_df, reference_report(read_table_rows(data_dir, "embeddings"))
    )
