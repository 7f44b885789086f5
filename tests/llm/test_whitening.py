"""Tests for whitening against a reference covariance computed with exact integer arithmetic."""

import math

import numpy as np
import pytest

from macroloom.llm import jobs
from macroloom.llm.whitening import QuantizationGrid, fit_whitening
from macroloom.options import OptionError
from tests.llm.corpus import make_df, write_tables, table, with_extra_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -1e300],
]


def generate_correlated_embeddings(
    num_rows: int, dim: int, seed: int = 0
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(num_rows, dim)) @ rng.normal(size=(dim, dim)) + 3).tolist()


def make_vectors_df(spark, embeddings):
    return make_df(spark, enumerate(embeddings), VECTORS_SCHEMA)


def reference_whitening(
    embeddings: list[list[float]], scale: int, num_components: int
) -> tuple:
    points = np.array(
        [[math.floor(scale * x) + 10**6 for x in vec] for vec in embeddings], object
    )
    distinct = np.array(list(set(map(tuple, points))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = ((n * distinct - sums).T @ (n * distinct - sums) / n**3).astype(float)
    eigvals, eigvecs = (
        arr[..., ::-1][..., :num_components] for arr in np.linalg.eigh(covariance)
    )
    whitened = ((n * points - sums) / n).astype(float) @ eigvecs / np.sqrt(eigvals)
    return (
        n,
        ((n * points - sums) ** 2).sum(axis=1),
        whitened,
        eigvals / np.trace(covariance),
    )


def assert_equal_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-8
    )


def test_report_matches_reference_implementation(spark, tmp_path):
    valid = generate_correlated_embeddings(300, 20)
    valid += [valid[0]] * 150
    embeddings = table(enumerate(valid + INVALID_EMBEDDINGS), VECTORS_SCHEMA)
    report_df = jobs.whitened_embeddings(
        spark, write_tables(tmp_path, embeddings=embeddings)
    )
    assert (
        " ".join(dict(report_df.dtypes).values())
        == "bigint int bigint bigint double double double"
    )
    actual = report_df.toPandas().sort_values(["vec_id", "component"])
    n, deviations, whitened, explained = reference_whitening(valid, 64, 16)
    assert actual.component.tolist() == list(range(1, 17)) * len(valid)
    assert set(actual.n) == {n} == {300}
    assert actual.deviation.tolist()[::16] == deviations.tolist()
    assert_equal_up_to_sign(actual.whitened.to_numpy().reshape(-1, 16), whitened)
    assert actual.explained.to_numpy() == pytest.approx(np.tile(explained, len(valid)))
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_fit_is_independent_of_row_order_and_partitioning(spark, cluster_like_spark):
    embeddings = generate_correlated_embeddings(200, 5)
    model = fit_whitening(make_vectors_df(spark, embeddings))
    reordered_model = fit_whitening(
        make_vectors_df(cluster_like_spark, embeddings[::-1] * 2)
    )
    assert model.projection.tolist() == reordered_model.projection.tolist()
    whitened = [
        row.whitened
        for row in model.apply(make_vectors_df(spark, embeddings)).collect()
    ]
    assert np.cov(whitened, rowvar=False, bias=True) == pytest.approx(np.eye(5))


def test_preserves_precision_when_squares_exceed_int64(spark):
    embeddings = (np.array(generate_correlated_embeddings(40, 3)) * 1e17).tolist()
    model = fit_whitening(make_vectors_df(spark, embeddings), grid=QuantizationGrid(1))
    rows = sorted(model.apply(make_vectors_df(spark, embeddings)).collect())
    whitened = np.array([row.whitened for row in rows])
    assert_equal_up_to_sign(whitened, reference_whitening(embeddings, 1, 3)[2])
    assert {row.deviation for row in rows} == {None}


@pytest.mark.parametrize(
    ("embeddings", "explained", "results"),
    [
        ([[5.0, 7.0]] * 2, [0, 0], [([0, 0], 0)] * 2),
        ([[0.0, 0.0], [3.0, 4.0]], [1, 0], [([-1, 0], 25), ([1, 0], 25)]),
        ([[], [2.0]], [1], [([-1], 4), ([1], 4)]),
        ([[]], [], [([], 0)]),
        (INVALID_EMBEDDINGS, [], []),
    ],
)
def test_handles_degenerate_and_invalid_embeddings(
    spark, embeddings, explained, results
):
    model = fit_whitening(
        make_vectors_df(spark, embeddings), grid=QuantizationGrid(1, 1000)
    )
    rows = sorted(model.apply(make_vectors_df(spark, embeddings)).collect())
    assert model.explained == pytest.approx(explained) and model.identity_error < 1e-12
    assert [(pytest.approx(row.whitened), row.deviation) for row in rows] == results


def test_handles_tied_variances_null_ids_and_column_name_collisions(spark):
    corners = [(None, [x, y]) for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    df = with_extra_columns(
        make_df(spark, corners, VECTORS_SCHEMA), "point", "whitened", "entry"
    )
    rows = fit_whitening(df).apply(df).collect()
    assert {row[2:5] for row in rows} == {("extra",) * 3}
    whitened = np.array([row.whitened for row in rows])
    assert whitened.T @ whitened / 4 == pytest.approx(np.eye(2))


def test_quantization_grid_requires_positive_scale(spark):
    with pytest.raises(OptionError):
        fit_whitening(make_vectors_df(spark, []), grid=QuantizationGrid(0))
