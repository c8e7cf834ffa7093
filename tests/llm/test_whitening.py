import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratefold.llm import eigen, queries, whitening
from ratefold.llm.whitening import Whitening, fit_whitening, identity_error, whiten
from ratefold.sources.tables import create_small_df
from tests.llm import made_up

INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def table(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )


def make_correlated_vectors(seed: int, n: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(n, dimensions)) @ rng.normal(size=(dimensions, dimensions)) + 5
    )


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 30), st.integers(0, 40))
def test_cholesky_and_eigenpairs_reconstruct_scatter_matrix_of_any_rank(
    seed, size, n_points
):
    points = np.random.default_rng(seed).integers(-3, 4, (n_points, size)).astype(float)
    scatter = points.T @ points
    rank = np.linalg.matrix_rank(points) if points.size else 0
    tolerances = whitening.RANK_TOLERANCE * scatter.diagonal()

    factor, pivots = eigen.pivoted_cholesky(scatter, tolerances)
    assert factor.shape == (size, rank) and not np.triu(factor, 1).any()
    assert (np.diff(factor.diagonal()) <= 0).all()
    assert factor @ factor.T == pytest.approx(
        scatter[np.ix_(pivots, pivots)], abs=1e-10
    )

    eigenvalues, eigenvectors = eigen.compute_eigenpairs(scatter, tolerances)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], abs=1e-10
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-14)
    assert scatter @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=1e-10
    )
    assert all(vector.max() >= -vector.min() for vector in eigenvectors.T)


def test_small_eigenvalues_stay_accurate_in_ill_conditioned_matrix():
    scales = 2.0 ** np.array([-60, 0, 60, -30, 30])
    points = np.random.default_rng(1).normal(size=(50, 5))
    unscaled = points.T @ points
    scatter = unscaled * np.outer(scales, scales)
    eigenvalues, _ = eigen.compute_eigenpairs(
        scatter, whitening.RANK_TOLERANCE * scatter.diagonal()
    )
    # With scales this far apart, each eigenvalue is one dimension's squared residual norm
    # after projecting out the larger-scale dimensions.
    order = np.argsort(-scales)
    residual_norms = (
        np.linalg.cholesky(unscaled[np.ix_(order, order)]).diagonal() * scales[order]
    )
    assert eigenvalues / residual_norms**2 == pytest.approx(np.ones(5), abs=1e-13)


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    valid_vectors = [[2.0, 0.0, 0.1], [2.0, 0.0, 0.1], [-4.0, 0.0, 0.1]]
    df = made_up.with_conflicting_columns(
        table(spark, [*INVALID_VECTORS, *valid_vectors]), "whitened", "vector"
    )
    model = fit_whitening(df)
    actual = whiten(df, model).orderBy("vec_id").collect()
    assert (
        model.n == 3
        and model.eigenvalues == pytest.approx([8])
        and made_up.preserves_conflicting_columns(actual)
    )
    assert [(row.whitened, row.squared_distance) for row in actual[:4]] == [
        (None, None)
    ] * 4
    assert [row.whitened[0] * 8**0.5 for row in actual[4:]] == pytest.approx([2, 2, -4])

    ragged = whiten(
        table(spark, [[], [8**0.5], [8**0.5, 0.0, 0.1, 99.0]]), model
    ).collect()
    assert [row.whitened[0] for row in ragged] == pytest.approx([0, 1, 1])
    padded = fit_whitening(table(spark, [[], [0.0], [0.0, 3.0]]))
    assert padded.eigenvalues == pytest.approx([2]) and padded.components.tolist() == [
        [0],
        [1],
    ]


def test_equal_eigenvalues_give_identity_covariance(spark):
    cube_df = table(
        spark, [[x, y, z] for x in (0.0, 1.0) for y in (0.0, 1.0) for z in (0.0, 1.0)]
    )
    model = fit_whitening(cube_df)
    assert (
        model.eigenvalues == pytest.approx([0.25] * 3)
        and identity_error(cube_df, model) < 1e-14
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    df = table(spark, vectors)
    model = fit_whitening(df)
    assert not len(model.explained) and identity_error(df, model) == 0
    assert whiten(table(spark, [[1.0]]), model).first().whitened == []
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_rejects_matrix_too_large_for_driver(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(table(spark, [[0.0] * 9]), max_dimensions=8)


def test_query_fits_distinct_quantized_vectors_and_returns_all_valid_rows(
    spark, tmp_path
):
    points = make_correlated_vectors(3, 60, 6).tolist()
    duplicates = [(np.floor(256 * np.array(points[0])) / 256 + 1e-4).tolist()] * 30
    table(spark, [*points, *duplicates, *INVALID_VECTORS]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .sort("vec_id", "component")
        .collect()
    )

    quantized = np.floor(256 * np.array([*points, *duplicates])).astype(np.int64)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(quantized[:60].T, bias=True))
    assert [row[:3] for row in actual] == [
        (i, k, 60) for i in range(90) for k in (1, 2, 3, 4)
    ]
    for row in actual:
        scaled_diff = 60 * quantized[row.vec_id] - quantized[:60].sum(axis=0)
        eigenvalue = eigenvalues[-row.component]
        projection = scaled_diff / 60 @ eigenvectors[:, -row.component]
        assert row.deviation == scaled_diff @ scaled_diff and row.identity_error < 1e-12
        assert abs(row.whitened) == pytest.approx(
            abs(projection) / math.sqrt(eigenvalue)
        )
        assert row.explained == pytest.approx(eigenvalue / eigenvalues.sum())


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    quantized = [0, 1, 1_600_000_001]
    table(spark, [[x / 256] for x in quantized]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.whitened_embeddings(spark, str(tmp_path)).sort("vec_id").collect()
    exact = [(3 * x - sum(quantized)) ** 2 for x in quantized]
    assert [row.deviation for row in actual] == [*exact[:2], None] and 2**63 < exact[
        2
    ] < 2**64
    assert actual[2].squared_distance == pytest.approx(Fraction(exact[2], 9))


def test_every_saved_version_loads_exactly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, str(tmp_path))
    df = table(spark, make_correlated_vectors(3, 50, 6).tolist())
    models = [
        fit_whitening(subset_df, 4) for subset_df in (df.limit(0), df.limit(1), df)
    ]
    versions = [model.save(spark, str(tmp_path)) for model in models]
    for model, version in zip(models, versions, strict=True):
        loaded = Whitening.load(spark, str(tmp_path), version)
        for name, value in vars(model).items():
            np.testing.assert_array_equal(getattr(loaded, name), value, strict=True)
    latest_model = Whitening.load(spark, str(tmp_path))
    assert whiten(df, latest_model).collect() == whiten(df, models[-1]).collect()
