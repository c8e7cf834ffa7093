import numpy as np
import pytest
from pyspark.sql import functions as F

from ratefold.functions.statistics import percentage
from ratefold.operators.distributions import density, histogram
from ratefold.operators.smoothing import local_regression
from ratefold.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples


def grouped(spark, **groups):
    rows = [(name, value) for name, group in groups.items() for value in group]
    return create_small_df(spark, rows, "name string, v double")


def fit_local_regression(spark, xs, ys):
    df = create_small_df(spark, zip(xs, ys), "a double, b double")
    return local_regression(df, "a", "b").orderBy("grid_index").toPandas()


def test_histogram_bins_are_centred_right_closed_and_contiguous(spark):
    df = grouped(spark, constant=[4.2, 4.2], edge=[0, 0.5, 0.6, 2, None], gap=[-2, 0])
    assert collect_sorted_tuples(histogram(df, "v", bins=3, by=["name"])) == [
        ("constant", 0, 4.2, 2),
        *[("edge", 0, 0, 2), ("edge", 1, 1, 1), ("edge", 2, 2, 1)],
        *[("gap", -2, -2, 1), ("gap", -1, -1, 0), ("gap", 0, 0, 1)],
    ]


def test_density_bandwidths_follow_silvermans_rule(spark):
    df = grouped(spark, spread=[1, 2, 4, 8], equal=[3, 3], lone=[20])
    curves = density(df, "v", by=["name"], n_points=20).toPandas()
    bandwidths = curves.groupby("name").bandwidth.first().to_dict()
    assert bandwidths == pytest.approx({"spread": 1.654280, "equal": 0.9 * 3 * 2**-0.2})
    assert sorted(set(curves.x)) == pytest.approx(range(1, 21))


def test_local_regression_reproduces_parabola(spark):
    curve = fit_local_regression(spark, range(1, 21), [x * x for x in range(1, 21)])
    np.testing.assert_allclose(curve.fit, np.linspace(1, 20, 80) ** 2)
    np.testing.assert_allclose(curve.se, 0, atol=1e-9)


def test_local_regression_stays_accurate_with_outlier_year(spark):
    xs = np.array([66.0, *range(1990, 2020)])
    ys = 3.5 + np.random.default_rng(1).normal(0, 0.2, len(xs))
    for point in fit_local_regression(spark, xs, ys).itertuples():
        distances = abs(xs - point.x)
        bandwidth = np.sort(distances)[int(0.75 * len(xs)) - 1]
        weights = (1 - np.minimum(distances / bandwidth, 1) ** 3) ** 3
        parabola = np.polynomial.Polynomial.fit(xs, ys, 2, w=np.sqrt(weights))
        assert point.fit == pytest.approx(parabola(point.x), rel=1e-7)


@pytest.mark.parametrize("n_points, n_rows", [(6, 0), (7, 80)])
def test_local_regression_is_empty_with_too_few_points(spark, n_points, n_rows):
    assert (
        len(fit_local_regression(spark, range(n_points), [3, 4, 3, 5, 4, 3, 4]))
        == n_rows
    )


def test_percentages_round_ties_to_even(spark):
    df = create_small_df(
        spark, [(245, 2000), (247, 2000), (1, 3), (0, 0)], "part int, whole int"
    )
    percentages = df.select(percentage(F.col("part"), F.col("whole"))).collect()
    assert [pct for (pct,) in percentages] == [12.2, 12.4, 33.3, None]
