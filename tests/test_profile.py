import pytest

from ratefold.operators import genres, profile
from ratefold.queries import features, profiling
from ratefold.sources.tables import create_small_df
from tests.compare import get_physical_plan, collect_sorted_tuples


def test_correlation_is_null_for_equal_means_despite_rounding_error(spark):
    ratings_df = spark.range(1, 3000).selectExpr(
        "bigint(sqrt(id)) AS movie_id", "id AS user_id", "3.3D AS rating"
    )
    totals = [profile.totals_by(ratings_df, key) for key in ("movie_id", "user_id")]
    assert (
        collect_sorted_tuples(
            profile.count_mean_correlation(*totals).select("correlation")
        )
        == [(None,)] * 3
    )


def test_genre_names_match_as_literal_substrings_of_any_length(spark):
    long_name = "x" * (2 * genres.MATCH_PREFIX_LENGTH)
    genre_strings = ["a.c", "abc|Folk-Horror", "Horror|Horror"]
    genre_strings += [f"{long_name}1", f"-{long_name}1", f"{long_name}2"]
    movies_df = create_small_df(
        spark, enumerate(genre_strings), "movie_id bigint, genres string"
    )
    totals_df = movies_df.selectExpr("movie_id", "1L AS n", "4D AS total")
    means_df = genres.genre_means(totals_df, movies_df)
    assert collect_sorted_tuples(
        means_df.where("n_rating != 1 OR n_token != 1").select("genre", "n_rating")
    ) == [
        ("Horror", 2),
        (f"{long_name}1", 2),
    ]


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiling.movie_stats, "movie_id:bigint,rating:double"),
        (profiling.rating_by_year, "rating:double,ts:bigint"),
        (profiling.rating_by_release_year, "movie_id:bigint,rating:double"),
        (features.genre_presence_labels, "rating_id:bigint,movie_id:bigint"),
    ],
)
def test_ratings_scan_prunes_unused_columns(spark, awkward_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in "".join(
        get_physical_plan(query(spark, awkward_dir))
    )
