"""Entry points for the full pipeline, from the two raw files to results and report tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators import profile
from ratefold.operators.lookup import small_broadcasts
from ratefold.plans.experiment import Experiment
from ratefold.plans.explore import RATING_COLUMNS, explore
from ratefold.plans.outputs import Outputs
from ratefold.plans.prepare import prepare_dev_and_holdout
from ratefold.session import run_concurrently
from ratefold.sources.tables import create_small_df

# The output tables that each report section plots or prints.
REPORT_SECTIONS = {
    "overview": ["preview", "profile", "quoted_statistics"],
    "movies": ["movie_stats", "movie_histograms"],
    "genres": ["genre_ranking", "genre_pair_density"],
    "users": ["user_stats", "user_histograms"],
    "time": ["rating_by_year", "rating_by_month", "feature_ranges"],
    "release": ["rating_by_release_year", "release_year_trend"],
    "age": [
        "rated_before_release",
        "first_rated_before_release",
        "rating_by_age",
        "age_trend",
    ],
    "models": ["effect_histograms", "penalty_curve", "running_results", "leaderboard"],
}


def run_analysis(
    spark: SparkSession, ratings_path: str, movies_path: str, output_folder: str
) -> DataFrame:
    """Prepare and explore the data, tune and test the model, and return the leaderboard.

    Rerunning with the same inputs and folder recomputes only the unfinished steps.
    """
    outputs = Outputs.resumable(spark, output_folder, ratings_path, movies_path)
    return _run_analysis(ratings_path, movies_path, outputs)["leaderboard"]


def write_report(
    spark: SparkSession, ratings_path: str, movies_path: str, output_folder: str
) -> DataFrame:
    """Run the analysis, write the report-only tables, and return the report index.

    The index lists each table's version and row count, and each quoted statistic's value.
    It is written last, so the versions it references always come from the same inputs.
    """
    outputs = Outputs.resumable(spark, output_folder, ratings_path, movies_path)
    tables = _run_analysis(ratings_path, movies_path, outputs)
    dev = _select_dev_split(tables["ratings"])
    movies = tables["movies"]
    pre_release_df = tables["rated_before_release"].orderBy("rating_id")
    tables |= outputs.write_all(
        {
            "preview": lambda: profile.preview(dev, movies),
            "first_rated_before_release": lambda: pre_release_df.limit(
                profile.PREVIEW_ROWS
            ),
            "feature_ranges": lambda: profile.feature_ranges(dev, movies),
            "movie_stats": lambda: profile.entity_stats(
                tables["movie_totals"], "movie_id"
            ),
            "user_stats": lambda: profile.entity_stats(
                tables["user_totals"], "user_id"
            ),
            "running_results": lambda: _build_cumulative_leaderboard(
                tables["leaderboard"]
            ),
            "quoted_statistics": lambda: _collect_quoted_statistics(tables),
        }
    )
    return outputs.write("report_index", lambda: _build_report_index(tables, outputs))


def _run_analysis(
    ratings_path: str, movies_path: str, outputs: Outputs
) -> dict[str, DataFrame]:
    with small_broadcasts(outputs.spark):
        ratings, movies = prepare_dev_and_holdout(ratings_path, movies_path, outputs)
        exploration_tables, model_tables = run_concurrently(
            outputs.spark,
            [
                lambda: explore(_select_dev_split(ratings), movies, outputs),
                lambda: Experiment(ratings, movies).write_results(outputs),
            ],
        )
    return {"ratings": ratings, "movies": movies, **exploration_tables, **model_tables}


def _select_dev_split(ratings: DataFrame) -> DataFrame:
    return ratings.where("split = 'dev'").select(*RATING_COLUMNS)


def _build_cumulative_leaderboard(leaderboard: DataFrame) -> DataFrame:
    """Return a snapshot of the leaderboard after each iteration."""
    max_iteration = leaderboard.agg(F.max("iteration")).first()[0]
    after_iteration = F.explode(F.sequence("iteration", F.lit(max_iteration))).alias(
        "after_iteration"
    )
    return leaderboard.select(after_iteration, "*")


def _collect_quoted_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the statistics quoted in the report text as `section`, `name`, `label` and `value`."""

    def unpivot_stats(
        section: str, row_df: DataFrame, label: str = "NULL", **columns: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', double({column})" for name, column in columns.items()
        )
        return row_df.selectExpr(
            f"'{section}' AS section",
            f"stack({len(columns)}, {stack_args}) AS (name, value)",
            f"string({label}) AS label",
        )

    profile_df = tables["profile"]
    ranking_df = tables["genre_ranking"]
    worst_genre_df = ranking_df.orderBy("rank").limit(1)
    best_genre_df = ranking_df.orderBy(F.desc("rank")).limit(1)
    pre_release_count_df = tables["rated_before_release"].groupBy().count()
    best_penalty_df = tables["penalty_curve"].where("is_best")
    holdout_result_df = tables["leaderboard"].orderBy(F.desc("iteration")).limit(1)
    stats_dfs = [
        unpivot_stats(
            "overview", profile_df, **{name: name for name in profile_df.columns}
        ),
        unpivot_stats(
            "genres", worst_genre_df, label="genre", worst_genre="mean_rating"
        ),
        unpivot_stats("genres", best_genre_df, label="genre", best_genre="mean_rating"),
        unpivot_stats("age", pre_release_count_df, n_rated_before_release="count"),
        unpivot_stats(
            "models", best_penalty_df, best_penalty="lam", best_validation_rmse="rmse"
        ),
        unpivot_stats("models", holdout_result_df, holdout_rmse="rmse"),
    ]
    return functools.reduce(DataFrame.union, stats_dfs)


def _build_report_index(tables: dict[str, DataFrame], outputs: Outputs) -> DataFrame:
    entries = []
    for section, table_names in REPORT_SECTIONS.items():
        for name in table_names:
            manifest = outputs.table(name).manifest()
            entries.append(
                (section, "table", name, manifest.version, manifest.n_written)
            )
    schema = "section string, kind string, name string, version int, n_rows bigint"
    stats_df = tables["quoted_statistics"].withColumn("kind", F.lit("statistic"))
    table_index_df = create_small_df(outputs.spark, entries, schema)
    return table_index_df.unionByName(stats_df, allowMissingColumns=True)
