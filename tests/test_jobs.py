import subprocess
import sys
from pathlib import Path

import pytest

from ratefold import cli
from ratefold.operators import splits
from ratefold.plans import analysis, production
from ratefold.plans.experiment import Experiment
from ratefold.plans.outputs import Outputs
from ratefold.queries import (
    experiments_sql,
    ingestion_sql,
    jobs,
    jobs_sql,
    modelling_sql,
    profiling_sql,
)
from ratefold.sources.files import Folder
from ratefold.sources.stored import StoredTable
from tests import made_up
from tests.compare import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    tables = made_up.make_edge_case_tables()
    return [
        made_up.write_lines(folder / f"{name}.dat", [line for (line,) in tables[name]])
        for name in ("rating_lines", "movie_lines")
    ]


@pytest.fixture(scope="module")
def report(spark, exports, tmp_path_factory) -> Outputs:
    folder = str(tmp_path_factory.mktemp("report"))
    analysis.write_report(spark, *exports, folder)
    return Outputs(spark, folder)


@pytest.fixture(scope="module")
def dev_dir(awkward_dir, tmp_path_factory) -> str:
    """Write typed tables with only the exports' dev split, as computed by the reference SQL."""
    prepared = made_up.run_sql(awkward_dir, jobs_sql.PREPARED_RATINGS).to_pylist()
    movies = made_up.run_sql(awkward_dir, ingestion_sql.TYPED_MOVIES).to_pylist()
    ratings = [
        (rating_id, row["user_id"], row["movie_id"], row["rating"], row["ts"])
        for rating_id, row in enumerate(prepared)
        if row["split"] == "dev"
    ]
    tables = {"ratings": ratings, "movies": [tuple(movie.values()) for movie in movies]}
    return made_up.write_tables(tmp_path_factory.mktemp("dev"), tables)


def test_report_index_matches_written_tables(report):
    index = report.table("report_index").read().where("kind = 'table'").collect()
    names = [name for names in analysis.REPORT_SECTIONS.values() for name in names]
    assert sorted(entry.name for entry in index) == sorted(names)
    for entry in index:
        assert report.table(entry.name).read(entry.version).count() == entry.n_rows > 0


def test_report_metrics_match_dev_split_and_holdout_results(report, awkward_dir):
    metrics = dict(
        report.table("report_index").read().select("name", "value").collect()
    )
    prepared = made_up.run_sql(awkward_dir, jobs_sql.PREPARED_RATINGS).to_pandas()
    dev = prepared[prepared.split == "dev"]
    results = made_up.run_sql(awkward_dir, jobs_sql.LEADERBOARD_FROM_EXPORTS).sort_by(
        "iteration"
    )
    assert metrics["n_rows"] == len(dev)
    assert metrics["n_users"] == dev.user_id.nunique(dropna=False)
    assert metrics["global_mean"] == pytest.approx(dev.rating.mean())
    reported_rmses = [metrics["best_validation_rmse"], metrics["holdout_rmse"]]
    assert reported_rmses == pytest.approx(results["rmse"].to_pylist()[-2:])


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("movie_histograms", profiling_sql.MOVIE_HISTOGRAMS),
        ("user_histograms", profiling_sql.USER_HISTOGRAMS),
        ("genre_pair_density", profiling_sql.FACET_DENSITY),
        ("genre_ranking", profiling_sql.GENRE_RANKING),
        ("release_year_trend", profiling_sql.RELEASE_YEAR_TREND),
        ("age_trend", profiling_sql.AGE_TREND),
    ],
    ids=["movies", "users", "density", "genres", "release", "age"],
)
def test_charts_use_only_dev_split(report, dev_dir, name, sql):
    assert_same_rows(report.table(name).read(), made_up.run_sql(dev_dir, sql))


def test_report_lists_first_six_rated_before_release_rows(report):
    pre_release_df = report.table("rated_before_release").read()
    assert (
        collect_sorted_tuples(report.table("first_rated_before_release").read())
        == collect_sorted_tuples(pre_release_df)[:6]
    )


def test_archived_lines_give_the_same_report(spark, awkward_dir, report):
    assert_same_rows(
        jobs.report_tables(spark, awkward_dir), report.table("report_index").read()
    )


def test_running_results_grow_by_one_row_per_iteration(report):
    counts_df = (
        report.table("running_results").read().groupBy("after_iteration").count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (iteration, iteration + 1) for iteration in range(8)
    ]


def test_interrupted_analysis_resumes_with_identical_output(
    spark, exports, report, tmp_path
):
    original_publish = Folder.publish_text

    def fail_on_histogram_write(folder, name, text):
        if '"center"' in text:
            raise OSError("stopped")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_on_histogram_write)
        analysis.run_analysis(spark, *exports, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    assert (
        outputs.table("ratings").exists()
        and not outputs.table("movie_histograms").exists()
    )

    analysis.run_analysis(spark, *exports, str(tmp_path))
    assert outputs.table("statistics").exists()
    for folder in tmp_path.iterdir():
        assert outputs.table(folder.name).manifest().version == 1
        assert_same_rows(
            outputs.table(folder.name).read(), report.table(folder.name).read()
        )


def test_changed_inputs_invalidate_existing_outputs(spark, tmp_path):
    def write_and_count(n_rows):
        outputs = Outputs.resumable(spark, str(tmp_path / "out"), str(tmp_path / "in"))
        return outputs.write("table", lambda: spark.range(n_rows)).count()

    made_up.write_lines(tmp_path / "in" / "a.dat", ["1::1::4::0"])
    assert (write_and_count(1), write_and_count(2)) == (1, 1)
    made_up.write_lines(tmp_path / "in" / "b.dat", ["2::1::4::0"])
    assert write_and_count(3) == 3


def test_cli_query_writes_result_table(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "profiling.user_stats",
            "--tables",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    expected = made_up.run_sql(awkward_dir, profiling_sql.USER_STATS)
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected)


def test_later_runs_reuse_stored_splits_and_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_in_subprocess(args):
        command = [sys.executable, "-m", "ratefold", *args]
        subprocess.run(
            command, cwd=Path(cli.__file__).parents[1], check=True, timeout=300
        )

    def run_query(name, *options, runner=cli.main):
        output = str(tmp_path / name)
        runner(["query", name, "--tables", awkward_dir, "--output", output, *options])
        return output

    # These Spark applications exit and delete their scratch folders before their outputs are read.
    stored_splits = (
        run_query("splitting.write_splits", runner=run_in_subprocess) + "/splits"
    )
    stored_model = (
        run_query("modelling.fit_regularized", runner=run_in_subprocess) + "/model"
    )
    monkeypatch.setattr(splits, "stratified_draw", None)
    monkeypatch.setattr(production, "fit", None)
    leaderboard_dir = run_query(
        "experiments.model_leaderboard", "--splits", stored_splits
    )
    predictions_dir = run_query("modelling.predict_ratings", "--model", stored_model)
    expected = {
        leaderboard_dir: experiments_sql.LEADERBOARD,
        predictions_dir: modelling_sql.PREDICTED_REQUESTS,
    }
    for output, sql in expected.items():
        assert_same_rows(
            StoredTable(spark, output).read(), made_up.run_sql(awkward_dir, sql)
        )


@pytest.mark.parametrize(
    "label", ["'test'", "string(NULL)", "if(rating > 3, 'dev', 'train')"]
)
def test_rejects_unknown_split_labels(awkward, label):
    labelled_df = awkward.ratings.selectExpr("*", f"{label} AS split")
    with pytest.raises(ValueError, match="split labels"):
        Experiment(labelled_df, awkward.movies).leaderboard()


def test_cli_split_is_idempotent(spark, exports, tmp_path, capsys):
    ratings, movies = exports
    for _ in range(2):
        cli.main(
            [
                "split",
                "--ratings",
                ratings,
                "--movies",
                movies,
                "--output",
                str(tmp_path),
            ]
        )
    assert "holdout" in capsys.readouterr().out
    table = StoredTable(spark, f"{tmp_path}/ratings")
    assert table.read().count() == len(Path(exports[0]).read_text().splitlines())
    (folder,) = table.data_folders()
    partition_df = spark.read.parquet(f"{folder}/split=holdout")
    assert collect_sorted_tuples(partition_df) == collect_sorted_tuples(
        table.read().where("split = 'holdout'").drop("split")
    )
