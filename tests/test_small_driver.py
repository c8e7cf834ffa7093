"""Tests that a table is not broadcast when it is too large for the driver heap."""

import threading
import time

import pytest

from ratefold import session
from ratefold.operators import lookup, profile
from ratefold.operators.features import enrich
from ratefold.operators.materialize import Measured, stage
from ratefold.plans import analysis
from tests.compare import get_physical_plan


@pytest.fixture
def set_heap(spark, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield lambda size: monkeypatch.setattr(
        lookup, "_heap_bytes", lambda _: size, raising=False
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def uses_broadcast(df) -> bool:
    return any("BroadcastExchange" in line for line in get_physical_plan(df))


def test_broadcast_threshold_scales_with_driver_heap(spark, set_heap):
    table = Measured(spark.range(1), 2_000_000, 100 << 20)
    set_heap(8 << 30)
    assert lookup.fits_broadcast(table)
    set_heap(750 << 20)
    assert not lookup.fits_broadcast(table)


def test_enrich_avoids_broadcast_with_small_heap(awkward, set_heap):
    set_heap(1_000)
    assert not uses_broadcast(enrich(awkward.ratings, awkward.movies))


def test_release_date_audit_avoids_broadcast_with_small_heap(awkward, set_heap):
    set_heap(1_000)
    assert not uses_broadcast(
        profile.rated_before_release(awkward.ratings, awkward.movies)
    )


def test_nested_jobs_share_concurrency_limit_with_small_heap(spark, monkeypatch):
    monkeypatch.setattr(session, "heap_bytes", lambda _: 750 << 20, raising=False)
    active_threads = set()

    def job() -> int:
        active_threads.add(threading.get_ident())
        time.sleep(0.2)
        n_active = len(active_threads)
        active_threads.remove(threading.get_ident())
        return n_active

    def run_nested_jobs() -> list[int]:
        return session.run_concurrently(spark, [job] * 4)

    active_counts = session.run_concurrently(spark, [run_nested_jobs, run_nested_jobs])
    assert list(map(len, active_counts)) == [4, 4]
    assert max(map(max, active_counts)) == 2


def job_broadcasts_table(
    job, table: Measured, source_tables, output_dir, monkeypatch
) -> bool:
    """Run the job up to its exploration step and return whether it would broadcast the table."""

    def check_broadcast_and_abort(*_):
        raise InterruptedError(lookup.fits_broadcast(table))

    prepared = (
        source_tables.ratings.selectExpr("*", "'dev' AS split"),
        source_tables.movies,
    )
    monkeypatch.setattr(analysis, "prepare_dev_and_holdout", lambda *_: prepared)
    monkeypatch.setattr(analysis, "explore", check_broadcast_and_abort)
    monkeypatch.setattr(analysis, "Experiment", check_broadcast_and_abort)
    with pytest.raises(InterruptedError) as exc_info:
        job(source_tables.spark, *source_tables.unpack_exports(), str(output_dir))
    return exc_info.value.args[0]


def test_analysis_temporarily_lowers_broadcast_threshold(
    awkward, set_heap, tmp_path, monkeypatch
):
    catalog = Measured(awkward.movies, 100_000, 7 << 20)
    set_heap(750 << 20)
    assert not job_broadcasts_table(
        analysis.run_analysis, catalog, awkward, tmp_path, monkeypatch
    )
    assert lookup.fits_broadcast(catalog)


def test_report_does_not_broadcast_large_tables(
    awkward, set_heap, tmp_path, monkeypatch
):
    effects = Measured(awkward.movies, 2_000_000, 100 << 20)
    set_heap(8 << 30)
    assert not job_broadcasts_table(
        analysis.write_report, effects, awkward, tmp_path, monkeypatch
    )
