from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratefold.operators import materialize
from ratefold.operators.materialize import stage
from ratefold.plans.maintenance import CatalogTable
from ratefold.queries import upkeep_sql
from ratefold.sources import scratch
from ratefold.sources.files import Folder
from ratefold.sources.stored import ChangeLog, KeyedTable, StoredTable
from ratefold.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import run_sql


def make_key_value_df(spark, values: dict):
    return create_small_df(spark, values.items(), "key bigint, value string")


def test_replace_keeps_earlier_versions_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(make_key_value_df(spark, {1: "old"}), note="first")
    table.append(make_key_value_df(spark, {2: None}))
    assert table.properties == {"note": "first"}
    table.replace(make_key_value_df(spark, {3: "new"}), partition_by=["value"])
    assert collect_sorted_tuples(first_version_df) == [(1, "old")]
    assert collect_sorted_tuples(table.read(version=2)) == [(1, "old"), (2, None)]
    assert collect_sorted_tuples(table.read()) == [(3, "new")]
    assert (
        table.unused_folders() == table.data_folders(2)
        and len(table.unused_folders()) == 2
    )


@pytest.mark.parametrize("kind", [KeyedTable, ChangeLog])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, {1: "kept"}))
    failing_expr = "if(id = 7, raise_error('lost'), 'x') AS value"
    failing_df = spark.range(8).selectExpr("id AS key", failing_expr)
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
        assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    table.upsert(make_key_value_df(spark, {1: "changed"}))
    assert collect_sorted_tuples(table.read()) == [(1, "changed")]


def test_last_upsert_wins_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=1)
    expected = {}
    batches = [
        {0: "a", None: "b", 1: "c"},
        {None: "d"},
        {None: None, 2: "e"},
        {},
        {0: "f"},
    ]
    for batch_id, changes in enumerate([*batches, {2: "g"}]):
        table.upsert(make_key_value_df(spark, changes), number=batch_id)
        expected |= changes
        assert collect_sorted_tuples(
            StoredTable(spark, table.path).read()
        ) == collect_sorted_tuples(make_key_value_df(spark, expected))
        assert table.properties == {"number": batch_id}
        assert len(table.data_folders()) == 1
    table.compact()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_key_value_df(spark, expected)
    )


def test_change_log_returns_latest_row_per_key(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), ["key"])
    expected = {}
    batches = [
        {0: "a", None: "b", 1: "c"},
        {None: "d"},
        {None: None, 2: "e"},
        {},
        {0: "f"},
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(make_key_value_df(spark, changes), number=batch_id)
        expected |= changes
        if batch_id == 2:
            table.compact()
        assert collect_sorted_tuples(
            StoredTable(spark, table.path).read()
        ) == collect_sorted_tuples(make_key_value_df(spark, expected))
        assert table.properties == {"number": batch_id}
    assert len(table.data_folders()) == len(table.unused_folders()) == 3
    with pytest.raises(ValueError, match="no log of changes"):
        ChangeLog(spark, table.path, ["value"]).upsert(make_key_value_df(spark, {}))


def test_change_log_upsert_writes_only_batch_rows(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), ["key"])
    table.replace(spark.range(200_000).selectExpr("id AS key", "0 AS batch"))
    for batch_id in range(1, 41):
        keys_df = spark.range(batch_id // 2, 200_000, 2_000, 1)
        table.upsert(keys_df.selectExpr("id AS key", f"{batch_id} AS batch"))
        assert table.manifest().n_written == 100
    counts_by_batch = dict(table.read().groupBy("batch").count().collect())
    assert counts_by_batch == {0: 197_900, 40: 100} | dict.fromkeys(
        range(1, 40, 2), 100
    )


def test_compaction_preserves_partitioning(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        make_key_value_df(spark, {1: "dev", 2: "holdout"}), partition_by=["value"]
    )
    table.append(make_key_value_df(spark, {3: "dev"}))
    table.compact()
    (data_dir,) = table.data_folders()
    assert collect_sorted_tuples(spark.read.parquet(f"{data_dir}/value=dev")) == [
        (1,),
        (3,),
    ]


def test_manifest_size_is_stable_across_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(40):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id=batch_id)
    sizes = [path.stat().st_size for path in tmp_path.glob("_manifests/*.json")]
    assert len(sizes) == 40 and max(sizes) - min(sizes) <= 3
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (n,) for n in range(40)
    ]


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=4)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    base_dir = table.manifest().folder
    for value in "abc":
        table.upsert(make_key_value_df(spark, {7: value}))
    latest_manifest = table.manifest()
    assert sorted(latest_manifest.buckets) == [
        base_dir,
        base_dir,
        base_dir,
        latest_manifest.folder,
    ]
    bucket_df = table.read_buckets_of(make_key_value_df(spark, {7: None}))
    assert len({path.split("/")[-2] for path in bucket_df.inputFiles()}) == 1
    assert (
        collect_sorted_tuples(bucket_df.where("key = 7")) == [(7, "c")]
        and table.read().count() == 20_000
    )


def test_keyed_table_keeps_single_scan_and_constant_manifest_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=2)
    table.replace(spark.range(100).selectExpr("id AS key", "'old' AS value"))
    for value in "abc":
        table.upsert(make_key_value_df(spark, {7: value}))
    assert collect_sorted_tuples(
        spark.read.parquet(*table.read().inputFiles())
    ) == collect_sorted_tuples(table.read())
    _, *upsert_manifests = sorted(tmp_path.glob("_manifests/*.json"))
    assert len({path.stat().st_size for path in upsert_manifests}) == 1


def test_append_to_keyed_table_preserves_all_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], n_buckets=1)
    table.replace(make_key_value_df(spark, {1: "kept"}))
    table.append(make_key_value_df(spark, {2: "added"}))
    with pytest.raises(ValueError, match="has keys"):
        StoredTable(spark, table.path).append(make_key_value_df(spark, {3: "refused"}))
    assert collect_sorted_tuples(table.read()) == [(1, "kept"), (2, "added")]


def test_stage_recomputes_metrics_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(materialize, "OBSERVATION_WAIT_SECONDS", 0)
    staged = stage(spark.range(5), total=F.sum("id"))
    assert (staged.n_rows, staged.metrics) == (5, {"total": 10})
    staged.release()
    assert Folder(spark, staged.folder.path).names("*") == []


def test_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_late_edit_does_not_overwrite_newer_edit(spark, awkward, tmp_path):
    catalog = CatalogTable(spark, str(tmp_path))
    edits_df = awkward.read("movie_edits")
    catalog.load_movies(awkward.movies)
    for remainder in (2, 0, 1, 0):
        catalog.merge_edits(edits_df.where(f"edit_id % 3 = {remainder}"))
    expected = run_sql(awkward.folder, upkeep_sql.UPSERTED_CATALOG)
    assert_same_rows(catalog.read().drop("edited_at"), expected)


def test_stage_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path for path in stage(spark.range(3)).rows.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(cluster_session, "rows")
