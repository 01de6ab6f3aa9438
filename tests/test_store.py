from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support import create_df, collect_sorted_tuples
from wikiloom.sources import scratch
from wikiloom.sources import store as store_module
from wikiloom.sources.store import Store


def counts(spark, *rows):
    return create_df(spark, "key string, n long", list(rows))


def to_local_path(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def test_tables_and_progress_persist_after_store_is_moved(spark, tmp_path):
    with Store(spark, tmp_path / "with blank").update() as update:
        update.replace("a", counts(spark, ("x", 1)))
        update.append("a", counts(spark, ("y", 2)))
        update.save_progress("job", {"step": 3})
    reopened = Store(spark, (tmp_path / "with blank").rename(tmp_path / "moved"))
    assert collect_sorted_tuples(reopened.read("a")) == [("x", 1), ("y", 2)]
    assert (reopened.count("a"), reopened.count("b")) == (2, 0)
    assert reopened.progress("job") == {"step": 3}


def test_table_can_be_overwritten_from_its_own_data(spark):
    store = Store(spark)
    before = store.replace("a", counts(spark, ("x", 1)))
    after = store.replace("a", before.withColumn("n", col("n") + 1))
    assert (collect_sorted_tuples(before), collect_sorted_tuples(after)) == (
        [("x", 1)],
        [("x", 2)],
    )


def test_failed_update_rolls_back_and_leaves_no_orphan_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", counts(spark, ("x", 1)))
    files_before = sorted(path for path in tmp_path.rglob("*") if path.is_file())
    with pytest.raises(Exception, match="broken"), store.update() as update:
        update.drop("a")
        failing_df = spark.range(1).select(
            raise_error("broken").cast("string").alias("key")
        )
        update.replace_all({"b": counts(spark, ("y", 2)), "c": failing_df})
    for reader in (store, Store(spark, tmp_path)):
        assert (
            collect_sorted_tuples(reader.read("a")) == [("x", 1)] and "b" not in reader
        )
    assert (
        sorted(path for path in tmp_path.rglob("*") if path.is_file()) == files_before
    )


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.replace("a", counts(spark, ("x", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace("a", counts(spark, ("y", 2)))
    assert collect_sorted_tuples(Store(spark, tmp_path).read("a")) == [("x", 1)]


def test_append_keeps_existing_files_and_rejects_schema_mismatch(spark):
    store = Store(spark)
    store.replace("a", counts(spark, ("x", 1)))
    (original_location,) = store.locations("a")
    with store.update() as update:
        update.append("a", counts(spark, ("x", 1)))
        with pytest.raises(ValueError, match="other columns"):
            update.append("a", counts(spark, ("x", 1)).drop("n"))
    assert (
        store.locations("a")[0] == original_location
        and collect_sorted_tuples(store.read("a")) == [("x", 1)] * 2
    )


def test_published_table_reflects_later_runs_and_unused_folders_are_listed(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.replace("a", counts(spark, ("x", 1)))
    store.publish("a", "followed")
    reopened = Store(spark, tmp_path)
    reopened.replace("a", counts(spark, ("y", 2)).withColumn("new", lit(3)))
    assert collect_sorted_tuples(spark.table("followed.a")) == [("y", 2, 3)]
    assert reopened.unused_folders() == store.locations("a")


def test_cleanup_removes_only_folders_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 0)
    df = counts(spark, ("x", 1))
    df.write.parquet(str(tmp_path / "input"))
    Store(spark, tmp_path / "store").replace("earlier", df)
    store = Store(spark, tmp_path / "store")
    with store.update() as update:
        update.attach("attached", str(tmp_path / "input"), df.schema)
        update.replace("own", df)
    folders = {
        name: to_local_path(*store.locations(name))
        for name in ("earlier", "attached", "own")
    }
    with store.update() as update:
        update.replace_all(dict.fromkeys(folders, df))
    assert [name for name, folder in folders.items() if not folder.exists()] == ["own"]


def test_staged_data_stays_in_shared_folder_until_scope_exits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda session: str(tmp_path))
    with scratch.scratch_scope(spark):
        staged_df = scratch.stage(counts(spark, ("x", 1)))
        assert collect_sorted_tuples(staged_df) == [("x", 1)] and list(
            tmp_path.rglob("*.parquet")
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch._shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._shared_folder(make_cluster_session({}))
