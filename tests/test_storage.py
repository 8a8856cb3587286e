"""Tests for keyed tables, write leases and the shared scratch directory."""

import os
import time
from types import SimpleNamespace

import pytest

from gatherlake.operators.key_filter import MIN_BYTES_CONF
from gatherlake.scratch import new_scratch_path
from gatherlake.sources.files import FileSystem
from gatherlake.sources.keyed_table import KeyedTable
from gatherlake.sources.lease import LeaseLostError, TableBusyError, exclusive
from gatherlake.sources.schemas import LONG, TEXT, build_schema
from tests.support import create_df, settings, collect_tuples

CHANGES_SCHEMA = "id long, value string, action string"


def open_table(spark, path):
    return KeyedTable(
        spark, str(path), build_schema(id=LONG, value=TEXT), ["id"], snapshot_every=3
    )


def test_changes_accumulate_across_snapshots(spark, tmp_path):
    runs = [
        ([(1, "a", "update"), (2, "a", "update")], {1: "a", 2: "a"}),
        ([(1, "b", "update")], {1: "b", 2: "a"}),
        ([(1, None, "remove"), (3, "c", "update")], {2: "a", 3: "c"}),
        ([(2, None, "remove"), (4, "d", "update")], {3: "c", 4: "d"}),
        ([(1, "e", "update")], {1: "e", 3: "c", 4: "d"}),
    ]
    assert collect_tuples(open_table(spark, tmp_path).read()) == []
    for changes, expected in runs:
        open_table(spark, tmp_path).write(create_df(spark, CHANGES_SCHEMA, changes))
        assert collect_tuples(open_table(spark, tmp_path).read()) == sorted(
            expected.items()
        )
    superseded = open_table(spark, tmp_path).superseded_folders()
    assert [int(folder[-8:]) for folder in superseded] == [0, 1, 2]


def test_key_filter_applies_to_both_large_snapshot_and_small_deltas(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), build_schema(id=LONG, value=TEXT), ["id", "value"]
    )
    snapshot_df = spark.range(5000).selectExpr(
        "id", "md5(string(id)) AS value", "'update' AS action"
    )
    table.write(snapshot_df)
    table.write(
        create_df(
            spark, CHANGES_SCHEMA, [(1, "later", "update"), (2, "later", "update")]
        )
    )

    with settings(spark, {MIN_BYTES_CONF: "20000"}):
        filtered_df = table.around(spark.range(1, 2), ["id"])

    assert collect_tuples(filtered_df, "id") == [(1,), (1,)]


def test_uncommitted_files_are_ignored(spark, tmp_path):
    open_table(spark, tmp_path).write(
        create_df(spark, CHANGES_SCHEMA, [(1, "a", "update")])
    )
    uncommitted_path = f"{tmp_path}/run=00000001/attempt=a0"
    create_df(spark, CHANGES_SCHEMA, [(2, "half", "update")]).write.parquet(
        uncommitted_path
    )

    table = open_table(spark, tmp_path)
    assert collect_tuples(table.read()) == [(1, "a")]
    table.write(create_df(spark, CHANGES_SCHEMA, [(3, "b", "update")]))
    assert collect_tuples(table.read()) == [(1, "a"), (3, "b")]


def test_lease_allows_one_writer_per_table(spark, tmp_path):
    with exclusive(spark, str(tmp_path), ["a", "b"]):
        with exclusive(spark, str(tmp_path), ["c"]):
            pass
        with pytest.raises(TableBusyError), exclusive(spark, str(tmp_path), ["b", "c"]):
            pass
    with exclusive(spark, str(tmp_path), ["b"]):
        pass


def test_expired_lease_is_ignored_but_not_deleted(spark, tmp_path):
    lease_file = tmp_path / "_claims/killed-a"
    lease_file.parent.mkdir()
    lease_file.touch()
    os.utime(lease_file, (time.time() - 100,) * 2)
    with exclusive(spark, str(tmp_path), ["a"]):
        assert lease_file.exists()


def test_acquire_with_timeout_waits_for_lease_to_expire(spark, tmp_path):
    (tmp_path / "_claims").mkdir()
    (tmp_path / "_claims/killed-a").touch()
    start_time = time.monotonic()
    with exclusive(spark, str(tmp_path), ["a"], patience=60, seconds=2):
        assert time.monotonic() - start_time > 1


def test_lease_is_renewed_while_job_is_running(spark, tmp_path):
    with exclusive(spark, str(tmp_path), ["a"], seconds=3):
        time.sleep(3.5)
        with pytest.raises(TableBusyError), exclusive(
            spark, str(tmp_path), ["a"], seconds=3
        ):
            pass


def test_failed_renewal_raises_lease_lost_error(spark, tmp_path, monkeypatch):
    def failing_write(*args):
        raise OSError("made-up outage")

    with exclusive(spark, str(tmp_path), ["a"], seconds=2) as check_lease:
        check_lease()
        monkeypatch.setattr(FileSystem, "write_text", failing_write)
        time.sleep(2.1)
        with pytest.raises(LeaseLostError) as exc_info:
            check_lease()
    assert "made-up outage" in str(exc_info.value.__cause__)


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.write(create_df(spark, CHANGES_SCHEMA, [(1, "first", "update")]))
    with pytest.raises(OSError, match="Could not move"):
        second_writer.write(create_df(spark, CHANGES_SCHEMA, [(1, "second", "update")]))
    assert collect_tuples(open_table(spark, tmp_path).read()) == [(1, "first")]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/gatherlake/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
