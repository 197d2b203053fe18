"""Tests for intermediate result storage and for catalog tables and views."""

from types import SimpleNamespace

import pytest

from tallyhouse.sources import metastore
from tallyhouse.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.support import assert_rows_equal, make_df


def make_session_stub(master, shared_folder=None):
    """Build a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={SHARED_FOLDER_SETTING: shared_folder})


def test_uses_configured_shared_folder():
    assert (
        get_shared_folder(make_session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_falls_back_to_temp_folder_only_in_local_mode():
    session = make_session_stub("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session) is not None
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_session_stub("yarn"))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_table_reload_updates_view_but_not_temp_snapshot(spark, tmp_path):
    metastore.create_namespace(spark, "snapshots", str(tmp_path))
    metastore.create_tables(
        spark, "snapshots", {"codes": "code VARCHAR(3), weight INT"}
    )
    metastore.create_view(spark, "snapshots.live", "SELECT weight FROM snapshots.codes")
    metastore.truncate_and_load(make_df(spark, [(1,)], "weight INT"), "snapshots.codes")
    snapshot = metastore.create_temp_snapshot(spark.table("snapshots.live"), "snapshot")
    metastore.truncate_and_load(make_df(spark, [(2,)], "weight INT"), "snapshots.codes")
    assert_rows_equal(snapshot, [(1,)])
    assert_rows_equal(spark.table("snapshots.live"), [(2,)])
    assert_rows_equal(
        metastore.describe_namespace(spark, "snapshots"),
        [
            ("codes", "code", 1, "varchar(3)", "EXTERNAL", True),
            ("codes", "weight", 2, "int", "EXTERNAL", True),
            ("live", "weight", 1, "int", "VIEW", True),
        ],
    )
