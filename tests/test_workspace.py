"""Shared work folders and versioned tables."""

from __future__ import annotations

from ledgerline.sources.sinks import write_table
from ledgerline.workspace import checkpoint_root, latest_complete_version, new_work_dir, version_path


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root + "/x-") and b.startswith(root + "/x-") and a != b


def test_latest_complete_version_skips_unfinished_writes(spark, tmp_path):
    state = str(tmp_path / "state")
    assert latest_complete_version(spark, state) is None
    df = spark.createDataFrame([("1",)], "Id_Client string")
    write_table(df, version_path(state, 3))
    write_table(df, version_path(state, 7))
    # A version folder without _SUCCESS (an interrupted write) is ignored.
    (tmp_path / "state" / "v0000000009").mkdir()
    (tmp_path / "state" / "v0000000009" / "part-0.parquet").write_bytes(b"made up for the test")
    assert latest_complete_version(spark, state) == 7
    assert latest_complete_version(spark, state, below=7) == 3
    assert latest_complete_version(spark, state, below=3) is None
