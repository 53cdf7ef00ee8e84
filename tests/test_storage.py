"""Tests for the checkpoint directory and incrementally merged tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from clipscribe.errors import SetupError
from clipscribe.sources.output import MAX_LAYERS, JobOutput
from clipscribe.sources.scratch import pin, get_checkpoint_dir
from clipscribe.sources.tables import TOMBSTONE_COLUMN, read_table, version_file_path


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session, checkpoint_dirs = Mock(), [None]
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return session


def test_pin_writes_to_checkpoint_dir(spark):
    files = pin(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    assert Path(get_checkpoint_dir(local_session)).is_dir()
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(SetupError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_small_merges_do_not_rewrite_base_layer(spark, tmp_path):
    output = JobOutput(spark, "test", str(tmp_path / "in"), str(tmp_path / "out"))
    expected = {}
    for version in range(1, 2 * MAX_LAYERS):
        keys = range(20_000) if version == 1 else range(version, version + 3)
        is_delete = version % 4 == 0
        df = spark.range(keys.start, keys.stop, numPartitions=1)
        draft = output.draft(version)
        draft.merge(
            "t",
            df.selectExpr("id", f"{version} AS n", f"{is_delete} {TOMBSTONE_COLUMN}"),
            ["id"],
        )
        paths = draft.publish().stored["t"].paths
        assert len(paths) <= MAX_LAYERS and "/data/1/" in paths[0]
        expected |= dict.fromkeys(keys, None if is_delete else version)
    actual = sorted(map(tuple, read_table(spark, str(tmp_path / "out"), "t").collect()))
    assert actual == [(key, version) for key, version in expected.items() if version]


def test_reads_latest_version_after_older_versions_expire(spark, tmp_path):
    output = JobOutput(spark, "test", str(tmp_path / "in"), str(tmp_path / "out"))
    for version in range(1, 12):
        output.draft(version).publish(number=version)
    for expired_version in (0, 1, 5):
        (tmp_path / "out" / version_file_path(expired_version)).unlink()
    assert output.newest().facts == {"number": 11}
