from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimsift import scratch
from claimsift.errors import ConflictingWrite, NoSharedFolder, OverlappingLocations
from claimsift.session import settings, run_concurrently
from claimsift.storage import Journal, require_no_overlap, require_replaceable
from tests.support import write_files


@pytest.mark.parametrize(
    "source, target",
    [
        ("{}/in", "{}/in/"),
        ("{}/in", "file://{}/in/out"),
        ("{}/in/1.csv", "{}"),
        ("{}/in", "{}/other/../in"),
        ("{}/i*/*.csv", "{}/in"),
        ("{}/link", "{}/in"),
    ],
)
def test_detects_overlapping_paths_in_any_format(spark, tmp_path, source, target):
    write_files(tmp_path, {"in/1.csv": "a\n"})
    (tmp_path / "link").symlink_to(tmp_path / "in")
    require_no_overlap(spark, [source.format(tmp_path)], f"{tmp_path}/input")
    with pytest.raises(OverlappingLocations):
        require_no_overlap(spark, [source.format(tmp_path)], target.format(tmp_path))


@pytest.mark.parametrize("target", ["/", ".", ".."])
def test_working_dir_and_its_ancestors_are_not_replaceable(spark, target):
    with pytest.raises(OverlappingLocations):
        require_replaceable(spark.range(1), target)


def test_journal_returns_latest_record_and_rejects_stale_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == (0, None)
    for version in range(1, 10):
        journal.append({"é": version})
        assert journal.latest() == (version, {"é": version})
    with pytest.raises(ConflictingWrite):
        journal.append("stale", after=8)
    assert journal.latest() == (9, {"é": 9})


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_failure(spark):
    with pytest.raises(KeyError), scratch.work_folder(spark, "test") as scratch_dir:
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert Path(scratch_dir).is_dir()
        raise KeyError
    assert not Path(scratch_dir).exists()


def test_checkpoint_is_stored_in_shared_dir_not_on_executors(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    persisted_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    checkpointed_df, metrics = scratch.checkpoint_with_metrics(
        spark.range(0, 100, 1, 3), n=F.count("*")
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdds_before
    assert checkpointed_df.count() == metrics["n"] == 100


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(NoSharedFolder):
        scratch.get_checkpoint_dir(session_without_checkpoint_dir("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_dir("local[2]")
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(f"file:{tmp_path}")
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_settings_are_restored(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3", "claimsift.test": "on"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("claimsift.test", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
