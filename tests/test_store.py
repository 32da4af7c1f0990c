"""Tests for table publishing, warehouse layout and scratch space."""

import datetime as dt
from itertools import groupby
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from payrel.sources.folders import HadoopFileSystem
from payrel.sources.store import compact, open_store, publish_table
from payrel.sources.warehouse import write_payments
from payrel.workspace import (
    collect_small,
    scratch_folder,
    scratch_scope,
    shared_folder,
    run_concurrently,
)
from tests.support import make_star, payment, rows


def test_draft_is_invisible_to_readers_until_published(spark, tmp_path):
    root = str(tmp_path)
    original_df = publish_table(spark.range(1), root, "numbers")
    draft = open_store(spark, root).draft()
    draft.replace("numbers", spark.range(5, 6))
    draft.replace("more", spark.range(7, 8))
    assert list(open_store(spark, root).tables) == ["numbers"]
    assert rows(open_store(spark, root).read("numbers")) == [(0,)]

    draft.publish(reason="test")
    latest = open_store(spark, root)
    assert (latest.number, latest.notes) == (2, {"reason": "test"})
    assert rows(latest.read("numbers").union(latest.read("more"))) == [(5,), (7,)]
    assert rows(original_df) == [(0,)]


def test_conflicting_concurrent_publish_is_rejected(spark, tmp_path):
    base_version = open_store(spark, str(tmp_path))
    first_draft = base_version.draft()
    second_draft = base_version.draft()
    first_draft.publish(winner="fast")
    with pytest.raises(FileExistsError):
        second_draft.publish(winner="slow")
    assert open_store(spark, str(tmp_path)).notes == {"winner": "fast"}


@pytest.fixture
def appended(spark, tmp_path):
    """Publish partitions 0 to 3, then append to 0, overwrite 1 and truncate 2."""
    draft = open_store(spark, str(tmp_path)).draft()
    draft.append("numbers", spark.range(4).selectExpr("id", "id AS part"), "part")
    draft = draft.publish().draft()
    draft.append(
        "numbers",
        spark.range(10, 12).selectExpr("id", "id % 10 AS part"),
        "part",
        [1, 2],
    )
    return draft.publish()


def test_partitions_support_append_overwrite_and_truncate(appended):
    assert sorted(rows(appended.read("numbers"))) == [(0, 0), (3, 3), (10, 0), (11, 1)]
    assert sorted(rows(appended.read_partitions("numbers", [0, 2]))) == [
        (0, 0),
        (10, 0),
    ]


def test_superseded_lists_only_unreferenced_draft_folders(appended, tmp_path):
    (tmp_path / "notes").mkdir()
    unreferenced = [
        Path(folder).relative_to(tmp_path).parts for folder in appended.superseded()
    ]
    assert [(draft[:8], partition) for draft, _, partition in unreferenced] == [
        ("draft=v1", "part=1"),
        ("draft=v1", "part=2"),
    ]


def test_compaction_preserves_rows_and_leaves_one_folder_per_partition(appended):
    compacted = compact(appended)
    assert sorted(rows(compacted.read("numbers"))) == sorted(
        rows(appended.read("numbers"))
    )
    assert len(compacted.folders("numbers")) == 3
    assert (
        len(set(compacted.folders("numbers")) & set(appended.folders("numbers"))) == 2
    )


def test_payments_are_partitioned_by_month_and_clustered(spark, tmp_path):
    txns = [
        payment(
            i,
            ["FAILED", "SUCCESS"][i % 2],
            f"2025-0{1 + i % 3}-15 10:00:00",
            bank=i % 5,
        )
        for i in range(300)
    ]
    write_payments(make_star(spark, [payment(999)]).txns, str(tmp_path))
    version = write_payments(make_star(spark, txns).txns, str(tmp_path))
    assert sorted(rows(version.read("txns").drop("month"))) == txns

    january, february, march = map(Path, version.folders("txns"))
    assert february.name == "month=2025-02-01"
    clustering_keys = [
        row
        for file in sorted(february.glob("*.parquet"))
        for row in rows(pq.ParquetFile(file).read(["status", "bank_id", "mode_id"]))
    ]
    assert len(list(groupby(clustering_keys))) == len(set(clustering_keys)) == 10

    # Corrupt the other months to verify partition pruning: reading February must not open them.
    for file in (*january.glob("*.parquet"), *march.glob("*.parquet")):
        file.write_bytes(b"damaged")
    stored = version.read("txns")
    assert stored.where(stored.month == dt.date(2025, 2, 1)).count() == 100


def test_scratch_scope_cleans_up_only_folders_created_inside_it(spark):
    unscoped_folder = scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, lambda name: scratch_folder(spark, name), ["a", "b"]
        )
    fs = HadoopFileSystem(spark, unscoped_folder)
    assert unscoped_folder.startswith(shared_folder(spark))
    assert [fs.exists(folder) for folder in (unscoped_folder, *scoped_folders)] == [
        True,
        False,
        False,
    ]


def test_remove_temporary_does_not_delete_preexisting_folder(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_temporary(str(tmp_path))
    fs.remove_temporary(str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_collect_small_raises_instead_of_truncating_oversized_lookup(spark):
    with pytest.raises(ValueError, match="banks"):
        collect_small(spark.range(100_001), "banks")
