"""Tests for warehouse publishing, table maintenance and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from saldomart.jobs import upkeep
from saldomart.storage import scratch
from saldomart.storage.warehouse import ConcurrentPublishError, Warehouse
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def make_range_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "int(id div 10) as tens")


def test_draft_is_not_visible_until_published(spark, warehouse):
    warehouse.replace("one", spark.range(1))
    draft = warehouse.draft()
    draft.replace("one", spark.range(2))
    draft.replace("two", spark.range(3))
    previous_release = warehouse.current()
    assert draft.read("one").count() == 2
    with pytest.raises(LookupError, match="two"):
        previous_release.read("two")

    draft.publish()
    assert [warehouse.current().read(name).count() for name in ("one", "two")] == [2, 3]
    assert previous_release.read("one").count() == 1


def test_concurrent_publish_rejects_second_draft(spark, warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.marks["by"], second.marks["by"] = "first", "second"
    first.publish()
    with pytest.raises(ConcurrentPublishError):
        second.publish()
    assert warehouse.current().marks == {"by": "first"}


def test_replaced_partitions_are_dropped_even_without_new_rows(spark, warehouse):
    warehouse.replace("numbers", make_range_df(spark, 0, 30), "tens")
    draft = warehouse.draft()
    draft.append("numbers", make_range_df(spark, 9, 11), "tens", replacing={1, 2})
    expected = [(n, n // 10) for n in [*range(10), 9, 10]]
    assert_same_rows(draft.publish().read("numbers"), expected)


def test_empty_table_preserves_schema(spark, warehouse):
    stored_df = warehouse.replace("numbers", make_range_df(spark, 0, 0), "tens")
    assert (stored_df.dtypes, stored_df.count()) == (
        [("id", "bigint"), ("tens", "int")],
        0,
    )


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, warehouse):
    for start in (0, 5):
        draft = warehouse.draft()
        draft.append("numbers", make_range_df(spark, start, start + 5), "tens")
        draft.marks["numbers"] = start
        draft.publish()
    old_folders = {str(folder) for folder in Path(warehouse.root, "numbers").iterdir()}

    compacted_df = upkeep.compact(warehouse, ["numbers"]).read("numbers")
    assert_same_rows(compacted_df, make_range_df(spark, 0, 10))
    assert len(compacted_df.inputFiles()) == 1
    assert warehouse.current().marks == {"numbers": 5}

    warehouse.draft().replace("numbers", make_range_df(spark, 0, 1))
    assert set(upkeep.unused_folders(warehouse, keep_releases=1)) == old_folders
    assert upkeep.unused_folders(warehouse, keep_releases=2) == []


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
