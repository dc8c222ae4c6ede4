"""Tests for table storage and scratch space in the shared folder."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import collect_sorted_rows, table
from tests.comparing import physical_plan
from tillroll.filesystem import Folder
from tillroll.sources.stores import KeyedTable, PartitionedTable, append_batch
from tillroll.workspace import ScratchSpace, scratch_path, get_shared_folder

COLUMNS = "name string, units bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, COLUMNS, values)


@pytest.fixture
def parted(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path), StructType.fromDDL(COLUMNS))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(COLUMNS),
        ["name"],
        alive="units != 0",
        fold_after=3,
    )


def test_replace_overwrites_or_clears_only_selected_partitions(parted, rows):
    assert collect_sorted_rows(parted.read()) == []
    parted.replace(rows(("a", 1), ("b:c", 2), ("d", 3)), F.col("name"))
    first_version = parted.version()
    parted.replace(rows(("a", 10)), F.col("name"), only={"a", "b:c"})

    assert collect_sorted_rows(parted.read()) == [("a", 10), ("d", 3)]
    assert parted.version().parts["d"] == first_version.parts["d"]
    assert collect_sorted_rows(parted.read(["b:c"], first_version)) == [("b:c", 2)]
    assert parted.unused_folders() == [
        f"{parted.path}/{first_version.parts[name]}" for name in ("a", "b:c")
    ]


def test_failed_write_leaves_table_unchanged(parted, rows):
    parted.replace(rows(("a", 1)), F.col("name"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        parted.replace(
            rows(("a", 5), ("b", 0)).withColumn("units", F.expr("10 div units")),
            F.col("name"),
        )
    with pytest.raises(ValueError, match="were to stay"):
        parted.replace(rows(("a", 5)), F.col("name"), only={"b"})
    assert collect_sorted_rows(parted.read()) == [("a", 1)]


def test_replace_rejects_stale_base_version(parted, rows):
    stale_version = parted.version()
    parted.replace(rows(("a", 1)), F.col("name"))
    with pytest.raises(FileExistsError):
        parted.replace(rows(("a", 2)), F.col("name"), base=stale_version)


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(keyed, rows):
    batches = [
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, 3), ("b", 0)],
        [("c", 4)],
        [("b", 5), ("a", 0)],
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        keyed.upsert(rows(*batch), batch_id)
        expected |= dict(batch)
        assert dict(collect_sorted_rows(keyed.read())) == {
            name: units for name, units in expected.items() if units
        }
    assert len(keyed.version().parts) == 2


def test_small_deltas_are_compacted_without_rewriting_large_base(keyed, rows):
    keyed.upsert(rows(*((name, 1) for name in "abcdef")), 0)
    base_partition = keyed.version().parts["0"]
    for batch_id, change in enumerate([("a", 0), ("b", 2), ("b", 3)], start=1):
        keyed.upsert(rows(change), batch_id)
    assert (
        list(keyed.version().parts) == ["0", "3"]
        and keyed.version().parts["0"] == base_partition
    )
    assert collect_sorted_rows(keyed.read()) == [
        ("b", 3),
        *((name, 1) for name in "cdef"),
    ]
    assert len(keyed.unused_folders()) == 3


def test_add_is_idempotent_per_batch_id(keyed, rows):
    keyed.add(rows(("a", 1), (None, 1)), 0)
    for _ in range(2):
        keyed.add(rows((None, 2), ("b", 2)), 1)
    assert collect_sorted_rows(keyed.read()) == [(None, 3), ("a", 1), ("b", 2)]


def test_upsert_rejects_stale_batch_id_after_checkpoint_loss(keyed, rows):
    keyed.upsert(rows(("a", 1)), 5)
    with pytest.raises(ValueError, match="ahead of the checkpoint"):
        keyed.upsert(rows(("a", 1)), 0)


def test_append_batch_is_idempotent_per_batch_id(spark, rows, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch(rows(("a", batch_id)), str(tmp_path), batch_id)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("batch_id")) == [
        ("a", 0),
        ("a", 1),
    ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    paths = {scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_shared_folder(spark)) for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_lookup_filters_each_scan_with_broadcast_join_before_shuffle(
    spread_out, tmp_path
):
    keyed_table = KeyedTable(
        spread_out, str(tmp_path), StructType.fromDDL(COLUMNS), ["name"]
    )
    for batch_id in range(2):
        keyed_table.upsert(
            table(spread_out, COLUMNS, [(name, batch_id) for name in "abc"[batch_id:]]),
            batch_id,
        )
    result_df = keyed_table.lookup(table(spread_out, COLUMNS, [("a", 0), ("b", 0)]))
    *plan_segments, _ = physical_plan(result_df).split("FileScan")
    assert {
        re.findall("Exchange hash|BroadcastHashJoin", text)[-1]
        for text in plan_segments
    } == {"BroadcastHashJoin"}
    assert collect_sorted_rows(result_df) == [("a", 0), ("b", 1)]


def test_scratch_tables_are_deleted_on_replace_or_exit_unless_kept(spark):
    with ScratchSpace() as scratch:
        first_df, other_df = (
            scratch.store(spark.range(3), "numbers") for _ in range(2)
        )
        first_file, other_file = (
            Folder(spark, df.inputFiles()[0]) for df in (first_df, other_df)
        )
        retained_df = scratch.keep(
            scratch.replace(first_df, first_df.filter("id > 0"), "numbers")
        )
        assert other_file.exists() and not first_file.exists()
    assert retained_df.count() == 2 and not other_file.exists()
