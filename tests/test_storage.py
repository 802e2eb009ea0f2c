"""Tests for table storage, scratch space and catalog publishing."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support.compare import assert_same_rows
from tests.support.rows import list_files, create_df
from wardworks.storage import paths
from wardworks.storage.catalog import publish_lasting_view, publish_table
from wardworks.storage.partitioned import PartitionedTable, Partitioning
from wardworks.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
    scratch_space,
    shared_folder,
)
from wardworks.storage.tables import KeyedTable, Table

SCHEMA = "key string, value int"


def test_labelled_write_is_idempotent(spark, tmp_path):
    path = tmp_path / "odd [name] 100%"
    for label in ("first", "second", "first"):
        Table(spark, path).append(spark.range(3), label)
    assert Table(spark, path).labels() == ["first", "second"]
    assert Table(spark, path).read().count() == 6
    with pytest.raises(ValueError, match="label"):
        Table(spark, path).append(spark.range(3), "../elsewhere")


def test_failed_write_is_invisible_to_readers_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert table.read_if_exists() is None
    table.append(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), "retried"
        )
    # Simulate the uncommitted output left by a killed application.
    uncommitted_dir = tmp_path / "000007-full-retried"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert table.read().count() == 3

    table.replace(spark.range(5), "retried")
    assert table.read().count() == 5
    assert str(uncommitted_dir) in table.superseded_folders()


def test_table_can_be_replaced_from_itself_without_deleting_files(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(4))
    original_df = table.read()
    original_files = list_files(tmp_path)
    table.replace(original_df.filter("id > 1"))
    assert (original_df.count(), table.read().count()) == (4, 2)
    assert original_files < list_files(tmp_path)


def test_upserts_replace_all_rows_per_key_write_only_deltas_and_survive_compaction(
    spark, tmp_path
):
    table, expected = KeyedTable(spark, tmp_path, ["key"], max_parts=4), []
    batches = [
        [("a", 1), ("b", 1), ("b", 2), (None, 1)],
        [("b", 3), (None, 2)],
        [],
        [("b", 4), ("b", 5)],
        [("c", 1)],
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(create_df(spark, batch, SCHEMA), str(batch_id))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_same_rows(table.read(), expected)
        assert table.read_labelled(str(batch_id)).count() == len(batch)
    assert len(table.folders()) == 1
    assert len(table.superseded_folders()) == len(batches)


def test_small_upserts_rewrite_only_affected_partitions_without_duplicating_moved_keys(
    spark, tmp_path
):
    path = tmp_path / "it's [odd] 100%"

    def open_table():
        return PartitionedTable(
            spark, path, ["key"], Partitioning("year", col("value"))
        )

    open_table().upsert(
        create_df(spark, [("idle", 2019), ("moves", 2020), ("undated", None)], SCHEMA)
    )
    for n in range(20):
        open_table().upsert(
            create_df(
                spark, [("moves", 2021 + n % 2), (f"new {n}", 2022)], SCHEMA
            ).coalesce(1)
        )
    first_compaction, second_compaction = sorted(path.glob("*-fold"))
    assert {folder.name for folder in second_compaction.glob("year=*")} == {
        "year=2020",
        "year=2021",
        "year=2022",
    }
    assert (
        open_table().folders()[:2] == [str(first_compaction), str(second_compaction)]
        and len(open_table().folders()) == 2 + 4
    )

    expected = [
        ("idle", 2019),
        ("moves", 2022),
        ("undated", 0),
        *((f"new {n}", 2022) for n in range(20)),
    ]
    publish_lasting_view(open_table(), lambda df: df.select("key", "year"), "by_year")
    assert_same_rows(open_table().read().drop("value"), expected)
    assert_same_rows(spark.newSession().table("by_year"), expected)


def test_restate_deletes_keys_even_if_table_becomes_empty(spark, tmp_path):
    table = PartitionedTable(
        spark, tmp_path, ["key"], Partitioning("year", col("value"))
    )
    for rows in ([("a", 2019), ("b", 2020)], [("c", 2021)]):
        table.upsert(create_df(spark, rows, SCHEMA))
    table.restate(
        create_df(spark, [("a", 0), ("c", 0)], SCHEMA),
        create_df(spark, [("c", 2020)], SCHEMA),
    )
    assert_same_rows(table.read().drop("year"), [("b", 2020), ("c", 2020)])
    table.restate(table.read(), create_df(spark, [], SCHEMA))
    assert (
        PartitionedTable(spark, tmp_path, ["key"], table.partitioning).read().isEmpty()
    )


def test_republishing_replaces_existing_table(spark, tmp_path):
    publish_table(spark.range(3), "reports.numbers", tmp_path)
    publish_table(create_df(spark, [("a", 1)], SCHEMA), "reports.numbers", tmp_path)
    assert_same_rows(spark.sql("SELECT key, value FROM reports.numbers"), [("a", 1)])


def test_publishing_never_drops_a_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        publish_table(spark.range(1), "precious", tmp_path)
    assert spark.table("precious").count() == 3


def test_scratch_dirs_are_unique_and_created_under_shared_folder(spark):
    first_dir, second_dir = (Path(create_scratch_dir(spark, "trial")) for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.parent == second_dir.parent == Path(shared_folder(spark))


def test_scratch_space_deletes_only_its_own_directory_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with scratch_space(spark, "trial") as scratch_dir:
        assert materialize(retained_df, scratch_dir).count() == 3
    assert not paths.exists(spark, scratch_dir)
    assert retained_df.count() == 3


def test_shared_folder_uses_configured_path_or_defaults_under_warehouse_dir(
    spark, tmp_path
):
    def create_fake_session(conf):
        context = SimpleNamespace(
            getCheckpointDir=lambda: None, setCheckpointDir=lambda folder: None
        )
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert (
        shared_folder(create_fake_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    assert (
        Path(
            shared_folder(
                create_fake_session({"spark.sql.warehouse.dir": str(tmp_path)})
            )
        ).parent
        == tmp_path
    )
