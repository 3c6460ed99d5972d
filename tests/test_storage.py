"""Test table publishing, batched tables, daily shards and serial IDs."""

import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth
from pyspark.sql.types import StructType

from tallybook import storage
from tallybook.analytics.eventlog import shard_summary
from tallybook.functions.columns import ascending
from tallybook.sources import batched, serial, shards
from tallybook.sources.batched import BatchedTable, list_batches, upsert_by_keys
from tallybook.sources.events import DayRange
from tallybook.sources.schemas import SchemaMismatchError, require_schema
from tests.odd_tables import event
from tests.support import assert_rows_equal, inject_failure


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = storage.create_scratch_folder(spark, "trial")
    assert folder.startswith(
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder != storage.create_scratch_folder(spark, "trial")


def test_shuffle_files_are_removed_after_materialization(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_setting = spark.conf.get(storage.SHUFFLE_CLEANUP_KEY)
    with storage.releasing_shuffles(spark):
        materialized = storage.materialize(
            spark.range(1_000).repartition(3, "id"), "trial"
        )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert (
        materialized.count() == 1_000
        and spark.conf.get(storage.SHUFFLE_CLEANUP_KEY) == initial_setting
    )


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "a.setting.that.is.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        spark.sparkContext, "setCheckpointDir", Mock(side_effect=AssertionError)
    )
    assert storage.create_scratch_folder(spark, "trial").startswith(
        spark.conf.get(storage.WAREHOUSE_DIR_KEY)
    )


def test_scratch_space_removes_its_own_tables_only(spark):
    with storage.scratch_space(spark, "trial") as write_scratch:
        scratch_df = write_scratch(spark.range(3, numPartitions=1))
        [scratch_file], result = scratch_df.inputFiles(), storage.materialize(
            scratch_df, "trial"
        )
    assert not storage.exists(spark, scratch_file) and result.count() == 3


def test_failed_publish_leaves_no_partial_output(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="stopped on purpose"):
        storage.publish(inject_failure(spark.range(10)), path)
    assert not Path(path).exists()
    assert storage.publish(spark.range(10), path).count() == 10


def test_publish_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        storage.publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_require_schema_reports_all_mismatches(spark):
    actual_schema = StructType.fromDDL("a int, b array<struct<c: int>>, extra int")
    require_schema(actual_schema, "b array<struct<c: int>>")
    with pytest.raises(
        SchemaMismatchError, match="a is int, not bigint; b.d is missing"
    ):
        require_schema(actual_schema, "a bigint, b array<struct<c: int, d: int>>")


class TestBatchedTable:
    SCHEMA = "k string, v bigint"

    @pytest.fixture
    def stored(self, spark, tmp_path):
        return BatchedTable(
            spark,
            str(tmp_path / "a table"),
            StructType.fromDDL(self.SCHEMA),
            upsert_by_keys("k"),
        )

    @pytest.fixture
    def summed(self, stored):
        return replace(
            stored, fold=lambda df: df.groupBy("k").agg(F.sum("v").alias("v"))
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *records: spark.createDataFrame(records, self.SCHEMA).coalesce(1)

    def test_upsert_replaces_all_rows_with_matching_key(self, spark, stored, rows):
        assert_rows_equal(stored.read(), [])
        stored.add(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)), "first")
        stored.add(rows(("a", 5), (None, 6)), "and-second")
        assert_rows_equal(stored.read(), [("a", 5), (None, 6), ("b", 4)])
        assert spark.read.parquet(stored.root).count() == 6

    def test_reads_from_latest_snapshot_and_retains_batch_names(self, summed, rows):
        for name in "abcde":
            summed.add(rows((None, 1), (name, 1)), name)
            if name in "bd":
                summed.compact()
                summed.compact()
        assert_rows_equal(summed.read(), [(None, 5), *((name, 1) for name in "abcde")])
        assert len({Path(file).parent for file in summed.read().inputFiles()}) == 2
        assert summed.holds("a") and not summed.holds("f")

    def test_micro_batch_write_is_idempotent_without_listing_batches(
        self, summed, rows, monkeypatch
    ):
        with monkeypatch.context() as patch:
            patch.setattr(batched, "list_folder", Mock(side_effect=AssertionError))
            assert [
                summed.put(rows(("a", batch_id)), batch_id) for batch_id in (9, 10, 10)
            ] == [True, True, False]
        assert_rows_equal(summed.read(), [("a", 19)])
        assert_rows_equal(replace(summed, fold=upsert_by_keys("k")).read(), [("a", 10)])

    def test_ignores_uncommitted_rows_from_interrupted_write(
        self, summed, rows, monkeypatch
    ):
        summed.add(rows(("a", 1)), "first")
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(
                batched, "list_batches", Mock(side_effect=[[], [], KeyboardInterrupt])
            )
            summed.add(rows(("a", 2)), "second")
        assert_rows_equal(summed.read(), [("a", 1)])
        assert not summed.holds("second")
        summed.add(rows(("a", 2)), "second")
        assert_rows_equal(summed.read(), [("a", 3)])

    def test_concurrent_write_conflict_aborts_commit(
        self, spark, stored, rows, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="another writer"
        ):
            patch.setattr(
                batched,
                "list_batches",
                Mock(side_effect=[[], [], ["000000000001-rival"]]),
            )
            stored.add(rows(("a", 1)), "slow")
        assert list_batches(spark, stored.root) == []

    @pytest.mark.parametrize("name", ["", "../up", "a b"])
    def test_rejects_unsafe_batch_names(self, stored, rows, name):
        with pytest.raises(ValueError, match="name"):
            stored.add(rows(("a", 1)), name)


class TestShards:
    def test_rows_are_stored_unchanged(self, spark, table, odd_tables, tmp_path):
        events = table("web_events", odd_tables["web_events"][:150])
        root = str(tmp_path)
        shards.load_shards(events, root, "all")
        stored = (
            shards.read_shards(spark, root)
            .union(shards.read_quarantine(spark, root))
            .drop(shards.SHARD_DATE_COLUMN)
        )
        assert_rows_equal(stored, events)

    def test_reload_overwrites_only_dates_in_batch(self, spark, table, tmp_path):
        root = str(tmp_path)
        first_batch = [
            event(user, "x", f"2021-01-0{day}")
            for user, day in [("a", 1), ("b", 2), ("c", 2), ("d", 3)]
        ]
        first_batch.append(event("undated", "x", "2021-01-01", event_date="20210132"))
        for _ in range(2):
            shards.load_shards(table("web_events", first_batch), root, "first")
        second_batch = [
            event("e", "x", "2021-01-02"),
            event("also undated", "x", "2021-01-02", event_date=None),
        ]
        shards.load_shards(
            table("web_events", second_batch), root, "second", daily_files=True
        )

        def get_user_ids(df):
            return sorted(row.user_pseudo_id for row in df.collect())

        assert get_user_ids(shards.read_shards(spark, root)) == ["a", "d", "e"]
        assert get_user_ids(shards.read_quarantine(spark, root)) == [
            "also undated",
            "undated",
        ]
        in_range = shards.read_shards(
            spark, root, DayRange(date(2021, 1, 2), date(2021, 1, 3))
        )
        assert get_user_ids(in_range) == ["d", "e"] and len(in_range.inputFiles()) == 2
        assert (
            get_user_ids(
                shards.read_shards(
                    spark, root, DayRange(date(2022, 1, 1), date(2022, 1, 1))
                )
            )
            == []
        )

    @pytest.mark.parametrize("delivery", ["history", "another-name"])
    def test_partial_and_full_reloads_are_idempotent(
        self, spark, table, tmp_path, delivery
    ):
        undated = [
            event(user, "x", "2021-01-01", event_date=day)
            for user, day in [("a", ""), ("a", ""), (None, None)]
        ]
        events = table(
            "web_events",
            [event("a", "x", "2021-01-01"), event("b", "x", "2021-01-02"), *undated],
        )
        root = str(tmp_path)

        def read_summary():
            return shard_summary(
                shards.read_shards(spark, root).union(
                    shards.read_quarantine(spark, root)
                )
            )

        shards.load_shards(events, root, "history")
        for reload_df in (
            events.filter("event_date = '20210102'"),
            events,
            table("web_events", undated[:1]),
        ):
            shards.load_shards(reload_df, root, delivery)
            assert_rows_equal(
                read_summary().select(dayofmonth("shard_date"), "row_count"),
                [(None, 3), (1, 1), (2, 1)],
            )


class TestSerialTables:
    def test_append_continues_id_sequence_and_preserves_existing_rows(
        self, spark, tmp_path
    ):
        serial.create_table(spark, "serial_trial", "id bigint, v string", str(tmp_path))
        for batch in (["b", None, "b", "a"], [], ["a"]):
            df = spark.createDataFrame([(value,) for value in batch], "v string")
            serial.append_with_serial(df, "serial_trial", "id", ascending("v"))
        assert_rows_equal(
            spark.table("serial_trial"),
            [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, "a")],
        )
        serial.drop_table(spark, "serial_trial")
        serial.drop_table(spark, "serial_trial")
        assert not spark.catalog.tableExists("serial_trial") and list(
            tmp_path.glob("*.parquet")
        )

    def test_drop_table_rejects_managed_table(self, spark):
        spark.range(1).write.saveAsTable("managed_trial")
        with pytest.raises(ValueError, match="external"):
            serial.drop_table(spark, "managed_trial")
        assert spark.table("managed_trial").count() == 1
