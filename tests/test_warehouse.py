"""Tests for overwriting, merging and reopening warehouse tables."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerloom import Warehouse, tables
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.upsert import upsert_rows
from ledgerloom.plans import queries
from ledgerloom.sources import filesystem
from ledgerloom.sources.database import Database
from ledgerloom.tables import ACCOUNTS, BALANCES, CURRENCIES
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import make_dataframe, read_table, to_typed_rows

DAYS = [date(2018, 1, day) for day in (1, 2, 3)]


def balances(spark, amounts):
    return make_dataframe(
        spark, BALANCES, [(day, 1, amount, amount) for day, amount in amounts.items()]
    )


def test_replace_days_clears_days_without_new_rows_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.overwrite(BALANCES, balances(spark, dict.fromkeys(DAYS, 1)))
    warehouse.replace_days(BALANCES, balances(spark, {DAYS[1]: 2}), DAYS[:2])

    expected_df = balances(spark, {DAYS[1]: 2, DAYS[2]: 1})
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix + "again_")
    for instance in (warehouse, reopened_warehouse):
        assert_same_rows(instance.read(BALANCES), expected_df)
        assert instance.days(BALANCES) == DAYS[1:]

    warehouse.replace_days(BALANCES, balances(spark, {}), DAYS)
    assert warehouse.read(BALANCES).isEmpty()


def test_warehouse_rejects_prefix_used_by_another_root(spark, warehouse, tmp_path):
    original, reopened, conflicting = (
        Warehouse(spark, str(tmp_path / name), warehouse.prefix)
        for name in ("a b", "a b", "c")
    )
    original.overwrite(BALANCES, balances(spark, {DAYS[0]: 1}))
    with pytest.raises(ValueError, match="its own prefix"):
        conflicting.overwrite(BALANCES, balances(spark, {}))
    assert reopened.days(BALANCES) == DAYS[:1]


def test_failed_replace_days_preserves_existing_partitions(spark, warehouse):
    original_df = balances(spark, dict.fromkeys(DAYS, 1))
    warehouse.overwrite(BALANCES, original_df)
    failing_df = warehouse.read(BALANCES).withColumn(
        "balance_out", F.raise_error("task lost")
    )
    with pytest.raises(Exception, match="task lost"):
        warehouse.replace_days(BALANCES, failing_df, DAYS)
    assert_same_rows(warehouse.read(BALANCES), original_df)


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.overwrite(BALANCES, balances(spark, dict.fromkeys(DAYS, 1)))
    files_before = set(warehouse.read(BALANCES).inputFiles())
    warehouse.merge(
        BALANCES, balances(spark, {DAYS[0]: 5}), partial(upsert_rows, key=BALANCES.key)
    )
    (replaced_file,) = files_before - set(warehouse.read(BALANCES).inputFiles())
    assert "on_date=2018-01-01" in replaced_file


def test_merge_failure_during_overwrite_causes_no_data_loss(
    spark, warehouse, monkeypatch
):
    rows = [(key, "2018-01-01", None, None, None) for key in (1, 2)]
    warehouse.overwrite(CURRENCIES, make_dataframe(spark, CURRENCIES, rows[:1]))
    original_insert = Warehouse._insert

    def insert_with_task_failure(self, table, df, overwrite):
        original_insert(
            self, table, df.filter(F.raise_error("cluster lost").isNull()), overwrite
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="cluster lost"):
        patch.setattr(Warehouse, "_insert", insert_with_task_failure)
        updates_df = make_dataframe(spark, CURRENCIES, rows[1:])
        warehouse.merge(
            CURRENCIES, updates_df, partial(upsert_rows, key=CURRENCIES.key)
        )
    assert_same_rows(warehouse.read(CURRENCIES), to_typed_rows(CURRENCIES, rows))
    assert not filesystem.list_matching_paths(
        spark, warehouse.root, f"{CURRENCIES.folder}/part-*"
    )

    warehouse.merge(CURRENCIES, updates_df, partial(upsert_rows, key=CURRENCIES.key))
    assert_same_rows(
        spark.table(warehouse.identifier(CURRENCIES)), to_typed_rows(CURRENCIES, rows)
    )


def test_create_layers_is_idempotent(spark, awkward_dir):
    sources = {table: table for table in tables.DETAIL_TABLES} | {
        tables.LOG: tables.LOG_HISTORY
    }
    row_counts = {
        table: len(read_table(awkward_dir, source)) for table, source in sources.items()
    }
    column_counts = [5, 4, 7, 5, 5, 28, 6, 4, 17, 17, 7]
    expected = [
        (t.full_name, n, row_counts.get(t, 0))
        for t, n in zip(tables.CORE_TABLES, column_counts)
    ]
    assert_same_rows(queries.create_layers(spark, awkward_dir), expected)


def test_staged_frame_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with StagedFrame(spark.range(5), total=F.sum("id")) as staged:
        staged_file = staged.rows.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in staged_file
        assert (staged.count, staged.metrics) == (5, {"total": 10})
    assert not filesystem.exists(spark, staged_file)


def test_only_temporary_folders_from_current_run_can_be_removed(spark, tmp_path):
    with pytest.raises(ValueError, match="not a temporary folder"):
        filesystem.remove_temporary_folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_database_round_trip_is_lossless_and_idempotent(spark, awkward_dir):
    database = Database.embedded(spark)
    as_of_filter = "DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date"
    _, expected = run_sql(awkward_dir, f"FROM md_account_d WHERE {as_of_filter}")
    for _ in range(2):
        actual_df = queries.database_round_trip(spark, awkward_dir, database=database)
        assert actual_df.dtypes == [
            (f.name, f.type.simpleString()) for f in ACCOUNTS.fields
        ]
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("scheme", ["file:", "file://"])
def test_embedded_database_accepts_file_uri(spark, tmp_path, monkeypatch, scheme):
    staging_uri = f"{scheme}{tmp_path}"
    monkeypatch.setattr(
        "ledgerloom.operators.staging._shared_folder", lambda _: staging_uri
    )
    database = Database.embedded(spark)
    database.execute("CREATE TABLE numbers (n INT)", "INSERT INTO numbers VALUES (7)")
    assert_same_rows(database.read("numbers"), [(7,)])
    assert list(tmp_path.glob("*/data"))
