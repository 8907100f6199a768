from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import DateType, IntegerType, LongType

from starloom.session import MAX_FILE_WRITERS_KEY, enable_concurrent_writers
from starloom.storage import audit
from starloom.storage.folders import Folder
from starloom.storage.scratch import Scratch, get_checkpoint_dir
from starloom.storage.table import Table, required
from starloom.storage.warehouse import (
    COMPACTION_THRESHOLD,
    Warehouse,
    strip_login_domain,
)
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows

TODAY = day("2020-02-06")
NUMBERS_TABLE = Table("numbers", (required("id", LongType()),))
ROW_COUNT_COLUMNS = ("row_insert_count", "row_update_count", "row_delete_count")


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    with seeded_warehouse.batch(NUMBERS_TABLE, day("2020-01-01")) as batch:
        batch.refresh(spark.range(2))
    return seeded_warehouse


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_batch_is_marked_running_and_invisible_until_commit(spark, warehouse):
    with warehouse.batch(NUMBERS_TABLE, TODAY) as batch:
        batch.refresh(spark.range(55))
        assert collect_sorted_rows(
            warehouse.audit.history(1),
            "batch_sk",
            "status_code",
            "end_dt",
            *ROW_COUNT_COLUMNS,
        ) == [(1, "R", None, None, None, None)]
        assert reopen_warehouse(warehouse).read(NUMBERS_TABLE).count() == 2
    assert reopen_warehouse(warehouse).read(NUMBERS_TABLE).count() == 55
    assert collect_sorted_rows(
        warehouse.audit.table(),
        "batch_sk",
        "batch_desc",
        "status_code",
        *ROW_COUNT_COLUMNS,
    ) == [
        (-1, "DEFAULT BATCH", "S", 0, 0, 0),
        (0, "LOAD: NUMBERS", "S", 2, 0, 0),
        (1, "LOAD: NUMBERS", "S", 55, 0, 2),
    ]
    batch_times = collect_sorted_rows(warehouse.audit.table(), "start_dt", "end_dt")
    assert batch_times[0] == (
        parse_timestamp("1900-01-01"),
        parse_timestamp("1900-01-01"),
    )
    assert all(start <= end for start, end in batch_times)


def test_failed_batch_is_audited_with_phase_and_leaves_table_unchanged(
    spark, warehouse
):
    with pytest.raises(ValueError), warehouse.batch(NUMBERS_TABLE, TODAY):
        raise ValueError("x" * 900)
    with pytest.raises(Exception, match="broken row"), warehouse.batch(
        NUMBERS_TABLE, TODAY
    ) as batch:
        batch.refresh(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken row'), id) AS id")
        )

    failures = collect_sorted_rows(
        warehouse.audit.table().filter("status_code = 'F'"),
        "batch_sk",
        "message",
        *ROW_COUNT_COLUMNS,
    )
    assert failures[0] == (1, ("STAGE: " + "x" * 900)[:500], 0, 0, 0)
    assert failures[1][1].startswith("LOAD: ")
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(NUMBERS_TABLE)) == [
        (0,),
        (1,),
    ]
    assert not reopen_warehouse(warehouse).has_loaded(NUMBERS_TABLE, TODAY)


def test_next_load_marks_interrupted_batch_failed_and_does_not_reuse_its_key(
    spark, warehouse
):
    with pytest.raises(KeyboardInterrupt), warehouse.batch(
        NUMBERS_TABLE, TODAY
    ) as batch:
        batch.refresh(spark.range(7))
        raise KeyboardInterrupt
    reopened_warehouse = reopen_warehouse(warehouse)
    assert reopened_warehouse.read(NUMBERS_TABLE).count() == 2
    assert collect_sorted_rows(
        reopened_warehouse.audit.history(1), "batch_sk", "status_code"
    ) == [(1, "R")]
    with reopened_warehouse.batch(NUMBERS_TABLE, TODAY) as batch:
        batch.refresh(spark.range(0))
    assert reopened_warehouse.read(NUMBERS_TABLE).count() == 0
    assert collect_sorted_rows(
        reopened_warehouse.audit.history(2), "batch_sk", "status_code"
    ) == [(1, "F"), (2, "S")]


def test_concurrent_writer_is_rejected(warehouse):
    second_writer = reopen_warehouse(warehouse)
    with warehouse.batch(NUMBERS_TABLE, TODAY), pytest.raises(
        FileExistsError
    ), second_writer.batch(NUMBERS_TABLE, TODAY):
        pass


def test_stale_writer_cannot_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.batch(
        NUMBERS_TABLE, TODAY
    ) as stale_batch:
        stale_batch.refresh(spark.range(7))
        with reopen_warehouse(warehouse).batch(NUMBERS_TABLE, TODAY) as new_batch:
            new_batch.refresh(spark.range(3))
    assert reopen_warehouse(warehouse).read(NUMBERS_TABLE).count() == 3


def test_folders_become_obsolete_outside_rollback_window(spark, warehouse):
    for row_count in (3, 4, 5):
        with warehouse.batch(NUMBERS_TABLE, TODAY) as batch:
            batch.refresh(spark.range(row_count))
    warehouse.undo(NUMBERS_TABLE)
    assert warehouse.obsolete_folders(undoable=2) == ["numbers/batch_sk=3"]
    assert warehouse.obsolete_folders(undoable=1) == [
        "numbers/batch_sk=0",
        "numbers/batch_sk=3",
    ]
    assert "numbers/batch_sk=2" not in warehouse.obsolete_folders(undoable=0)


def test_supports_time_travel_and_rollback(spark, warehouse):
    with warehouse.batch(NUMBERS_TABLE, TODAY) as batch:
        batch.refresh(spark.range(5))
    assert warehouse.read(NUMBERS_TABLE, as_of=day("2020-02-05")).count() == 2
    assert warehouse.read(NUMBERS_TABLE, as_of=day("2019-12-31")).count() == 0

    assert warehouse.undo(NUMBERS_TABLE) == 1
    assert reopen_warehouse(warehouse).read(NUMBERS_TABLE).count() == 2
    assert not warehouse.has_loaded(NUMBERS_TABLE, TODAY)
    latest_batches = collect_sorted_rows(
        warehouse.audit.history(2), "batch_desc", "undoes"
    )
    assert latest_batches == [("LOAD: NUMBERS", None), ("UNDO: NUMBERS", 1)]
    assert warehouse.undo(NUMBERS_TABLE) == 0
    with pytest.raises(LookupError):
        warehouse.undo(NUMBERS_TABLE)


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    table = Table(
        "monthly",
        (required("id", LongType()), required("month", DateType())),
        partition_by="month",
    )
    may = day("2019-05-01")
    june = day("2019-06-01")
    july = day("2019-07-01")
    with warehouse.batch(table, TODAY) as batch:
        batch.refresh(
            make_df(spark, "id int, month date", [(1, may), (2, june), (3, july)])
        )
    with warehouse.batch(table, TODAY) as batch:
        incoming_df = make_df(spark, "id int, month date", [(4, june), (5, may)])
        assert batch.replace_partitions(table, incoming_df, [june, july]) == 1
    assert collect_sorted_rows(
        reopen_warehouse(warehouse).read_with_batch(table), "id", "month", "batch_sk"
    ) == [(1, may, 1), (4, june, 2)]


def test_upserts_supersede_older_rows_and_are_compacted(spark, warehouse):
    table = Table(
        "latest",
        (required("id", LongType()), required("value", IntegerType())),
        upsert_on=("id",),
    )
    last_value = COMPACTION_THRESHOLD + 1
    for value in range(last_value + 1):
        with warehouse.batch(table, TODAY) as batch:
            batch.upsert(
                table,
                make_df(spark, "id int, value int", [(-1, value), (value, value)]),
            )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (-1, last_value),
        *((value, value) for value in range(last_value + 1)),
    ]
    assert len(warehouse.folders(table)) == 2


@pytest.mark.parametrize("options", [{"upsert_on": ("id",)}, {"compacted": True}])
def test_compaction_merges_small_batches_without_rewriting_large_base(
    spark, warehouse, options
):
    table = Table("growing", (required("id", LongType()),), **options)
    for batch_df in (
        spark.range(10, 300_000),
        *(spark.range(value, value + 1) for value in range(10)),
    ):
        with warehouse.batch(table, TODAY) as batch:
            assert batch.append(table, batch_df.coalesce(1)) in (1, 299_990)
    assert warehouse.folders(table) == [
        "growing/batch_sk=1",
        "growing/batch_sk=10",
        "growing/batch_sk=11",
    ]
    assert collect_sorted_rows(
        warehouse.read(table).agg(count("id"), count_distinct("id"))
    ) == [(300_000, 300_000)]


def test_open_reads_audit_summary_instead_of_every_micro_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(audit, "BATCHES_PER_SUMMARY", 10)
    for batch_id in range(42):
        with warehouse.batch(
            NUMBERS_TABLE, TODAY, f"{audit.MICRO_BATCH} {batch_id}"
        ) as batch:
            if batch_id in (3, 15, 38):
                (batch.replace if batch_id == 15 else batch.append)(
                    NUMBERS_TABLE, spark.range(batch_id, batch_id + 1)
                )

    files_read, original_read = [], Folder.read
    monkeypatch.setattr(
        Folder,
        "read",
        lambda folder, name: files_read.append(name) or original_read(folder, name),
    )
    reopened_warehouse = reopen_warehouse(warehouse)
    assert len(files_read) < 10 and len(reopened_warehouse.audit.in_force()) < 10
    assert collect_sorted_rows(reopened_warehouse.read(NUMBERS_TABLE)) == [
        (15,),
        (38,),
    ] and reopened_warehouse.has_loaded(NUMBERS_TABLE, f"{audit.MICRO_BATCH} 41")
    assert reopened_warehouse.obsolete_folders(undoable=3) == [
        "numbers/batch_sk=0",
        "numbers/batch_sk=4",
    ]
    assert reopened_warehouse.audit.table().count() == 1 + 1 + 42


def test_quarantining_rows_keeps_batch_in_stage_phase(spark, warehouse):
    with pytest.raises(ValueError), warehouse.batch(NUMBERS_TABLE, TODAY) as batch:
        batch.quarantine(spark.range(1).withColumn("reject_reason", lit("odd")))
        raise ValueError("while staging")
    assert collect_sorted_rows(warehouse.audit.history(1), "phase", "message") == [
        ("STAGE", "STAGE: while staging")
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        saved_df, metrics = scratch.save(spark.range(4), total=F.sum("id"))
        file_path = Path(saved_df.inputFiles()[0].removeprefix("file://"))
        assert metrics == {"row_count": 4, "total": 6}
        assert file_path.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
        assert file_path.exists()
    assert not file_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


# These logins are synthetic test values.
@pytest.mark.parametrize("login", ["loader", "EXAMPLE\\loader", "loader@EXAMPLE.ORG"])
def test_strips_domain_from_login(login):
    assert strip_login_domain(login) == "loader"


def test_partitioned_write_enables_concurrent_writers_on_untuned_session(
    spark, conf, warehouse, monkeypatch
):
    conf(MAX_FILE_WRITERS_KEY, "0")
    table = Table(
        "parts",
        (required("id", LongType()), required("part", IntegerType())),
        partition_by="part",
    )
    original_parquet = DataFrameWriter.parquet
    observed_limits = []

    def parquet_spy(*args, **kwargs):
        observed_limits.append(spark.conf.get(MAX_FILE_WRITERS_KEY))
        original_parquet(*args, **kwargs)

    with warehouse.batch(table, TODAY) as batch, monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        batch.refresh(spark.range(3).withColumn("part", col("id") % 2))
    assert observed_limits == ["4"] and spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert collect_sorted_rows(warehouse.read(table)) == [(0, 0), (1, 1), (2, 0)]


def test_concurrent_writers_stay_enabled_until_last_overlapping_context_exits(
    spark, conf
):
    conf(MAX_FILE_WRITERS_KEY, "0")
    with ExitStack() as first_context:
        first_context.enter_context(enable_concurrent_writers(spark))
        with enable_concurrent_writers(spark):
            first_context.close()
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "4"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
