"""Tests for the table state produced by maintenance operations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom import jobs
from starloom.crosscheck import build_crosscheck_sql
from starloom.functions.dates import DayRange, start_of_day
from starloom.plans.loads.run import Run
from starloom.plans.maintenance import snapshots
from starloom.plans.maintenance.late_extracts import (
    EMPLOYEE_HISTORY,
    build_employee_history,
    merge_late_extract,
)
from starloom.plans.maintenance.visit_tables import LATEST_VISITS, merge_reviews
from starloom.plans.schema import DIM_PERSON
from tests.support import assert_matches_sql, day, collect_sorted_rows, query_duckdb

LAST_EXTRACT_DATE = day("2020-02-06")


def test_applying_late_events_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir
):
    run = Run.open(spark, awkward_dir)
    events_df = run.sources.read("child_event")
    is_on_time = col("recordedon") < start_of_day(day("2020-01-20"))
    snapshots.rebuild_enrollment_days(run, events_df.filter(is_on_time))

    change_counts = dict(
        collect_sorted_rows(
            snapshots.apply_late_events(run, events_df.filter(~is_on_time))
            .groupBy("change")
            .count()
        )
    )
    audit_record = run.warehouse.newest_load(snapshots.ENROLLMENT_DAYS)
    assert change_counts == {
        "insert": audit_record.row_insert_count,
        "delete": audit_record.row_delete_count,
    }
    expected_sql = f"SELECT childid, status, program, day AS status_date FROM ({build_crosscheck_sql('enrollment_days')})"
    assert_matches_sql(
        snapshots.enrollment_days(run.warehouse),
        awkward_dir,
        expected_sql,
        all_columns=False,
    )

    folders = run.warehouse.folders(snapshots.ENROLLMENT_DAYS)
    assert folders == ["enrollment_days/batch_sk=0", "enrollment_days/batch_sk=1"]
    rewritten_df = run.warehouse.read_folders(snapshots.ENROLLMENT_DAYS, folders[1:])
    assert set(collect_sorted_rows(rewritten_df, "childid")) <= set(
        collect_sorted_rows(events_df.filter(~is_on_time), "childid")
    )
    assert snapshots.apply_late_events(run, events_df.filter(~is_on_time)).count() == 0
    assert run.warehouse.folders(snapshots.ENROLLMENT_DAYS) == folders


def test_partial_month_backfill_rebuilds_only_that_month_partition(spark, awkward_dir):
    run = Run.open(spark, awkward_dir)
    table = snapshots.EMPLOYMENT_DAYS
    snapshots.rebuild_employment_months(
        run, DayRange(day("2019-04-01"), day("2019-06-30"))
    )
    rows_before = collect_sorted_rows(run.warehouse.read(table))
    snapshots.rebuild_employment_months(
        run, DayRange(day("2019-05-10"), day("2019-05-12"))
    )
    assert collect_sorted_rows(run.warehouse.read(table)) == rows_before
    assert [
        folder.removeprefix("employment_days/")
        for folder in run.warehouse.folders(table)
    ] == [
        "batch_sk=0/month=2019-04-01",
        "batch_sk=0/month=2019-06-01",
        "batch_sk=1/month=2019-05-01",
    ]


def test_late_extract_merge_is_idempotent(spark, awkward_dir):
    run = Run.open(spark, awkward_dir)
    *earlier_dates, late_date, latest_date = run.sources.extract_dates(
        "employee_extract"
    )
    build_employee_history(run, [*earlier_dates, latest_date])
    for _ in range(2):
        merge_late_extract(run, late_date, latest_date)
    assert_matches_sql(
        run.warehouse.read(EMPLOYEE_HISTORY),
        awkward_dir,
        build_crosscheck_sql("late_extract_repair"),
    )


@pytest.mark.parametrize("hours", [(17, 9, 0), (0, 9, 17)])
def test_upsert_keeps_latest_review_regardless_of_batch_order(
    spark, awkward_dir, hours
):
    run = Run.open(spark, awkward_dir)
    reviews_df = run.sources.read("review")
    for batch_df in (
        *(reviews_df.filter(F.hour("time_stamp") == hour) for hour in hours),
        reviews_df,
    ):
        merge_reviews(run.warehouse, batch_df)
    stored_df = run.warehouse.read(LATEST_VISITS)
    assert_matches_sql(
        stored_df,
        awkward_dir,
        build_crosscheck_sql("site_visit_upsert"),
        all_columns=False,
    )
    assert (
        sum(batch.row_insert_count for batch in run.warehouse.loads_of(LATEST_VISITS))
        == stored_df.count()
    )


def test_only_batch_with_duplicate_key_has_error_message(spark, awkward_dir):
    (_, message_before), (_, failure_message), (_, message_after) = collect_sorted_rows(
        jobs.strict_load_audit(spark, awkward_dir), "batch_sk", "message"
    )
    assert message_before is None and message_after is None
    assert failure_message.startswith("LOAD: duplicate key (school_number=")


def test_event_preview_returns_unmodified_source_rows(spark, sample_dir):
    preview_rows = jobs.event_preview(spark, sample_dir).toArrow().to_pylist()
    source_rows = query_duckdb(sample_dir, "FROM child_event").to_pylist()
    assert len(preview_rows) == 1000
    assert all(
        preview_rows.count(row) <= source_rows.count(row) for row in preview_rows
    )
