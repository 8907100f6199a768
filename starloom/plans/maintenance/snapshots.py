"""Incremental restatement of daily snapshots, avoiding a full rebuild."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from starloom.functions.dates import DayRange, start_of_day
from starloom.operators.facts import build_daily_snapshot
from starloom.operators.intervals import MONTH, STATUS, clip
from starloom.operators.joins import salted_join
from starloom.operators.restatements import (
    DAYS,
    DAYS_AFTER,
    DAYS_BEFORE,
    explode_changed_days,
    count_added_days,
    pack_monthly_bitmaps,
    diff_monthly_bitmaps,
    unpack_days,
)
from starloom.plans.loads.run import Run
from starloom.plans.staging import employment, enrollment
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.table import Table, required
from starloom.storage.warehouse import BATCH_SK, Warehouse

_CHILD_STATUS_KEY = ("childid", STATUS, "program")
_CHILD_MONTH_COLUMNS = (
    required("childid", LongType()),
    required(STATUS, StringType()),
    required("program", IntegerType()),
    required(MONTH, DateType()),
)

# The daily snapshot stored as monthly bitmaps with one bit per day; ``enrollment_days`` unpacks them.
# A month whose days were all deleted has no bits set.
ENROLLMENT_DAYS = Table(
    "enrollment_days",
    (*_CHILD_MONTH_COLUMNS, required(DAYS, LongType())),
    key=(*_CHILD_STATUS_KEY, MONTH),
    upsert_on=(*_CHILD_STATUS_KEY, MONTH),
)
ENROLLMENT_RESTATEMENTS = Table(
    "enrollment_restatements",
    (
        *_CHILD_MONTH_COLUMNS,
        required(DAYS_BEFORE, LongType()),
        required(DAYS_AFTER, LongType()),
    ),
)

EMPLOYMENT_DAYS = Table(
    "employment_days",
    (
        required("employeeid", LongType()),
        required(STATUS, StringType()),
        required("status_date", DateType()),
        required(MONTH, DateType()),
    ),
    key=("employeeid", STATUS, "status_date"),
    partition_by=MONTH,
)


def enrollment_days(warehouse: Warehouse) -> DataFrame:
    """Read the daily enrollment snapshot, with one row per child, status, program and ``status_date``."""
    return unpack_days(warehouse.read(ENROLLMENT_DAYS), DAYS, "status_date").drop(DAYS)


def rebuild_enrollment_days(run: Run, events: DataFrame) -> None:
    """Rebuild the daily enrollment snapshot by child, status and program from ``events`` and all transitions."""
    with run.warehouse.batch(ENROLLMENT_DAYS, run.settings.run_date) as batch:
        batch.refresh(
            _build_child_months(run, events, run.sources.read("child_transition"))
        )


def apply_late_events(run: Run, late_events: DataFrame) -> DataFrame:
    """Restate the snapshot for events newly added to the source log, and return the inserted and deleted days.

    The inputs are first filtered to the children in ``late_events``, and only their changed months are
    upserted. The diff is computed against the stored rows, so the operation is idempotent: applying the
    same events again changes nothing.
    """
    with run.warehouse.batch(
        ENROLLMENT_DAYS, run.settings.run_date, step="late events"
    ) as batch:
        child_ids, _ = batch.scratch.save(late_events.select("childid").distinct())
        input_dfs = (
            run.sources.read("child_event"),
            run.sources.read("child_transition"),
            run.rows(ENROLLMENT_DAYS),
        )
        events, transitions, existing_df = (
            salted_join(df, child_ids, ["childid"], "left_semi") for df in input_dfs
        )
        batch.append(
            ENROLLMENT_RESTATEMENTS,
            diff_monthly_bitmaps(
                existing_df,
                _build_child_months(run, events, transitions),
                batch.table.key,
            ),
        )

        restatements = batch.written(ENROLLMENT_RESTATEMENTS)
        batch.upsert(ENROLLMENT_DAYS, restatements.withColumnRenamed(DAYS_AFTER, DAYS))
        inserted_count = count_added_days(DAYS_AFTER, over=DAYS_BEFORE)
        deleted_count = count_added_days(DAYS_BEFORE, over=DAYS_AFTER)
        batch.inserted, batch.deleted = restatements.agg(
            inserted_count, deleted_count
        ).first()
    return explode_changed_days(restatements, "status_date").drop(MONTH)


def enrollment_late_event_refresh(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the snapshot from events recorded before 1 December, apply the rest, and return the restated days."""
    run = Run.open(spark, source_dir, settings=settings)
    events = run.sources.read("child_event")
    is_before_cutoff = col("recordedon") < start_of_day(
        date(settings.report_year, 12, 1)
    )
    rebuild_enrollment_days(run, events.filter(is_before_cutoff))
    return apply_late_events(run, events.filter(~is_before_cutoff))


def rebuild_employment_months(run: Run, date_range: DayRange) -> None:
    """Overwrite the employment snapshot's monthly partitions that overlap ``date_range``, leaving the rest untouched."""
    date_range, months = date_range.whole_months(), date_range.months()
    with run.warehouse.batch(EMPLOYMENT_DAYS, run.settings.run_date) as batch:
        spans = employment.build_snapshot_spans(run.sources, run.settings, date_range)
        batch.deleted = (
            run.warehouse.read(EMPLOYMENT_DAYS).filter(col(MONTH).isin(months)).count()
        )
        snapshot = build_daily_snapshot(
            spans, date_range, EMPLOYMENT_DAYS.key, "status_date", as_lists=True
        )
        batch.inserted = batch.replace_partitions(
            EMPLOYMENT_DAYS, snapshot, months, explode="status_date"
        )


def employment_month_backfill(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the employment snapshot as of mid-June, backfill May to September, and report which batch wrote each month."""
    run = Run.open(spark, source_dir, settings=settings)
    year = settings.report_year
    mid_year_run = replace(run, settings=replace(settings, run_date=date(year, 6, 15)))
    rebuild_employment_months(mid_year_run, settings.employment_days)
    rebuild_employment_months(run, DayRange(date(year, 5, 1), date(year, 9, 30)))
    return (
        run.warehouse.read_with_batch(EMPLOYMENT_DAYS)
        .groupBy(MONTH, STATUS)
        .agg(
            count("*").alias("employee_days"),
            count_distinct("employeeid").alias("employees"),
            F.max(BATCH_SK).alias(BATCH_SK),
        )
    )


def _build_child_months(
    run: Run, events: DataFrame, transitions: DataFrame
) -> DataFrame:
    spans = enrollment.spans(
        enrollment.get_timeline_events(events, transitions, run.settings), run.settings
    )
    return pack_monthly_bitmaps(
        clip(spans, run.settings.report_days), _CHILD_STATUS_KEY
    )
