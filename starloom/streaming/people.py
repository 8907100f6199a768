"""Streaming jobs over person extracts and employee events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, to_date
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from starloom.operators.intervals import STATUS, build_status_intervals
from starloom.operators.joins import salted_join
from starloom.operators.scd2 import detect_scd2_changes
from starloom.plans.loads.entry_points import VALIDITY_COLUMNS
from starloom.plans.loads.run import Run, get_unmerged_dates
from starloom.plans.loads.versioned import PERSON_SCD2
from starloom.plans.maintenance.person_history import (
    PERSON_HISTORY,
    merge_person_extract,
)
from starloom.plans.staging import employment
from starloom.plans.staging.people import normalize_persons
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, get_extract_dates
from starloom.storage.scratch import Scratch
from starloom.storage.table import Table, optional, required
from starloom.storage.warehouse import Batch, Warehouse
from starloom.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_foreach_batch,
    run_audited_stream,
)

_EVENT_KEY = ["employeeid", "start_time", STATUS]

EMPLOYMENT_INTERVALS = Table(
    "employment_intervals",
    (
        required("employeeid", LongType()),
        required("start_time", TimestampNTZType()),
        required(STATUS, StringType()),
        optional("end_time", TimestampNTZType()),
        required("is_last", BooleanType()),
    ),
    key=_EVENT_KEY,
    upsert_on=_EVENT_KEY,
)


class PartialExtractError(ValueError):
    """Raised when additional rows arrive for an extract that was already merged as complete."""


def stream_person_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the corrected SCD Type 2 person history by merging full extracts in date order.

    A partial extract would look like a mass deletion, so all files of an extract must arrive together, and
    this stream reads all pending files at once, ignoring ``pace.max_files``. Duplicates of merged rows are a
    no-op. Any other rows for an already merged date fail the batch and stop the stream, until that date's
    batch is rolled back and ``person_history_corrected`` has merged the complete extract.
    """
    run = Run.open(spark, source_dir, warehouse_dir)

    def merge_extracts(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(spark) as scratch:
            extracts_df, _ = scratch.save(batch_df)
            extract_dates = get_extract_dates(extracts_df)
            unmerged_dates = get_unmerged_dates(
                run.warehouse, PERSON_HISTORY, extract_dates
            )
            for day in extract_dates:
                process_extract = (
                    merge_person_extract
                    if day in unmerged_dates
                    else _validate_already_merged
                )
                process_extract(
                    run.warehouse, extracts_df.filter(col(EXTRACT_DATE) == day), day
                )

    run_foreach_batch(
        run, PERSON_HISTORY, run.sources.stream("person_extract"), merge_extracts, pace
    )
    return run.members(PERSON_HISTORY).select(
        col(PERSON_SCD2.key).alias("id"),
        row_number()
        .over(Window.partitionBy(PERSON_SCD2.key).orderBy(PERSON_SCD2.sk))
        .alias("version_number"),
        PERSON_SCD2.sk,
        "first_name",
        "last_name",
        to_date("date_of_birth").alias("birth_day"),
        *VALIDITY_COLUMNS,
    )


def stream_employment_intervals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain one interval per employment event, truncating existing intervals when backdated events arrive.

    Only intervals extending to or past an employee's earliest incoming event are recomputed, and only changes are written.
    """
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    interval_end = struct("end_time", "is_last")

    def upsert_intervals(batch: Batch, batch_df: DataFrame) -> None:
        incoming_df, _ = batch.scratch.save(batch_df.distinct())
        earliest_df, _ = batch.scratch.save(
            incoming_df.groupBy("employeeid").agg(F.min("start_time").alias("earliest"))
        )
        # Spark pushes the semi join down to the scan, so upserts for other employees are never resolved.
        existing_df = salted_join(
            run.warehouse.read(EMPLOYMENT_INTERVALS),
            earliest_df,
            ["employeeid"],
            "left_semi",
        )
        affected_df = (
            salted_join(existing_df, earliest_df, ["employeeid"])
            .filter("is_last OR end_time >= earliest")
            .select(*_EVENT_KEY, interval_end.alias("stored"))
        )
        combined_df = affected_df.unionByName(incoming_df, allowMissingColumns=True)
        events_df = combined_df.groupBy(_EVENT_KEY).agg(F.max("stored").alias("stored"))
        timeline_df = employment.build_ordered_timeline(events_df)
        intervals_df = build_status_intervals(
            timeline_df,
            "start_time",
            "end_time",
            employment.LIFECYCLE,
            settings.run_date,
        )
        changed_df = intervals_df.filter(~interval_end.eqNullSafe(col("stored")))
        staged_df, metrics = batch.scratch.save(changed_df, cut=count("stored"))
        batch.upsert(EMPLOYMENT_INTERVALS, staged_df)
        batch.inserted, batch.updated = (
            metrics["row_count"] - metrics["cut"],
            metrics["cut"],
        )

    event_log_df = run.sources.stream("employee_event", pace.max_files)
    run_audited_stream(
        run,
        EMPLOYMENT_INTERVALS,
        employment.get_timeline_events(event_log_df, settings),
        upsert_intervals,
        pace,
    )
    return run.warehouse.read(EMPLOYMENT_INTERVALS)


def _validate_already_merged(warehouse: Warehouse, rows: DataFrame, day: date) -> None:
    """Record a failed batch and raise ``PartialExtractError`` if ``rows`` would change the history as of ``day``."""
    incoming_df = normalize_persons(rows)
    existing_df = warehouse.read(PERSON_HISTORY, day).join(
        incoming_df.select(PERSON_SCD2.key).distinct(), PERSON_SCD2.key, "left_semi"
    )
    if unmerged_count := detect_scd2_changes(
        existing_df, incoming_df, PERSON_SCD2.corrected()
    ).count():
        with warehouse.batch(PERSON_HISTORY, day):
            raise PartialExtractError(
                f"the extract of {day} was merged without {unmerged_count} persons that arrived now"
            )
