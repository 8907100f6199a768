"""Streaming jobs over CRM cases."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    window,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from starloom.functions.dates import start_of_day
from starloom.operators.arrivals import deduplicate_delivery
from starloom.operators.intervals import merge_intervals
from starloom.operators.joins import followed_within, salted_join
from starloom.plans.loads.run import Run
from starloom.plans.staging.incidents import (
    get_reject_reason,
    get_incidents_in_period,
    with_incident_type,
    with_school_number,
)
from starloom.plans.staging.schools import get_canonical_schools
from starloom.plans.staging.visits import get_quality_reviews
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.landing import CASE_COLUMNS
from starloom.storage.table import REJECT_REASON, Table, optional, required
from starloom.storage.warehouse import Batch
from starloom.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_audited_stream,
)

BURST_GAP = "72 hours"
BURST_MIN_INCIDENTS = 3
FOLLOW_UP_DAYS = 14

LIVE_INCIDENTS = Table(
    "live_incident_fact",
    (
        required("incidentid", LongType()),
        required("school_id", LongType()),
        required("incident_type", StringType()),
        required("incident_date", TimestampNTZType()),
        optional("incident_desc", StringType()),
    ),
    key=("incidentid",),
    compacted=True,
)
UNMATCHED_CASES = Table(
    "live_incident_fact_quarantine",
    (*CASE_COLUMNS, required(REJECT_REASON, StringType())),
    key=("incidentid",),
    compacted=True,
)

# Store incident runs (sessions) of any length, since a short one may later reach the burst threshold.
_SERIES_KEY = ["school_number", "subjectid"]
INCIDENT_RUNS = Table(
    "incident_runs",
    (
        required("school_number", IntegerType()),
        required("subjectid", StringType()),
        required("first_time", TimestampNTZType()),
        required("last_time", TimestampNTZType()),
        required("incidents", LongType()),
    ),
    key=(*_SERIES_KEY, "first_time"),
    upsert_on=_SERIES_KEY,
)
INCIDENTS_IN_RUNS = Table(
    "incidents_in_runs",
    (required("incidentid", LongType()),),
    ("incidentid",),
    compacted=True,
)

_SCHOOL_NUMBER_FIELD = required("school_number", IntegerType())
_REVIEW_ID = required("review_id", LongType())
_VISIT_TIME = required("visit_time", TimestampNTZType())
_INCIDENT_ID = required("incidentid", LongType())
_INCIDENT_TIME = required("incident_time", TimestampNTZType())
WATCHED_VISITS = Table(
    "watched_visits",
    (_REVIEW_ID, _SCHOOL_NUMBER_FIELD, _VISIT_TIME),
    ("review_id",),
    compacted=True,
)
WATCHED_INCIDENTS = Table(
    "watched_incidents",
    (_INCIDENT_ID, _SCHOOL_NUMBER_FIELD, _INCIDENT_TIME),
    ("incidentid",),
    compacted=True,
)
INCIDENTS_AFTER_FAILURES = Table(
    "incidents_after_failures",
    (_REVIEW_ID, _INCIDENT_ID, _SCHOOL_NUMBER_FIELD, _VISIT_TIME, _INCIDENT_TIME),
    key=("review_id", "incidentid"),
    compacted=True,
)


def stream_incident_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Append deduplicated cases joined to the current schools and subjects, quarantining rejects with a reason."""
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    read = run.warehouse.read

    def append_incidents(batch: Batch, batch_df: DataFrame) -> None:
        new_df = deduplicate_delivery(
            batch_df,
            "incidentid",
            batch.scratch,
            read(LIVE_INCIDENTS),
            read(UNMATCHED_CASES),
        )
        schools_df = get_canonical_schools(run.sources).drop("market")
        joined_df = salted_join(
            with_school_number(new_df),
            schools_df,
            ["school_number"],
            "left",
            spread_by="incidentid",
        )
        enriched_df = with_incident_type(joined_df, run.sources, "left")
        reject_reason = get_reject_reason("school_id", "incident_type", settings)
        cases_df, _ = batch.scratch.save(
            enriched_df.withColumn(REJECT_REASON, reject_reason)
        )
        facts_df = cases_df.withColumnsRenamed(
            {"createdon": "incident_date", "description": "incident_desc"}
        )
        batch.inserted = batch.append(
            LIVE_INCIDENTS, facts_df.filter(isnull(REJECT_REASON))
        )
        batch.rejected = batch.append(
            UNMATCHED_CASES, cases_df.filter(isnotnull(REJECT_REASON))
        )

    run_audited_stream(
        run,
        LIVE_INCIDENTS,
        run.sources.stream("incident", pace.max_files),
        append_incidents,
        pace,
    )
    return read(LIVE_INCIDENTS)


def stream_incident_bursts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Detect bursts, such as outbreaks: three or more incidents per school and subject, with gaps of at most 72 hours.

    New incidents are merged with the stored sessions for their school and subject, so a late arrival can bridge
    two sessions. Pre-aggregating into 72-hour tumbling windows bounds the rows per key by time span, not volume.
    """
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    read = run.warehouse.read

    def merge_sessions(batch: Batch, batch_df: DataFrame) -> None:
        incidents_df = get_incidents_in_period(batch_df, settings).filter(
            "subjectid IS NOT NULL"
        )
        new_df = deduplicate_delivery(
            incidents_df, "incidentid", batch.scratch, read(INCIDENTS_IN_RUNS)
        )
        windowed_df = new_df.groupBy(*_SERIES_KEY, window("createdon", BURST_GAP)).agg(
            F.min("createdon").alias("first_time"),
            F.max("createdon").alias("last_time"),
            count("*").alias("incidents"),
        )
        new_intervals_df, _ = batch.scratch.save(windowed_df.drop("window"))
        existing_df = read(INCIDENT_RUNS).join(
            new_intervals_df, _SERIES_KEY, "left_semi"
        )
        intervals_df = existing_df.withColumn("replaces", lit(1)).unionByName(
            new_intervals_df, allowMissingColumns=True
        )
        agg_exprs = (
            F.sum("incidents").alias("incidents"),
            count("replaces").alias("replaces"),
        )
        sessions_df, metrics = batch.scratch.save(
            merge_intervals(
                intervals_df,
                _SERIES_KEY,
                "first_time",
                "last_time",
                expr(f"INTERVAL {BURST_GAP}"),
                *agg_exprs,
            ),
            replaced=F.sum("replaces"),
        )
        batch.append(INCIDENTS_IN_RUNS, new_df)
        batch.upsert(INCIDENT_RUNS, sessions_df)
        batch.inserted, batch.deleted = metrics["row_count"], metrics["replaced"] or 0

    run_audited_stream(
        run,
        INCIDENT_RUNS,
        run.sources.stream("incident", pace.max_files).drop("description"),
        merge_sessions,
        pace,
    )
    return read(INCIDENT_RUNS).filter(col("incidents") >= BURST_MIN_INCIDENTS)


def stream_failed_visit_incidents(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join failed quality visits to the same school's incidents in the next two weeks, regardless of arrival order.

    Both streams are persisted in narrow state tables. A match is appended when its second side arrives.
    State table scans are filtered to the micro-batch's schools and to within two weeks of its time range.
    """
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    read = run.warehouse.read
    failed_visits_df = get_quality_reviews(
        run.sources.stream("review", pace.max_files), settings
    ).filter("NOT pass_ind")
    cases_df = with_school_number(
        run.sources.stream("incident", pace.max_files)
    ).filter("createdon IS NOT NULL")
    combined_df = WATCHED_VISITS.arrange(failed_visits_df).unionByName(
        WATCHED_INCIDENTS.arrange(
            cases_df.withColumnRenamed("createdon", "incident_time")
        ),
        allowMissingColumns=True,
    )

    def join_visits_to_incidents(
        visits_df: DataFrame, incidents_df: DataFrame
    ) -> DataFrame:
        return followed_within(
            visits_df,
            incidents_df,
            "school_number",
            "visit_time",
            "incident_time",
            FOLLOW_UP_DAYS,
        )

    def append_matches(batch: Batch, batch_df: DataFrame) -> None:
        bound_specs = product(
            {"first": F.min, "last": F.max}.items(), ("visit_time", "incident_time")
        )
        staged_df, date_bounds = batch.scratch.save(
            batch_df,
            **{
                f"{bound}_{time_col}": agg_fn(to_date(time_col))
                for (bound, agg_fn), time_col in bound_specs
            },
        )

        def append_new_rows(table: Table) -> DataFrame:
            (id_col,) = table.key
            new_df = deduplicate_delivery(
                table.arrange(staged_df.filter(isnotnull(id_col))),
                id_col,
                batch.scratch,
                read(table),
            )
            batch.append(table, new_df)
            return new_df

        def read_join_candidates(
            table: Table,
            time_col: str,
            other_time_col: str,
            days_before: int,
            days_after: int,
        ) -> DataFrame:
            min_date = date_bounds[f"first_{other_time_col}"]
            max_date = date_bounds[f"last_{other_time_col}"]
            if min_date is None or not run.warehouse.folders(table):
                return table.initial_rows(spark)
            start_date = date_sub(lit(min_date), days_before)
            end_date = date_add(lit(max_date), days_after + 1)
            in_range_df = read(table).filter(
                col(time_col).between(start_of_day(start_date), start_of_day(end_date))
            )
            schools_df = (
                staged_df.filter(isnotnull(other_time_col))
                .select("school_number")
                .distinct()
            )
            return batch.scratch.save(
                salted_join(in_range_df, schools_df, ["school_number"], "left_semi")
            )[0]

        new_visits_df = append_new_rows(WATCHED_VISITS)
        new_incidents_df = append_new_rows(WATCHED_INCIDENTS)
        existing_incidents_df = read_join_candidates(
            WATCHED_INCIDENTS, "incident_time", "visit_time", 0, FOLLOW_UP_DAYS
        )
        existing_visits_df = read_join_candidates(
            WATCHED_VISITS, "visit_time", "incident_time", FOLLOW_UP_DAYS, 0
        )
        new_visit_matches_df = join_visits_to_incidents(
            new_visits_df, existing_incidents_df.unionByName(new_incidents_df)
        )
        existing_visit_matches_df = join_visits_to_incidents(
            existing_visits_df, new_incidents_df
        )
        batch.inserted = batch.append(
            INCIDENTS_AFTER_FAILURES,
            new_visit_matches_df.unionByName(existing_visit_matches_df),
        )

    run_audited_stream(
        run,
        INCIDENTS_AFTER_FAILURES,
        combined_df.filter("school_number IS NOT NULL"),
        append_matches,
        pace,
    )
    return read(INCIDENTS_AFTER_FAILURES)
