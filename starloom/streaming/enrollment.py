"""Streaming jobs over the enrollment event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from starloom.functions.dates import ONE_DAY, start_of_day
from starloom.functions.text import fold
from starloom.operators.arrivals import deduplicate_delivery
from starloom.operators.constraints import reject_incomplete
from starloom.operators.intervals import STATUS
from starloom.operators.keys import assign_surrogate_keys, get_max_surrogate_key
from starloom.plans.loads.run import Run
from starloom.plans.staging.enrollment import LIFECYCLE, get_complete_events
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.table import REJECT_REASON, UNKNOWN_KEY, Table, optional, required
from starloom.storage.warehouse import Batch
from starloom.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_audited_stream,
    upsert_updates,
)

MAX_STATUS_LENGTH = 50

LANDED_EVENTS = Table(
    "landed_events",
    (
        required("id", LongType()),
        required("childid", LongType()),
        required(STATUS, StringType()),
        required("event_date", DateType()),
        required("program", IntegerType()),
        required("recordedon", TimestampNTZType()),
    ),
    key=("id",),
    compacted=True,
)
INCOMPLETE_EVENTS = Table(
    "landed_events_quarantine",
    (
        required("id", LongType()),
        optional("childid", LongType()),
        optional("type", StringType()),
        optional("dateofoccurrence", TimestampNTZType()),
        optional("newprimaryprogram", IntegerType()),
        required("recordedon", TimestampNTZType()),
        required(REJECT_REASON, StringType()),
    ),
    key=("id",),
    compacted=True,
)
LIVE_STATUSES = Table(
    "live_statuses",
    (
        required(STATUS, VarcharType(MAX_STATUS_LENGTH)),
        required("status_sk", LongType()),
        optional("first_recorded", TimestampNTZType()),
        optional("last_recorded", TimestampNTZType()),
    ),
    key=("status_sk",),
    upsert_on=(STATUS,),
)
CHILD_STATUS = Table(
    "child_status",
    (
        required("childid", LongType()),
        required(STATUS, StringType()),
        required("status_date", DateType()),
        required("event_id", LongType()),
        required("program", IntegerType()),
        required("is_active", BooleanType()),
    ),
    key=("childid",),
    upsert_on=("childid",),
)


def stream_event_landing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest enrollment events, deduplicating across micro-batches and quarantining incomplete events."""
    run = Run.open(spark, source_dir, warehouse_dir)
    read = run.warehouse.read

    def append_events(batch: Batch, batch_df: DataFrame) -> None:
        new_df = deduplicate_delivery(
            batch_df, "id", batch.scratch, read(LANDED_EVENTS), read(INCOMPLETE_EVENTS)
        )
        events_df = get_complete_events(new_df).withColumn(
            "program", coalesce("newprimaryprogram", lit(UNKNOWN_KEY))
        )
        batch.inserted = batch.append(LANDED_EVENTS, events_df)
        batch.rejected = batch.append(
            INCOMPLETE_EVENTS,
            reject_incomplete(new_df, "childid", "type", "dateofoccurrence"),
        )

    run_audited_stream(
        run,
        LANDED_EVENTS,
        run.sources.stream("child_event", pace.max_files),
        append_events,
        pace,
    )
    return read(LANDED_EVENTS)


def stream_status_lookup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Assign a stable surrogate key to each new enrollment status and track its first and last recorded times."""
    run = Run.open(spark, source_dir, warehouse_dir)
    sk = LIVE_STATUSES.sk
    statuses_df = (
        run.sources.stream("child_event", pace.max_files)
        .filter(length("type") <= MAX_STATUS_LENGTH)
        .groupBy(fold("type").alias(STATUS))
        .agg(
            F.min("recordedon").alias("first_recorded"),
            F.max("recordedon").alias("last_recorded"),
        )
    )

    def upsert_statuses(batch: Batch, updates_df: DataFrame) -> None:
        existing_df = run.warehouse.read(LIVE_STATUSES)
        joined_df = updates_df.join(existing_df.select(STATUS, sk), STATUS, "left")
        staged_df, metrics = batch.scratch.save(joined_df, new=count_if(isnull(sk)))
        inserts_df = assign_surrogate_keys(
            staged_df.filter(isnull(sk)),
            sk,
            [STATUS],
            get_max_surrogate_key(existing_df, sk),
            metrics["new"],
        )
        batch.upsert(
            LIVE_STATUSES, staged_df.filter(isnotnull(sk)).unionByName(inserts_df)
        )
        batch.inserted, batch.updated = (
            metrics["new"],
            metrics["row_count"] - metrics["new"],
        )

    run_audited_stream(run, LIVE_STATUSES, statuses_df, upsert_statuses, pace)
    return run.warehouse.read(LIVE_STATUSES)


def stream_child_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each child's status and program as of the run date. A backdated event never overwrites a later one."""
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    event_log_df = run.sources.stream("child_event", pace.max_files)
    events_df = get_complete_events(
        event_log_df.filter(
            col("dateofoccurrence") < start_of_day(settings.run_date + ONE_DAY)
        )
    )
    program_event = when(
        isnotnull("newprimaryprogram"), struct("event_date", "id", "newprimaryprogram")
    )
    latest_df = events_df.groupBy("childid").agg(
        F.max(struct("event_date", "id", STATUS)).alias("last"),
        F.max(program_event).alias("last_with_program"),
    )
    statuses_df = latest_df.select(
        "childid",
        col("last.status"),
        col("last.event_date").alias("status_date"),
        col("last.id").alias("event_id"),
        coalesce("last_with_program.newprimaryprogram", lit(UNKNOWN_KEY)).alias(
            "program"
        ),
        col("last.status").isin(*LIFECYCLE.ongoing).alias("is_active"),
    )
    run_audited_stream(run, CHILD_STATUS, statuses_df, upsert_updates, pace)
    return run.warehouse.read(CHILD_STATUS)
