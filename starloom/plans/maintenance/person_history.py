"""Person history jobs: change feed, corrected SCD2 history, batch audit history and rollback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from starloom.functions.text import fold
from starloom.operators.periods import next_snapshot_date
from starloom.operators.scd2 import CHANGED, MISSING, NEW, RETURNED
from starloom.plans.loads.entry_points import (
    BATCH_KEY_COLUMNS,
    VALIDITY_COLUMNS,
    read_stored_rows,
)
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import (
    load_tables,
    open_or_load_warehouse,
    rollback_last_load,
)
from starloom.plans.loads.versioned import PERSON_SCD2, merge_snapshot
from starloom.plans.schema import DIM_PERSON, OPERATIONS
from starloom.plans.staging.people import normalize_persons
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import EXTRACT_DATE, Sources
from starloom.storage.table import Table, lineage_columns, optional, required
from starloom.storage.warehouse import Warehouse

NULL_CHANGE = "null_change"

# Like dim_person, but with the corrected SCD2 rules and no length constraints on names.
PERSON_HISTORY = Table(
    "person_history",
    (
        required("person_sk", LongType()),
        required("fms_person_id", LongType()),
        optional("first_name", StringType()),
        optional("last_name", StringType()),
        optional("date_of_birth", TimestampNTZType()),
        *lineage_columns(),
    ),
    key=DIM_PERSON.key,
    system=OPERATIONS,
    unknown=DIM_PERSON.unknown,
)


def person_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a change feed of new, changed, missing and returned persons from the full person extracts.

    ``null_change`` marks the changes that ``dim_person`` does not detect, where values only changed to or from
    null. All extracts are compared in one pass, with at most one row per extract in each window partition.
    """
    sources = Sources(spark, source_dir)
    tracked_columns = {
        "givenname": fold("givenname"),
        "familyname": fold("familyname"),
        "birthdate": to_date("birthdate"),
    }
    next_extract = next_snapshot_date(
        EXTRACT_DATE, sources.extract_dates("person_extract")
    )
    extracts_df = (
        sources.read("person_extract")
        .withColumns(tracked_columns)
        .distinct()
        .withColumn("next_extract", next_extract)
    )

    person_window = Window.partitionBy("id").orderBy(EXTRACT_DATE)
    windowed_df = extracts_df.withColumns(
        {
            "before": lag(struct("next_extract", *tracked_columns)).over(person_window),
            "listed_again": lead(EXTRACT_DATE).over(person_window),
        }
    )
    change_flags = {
        name: ~col(name).eqNullSafe(col(f"before.{name}")) for name in tracked_columns
    }
    in_previous_extract = col("before.next_extract") == col(EXTRACT_DATE)
    action = (
        when(isnull("before"), NEW)
        .when(~in_previous_extract, RETURNED)
        .when(
            greatest(*(col(name) != col(f"before.{name}") for name in tracked_columns)),
            CHANGED,
        )
        .when(greatest(*change_flags.values()), NULL_CHANGE)
    )
    change_event = struct(
        EXTRACT_DATE,
        action.alias("action"),
        *(
            when(in_previous_extract, flag).alias(f"{name}_changed")
            for name, flag in change_flags.items()
        ),
    )
    missing_event = struct(
        col("next_extract").alias(EXTRACT_DATE),
        when(~col("next_extract").eqNullSafe(col("listed_again")), MISSING).alias(
            "action"
        ),
        *(
            lit(None).cast("boolean").alias(f"{name}_changed")
            for name in tracked_columns
        ),
    )
    return windowed_df.select("id", inline(array(change_event, missing_event))).filter(
        "action IS NOT NULL"
    )


def merge_person_extract(warehouse: Warehouse, extract: DataFrame, day: date) -> None:
    """Merge one full extract into ``person_history`` as a separate batch."""
    with warehouse.batch(PERSON_HISTORY, day) as batch:
        merge_snapshot(batch, normalize_persons(extract), PERSON_SCD2.corrected())


def person_history_corrected(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a person history that has no overlapping versions, detects null changes and reopens returning ids."""
    run = Run.open(spark, source_dir, warehouse_dir)
    for day in run.pending_extracts(PERSON_HISTORY, "person_extract"):
        merge_person_extract(
            run.warehouse, run.sources.extract("person_extract", day), day
        )
    return run.members(PERSON_HISTORY).select(
        PERSON_SCD2.sk, PERSON_SCD2.key, *PERSON_SCD2.tracked, *VALIDITY_COLUMNS
    )


def batch_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 10,
) -> DataFrame:
    """Return the status, row counts and timestamps of the latest batches.

    If ``warehouse_dir`` is omitted, the person dimension is first loaded into a new warehouse.
    """
    run = open_or_load_warehouse(
        spark, source_dir, warehouse_dir, settings, [DIM_PERSON]
    )
    count_columns = ("row_insert_count", "row_update_count", "row_delete_count")
    return run.warehouse.audit.history(limit).select(
        "batch_sk", "batch_desc", "status_code", *count_columns, "start_dt", "end_dt"
    )


def dimension_batch_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the person dimension into an empty warehouse, roll back its last batch, and return the visible rows."""
    run = load_tables(Run.open(spark, source_dir), [DIM_PERSON])
    reopened_run = Run.open(spark, source_dir, run.warehouse.root)
    if reopened_run.warehouse.loads_of(DIM_PERSON):
        rollback_last_load(reopened_run.warehouse, DIM_PERSON)
    return read_stored_rows(
        reopened_run, DIM_PERSON, *VALIDITY_COLUMNS, *BATCH_KEY_COLUMNS
    )
