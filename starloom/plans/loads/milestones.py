"""An accumulating snapshot fact: one row per child, updated as the child reaches each milestone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    nullif,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import IntegerType, LongType

from starloom.functions.dates import date_key, start_of_day
from starloom.operators.intervals import STATUS
from starloom.plans.loads.entry_points import BATCH_KEY_COLUMNS
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import load_tables
from starloom.plans.schema import DIM_CHILD, DIM_DATE
from starloom.plans.staging.enrollment import (
    DEACTIVATION,
    ENROLLMENT,
    GRADUATION,
    REGISTRATION,
    get_complete_events,
)
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.table import UNKNOWN_KEY, Table, optional, required

MILESTONES = {
    f"{status}_date_sk": status
    for status in (
        "inquiry",
        "tour",
        REGISTRATION,
        ENROLLMENT,
        DEACTIVATION,
        GRADUATION,
    )
}

CHILD_MILESTONE_FACT = Table(
    "child_milestone_fact",
    (
        *(
            required(name, LongType())
            for name in ("childid", "child_sk", "school_sk", *MILESTONES)
        ),
        optional("days_to_enroll", IntegerType()),
        *(required(name, LongType()) for name in BATCH_KEY_COLUMNS),
    ),
    key=("childid",),
    upsert_on=("childid",),
)


def load_child_milestone_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load each child's earliest date per milestone, and flag rows changed by events recorded since 1 December."""
    run = load_tables(
        Run.open(spark, source_dir, warehouse_dir, settings), [DIM_CHILD, DIM_DATE]
    )
    events = run.sources.read("child_event")
    is_before_cutoff = col("recordedon") < start_of_day(
        date(settings.report_year, 12, 1)
    )
    merge_milestones(run, events.filter(is_before_cutoff))
    second_batch_sk = merge_milestones(run, events.filter(~is_before_cutoff))
    change_type = when(col("insert_batch_sk") == second_batch_sk, "insert").when(
        col("update_batch_sk") == second_batch_sk, "update"
    )
    return (
        run.rows(CHILD_MILESTONE_FACT)
        .withColumn("change", change_type.otherwise("none"))
        .drop(*BATCH_KEY_COLUMNS)
    )


def merge_milestones(run: Run, raw_events: DataFrame) -> int:
    """Upsert milestones from enrollment events as one batch, and return the batch key.

    Only new children and those with a new or earlier milestone are written, referencing the child's latest
    version. This makes the merge idempotent and lets batches arrive in any order.
    """
    status = col(STATUS)
    events = get_complete_events(
        raw_events.filter(run.settings.enrollment_to_date.holds("dateofoccurrence"))
    )
    first_date_aggs = (
        F.min(when(status == milestone, date_key("event_date"))).alias(milestone)
        for milestone in MILESTONES.values()
    )
    with run.warehouse.batch(CHILD_MILESTONE_FACT, run.settings.run_date) as batch:
        source_df, _ = batch.scratch.save(
            events.filter(status.isin(*MILESTONES.values()))
            .groupBy("childid")
            .agg(*first_date_aggs)
        )
        target_df = run.rows(CHILD_MILESTONE_FACT).join(
            source_df, "childid", "left_semi"
        )
        earliest_dates = {
            name: _coalesce_unknown_key(
                least(nullif(name, lit(UNKNOWN_KEY)), milestone)
            )
            for name, milestone in MILESTONES.items()
        }
        changes = source_df.join(target_df, "childid", "left").filter(
            array(*earliest_dates.values()) != array(*MILESTONES)
        )
        child_versions = (
            run.members(DIM_CHILD)
            .withColumnRenamed("fms_child_id", "childid")
            .join(source_df, "childid", "semi")
        )
        latest_versions = child_versions.groupBy("childid").agg(
            F.max(struct("child_sk", "school_sk")).alias("newest")
        )
        batch_sk = lit(batch.record.batch_sk)
        key_columns = {
            "child_sk": _coalesce_unknown_key(col("newest.child_sk")),
            "school_sk": _coalesce_unknown_key(col("newest.school_sk")),
            "insert_batch_sk": coalesce("insert_batch_sk", batch_sk),
            "update_batch_sk": _coalesce_unknown_key(
                when(isnotnull("insert_batch_sk"), batch_sk)
            ),
        }
        fact_rows = changes.join(latest_versions, "childid", "left").withColumns(
            earliest_dates | key_columns
        )
        days_to_enroll = datediff(
            _date_from_key("enrollment_date_sk"), _date_from_key("inquiry_date_sk")
        )
        upserts, counts = batch.scratch.save(
            batch.table.arrange(fact_rows.withColumn("days_to_enroll", days_to_enroll)),
            updated=count_if(col("update_batch_sk") == batch_sk),
        )
        batch.upsert(CHILD_MILESTONE_FACT, upserts)
        batch.inserted, batch.updated = (
            counts["row_count"] - counts["updated"],
            counts["updated"],
        )
    return batch.record.batch_sk


def _coalesce_unknown_key(key: Column) -> Column:
    return coalesce(key, lit(UNKNOWN_KEY))


def _date_from_key(date_key_col: str) -> Column:
    return to_date(nullif(date_key_col, lit(UNKNOWN_KEY)).cast("string"), "yyyyMMdd")
