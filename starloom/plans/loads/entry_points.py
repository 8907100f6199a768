"""Jobs that load the whole star schema or a single table.

Each takes the source directory and, optionally, the warehouse directory and the run settings.
A single-table job first loads the dimensions that the table references, and returns the stored table.
"""

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starloom.plans import schema
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import LOADS, load_tables
from starloom.plans.loads.views import register_current_view
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.storage.audit import FAILED, SUCCEEDED
from starloom.storage.table import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    Table,
    lineage_columns,
)
from starloom.storage.warehouse import Warehouse

VALIDITY_COLUMNS = (EFFECTIVE_DATE, EXPIRATION_DATE)
BATCH_KEY_COLUMNS = ("insert_batch_sk", "update_batch_sk")


def warehouse_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load all fifteen tables under one audit trail, and return row and batch counts per table.

    A rerun on the same warehouse only executes loads that have not succeeded yet or whose sources changed.
    """
    run = load_tables(Run.open(spark, source_dir, warehouse_dir, settings), LOADS)
    return load_summary(run).drop("unfinished_batches")


def warehouse_next_day_load(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    initial_run_date: date = date(2019, 11, 1),
) -> DataFrame:
    """Load a new warehouse as of ``initial_run_date``, then as of the run date, and summarize the second run.

    Each run reads only the data delivered by its date, and the second relies only on state the first persisted.
    Current versions are counted in a separate session, through views registered after the first run.
    """
    first_run = load_tables(
        Run.open(spark, source_dir, None, settings.for_night(initial_run_date)), LOADS
    )
    reader_warehouse = Warehouse(spark.newSession(), first_run.warehouse.root)
    for dimension in schema.VERSIONED_DIMENSIONS:
        register_current_view(reader_warehouse, dimension)
    second_run = load_tables(
        Run.open(
            spark,
            source_dir,
            reader_warehouse.root,
            settings.for_night(settings.run_date),
        ),
        LOADS,
    )
    first_run_max_batch_sk = max(
        record.batch_sk for record in first_run.warehouse.audit.in_force()
    )

    def summarize_table(table: Table) -> DataFrame:
        is_versioned = table in schema.VERSIONED_DIMENSIONS
        expired_count = (
            count_if(col("update_batch_sk") > first_run_max_batch_sk)
            if is_versioned
            else lit(None)
        )
        current_count = (
            reader_warehouse.spark.table(f"{table.name}_cur")
            .filter(col(table.sk) >= 0)
            .count()
            if is_versioned
            else None
        )
        counts = {
            "rows_before": first_run.rows(table).agg(F.count("*")).scalar(),
            "rows_after": col("rows_after"),
            "batches": lit(
                len(second_run.warehouse.loads_of(table))
                - len(first_run.warehouse.loads_of(table))
            ),
            "ended_versions": col("ended"),
            "current_rows": lit(current_count),
        }
        totals = second_run.rows(table).agg(
            F.count("*").alias("rows_after"), expired_count.alias("ended")
        )
        columns = (count.cast("bigint").alias(name) for name, count in counts.items())
        return totals.select(lit(table.name).alias("table_name"), *columns)

    return reduce(DataFrame.union, map(summarize_table, LOADS))


def load_dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the date dimension, one row per day from 1900 to 2099."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.DIM_DATE
    )


def load_dim_program(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the program dimension, keyed by program code."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.DIM_PROGRAM
    )


def load_dim_school_market(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new markets from each school extract to the school market dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir),
        schema.DIM_SCHOOL_MARKET,
        *VALIDITY_COLUMNS,
        "insert_batch_sk",
    )


def load_dim_enrollment_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append new event types from the enrollment log to the enrollment status dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_ENROLLMENT_STATUS,
    )


def load_dim_employment_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append new event types from the employment log to the employment status dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_EMPLOYMENT_STATUS,
    )


def load_dim_incident_type(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append new CRM subject titles to the incident type dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.DIM_INCIDENT_TYPE
    )


def load_dim_site_visit_type(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append review forms with new names to the site visit type dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.DIM_SITE_VISIT_TYPE
    )


def load_dim_person(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the person extracts into the SCD2 person dimension."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_PERSON,
        *VALIDITY_COLUMNS,
        *BATCH_KEY_COLUMNS,
    )


def load_dim_school(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the school extracts into the SCD2 school dimension, with market and capacity. Excludes test schools."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_SCHOOL,
        *VALIDITY_COLUMNS,
    )


def load_dim_child(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the child extracts into the SCD2 child dimension, linked to person and school versions."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_CHILD,
        *VALIDITY_COLUMNS,
    )


def load_dim_franchise_employee(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the employee extracts into the SCD2 employee dimension, linked to person and school versions."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings),
        schema.DIM_FRANCHISE_EMPLOYEE,
        *VALIDITY_COLUMNS,
    )


def load_enrollment_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the daily enrollment snapshot for the report year from events and program transitions."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.ENROLLMENT_FACT
    )


def load_enrollment_fact_current(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the enrollment fact against current child and school versions only, avoiding join fan-out."""
    return load_enrollment_fact(
        spark, source_dir, warehouse_dir, replace(settings, fact_versions="current")
    )


def load_employment_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the daily employment snapshot for the report year and the prior year."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.EMPLOYMENT_FACT
    )


def load_incident_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the incident fact by matching CRM cases to schools and incident types."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.INCIDENT_FACT
    )


def load_site_visit_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the site visit fact from the submitted, scored quality reviews."""
    return _load_and_read(
        Run.open(spark, source_dir, warehouse_dir, settings), schema.SITE_VISIT_FACT
    )


def load_summary(run: Run) -> DataFrame:
    """Return each star schema table's row count, excluding the unknown member, and its batch counts by status."""

    def count_rows(table: Table) -> DataFrame:
        return run.rows(table).agg(
            lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )

    status = col("status_code")
    batch_counts = (
        run.warehouse.audit.table()
        .groupBy("table_name")
        .agg(
            count_if(status == SUCCEEDED).alias("successful_batches"),
            count_if(status == FAILED).alias("failed_batches"),
            count_if(status != SUCCEEDED).alias("unfinished_batches"),
        )
    )
    return (
        reduce(DataFrame.union, map(count_rows, LOADS))
        .join(batch_counts, "table_name", "left")
        .fillna(0)
    )


def read_stored_rows(run: Run, table: Table, *lineage_cols: str) -> DataFrame:
    """Read a table, keeping only the given lineage columns. SCD2 dimensions exclude the unknown member."""
    df = (
        run.members(table)
        if table in schema.VERSIONED_DIMENSIONS
        else run.warehouse.read(table)
    )
    excluded_cols = {column.name for column in lineage_columns()} - set(
        lineage_cols
    ) | {table.partition_by}
    return df.select([name for name in df.columns if name not in excluded_cols])


def _load_and_read(run: Run, table: Table, *lineage_cols: str) -> DataFrame:
    return read_stored_rows(
        load_tables(run, [table], resume=False), table, *lineage_cols
    )
