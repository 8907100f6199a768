"""Loads for the four SCD2 dimensions. Each batch merges the full extract for its date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starloom.functions.dates import ONE_DAY, start_of_day
from starloom.operators.constraints import conform_to_schema
from starloom.operators.joins import salted_join
from starloom.operators.keys import resolve_surrogate_keys
from starloom.operators.scd2 import Scd2, scd2_merge
from starloom.operators.versions import get_current_rows
from starloom.plans import schema
from starloom.plans.loads.run import Run
from starloom.plans.staging.people import PERSON_ATTRIBUTES, normalize_persons
from starloom.plans.staging.schools import (
    get_latest_readings,
    exclude_test_schools,
    join_schools_by_number,
)
from starloom.storage.table import REJECT_REASON
from starloom.storage.warehouse import Batch

PERSON_SCD2 = Scd2("person_sk", "fms_person_id", PERSON_ATTRIBUTES)
SCHOOL_SCD2 = Scd2(
    "school_sk",
    "fms_school_id",
    (
        "school_number",
        "school_name",
        "school_market_sk",
        "opening_date",
        "capacity",
        "state_code",
        "zip_code",
    ),
)
CHILD_SCD2 = Scd2("child_sk", "fms_child_id", ("person_sk", "school_sk", "drop_in_ind"))
EMPLOYEE_SCD2 = Scd2(
    "franchise_employee_sk", "fms_employee_id", ("person_sk", "school_sk", "job_title")
)

SCD2_SPECS = {
    schema.DIM_PERSON: PERSON_SCD2,
    schema.DIM_SCHOOL: SCHOOL_SCD2,
    schema.DIM_CHILD: CHILD_SCD2,
    schema.DIM_FRANCHISE_EMPLOYEE: EMPLOYEE_SCD2,
}


def fill_persons(run: Run, batch: Batch) -> None:
    """Load the person dimension, tracking the names and birth dates of children, employees and guardians."""
    _merge_with_settings(
        run,
        batch,
        normalize_persons(run.sources.extract("person_extract", batch.as_of)),
        PERSON_SCD2,
    )


def fill_schools(run: Run, batch: Batch) -> None:
    """Load the non-test schools that have a market, each with its latest capacity as of the extract date."""
    extract_date = batch.as_of
    readings = run.sources.read("school_statistic").filter(
        col("calculationdate") < start_of_day(extract_date + ONE_DAY)
    )
    markets = run.warehouse.read(schema.DIM_SCHOOL_MARKET)
    schools = exclude_test_schools(
        run.sources.extract("school_extract", extract_date)
    ).dropDuplicates(["id"])
    schools = schools.join(
        get_latest_readings(readings), col("id") == col("schoolid"), "left"
    )
    schools = resolve_surrogate_keys(
        schools,
        markets,
        ("regionnumber", "school_market_name"),
        "school_market_sk",
        match="label",
    )
    snapshot = schools.selectExpr(
        "id AS fms_school_id",
        "number AS school_number",
        "name AS school_name",
        "school_market_sk",
        "to_date(opened) AS opening_date",
        "coalesce(ftecapacity, 0) AS capacity",
        "region AS state_code",
        "postalcode AS zip_code",
    )
    _merge_with_settings(run, batch, snapshot, SCHOOL_SCD2)


def fill_children(run: Run, batch: Batch) -> None:
    """Load the child dimension. A new person or school version also creates a new child version."""
    children = _read_extract_with_dimension_keys(run, "child_extract", batch)
    _merge_with_settings(
        run,
        batch,
        children.withColumnsRenamed(
            {"id": CHILD_SCD2.key, "isdropinonly": "drop_in_ind"}
        ),
        CHILD_SCD2,
    )


def fill_employees(run: Run, batch: Batch) -> None:
    """Load the employee dimension, tracking job titles and resolving person and school keys as for children."""
    employees = _read_extract_with_dimension_keys(run, "employee_extract", batch)
    _merge_with_settings(
        run,
        batch,
        employees.withColumnsRenamed(
            {"id": EMPLOYEE_SCD2.key, "jobtitle": "job_title"}
        ),
        EMPLOYEE_SCD2,
    )


def merge_snapshot(batch: Batch, snapshot: DataFrame, spec: Scd2) -> None:
    """Merge a full snapshot into the batch's table. Rows that violate a column constraint are quarantined."""
    table = batch.table
    conformed_df = conform_to_schema(snapshot, table.fields(*spec.tracked))
    result = scd2_merge(
        batch.warehouse.read(table), conformed_df, spec, batch.lineage, batch.scratch
    )
    if result.rejected:
        batch.quarantine(result.rejects)
    if (
        result.inserted
        or result.updated
        or result.deleted
        or not batch.warehouse.folders(table)
    ):
        batch.replace(table, result.dimension)
    batch.inserted, batch.updated, batch.deleted = (
        result.inserted,
        result.updated,
        result.deleted,
    )


def _merge_with_settings(
    run: Run, batch: Batch, snapshot: DataFrame, spec: Scd2
) -> None:
    merge_snapshot(
        batch, snapshot, spec.corrected() if run.settings.corrected_history else spec
    )


def _read_extract_with_dimension_keys(run: Run, source: str, batch: Batch) -> DataFrame:
    """Read an extract and add the person and school surrogate keys that were current on the extract date.

    Rows missing either key are dropped. Schools are joined on school number, which several current versions
    may share; rows with such an ambiguous match are flagged for rejection.
    """
    extract_date = batch.as_of
    reject_reason = when(count("*") > 1, "school_sk: ambiguous")
    current_schools = (
        get_current_rows(run.members(schema.DIM_SCHOOL, extract_date))
        .groupBy("school_number")
        .agg(F.max("school_sk").alias("school_sk"), reject_reason.alias(REJECT_REASON))
    )
    schools, _ = batch.scratch.save(
        join_schools_by_number(
            run.sources.extract("school_extract", extract_date), current_schools
        )
    )
    extract_df = run.sources.extract(source, extract_date).withColumnRenamed(
        "schoolid", "school_id"
    )
    current_persons = get_current_rows(
        run.members(schema.DIM_PERSON, extract_date)
    ).selectExpr("fms_person_id AS id", "person_sk")
    # Join persons first, while the deduplicated extract is still partitioned by id.
    matched_df = extract_df.dropDuplicates(["id"]).join(current_persons, "id")
    return salted_join(
        matched_df, schools, ["school_id"], spread_by="id", profile=extract_df
    )
