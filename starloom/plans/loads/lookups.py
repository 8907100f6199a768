"""Loads for the unversioned dimensions: date, program and five label lookups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starloom.functions.dates import MIN_DATE, MAX_DATE, DayRange
from starloom.functions.text import fold
from starloom.operators.calendar import build_date_dimension
from starloom.operators.constraints import conform_to_schema
from starloom.operators.lookups import build_code_dimension_rows, merge_lookup_dimension
from starloom.operators.ordering import SortOrder
from starloom.operators.versions import add_lineage_columns, with_unknown_member
from starloom.plans.loads.run import Run
from starloom.plans.staging.schools import exclude_test_schools
from starloom.storage.table import SOURCE_ROWS
from starloom.storage.warehouse import Batch

CALENDAR_RANGE = DayRange(date(1900, 1, 1), date(2099, 12, 30))

# Program codes from the operations system, spelled as in its UI. It has no lookup table for them, and no code 7.
PROGRAMS = {
    0: "NONE",
    1: "Infants",
    2: "First Stemps",
    3: "Pre Toddlers",
    4: "Toddlers",
    5: "Get Set",
    6: "Pre School",
    8: "Pre Kindergarten",
    9: "Kindergarten",
    10: "Kindergarten Enrichment",
    11: "Before & After School",
    12: "Before School",
    13: "After School",
    14: "Summer Program",
    15: "Toddleroo",
    16: "Pre School Prep",
    17: "State Pre K",
    18: "Junior Kindergarten",
    19: "First Grade",
}

_FULL_DATE_RANGE = DayRange(MIN_DATE, MAX_DATE)


def fill_calendar(run: Run, batch: Batch) -> None:
    """Rebuild ``dim_date``."""
    dates_df = add_lineage_columns(
        build_date_dimension(run.warehouse.spark, CALENDAR_RANGE), batch.lineage
    )
    batch.deleted = run.members(batch.table).count()
    batch.inserted = (
        batch.replace(batch.table, with_unknown_member(dates_df, batch.table)) - 1
    )


def fill_programs(run: Run, batch: Batch) -> None:
    """Insert the ``PROGRAMS`` that are missing from ``dim_program``."""
    table = batch.table
    existing_df = run.warehouse.read(table)
    existing_codes = {
        code
        for (code,) in existing_df.select(table.sk)
        .filter(col(table.sk).isin(*PROGRAMS))
        .collect()
    }
    missing_programs = {
        code: name for code, name in PROGRAMS.items() if code not in existing_codes
    }
    if missing_programs:
        _append_members(
            batch,
            build_code_dimension_rows(
                existing_df, missing_programs, table.sk, table.label
            ),
            len(missing_programs),
            _FULL_DATE_RANGE,
        )


def fill_markets(run: Run, batch: Batch) -> None:
    """Insert new markets from an extract, excluding test schools. Both validity dates are the first-seen date."""
    schools = exclude_test_schools(run.sources.extract("school_extract", batch.as_of))
    _append_new_labels(
        batch,
        schools.select("regionnumber"),
        validity=DayRange(batch.as_of, batch.as_of),
    )


def fill_enrollment_statuses(run: Run, batch: Batch) -> None:
    """Insert new event types from the enrollment log, assigning surrogate keys in descending label order."""
    _append_new_labels(
        batch,
        run.sources.read("child_event").select("type"),
        [fold(batch.table.label).desc()],
    )


def fill_employment_statuses(run: Run, batch: Batch) -> None:
    """Insert new event types from the employment log."""
    _append_new_labels(batch, run.sources.read("employee_event").select("type"))


def fill_incident_types(run: Run, batch: Batch) -> None:
    """Insert new CRM subject titles. The CRM has no subtypes, so that column stays null."""
    _append_new_labels(batch, run.sources.read("incident_subject").select("title"))


def fill_site_visit_types(run: Run, batch: Batch) -> None:
    """Insert new review forms in ``form_id`` order. New forms that share a name each get their own surrogate key."""
    _append_new_labels(
        batch,
        run.sources.read("review_form").select("form_name", "form_id"),
        ["form_id"],
        distinct=False,
    )


def _append_new_labels(
    batch: Batch,
    source_df: DataFrame,
    order_by: SortOrder | None = None,
    distinct: bool = True,
    validity: DayRange = _FULL_DATE_RANGE,
) -> None:
    """Append new labels from the first column of ``source_df``, and quarantine those that violate a constraint."""
    table, label_col = batch.table, batch.table.label
    renamed = source_df.withColumnRenamed(source_df.columns[0], label_col)
    validated = conform_to_schema(
        renamed.groupBy(renamed.columns).agg(count("*").alias(SOURCE_ROWS)),
        table.fields(label_col),
    )
    result = merge_lookup_dimension(
        batch.warehouse.read(table),
        validated,
        label_col,
        table.sk,
        batch.scratch,
        order_by,
        distinct,
    )
    if result.rejected:
        batch.quarantine(result.rejects)
    _append_members(batch, result.additions, result.inserted, validity)


def _append_members(
    batch: Batch, members: DataFrame, row_count: int, validity: DayRange
) -> None:
    table = batch.table
    with_lineage = add_lineage_columns(members, batch.lineage, *validity)
    new_rows = with_lineage.withColumns(
        {
            name: lit(None)
            for name in set(table.schema.names) - set(with_lineage.columns)
        }
    )
    if not batch.warehouse.folders(table):
        batch.append(table, with_unknown_member(new_rows, table))
    elif row_count:
        batch.append(table, new_rows)
    batch.inserted = row_count
