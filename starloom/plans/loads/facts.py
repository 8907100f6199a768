"""Loads for the four fact tables. Each is a full refresh, so late and corrected source rows are always picked up.

A fact row is stored once per version of the dimension members it references, regardless of validity period,
and readers filter to the version they need. ``Settings.fact_versions`` can limit this to current versions.
Fact files are sorted by key, so a query for one school or employee can skip most of the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from starloom.operators.constraints import reject_incomplete
from starloom.operators.facts import build_daily_snapshot, reject_grain_conflicts
from starloom.operators.intervals import STATUS
from starloom.operators.joins import salted_join
from starloom.operators.keys import resolve_surrogate_keys
from starloom.operators.versions import select_versions, add_lineage_columns
from starloom.plans import schema
from starloom.plans.loads.run import Run
from starloom.plans.staging import employment, enrollment
from starloom.plans.staging.incidents import (
    BAD_NUMBER,
    get_reject_reason,
    with_incident_type,
    with_school_number,
)
from starloom.plans.staging.schools import join_children_by_school, parse_school_numbers
from starloom.plans.staging.visits import get_quality_reviews
from starloom.sources.tables import Sources
from starloom.storage.scratch import Scratch
from starloom.storage.table import REJECT_REASON, Table
from starloom.storage.warehouse import Batch


def fill_enrollment_fact(run: Run, batch: Batch) -> None:
    """Load one row per day of the report year on which a child had a program status, under the current school."""
    sources, settings = run.sources, run.settings
    schools, _ = batch.scratch.save(
        _with_school_versions(
            run, parse_school_numbers(sources.last_extract("school_extract"))
        )
    )
    spans = enrollment.snapshot_spans(
        enrollment.read_timeline_events(sources, settings), settings
    )
    spans = _with_member_versions(
        run, spans, schema.DIM_CHILD, ("childid", "fms_child_id")
    )
    spans = spans.join(
        join_children_by_school(sources, schools), "childid"
    ).withColumnRenamed("program", "program_sk")
    staged_spans, _ = batch.scratch.save(
        _with_label_key(run, spans, STATUS, schema.DIM_ENROLLMENT_STATUS).drop(STATUS)
    )
    date_key_col = schema.get_date_key_column(batch.table)
    snapshot = build_daily_snapshot(
        staged_spans,
        settings.report_days,
        batch.table.key,
        date_key_col,
        as_date_key=True,
        as_ranges=True,
    )

    rejected_events = _find_incomplete_rows(
        sources, "child_event", "childid", "type", "dateofoccurrence"
    )
    rejected_transitions = _find_incomplete_rows(
        sources, "child_transition", "childid", "actualtransitiondate"
    )
    batch.quarantine(
        rejected_events.unionByName(rejected_transitions, allowMissingColumns=True)
    )
    batch.refresh(add_lineage_columns(snapshot, batch.lineage), explode=date_key_col)


def fill_employment_fact(run: Run, batch: Batch) -> None:
    """Load one row per day of the report year and the prior year on which an employee had a status."""
    sources, settings = run.sources, run.settings
    employee_dim = schema.DIM_FRANCHISE_EMPLOYEE
    spans = employment.build_snapshot_spans(sources, settings, settings.employment_days)
    spans = _with_member_versions(
        run, spans, employee_dim, ("employeeid", "fms_employee_id")
    )
    spans = _with_label_key(run, spans, STATUS, schema.DIM_EMPLOYMENT_STATUS)
    date_key_col = schema.get_date_key_column(batch.table)
    snapshot = build_daily_snapshot(
        spans,
        settings.employment_days,
        batch.table.key,
        date_key_col,
        as_date_key=True,
        as_ranges=True,
    )
    batch.quarantine(
        _find_incomplete_rows(
            sources, "employee_event", "employeeid", "type", "dateofoccurrence"
        )
    )
    batch.refresh(snapshot, explode=date_key_col)


def fill_incident_fact(run: Run, batch: Batch) -> None:
    """Load one row per CRM case, looking up the school by number and the incident type by title."""

    def resolve_keys(incidents: DataFrame) -> DataFrame:
        df = _with_school_versions(run, incidents)
        return df.withColumnsRenamed(
            {"createdon": "incident_date", "description": "incident_desc"}
        )

    cases = run.sources.read("incident").filter(
        run.settings.incident_days.holds("createdon")
    )
    refresh_transaction_fact(
        batch, validate_incidents(run, cases, batch.scratch), resolve_keys
    )


def fill_site_visit_fact(run: Run, batch: Batch) -> None:
    """Load one row per quality visit, looking up the school by number, the type by form name, and the date key."""

    def resolve_keys(visits: DataFrame) -> DataFrame:
        df = salted_join(
            _with_school_versions(run, visits),
            run.sources.read("review_form"),
            ["form_id"],
        )
        df = _with_label_key(run, df, "form_name", schema.DIM_SITE_VISIT_TYPE)
        df = resolve_surrogate_keys(
            df,
            run.members(schema.DIM_DATE),
            ("visit_time", "date_value"),
            "date_sk",
            match="day",
        )
        return df.withColumnRenamed("date_sk", "site_visit_date_sk")

    reviews = get_quality_reviews(
        run.sources.read("review"), run.settings
    ).dropDuplicates(["review_id"])
    flagged = reviews.withColumn(
        REJECT_REASON, when(isnull("school_number"), BAD_NUMBER)
    )
    validated = reject_grain_conflicts(
        flagged, "review_id", ["school_number", "visit_date"], batch.scratch
    )
    refresh_transaction_fact(batch, validated, resolve_keys)


def validate_incidents(run: Run, cases: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate cases and add their ``school_versions`` count, ``incident_type_sk`` and any ``reject_reason``.

    Each school version has one school number, so cases that conflict on the fact's key also conflict on that
    number. Conflicts are detected here, before the join to school versions fans out the rows.
    """
    cases_with_school = with_school_number(cases)
    deduplicated = cases_with_school.dropDuplicates(["incidentid"])
    joined = salted_join(
        deduplicated,
        count_school_versions(run),
        ["school_number"],
        "left",
        spread_by="incidentid",
        profile=cases_with_school,
    )
    flagged = with_incident_type_key(run, joined).withColumn(
        REJECT_REASON,
        get_reject_reason("school_versions", "incident_type_sk", run.settings),
    )
    return reject_grain_conflicts(
        flagged,
        "incidentid",
        ["school_number", "incident_type_sk", "createdon"],
        scratch,
    )


def count_school_versions(run: Run) -> DataFrame:
    """Count the ``school_versions`` that facts join to for each ``school_number``."""
    return (
        get_fact_dimension_versions(run, schema.DIM_SCHOOL)
        .groupBy("school_number")
        .agg(count("*").alias("school_versions"))
    )


def get_fact_dimension_versions(run: Run, dimension: Table) -> DataFrame:
    """Return the dimension versions that facts join to, according to ``Settings.fact_versions``."""
    return select_versions(run.members(dimension), run.settings.fact_versions)


def with_incident_type_key(run: Run, cases: DataFrame) -> DataFrame:
    """Add the ``incident_type_sk`` of each case's subject, or null if its title is not in the dimension."""
    cases_with_type = with_incident_type(cases, run.sources, "left")
    return _with_label_key(
        run,
        cases_with_type,
        "incident_type",
        schema.DIM_INCIDENT_TYPE,
        keep_unmatched=True,
    )


def refresh_transaction_fact(
    batch: Batch, validated: DataFrame, resolve_keys: Callable[[DataFrame], DataFrame]
) -> None:
    """Quarantine rows with a ``reject_reason``, apply ``resolve_keys`` to the rest, and overwrite the fact table."""
    is_valid = col(REJECT_REASON).isNull()
    batch.quarantine(validated.filter(~is_valid))
    batch.refresh(
        resolve_keys(validated.filter(is_valid)).sortWithinPartitions(*batch.table.key)
    )


def _with_member_versions(
    run: Run, spans: DataFrame, dimension: Table, join_keys: tuple[str, str]
) -> DataFrame:
    """Add surrogate keys. Spans are partitioned by entity and bounded by the calendar, so no salting is needed."""
    version_scope = run.settings.fact_versions
    return resolve_surrogate_keys(
        spans,
        run.members(dimension),
        join_keys,
        dimension.sk,
        versions=version_scope,
        skewed=False,
    )


def _with_school_versions(run: Run, df: DataFrame) -> DataFrame:
    schools = run.members(schema.DIM_SCHOOL)
    join_keys = ("school_number", "school_number")
    return resolve_surrogate_keys(
        df, schools, join_keys, "school_sk", "integer", run.settings.fact_versions
    )


def _with_label_key(
    run: Run,
    df: DataFrame,
    label_col: str,
    lookup_table: Table,
    keep_unmatched: bool = False,
) -> DataFrame:
    lookup_df = run.warehouse.read(lookup_table)
    return resolve_surrogate_keys(
        df,
        lookup_df,
        (label_col, lookup_table.label),
        lookup_table.sk,
        "label",
        keep_unmatched=keep_unmatched,
    )


def _find_incomplete_rows(
    sources: Sources, table_name: str, *required_cols: str
) -> DataFrame:
    return reject_incomplete(sources.read(table_name), *required_cols).withColumn(
        "source_table", lit(table_name)
    )
