"""Load definitions and dependency-ordered scheduling for the star schema."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from starloom.plans import schema
from starloom.plans.loads import facts, lookups, versioned
from starloom.plans.loads.run import Run
from starloom.plans.loads.views import create_if_missing, register_current_view
from starloom.settings import Settings
from starloom.storage.table import Table
from starloom.storage.warehouse import Batch, Warehouse


class BatchInUseError(ValueError):
    """A batch cannot be undone while a batch that was built on it is in force."""


class LoadSpec(NamedTuple):
    """A table's batch load function and its upstream dependencies.

    If ``extracts`` names a source table, the load runs one batch per extract. Otherwise it runs one batch for
    the run date, which becomes stale when a source table in ``reads`` changes. With ``day_by_day``, a batch
    reads the upstream tables in ``needs`` as of its own date.
    """

    fill: Callable[[Run, Batch], None]
    needs: tuple[Table, ...] = ()
    extracts: str | None = None
    reads: tuple[str, ...] = ()
    day_by_day: bool = False

    def sees(self, upstream_date: date, batch_date: date) -> bool:
        """Return whether this load's batch for ``batch_date`` depends on the upstream batch for ``upstream_date``."""
        return upstream_date <= batch_date or not self.day_by_day


_PERSON_AND_SCHOOL = (schema.DIM_PERSON, schema.DIM_SCHOOL)

LOADS = {
    schema.DIM_SCHOOL_MARKET: LoadSpec(lookups.fill_markets, extracts="school_extract"),
    schema.DIM_PERSON: LoadSpec(versioned.fill_persons, extracts="person_extract"),
    schema.DIM_SCHOOL: LoadSpec(
        versioned.fill_schools, (schema.DIM_SCHOOL_MARKET,), "school_extract"
    ),
    schema.DIM_CHILD: LoadSpec(
        versioned.fill_children, _PERSON_AND_SCHOOL, "child_extract", day_by_day=True
    ),
    schema.DIM_FRANCHISE_EMPLOYEE: LoadSpec(
        versioned.fill_employees,
        _PERSON_AND_SCHOOL,
        "employee_extract",
        day_by_day=True,
    ),
    schema.DIM_DATE: LoadSpec(lookups.fill_calendar),
    schema.DIM_PROGRAM: LoadSpec(lookups.fill_programs),
    schema.DIM_ENROLLMENT_STATUS: LoadSpec(
        lookups.fill_enrollment_statuses, reads=("child_event",)
    ),
    schema.DIM_EMPLOYMENT_STATUS: LoadSpec(
        lookups.fill_employment_statuses, reads=("employee_event",)
    ),
    schema.DIM_INCIDENT_TYPE: LoadSpec(
        lookups.fill_incident_types, reads=("incident_subject",)
    ),
    schema.DIM_SITE_VISIT_TYPE: LoadSpec(
        lookups.fill_site_visit_types, reads=("review_form",)
    ),
    schema.ENROLLMENT_FACT: LoadSpec(
        facts.fill_enrollment_fact,
        (
            schema.DIM_SCHOOL,
            schema.DIM_CHILD,
            schema.DIM_PROGRAM,
            schema.DIM_DATE,
            schema.DIM_ENROLLMENT_STATUS,
        ),
        reads=("child_event", "child_transition"),
    ),
    schema.EMPLOYMENT_FACT: LoadSpec(
        facts.fill_employment_fact,
        (schema.DIM_FRANCHISE_EMPLOYEE, schema.DIM_EMPLOYMENT_STATUS, schema.DIM_DATE),
        reads=("employee_event",),
    ),
    schema.INCIDENT_FACT: LoadSpec(
        facts.fill_incident_fact,
        (schema.DIM_SCHOOL, schema.DIM_INCIDENT_TYPE),
        reads=("incident", "incident_subject"),
    ),
    schema.SITE_VISIT_FACT: LoadSpec(
        facts.fill_site_visit_fact,
        (schema.DIM_SCHOOL, schema.DIM_SITE_VISIT_TYPE, schema.DIM_DATE),
        reads=("review", "review_form"),
    ),
}


def load_tables(
    run: Run, tables: Iterable[Table], resume: bool = True, attempts: int = 1
) -> Run:
    """Load ``tables`` and their dependencies, and register current views for the SCD2 dimensions among them.

    Each table's batches run in date order on a dedicated thread. A batch starts once its upstream tables
    are loaded up to its extract date, so independent loads run concurrently on the cluster.

    An extract is never merged twice. With ``resume``, loads without extracts are also skipped if they have
    already succeeded with the same settings and source files, and no upstream table has been loaded since.
    A failed batch is retried under a new batch key, up to ``attempts`` tries in total. If the last one fails,
    downstream batches are skipped, the remaining batches finish, and then the error is raised.
    """
    futures_by_table: dict[Table, dict[date, Future]] = {}

    def submit_batches(table: Table, exit_stack: ExitStack) -> dict[date, Future]:
        if table not in futures_by_table:
            spec = LOADS[table]
            upstream_batches = [
                item
                for upstream in spec.needs
                for item in submit_batches(upstream, exit_stack).items()
            ]
            executor = exit_stack.enter_context(ThreadPoolExecutor(1, table.name))
            run_batch = inheritable_thread_target(run.warehouse.spark)(
                _run_batch_with_retries
            )
            futures = futures_by_table[table] = {}
            for day in _get_pending_dates(run, table, resume and not upstream_batches):
                upstream_futures = [
                    future
                    for as_of, future in upstream_batches
                    if spec.sees(as_of, day)
                ]
                futures[day] = executor.submit(
                    run_batch,
                    run,
                    table,
                    day,
                    [*upstream_futures, *futures.values()],
                    attempts,
                )
        return futures_by_table[table]

    with ExitStack() as exit_stack:
        for table in tables:
            submit_batches(table, exit_stack)
    for table, table_futures in futures_by_table.items():
        for future in table_futures.values():
            future.result()
        if table in schema.VERSIONED_DIMENSIONS:
            create_if_missing(run.warehouse, table)
            register_current_view(run.warehouse, table)
    return run


def open_or_load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    settings: Settings,
    tables: Iterable[Table],
) -> Run:
    """Return a run for reading ``tables``, loading them into a new warehouse if ``warehouse_dir`` is None.

    An existing warehouse is never modified.
    """
    run = Run.open(spark, source_dir, warehouse_dir, settings)
    if warehouse_dir is None:
        return load_tables(run, tables)
    for table in tables:
        if not run.warehouse.loads_of(table) and _get_pending_dates(
            run, table, resume=True
        ):
            raise LookupError(f"{table.name} has not been loaded in {warehouse_dir}")
        if table in schema.VERSIONED_DIMENSIONS:
            register_current_view(run.warehouse, table)
    return run


def rollback_last_load(warehouse: Warehouse, table: Table) -> int:
    """Roll back a table's latest batch and return its batch key.

    Raises ``BatchInUseError`` if a downstream table may reference keys from that batch.
    """
    latest_load = warehouse.newest_load(table)
    for downstream in (
        candidate for candidate, spec in LOADS.items() if table in spec.needs
    ):
        for record in warehouse.loads_of(downstream):
            if record.batch_sk > latest_load.batch_sk and LOADS[downstream].sees(
                latest_load.as_of, record.as_of
            ):
                raise BatchInUseError(
                    f"batch {record.batch_sk} of {downstream.name} builds on it; undo that first"
                )
    rolled_back_sk = warehouse.undo(table)
    if table in schema.VERSIONED_DIMENSIONS:
        create_if_missing(warehouse, table)
    return rolled_back_sk


def _get_pending_dates(run: Run, table: Table, resume: bool) -> list[date]:
    if LOADS[table].extracts:
        return run.pending_extracts(table, LOADS[table].extracts)
    return [] if resume and _is_up_to_date(run, table) else [run.settings.run_date]


def _is_up_to_date(run: Run, table: Table) -> bool:
    table_names = {t.name for t in (table, *LOADS[table].needs)}
    active_steps = [
        (batch.table_name, batch.step)
        for batch in run.warehouse.audit.in_force()
        if batch.table_name in table_names
    ]
    return active_steps[-1:] == [(table.name, _build_step_id(run, table))]


def _build_step_id(run: Run, table: Table) -> str:
    """Return a fingerprint of all inputs to a load without extracts, excluding its upstream tables."""
    if table is schema.DIM_PROGRAM:
        return f"codes={list(lookups.PROGRAMS)}"
    return f"{run.settings} sources={run.sources.version(*LOADS[table].reads)}"


def _run_batch_with_retries(
    run: Run, table: Table, day: date, prerequisites: list[Future], attempts: int
) -> None:
    for prerequisite in prerequisites:
        prerequisite.result()
    spec = LOADS[table]
    for attempts_left in reversed(range(attempts)):
        try:
            with run.warehouse.batch(
                table, day, step=None if spec.extracts else _build_step_id(run, table)
            ) as batch:
                batch.supersede_quarantine()
                spec.fill(run, batch)
            return
        except Exception:
            # Each attempt's error is recorded in the audit table, so only the last is re-raised.
            if not attempts_left:
                raise
