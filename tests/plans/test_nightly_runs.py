"""Tests for incremental loads, failures, milestones and erasure, using synthetic data and hand-computed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom import jobs
from starloom.plans import schema
from starloom.plans.loads.milestones import CHILD_MILESTONE_FACT, merge_milestones
from starloom.plans.loads.run import Run
from starloom.plans.loads.star import load_tables, rollback_last_load
from starloom.settings import Settings
from tests.plans.franchise import FRANCHISE_TABLES, JULY, MARCH, make_school
from tests.support import (
    day,
    append_source_file,
    parse_timestamp,
    collect_sorted_rows,
    write_sources,
)

FEBRUARY = day("2020-02-06")
PERSONS = [
    (1, MARCH, "Stays", "Here", None),
    (2, MARCH, "Leaver", "Gone", parse_timestamp("2011-11-11")),
    (3, MARCH, "Leaver" * 20, "Gone", None),
    (4, MARCH, "Long" * 30, "Here", None),
    (1, JULY, "Stays", "Here", None),
    (4, JULY, "Long" * 30, "Here", None),
]


def read_stored_text(root):
    tables = (
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(root).rglob("*.parquet")
    )
    return repr([*tables, *(path.read_text() for path in Path(root).rglob("*.json"))])


def test_next_day_load_merges_new_data_and_rebuilds_facts(spark, tmp_path):
    source_dir = write_sources(tmp_path, **FRANCHISE_TABLES)
    # School 1 is renamed and the other three close. All enrollment events are recorded after the first nightly run.
    append_source_file(
        source_dir, "school_extract", [make_school(1, "7", name="Elm", taken=FEBRUARY)]
    )
    append_source_file(
        source_dir, "person_extract", [(10, day("2020-02-07"), "Not", "Yet", None)]
    )
    assert collect_sorted_rows(jobs.warehouse_next_day_load(spark, source_dir)) == [
        ("dim_child", 4, 4, 0, 0, 4),
        ("dim_date", 73_048, 73_048, 1, None, None),
        ("dim_employment_status", 2, 2, 1, None, None),
        ("dim_enrollment_status", 0, 5, 1, None, None),
        ("dim_franchise_employee", 3, 3, 0, 0, 3),
        ("dim_incident_type", 1, 1, 1, None, None),
        ("dim_person", 7, 7, 0, 0, 7),
        ("dim_program", 19, 19, 0, None, None),
        ("dim_school", 4, 5, 1, 4, 1),
        ("dim_school_market", 2, 2, 1, None, None),
        ("dim_site_visit_type", 2, 2, 1, None, None),
        ("enrollment_fact", 0, 2 * 17, 1, None, None),
        ("franchise_employment_fact", 0, 10, 1, None, None),
        ("incident_fact", 0, 2 * 1, 1, None, None),
        ("site_visit_fact", 3, 2 * 3, 1, None, None),
    ]


def test_current_view_reflects_loads_and_rollbacks_from_another_session(
    spark, tmp_path
):
    source_dir = write_sources(tmp_path / "sources", person_extract=PERSONS)
    root = str(tmp_path / "ware house")
    reader_session = spark.newSession()

    def get_current_ids():
        return [
            person_id
            for (person_id,) in collect_sorted_rows(
                reader_session.sql("SELECT fms_person_id FROM dim_person_cur")
            )
        ]

    jobs.load_dim_person(
        reader_session, source_dir, root, Settings(run_date=day("2019-01-01"))
    )
    assert get_current_ids() == [-1]
    jobs.load_dim_person(spark, source_dir, root, Settings(run_date=day("2019-04-01")))
    assert get_current_ids() == [-1, 1, 2]
    jobs.load_dim_person(spark, source_dir, root)
    assert get_current_ids() == [-1, 1]
    rollback_last_load(Run.open(spark, source_dir, root).warehouse, schema.DIM_PERSON)
    assert get_current_ids() == [-1, 1, 2]


def test_new_source_rows_trigger_fact_rebuild_for_same_run_date(spark, tmp_path):
    run = load_tables(
        Run.open(spark, write_sources(tmp_path, **FRANCHISE_TABLES)),
        [schema.INCIDENT_FACT],
    )
    append_source_file(
        tmp_path,
        "incident",
        [(6, "8", "a", parse_timestamp("2019-02-02"), "entered late")],
    )
    assert (
        load_tables(run, [schema.INCIDENT_FACT]).rows(schema.INCIDENT_FACT).count() == 2
    )
    assert [
        len(run.warehouse.loads_of(table))
        for table in (schema.INCIDENT_FACT, schema.DIM_INCIDENT_TYPE)
    ] == [2, 1]
    assert run.rows(schema.INCIDENT_FACT.quarantine).count() == 3


def test_failed_loads_are_audited_with_phase_and_invisible_to_readers(spark, tmp_path):
    scd2_phases = ("STAGE", "INSERT")
    lookup_phases = (None, None)
    fact_phases = ("LOAD", "LOAD")
    expected = {
        "dim_child": (scd2_phases, 0, 4),
        "dim_employment_status": (lookup_phases, 0, 2),
        "dim_enrollment_status": (lookup_phases, 0, 5),
        "dim_franchise_employee": (scd2_phases, 0, 3),
        "dim_incident_type": (lookup_phases, 0, 1),
        "dim_person": (scd2_phases, 7, 8),
        "dim_school": (scd2_phases, 0, 4),
        "dim_school_market": (lookup_phases, 0, 2),
        "dim_site_visit_type": (lookup_phases, 0, 2),
        "enrollment_fact": (("WORK", "LOAD"), 0, 17),
        "franchise_employment_fact": (fact_phases, 0, 10),
        "incident_fact": (fact_phases, 0, 1),
        "site_visit_fact": (fact_phases, 0, 3),
    }
    append_source_file(
        write_sources(tmp_path, **FRANCHISE_TABLES),
        "person_extract",
        [(30, JULY, "Bo", "Day", None)],
    )
    attempts = collect_sorted_rows(jobs.warehouse_failure_audit(spark, str(tmp_path)))
    assert [(*row[:4], row[5]) for row in attempts] == [
        row
        for table_name, (
            (read_phase, write_phase),
            count_before,
            count_after,
        ) in expected.items()
        for row in (
            (table_name, 1, "F", read_phase, count_before),
            (table_name, 2, "F", write_phase, count_before),
            (table_name, 3, "S", None, count_after),
        )
    ]
    for _, attempt, _, phase, message, _ in attempts:
        if attempt == 3:
            assert message is None
        else:
            assert ("cannot be read", "already exists")[attempt - 1] in message and len(
                message
            ) <= 500
            assert message.startswith(f"{phase}: ") == (phase is not None)


def test_backdated_event_updates_milestone_and_merge_is_idempotent(spark, tmp_path):
    event_specs = [
        (10, "INQUIRY", "2019-01-10", "2019-01-10"),
        (10, "Enrollment ", "2019-02-01", "2019-02-01"),
        (10, "ENROLLMENT", "2019-01-05", "2019-12-05"),
        (11, "TOUR", "2019-03-01", "2019-03-01"),
        (11, "TOUR", "2019-12-02", "2019-12-02"),
        (12, "HOLD", "2019-03-01", "2019-03-01"),
        (99, "GRADUATION", "2020-02-06 18:00", "2020-02-06"),
    ]
    events = [
        (
            i,
            child_id,
            event_type,
            parse_timestamp(occurred_at),
            None,
            parse_timestamp(recorded_at),
        )
        for i, (child_id, event_type, occurred_at, recorded_at) in enumerate(
            event_specs
        )
    ]
    source_dir = write_sources(
        tmp_path / "in", **{**FRANCHISE_TABLES, "child_event": events}
    )
    root = str(tmp_path / "out")
    assert collect_sorted_rows(
        jobs.load_child_milestone_fact(spark, source_dir, root)
    ) == [
        (10, 0, 0, 20190110, -1, -1, 20190105, -1, -1, -5, "update"),
        (11, 1, 0, -1, 20190301, -1, -1, -1, -1, None, "none"),
        (99, -1, -1, -1, -1, -1, -1, -1, 20200206, None, "insert"),
    ]
    run = Run.open(spark, source_dir, root)
    folders = run.warehouse.folders(CHILD_MILESTONE_FACT)
    merge_milestones(run, run.sources.read("child_event"))
    assert run.warehouse.folders(CHILD_MILESTONE_FACT) == folders


def test_erasure_purges_pii_and_is_irreversible_and_idempotent(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", person_extract=PERSONS)
    root = str(tmp_path / "warehouse")
    erasure_result = collect_sorted_rows(
        jobs.erase_departed_persons(spark, source_dir, root)
    )
    assert [(*row[:5], row[-1]) for row in erasure_result] == [
        (0, 1, "Stays", "Here", None, False),
        (1, 2, *[None] * 3, True),
    ]
    stored_text = read_stored_text(root)
    assert "LongLong" in stored_text and "DEFAULT PERSON" in stored_text
    assert not any(
        value in stored_text for value in ("Leaver", "Gone", "(2011, 11, 11")
    )

    run = Run.open(spark, source_dir, root)
    rows_before = collect_sorted_rows(run.warehouse.read(schema.DIM_PERSON))
    with pytest.raises(LookupError, match="cannot be undone"):
        rollback_last_load(run.warehouse, schema.DIM_PERSON)
    with pytest.raises(LookupError, match="are gone"):
        run.warehouse.read(schema.DIM_PERSON, MARCH)

    assert (
        collect_sorted_rows(jobs.erase_departed_persons(spark, source_dir, root))
        == erasure_result
    )
    warehouse = Run.open(spark, source_dir, root).warehouse
    assert collect_sorted_rows(warehouse.read(schema.DIM_PERSON)) == rows_before
    assert [
        batch.row_update_count for batch in warehouse.loads_of(schema.DIM_PERSON)[2:]
    ] == [1, 0]


def test_erasure_warns_about_folders_from_earlier_runs_and_defers_to_retention_job(
    spark, tmp_path
):
    source_dir = write_sources(tmp_path / "sources", person_extract=PERSONS)
    root = str(tmp_path / "warehouse")
    jobs.load_dim_person(spark, source_dir, root, Settings(run_date=MARCH))
    with pytest.warns(UserWarning, match="dim_person/batch_sk=0"):
        jobs.erase_departed_persons(spark, source_dir, root)
    obsolete_folders = Run.open(spark, source_dir, root).warehouse.obsolete_folders(
        undoable=9
    )
    assert obsolete_folders == [
        "dim_person/batch_sk=0",
        "dim_person_quarantine/batch_sk=0",
    ]
