"""Test streaming jobs with incremental input, out-of-order data, late duplicates and crashes around commits."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from starloom import jobs
from starloom.crosscheck import build_crosscheck_sql
from starloom.plans.maintenance.person_history import PERSON_HISTORY
from starloom.storage.warehouse import Warehouse
from starloom.streaming import incidents
from starloom.streaming.enrollment import INCOMPLETE_EVENTS, LANDED_EVENTS
from starloom.streaming.feeds import StreamOptions
from starloom.streaming.incidents import LIVE_INCIDENTS, UNMATCHED_CASES
from tests.awkward_sources import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    day,
    append_source_file,
    parse_timestamp,
    collect_sorted_rows,
    write_sources,
)

SOURCE_TABLES = generate_edge_case_tables(seed=2)
STREAM_JOB_SOURCES = {
    "stream_event_landing": ["child_event"],
    "stream_child_status": ["child_event"],
    "stream_person_history": ["person_extract"],
    "stream_employment_intervals": ["employee_event"],
    "stream_capacity_windows": ["school_statistic"],
    "stream_incident_fact": ["incident"],
    "stream_incident_bursts": ["incident"],
    "stream_failed_visit_incidents": ["review", "incident"],
}
TARGET_AND_QUARANTINE_TABLES = {
    "stream_event_landing": (LANDED_EVENTS, INCOMPLETE_EVENTS),
    "stream_incident_fact": (LIVE_INCIDENTS, UNMATCHED_CASES),
}


def split_into_three_deliveries(table):
    rows = SOURCE_TABLES[table]
    if table != "person_extract":
        return [rows[offset::3] for offset in range(3)]
    first, second, third, fourth = sorted({row[1] for row in rows})
    return [
        [row for row in rows if row[1] in dates]
        for dates in ([first], [second, third], [fourth])
    ]


def crash_at_next_commit(patch, after_commit):
    original_commit = Warehouse.commit

    def failing_commit(warehouse, batch):
        if after_commit:
            original_commit(warehouse, batch)
        raise RuntimeError("stopped for the test")

    patch.setattr(Warehouse, "commit", failing_commit)


@pytest.mark.parametrize("name", STREAM_JOB_SOURCES)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, tmp_path, monkeypatch, name
):
    static_tables = {
        table: rows
        for table, rows in SOURCE_TABLES.items()
        if table not in STREAM_JOB_SOURCES[name]
    }
    source_dir = write_sources(tmp_path / "sources", **static_tables)
    warehouse_dir = str(tmp_path / "warehouse")

    def run_stream(delivery_index=None):
        for table in STREAM_JOB_SOURCES[name] if delivery_index is not None else []:
            append_source_file(
                source_dir, table, split_into_three_deliveries(table)[delivery_index]
            )
        return getattr(jobs, name)(spark, source_dir, warehouse_dir)

    initial_rows = collect_sorted_rows(run_stream(0))
    # Crash twice: between the file write and the commit, then between the commit and Spark's checkpoint.
    for delivery_index, after_commit in ((1, False), (None, True)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            crash_at_next_commit(patch, after_commit)
            run_stream(delivery_index)
    result_df = run_stream(2)

    assert collect_sorted_rows(result_df) != initial_rows
    assert_matches_sql(result_df, source_dir, build_crosscheck_sql(name))
    if name in TARGET_AND_QUARANTINE_TABLES:
        warehouse, (table,) = Warehouse(spark, warehouse_dir), STREAM_JOB_SOURCES[name]
        ids = [
            row
            for sink in TARGET_AND_QUARANTINE_TABLES[name]
            for row in collect_sorted_rows(warehouse.read(sink), *sink.key)
        ]
        assert sorted(ids) == sorted({row[:1] for row in SOURCE_TABLES[table]})


def test_status_keys_are_contiguous_and_stable_across_restarts(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    warehouse_dir = str(tmp_path / "warehouse")
    status_keys = {}
    for event_types in (["TOUR", "hold"], ["Hold ", "A", None], ["z", "", "x" * 51]):
        for event_type in event_types:
            append_source_file(
                source_dir,
                "child_event",
                [
                    (
                        1,
                        1,
                        event_type,
                        None,
                        None,
                        parse_timestamp(f"2019-01-0{1 + len(status_keys)}"),
                    )
                ],
            )
        result_df = jobs.stream_status_lookup(
            spark, source_dir, warehouse_dir, StreamOptions(max_files=2)
        )
        previous_keys = status_keys
        status_keys = dict(collect_sorted_rows(result_df, "status", "status_sk"))
        assert previous_keys.items() < status_keys.items()
        assert sorted(status_keys.values()) == list(range(len(status_keys)))
    assert_matches_sql(
        result_df,
        source_dir,
        build_crosscheck_sql("status_sightings"),
        all_columns=False,
    )


def test_late_incident_merges_two_bursts(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    warehouse_dir = str(tmp_path / "warehouse")

    def ingest_and_get_bursts(*days):
        append_source_file(
            source_dir,
            "incident",
            [
                (
                    day_of_month,
                    "7",
                    "a",
                    parse_timestamp(f"2019-01-{day_of_month:02d}"),
                    None,
                )
                for day_of_month in days
            ],
        )
        bursts = collect_sorted_rows(
            jobs.stream_incident_bursts(spark, source_dir, warehouse_dir)
        )
        return [
            (start.day, end.day, incident_count)
            for _, _, start, end, incident_count in bursts
        ]

    assert ingest_and_get_bursts(1, 2, 3, 9, 10, 11, 20) == [(1, 3, 3), (9, 11, 3)]
    assert ingest_and_get_bursts(6, 2) == [(1, 11, 7)]


def test_split_extract_fails_stream_until_full_extract_is_merged(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    warehouse_dir = str(tmp_path / "warehouse")

    def ingest_and_get_person_ids(*ids):
        # Synthetic person records.
        append_source_file(
            source_dir,
            "person_extract",
            [(person_id, day("2019-03-01"), "Ana", None, None) for person_id in ids],
        )
        return collect_sorted_rows(
            jobs.stream_person_history(spark, source_dir, warehouse_dir), "id"
        )

    assert (
        ingest_and_get_person_ids(1, 2)
        == ingest_and_get_person_ids(2, 2)
        == [(1,), (2,)]
    )
    with pytest.raises(StreamingQueryException, match="merged without 1 persons"):
        ingest_and_get_person_ids(2, 3)
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(warehouse.audit.table(), "batch_sk", "status_code") == [
        (-1, "S"),
        (0, "S"),
        (1, "F"),
    ]

    warehouse.undo(PERSON_HISTORY)
    jobs.person_history_corrected(spark, source_dir, warehouse_dir)
    assert ingest_and_get_person_ids() == [(1,), (2,), (3,)]


def test_micro_batch_joins_only_stored_rows_for_matching_schools_and_weeks(
    spark, tmp_path, monkeypatch
):
    historical_incidents = [
        (i, str(i % 50), "a", parse_timestamp(f"2019-{1 + i // 50:02d}-15 12:00"), None)
        for i in range(600)
    ]
    source_dir = write_sources(tmp_path / "sources", incident=historical_incidents)
    warehouse_dir = str(tmp_path / "warehouse")
    jobs.stream_failed_visit_incidents(spark, source_dir, warehouse_dir)

    right_row_counts = []
    original_join = incidents.followed_within
    monkeypatch.setattr(
        incidents,
        "followed_within",
        lambda *args: right_row_counts.append(args[1].count()) or original_join(*args),
    )
    append_source_file(
        source_dir,
        "review",
        [(1, 1, "7", parse_timestamp("2019-03-01 12:00"), True, "Failed", Decimal(10))],
    )
    assert collect_sorted_rows(
        jobs.stream_failed_visit_incidents(spark, source_dir, warehouse_dir),
        "incidentid",
    ) == [(107,)]
    assert right_row_counts == [1, 0]
