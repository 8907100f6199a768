"""Test the warehouse loads on a franchise dataset small enough to verify by hand. All names and records are synthetic."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from starloom import jobs
from starloom.functions.dates import MIN_DATE, MAX_DATE
from starloom.plans import schema
from starloom.plans.loads.run import OutOfOrderExtractError, Run
from starloom.plans.loads.star import (
    LOADS,
    BatchInUseError,
    load_tables,
    rollback_last_load,
)
from starloom.settings import DEFAULT_SETTINGS
from tests.plans.franchise import FRANCHISE_TABLES, JULY, MARCH, make_school
from tests.support import (
    day,
    append_source_file,
    parse_timestamp,
    collect_sorted_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return load_tables(
        Run.open(
            spark,
            write_sources(tmp_path_factory.mktemp("franchise"), **FRANCHISE_TABLES),
        ),
        LOADS,
    )


def summarize_day_ranges(run, fact, member_dim, status_dim, *extra_group_cols):
    """Return the first day, last day and day count for each member and status."""
    members_df = run.warehouse.read(member_dim).select(
        member_dim.sk, col(member_dim.columns[3].name).alias("id")
    )
    joined_df = (
        run.warehouse.read(fact)
        .join(members_df, member_dim.sk)
        .join(run.warehouse.read(status_dim), status_dim.sk)
    )
    date_key = schema.get_date_key_column(fact)
    return collect_sorted_rows(
        joined_df.groupBy("id", status_dim.label, *extra_group_cols).agg(
            F.min(date_key), F.max(date_key), count("*")
        )
    )


def test_schools_use_latest_capacity_without_falling_back_to_older_values(run):
    assert collect_sorted_rows(
        run.members(schema.DIM_SCHOOL), "school_number", "capacity"
    ) == [(7, 120), (8, 0), (9, 0), (10, 60)]


def test_enrollment_spans_overlap_on_change_date(run):
    assert summarize_day_ranges(
        run,
        schema.ENROLLMENT_FACT,
        schema.DIM_CHILD,
        schema.DIM_ENROLLMENT_STATUS,
        "program_sk",
    ) == [
        (10, "ENROLLMENT", 1, 20190102, 20190104, 3),
        (10, "ENROLLMENT", 2, 20190104, 20190106, 3),
        (10, "GRADUATION", -1, 20190106, 20190106, 1),
        (10, "REGISTRATION", -1, 20190101, 20190102, 2),
        (11, "ENROLLMENT", 7, 20191228, 20191231, 4),
        (13, "DEACTIVATION", -1, 20190301, 20190303, 3),
        (13, "GRADUATION", -1, 20190303, 20190303, 1),
    ]


def test_employment_fact_includes_days_whose_midnight_falls_within_interval(run):
    assert summarize_day_ranges(
        run,
        schema.EMPLOYMENT_FACT,
        schema.DIM_FRANCHISE_EMPLOYEE,
        schema.DIM_EMPLOYMENT_STATUS,
    ) == [
        (20, "HIRE", 20191201, 20191203, 3),
        (20, "SEPARATION", 20191203, 20191203, 1),
        (21, "HIRE", 20191229, 20191231, 3),
        (21, "SEPARATION", 20191229, 20191229, 1),
        (22, "HIRE", 20191202, 20191203, 2),
    ]


def test_transaction_facts_keep_only_qualifying_records_with_unique_keys(run):
    assert collect_sorted_rows(run.warehouse.read(schema.INCIDENT_FACT)) == [
        (0, 0, parse_timestamp("2020-02-06 15:00"), "kept")
    ]
    assert collect_sorted_rows(run.warehouse.read(schema.SITE_VISIT_FACT)) == [
        (0, 0, 20190501, True, 90),
        (0, 0, 20190502, False, 90),
        (0, 0, 20190503, False, 90),
    ]


def test_every_dimension_has_one_unknown_member_and_lineage(run):
    source_systems = {
        schema.DIM_DATE: "DERIVED",
        schema.DIM_INCIDENT_TYPE: "CRM",
        schema.DIM_SITE_VISIT_TYPE: "FORMAPP",
    }
    for table in schema.DIMENSIONS:
        validity = (
            (MARCH, MARCH)
            if table is schema.DIM_SCHOOL_MARKET
            else (MIN_DATE, MAX_DATE)
        )
        lineage_groups = run.warehouse.read(table).groupBy(
            col(table.sk) >= 0,
            "insert_batch_sk",
            "update_batch_sk",
            "src_system_code",
            "last_update_user",
            to_date("row_effective_date"),
            to_date("row_expiration_date"),
        )
        unknown, known = collect_sorted_rows(lineage_groups.count())
        batch_sk = run.warehouse.newest_load(table).batch_sk
        assert unknown == (False, -1, -1, "", "", MIN_DATE, MAX_DATE, 1)
        assert known[:-1] == (
            True,
            batch_sk,
            -1,
            source_systems.get(table, "FMS"),
            run.warehouse.user,
            *validity,
        )


def test_repeated_full_load_adds_no_batches_and_registers_current_views(spark, run):
    jobs.warehouse_full_load(spark, run.sources.folder, run.warehouse.root)
    assert collect_sorted_rows(
        run.warehouse.audit.table(), "batch_sk", "status_code"
    ) == [(batch_sk, "S") for batch_sk in range(-1, 15)]
    row_counts = [
        spark.table(f"{table.name}_cur").count()
        for table in schema.VERSIONED_DIMENSIONS
    ]
    assert row_counts == [1 + 7, 1 + 4, 1 + 4, 1 + 3]


def test_quarantine_summary_reports_rejected_rows(spark, run):
    summary = collect_sorted_rows(
        jobs.quarantine_summary(spark, run.sources.folder, run.warehouse.root)
    )
    assert [row[:4] for row in summary] == [
        ("dim_school", MARCH, "school_name: too long", 1),
        ("enrollment_fact", DEFAULT_SETTINGS.run_date, "childid: null", 1),
        ("incident_fact", DEFAULT_SETTINGS.run_date, "key_clash", 2),
        ("incident_fact", DEFAULT_SETTINGS.run_date, "no_school", 1),
        ("site_visit_fact", DEFAULT_SETTINGS.run_date, "key_clash", 2),
    ]
    assert json.loads(summary[0][4])["fms_school_id"] == 7


def test_integrity_report_detects_unvalidated_program_key_and_injected_violations(
    spark, run
):
    def collect_violations():
        report_df = jobs.warehouse_integrity_report(
            spark, run.sources.folder, run.warehouse.root
        )
        return collect_sorted_rows(report_df.filter("violations > 0"))

    warehouse = run.warehouse
    program_fk_violation = ("enrollment_fact", "foreign key program_sk", 4)
    assert collect_violations() == [program_fk_violation]
    invalid_dfs = {
        schema.EMPLOYMENT_FACT: warehouse.read(schema.EMPLOYMENT_FACT),
        schema.SITE_VISIT_FACT: warehouse.read(schema.SITE_VISIT_FACT).withColumn(
            "pass_ind", lit(None)
        ),
        schema.DIM_PERSON: run.members(schema.DIM_PERSON)
        .limit(1)
        .withColumns(
            {
                "person_sk": lit(99),
                "first_name": lit("x" * 101),
                "last_name": lit("x" * 101),
            }
        ),
    }
    for table, invalid_df in invalid_dfs.items():
        with warehouse.batch(table, DEFAULT_SETTINGS.run_date) as batch:
            batch.append(table, invalid_df)
    violations = collect_violations()
    for table in invalid_dfs:
        warehouse.undo(table)
    assert violations == [
        ("dim_person", "column limits", 1),
        program_fk_violation,
        ("franchise_employment_fact", "primary key", 10),
        ("site_visit_fact", "column limits", 3),
        ("site_visit_fact", "primary key", 3),
    ]


def test_integrity_report_scans_each_fact_twice(spark, run, conf):
    conf("spark.sql.maxMetadataStringLength", "500")
    report_df = jobs.warehouse_integrity_report(
        spark, run.sources.folder, run.warehouse.root
    )
    scans = [
        line
        for line in report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "FileScan" in line
    ]
    assert [
        sum(f"/{fact.name}/" in scan for scan in scans) for fact in schema.FACTS
    ] == [2, 2, 2, 2]


def test_integrity_report_scans_non_date_keys_of_daily_facts_once(spark, run, conf):
    conf("spark.sql.maxMetadataStringLength", "500")
    report_df = jobs.warehouse_integrity_report(
        spark, run.sources.folder, run.warehouse.root
    )
    plan_lines = report_df._jdf.queryExecution().executedPlan().toString().splitlines()
    for fact in (schema.ENROLLMENT_FACT, schema.EMPLOYMENT_FACT):
        assert (
            sum(f"/{fact.name}/" in line and fact.key[0] in line for line in plan_lines)
            == 1
        )


def test_integrity_report_counts_every_duplicate_of_orphaned_daily_row(spark, run):
    fact = schema.EMPLOYMENT_FACT
    warehouse = run.warehouse
    # Synthetic invalid rows: employee 99 and 30 February do not exist.
    rows = [
        (99, -1, 20190201),
        (99, -1, 20190230),
        (99, -1, 20190230),
        (None, -1, 20190202),
        (-1, 99, None),
    ]
    invalid_df = spark.createDataFrame(
        rows, ", ".join(f"{name} bigint" for name in fact.key)
    )
    with warehouse.batch(fact, DEFAULT_SETTINGS.run_date) as batch:
        batch.append(fact, invalid_df.withColumn("month", lit("2019-02-01")))
    report_df = jobs.warehouse_integrity_report(
        spark, run.sources.folder, warehouse.root
    )
    violations = collect_sorted_rows(
        report_df.filter(col("table_name") == fact.name), "rule", "violations"
    )
    warehouse.undo(fact)
    assert violations == [
        ("column limits", 2),
        ("foreign key employment_status_date_sk", 2),
        ("foreign key employment_status_sk", 1),
        ("foreign key franchise_employee_sk", 3),
        ("primary key", 1),
    ]


def test_reload_replaces_same_day_quarantine_and_counts_rows_per_rejected_label(
    spark, tmp_path
):
    tables = {
        **FRANCHISE_TABLES,
        "employee_event": [(20, None, parse_timestamp("2019-01-01"))] * 5,
    }
    daily_run = Run.open(spark, write_sources(tmp_path, **tables))
    for _ in range(2):
        load_tables(daily_run, [schema.DIM_EMPLOYMENT_STATUS], resume=False)
    quarantine_df = daily_run.warehouse.read(
        schema.DIM_EMPLOYMENT_STATUS.quarantine
    ).drop("record")
    assert collect_sorted_rows(quarantine_df) == [
        (DEFAULT_SETTINGS.run_date, "employment_status_desc: null", 5)
    ]


def test_every_fact_file_is_sorted_by_key(run):
    for fact in schema.FACTS:
        for file in run.warehouse.read(fact).inputFiles():
            keys = list(
                zip(
                    *pq.ParquetFile(file.removeprefix("file://"))
                    .read(fact.key)
                    .to_pydict()
                    .values()
                )
            )
            assert keys == sorted(keys)


def test_daily_fact_files_are_written_by_arrow_with_all_days_materialized(run):
    for fact in (schema.ENROLLMENT_FACT, schema.EMPLOYMENT_FACT):
        stored_df = run.warehouse.read(fact).drop("month")
        files = [
            pq.ParquetFile(file.removeprefix("file://"))
            for file in stored_df.inputFiles()
        ]
        assert {file.metadata.created_by.split()[0] for file in files} == {
            "parquet-cpp-arrow"
        }
        assert sorted(
            tuple(row.values()) for file in files for row in file.read().to_pylist()
        ) == collect_sorted_rows(stored_df)


@pytest.mark.parametrize("broadcast_limit, filtered", [("10MB", True), ("-1", False)])
def test_scorecard_prefilters_expired_schools_only_when_no_shuffle_is_needed(
    spark, conf, run, monkeypatch, capsys, broadcast_limit, filtered
):
    conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(
        "starloom.plans.reports.schools.checkpoint", lambda df: df.explain() or df
    )
    scorecard_df = jobs.school_scorecard(spark, run.sources.folder, run.warehouse.root)
    assert ("LeftSemi" in capsys.readouterr().out) == filtered
    assert collect_sorted_rows(scorecard_df, "school_number", "child_days") == [
        (7, 9),
        (8, 0),
        (9, 0),
        (10, 0),
    ]


def test_roster_on_existing_warehouse_registers_current_views(spark, run):
    reader_session = spark.newSession()
    jobs.current_roster(reader_session, run.sources.folder, run.warehouse.root)
    for table in schema.VERSIONED_DIMENSIONS:
        assert collect_sorted_rows(
            reader_session.table(f"{table.name}_cur")
        ) == collect_sorted_rows(run.warehouse.read(table))


def test_late_arriving_market_resolves_for_earlier_extracts(spark, tmp_path):
    schools = [
        make_school(1, "1", "West" + " " * 100),
        make_school(2, "2"),
        make_school(1, "1", "West", taken=JULY),
    ]
    versions_df = jobs.load_dim_school(
        spark, write_sources(tmp_path, school_extract=schools)
    )
    assert collect_sorted_rows(
        versions_df, "school_sk", "fms_school_id", "school_market_sk"
    ) == [(0, 1, 1), (1, 2, 0)]


@pytest.mark.parametrize(
    "corrected, causes",
    [(False, ["first_name"]), (True, ["date_of_birth", "first_name", "last_name"])],
)
def test_churn_report_lists_only_columns_that_trigger_new_version(
    spark, tmp_path, corrected, causes
):
    renamed_rows = [
        (1, MARCH, "Ana", None, parse_timestamp("2015-01-01")),
        (1, JULY, "Anna", "Lee", None),
    ]
    reappearing_rows = [
        (2, MARCH, "Bo", "Day", None),
        (2, day("2019-11-01"), "Bob", "Day", None),
    ]
    source_dir = write_sources(tmp_path, person_extract=renamed_rows + reappearing_rows)
    report_df = jobs.dimension_churn_report(
        spark,
        source_dir,
        settings=replace(DEFAULT_SETTINGS, corrected_history=corrected),
    )
    assert collect_sorted_rows(report_df) == [
        ("dim_person", JULY, name, 1) for name in causes
    ]


def test_report_does_not_load_missing_tables_into_given_warehouse(spark, run, tmp_path):
    with pytest.raises(LookupError, match="dim_person has not been loaded"):
        jobs.current_roster(spark, run.sources.folder, str(tmp_path))


def test_batch_with_downstream_dependents_cannot_be_rolled_back(run):
    with pytest.raises(BatchInUseError, match="dim_child"):
        rollback_last_load(run.warehouse, schema.DIM_PERSON)


def test_new_dimension_version_rebuilds_and_fans_out_facts_unless_limited_to_current(
    spark, tmp_path
):
    def resume_and_collect_keys(run):
        return collect_sorted_rows(
            load_tables(run, [schema.INCIDENT_FACT]).warehouse.read(
                schema.INCIDENT_FACT
            ),
            "school_sk",
        )

    daily_run = Run.open(spark, write_sources(tmp_path, **FRANCHISE_TABLES))
    assert resume_and_collect_keys(daily_run) == [(0,)]
    append_source_file(
        tmp_path, "school_extract", [make_school(1, "7", name="Elm", taken=JULY)]
    )
    assert resume_and_collect_keys(daily_run) == [(0,), (4,)]
    assert resume_and_collect_keys(
        replace(daily_run, settings=replace(DEFAULT_SETTINGS, fact_versions="current"))
    ) == [(4,)]


def test_corrected_history_can_be_enabled_for_star_schema(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        person_extract=[(1, MARCH, "Ana", None, None), (1, JULY, "Ana", "Lee", None)],
    )
    versions_df = jobs.load_dim_person(
        spark, source_dir, settings=replace(DEFAULT_SETTINGS, corrected_history=True)
    )
    assert collect_sorted_rows(versions_df, "last_name") == [(None,), ("Lee",)]


def test_incremental_loads_append_only_new_labels(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", **FRANCHISE_TABLES)
    warehouse_dir = str(tmp_path / "warehouse")
    initial_rows = collect_sorted_rows(
        jobs.load_dim_employment_status(spark, source_dir, warehouse_dir)
    )
    assert initial_rows == [
        (-1, "DEFAULT EMPLOYMENT STATUS"),
        (0, "HIRE"),
        (1, "SEPARATION"),
    ]
    append_source_file(
        source_dir, "employee_event", [(1, "ACTIVE", None), (1, "Hire ", None)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.load_dim_employment_status(spark, source_dir, warehouse_dir)
        ) == [*initial_rows, (2, "ACTIVE")]


def test_date_and_program_dimension_loads_are_idempotent(spark, empty_dir, tmp_path):
    for _ in range(2):
        programs = collect_sorted_rows(
            jobs.load_dim_program(spark, empty_dir, str(tmp_path)), "program_sk"
        )
        assert programs == [(code,) for code in range(-1, 20) if code != 7]
        assert jobs.load_dim_date(spark, empty_dir, str(tmp_path)).count() == 1 + 73_048


def test_out_of_order_extract_is_rejected(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", school_extract=[make_school(1, "1", taken=JULY)]
    )
    jobs.load_dim_school_market(spark, source_dir, str(tmp_path / "warehouse"))
    append_source_file(source_dir, "school_extract", [make_school(1, "1", taken=MARCH)])
    with pytest.raises(OutOfOrderExtractError):
        jobs.load_dim_school_market(spark, source_dir, str(tmp_path / "warehouse"))


def test_failed_load_blocks_only_downstream_tables(spark, tmp_path):
    failing_run = Run.open(spark, write_sources(tmp_path, **FRANCHISE_TABLES))
    # Simulate a corrupt source with a file that is not valid Parquet.
    (tmp_path / "incident_subject.parquet" / "broken.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        load_tables(failing_run, [schema.INCIDENT_FACT])
    assert collect_sorted_rows(
        failing_run.warehouse.audit.table().filter("batch_sk >= 0"),
        "table_name",
        "status_code",
    ) == [
        ("dim_incident_type", "F"),
        ("dim_school", "S"),
        ("dim_school_market", "S"),
    ]


def test_long_username_is_not_truncated(spark, empty_dir, monkeypatch):
    # Synthetic username with a domain prefix.
    monkeypatch.setattr(
        type(spark.sparkContext), "sparkUser", lambda _: "EXAMPLE\\" + "x" * 40
    )
    completed_run = load_tables(Run.open(spark, empty_dir), [schema.DIM_PROGRAM])
    assert collect_sorted_rows(
        completed_run.members(schema.DIM_PROGRAM).select("last_update_user").distinct()
    ) == [("x" * 40,)]
