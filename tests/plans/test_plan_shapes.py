"""Tests for physical plan properties that only matter at scale, where small-data tests would miss a regression."""

import re

import pytest

from starloom import jobs
from starloom.operators.facts import build_daily_snapshot
from starloom.plans.loads import versioned
from starloom.plans.loads.run import Run
from starloom.plans.schema import DIM_CHILD, DIM_PERSON, DIM_SCHOOL
from starloom.plans.staging import enrollment
from starloom.settings import DEFAULT_SETTINGS
from starloom.sources.tables import Sources

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "capacity_daily_snapshot",
        "child_staff_ratio",
        "daily_enrollment_census",
        "enrolled_business_days",
        "enrollment_spells",
        "enrollment_status_intervals",
        "event_school_as_of",
        "fact_grain_violations",
        "incident_rollup",
        "incidents_around_visits",
        "monthly_capacity_utilization",
        "person_change_feed",
        "registration_conversion",
        "staff_turnover",
        "weekly_enrollment_activity",
    ],
)
def test_plan_has_no_nested_loop_join_python_udf_or_global_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(getattr(jobs, name)(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)
    # Only the small output of a partial aggregate may be shuffled to a single partition.
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_census_scan_prunes_columns_and_pushes_down_date_filter(
    spark, conf, sample_dir, plan_of
):
    conf("spark.sql.maxMetadataStringLength", "1000")
    (scan,) = re.findall(
        r"child_event\.parquet.*",
        plan_of(jobs.daily_enrollment_census(spark, sample_dir)),
    )
    assert "GreaterThanOrEqual(dateofoccurrence,2014-01-01" in scan
    assert "recordedon" not in scan


def test_snapshot_days_are_exploded_after_last_shuffle(spark, sample_dir, plan_of):
    spans_df = enrollment.snapshot_spans(
        enrollment.read_timeline_events(Sources(spark, sample_dir), DEFAULT_SETTINGS),
        DEFAULT_SETTINGS,
    )
    plan = plan_of(
        build_daily_snapshot(
            spans_df,
            DEFAULT_SETTINGS.report_days,
            ["childid", "program", "day", "status"],
            "day",
        )
    )
    assert plan.index("Generate explode(sequence(first_day") < plan.index("Exchange")


def test_exploded_snapshot_days_are_not_sorted_on_untuned_session(
    spark, conf, sample_dir, plan_of
):
    conf("spark.sql.maxConcurrentOutputFileWriters", "0")
    spans_df = enrollment.snapshot_spans(
        enrollment.read_timeline_events(Sources(spark, sample_dir), DEFAULT_SETTINGS),
        DEFAULT_SETTINGS,
    )
    plan = plan_of(
        build_daily_snapshot(
            spans_df,
            DEFAULT_SETTINGS.report_days,
            ["childid", "program", "day", "status"],
            "day",
        )
    )
    assert plan.index("Generate explode(sequence(first_day") < plan.index("Sort")


def test_dimension_key_lookup_shuffles_children_by_id_only_once(
    spark, sample_dir, tmp_path, plan_of
):
    run = Run.open(spark, sample_dir, str(tmp_path))
    for dimension in (DIM_PERSON, DIM_SCHOOL):
        with run.warehouse.batch(dimension, DEFAULT_SETTINGS.run_date) as batch:
            batch.append(dimension, dimension.initial_rows(spark))
    with run.warehouse.batch(DIM_CHILD, DEFAULT_SETTINGS.run_date) as batch:
        plan = plan_of(
            versioned._read_extract_with_dimension_keys(run, "child_extract", batch)
        )
    assert (
        sum(
            "_salt" not in partition_keys
            for partition_keys in re.findall(r"Exchange hashpartitioning(.*)", plan)
        )
        == 2
    )
