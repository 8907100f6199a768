"""Compare each job with its reference SQL on sample, empty and edge-case tables.

The edge-case tables use large-input query plans, so salted joins and partitioned key assignment are covered too.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from starloom import jobs
from starloom.crosscheck import build_crosscheck_sql, statements
from tests.support import assert_matches_sql, planned_as_if_large, query_duckdb

EXACT_MATCH_JOBS = [name for name in jobs.__all__ if name in statements()]

# Maps jobs with columns SQL cannot reproduce (e.g. wall-clock times or predictions) to the query for the other columns.
PARTIAL_MATCH_JOBS = {
    "batch_history": "person_batch_counts",
    "strict_load_audit": "strict_load_outcomes",
    "stream_status_lookup": "status_sightings",
    "predict_child_withdrawal": "withdrawal_outcomes",
    "predict_visit_failure": "visit_outcomes",
    "classify_incident_type": "cases_to_classify",
    "forecast_registrations": "monthly_registrations",
    "school_peer_groups": "school_profiles",
}

# These jobs share a warehouse populated by one full load. Every other job starts from its own empty warehouse.
LOADED_WAREHOUSE_JOBS = {
    "current_roster",
    "dimension_churn_report",
    "dimension_history_check",
    "incident_fact_point_in_time",
    "incident_load_reconciliation",
    "load_child_milestone_fact",
    "load_dim_child",
    "load_dim_franchise_employee",
    "load_dim_school",
    "load_employment_fact",
    "load_enrollment_fact",
    "load_enrollment_fact_current",
    "load_incident_fact",
    "load_site_visit_fact",
    "school_scorecard",
    "version_fanout_report",
    "warehouse_full_load",
}


def turn(name):
    """Return a sort key that puts the full load first and the load that changes a fact table's contents last."""
    return (
        not name.startswith("warehouse_"),
        name == "load_enrollment_fact_current",
        name,
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark, tmp_path_factory):
    """Yield a comparison future per selected job. They run concurrently because small jobs leave most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    if selected_jobs & LOADED_WAREHOUSE_JOBS:
        selected_jobs.add("warehouse_full_load")

    def run_and_compare(name, *warehouse_args):
        result_df = getattr(jobs, name)(spark, source_dir, *warehouse_args)
        assert_matches_sql(
            result_df,
            source_dir,
            build_crosscheck_sql(PARTIAL_MATCH_JOBS.get(name, name)),
            all_columns=name in EXACT_MATCH_JOBS,
        )

    planning_context = (
        planned_as_if_large(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with planning_context, ThreadPoolExecutor(1) as serial_executor, ThreadPoolExecutor(
        3
    ) as parallel_executor:
        yield {
            name: (
                serial_executor.submit(run_and_compare, name, warehouse_dir)
                if name in LOADED_WAREHOUSE_JOBS
                else parallel_executor.submit(run_and_compare, name)
            )
            for name in sorted(selected_jobs, key=turn)
        }


@pytest.mark.parametrize("name", [*EXACT_MATCH_JOBS, *PARTIAL_MATCH_JOBS])
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()


def test_every_reference_query_returns_rows_for_edge_case_tables(awkward_dir):
    assert [
        name
        for name in statements()
        if not query_duckdb(awkward_dir, build_crosscheck_sql(name)).num_rows
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_children",
        "duplicate_person_clusters",
        "event_preview",
        "program_graduation_odds",
    ],
)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0
