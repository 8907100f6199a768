"""Tests for report jobs, using synthetic data and hand-computed results."""

from decimal import Decimal

import pytest

from starloom import jobs
from tests.plans.franchise import FRANCHISE_TABLES, JULY, MARCH, make_event
from tests.support import day, parse_timestamp, collect_sorted_rows, write_sources


def date_in_2019(month_day):
    return day(f"2019-{month_day}")


EXPECTED_FRANCHISE_RESULTS = {
    "daily_enrollment_census": [
        (1, status, date_in_2019(month_day), 1, 0)
        for status, days in {
            "deactivation": "03-01 03-02 03-03",
            "enrollment": "01-02 01-03 01-04 01-05 01-06 12-28 12-29 12-30 12-31",
            "graduation": "01-06 03-03",
            "registration": "01-01 01-02",
        }.items()
        for month_day in days.split()
    ],
    "enrollment_spells": [
        (10, 1, date_in_2019("01-02"), date_in_2019("01-06"), 5, None),
        (11, 1, date_in_2019("12-28"), day("2020-02-06"), 41, None),
    ],
    "enrolled_business_days": [
        (10, 1, date_in_2019("01-01"), 3, 3),
        (10, 2, date_in_2019("01-01"), 3, 1),
        (11, 7, date_in_2019("12-01"), 4, 2),
    ],
    "registration_conversion": [("east", 2018, 1, 1, 1.0, 3.0)],
    "monthly_capacity_utilization": [
        (1, date_in_2019("01-01"), 5, 100, pytest.approx(5 / (100 * 31))),
        (1, date_in_2019("12-01"), 4, 130, pytest.approx(4 / (130 * 31))),
    ],
    "incident_rate_per_child_day": [(1, 9, 2, pytest.approx(2000 / 9))],
    "incident_rollup": [
        (0, None, None, None, 3, 1),
        (1, "east", None, None, 3, 1),
        (2, "east", "injury", None, 3, 1),
        (3, "east", "injury", 2019, 2, 1),
        (3, "east", "injury", 2020, 1, 1),
    ],
    "failed_visit_followup": [
        (2, 7, date_in_2019("05-02"), 1, 1, 6),
        (3, 7, date_in_2019("05-03"), 2, 5, 5),
    ],
    "site_visit_pass_rates": [
        ("east", date_in_2019("04-01"), 5, 3, 1, 0.6, 90.0, None)
    ],
    "top_incident_types": [
        (7, 2019, 1, "injury", 2, 1),
        (7, 2020, 1, "injury", 1, 1),
        (99, 2019, 1, "injury", 1, 1),
    ],
}


@pytest.fixture
def franchise_with(tmp_path):
    return lambda **table_overrides: write_sources(
        tmp_path, **{**FRANCHISE_TABLES, **table_overrides}
    )


@pytest.mark.parametrize("name", EXPECTED_FRANCHISE_RESULTS)
def test_report_matches_expected_franchise_results(spark, franchise_with, name):
    assert (
        collect_sorted_rows(getattr(jobs, name)(spark, franchise_with()))
        == EXPECTED_FRANCHISE_RESULTS[name]
    )


def test_flow_matrix_counts_only_first_entry_into_each_program(spark, franchise_with):
    entries = [
        (1, "01", 1),
        (1, "11", 2),
        (1, "21", 1),
        (2, "01", 1),
        (2, "21", 2),
        (3, "05", 3),
        (3, "05", 1),
    ]
    transitions = [
        (child_id, parse_timestamp(f"2019-01-{day_of_month}"), program, 1)
        for child_id, day_of_month, program in entries
    ]
    flows = collect_sorted_rows(
        jobs.program_flow_matrix(spark, franchise_with(child_transition=transitions))
    )
    assert flows == [(1, 2, 2, 15.0, 2 / 3), (1, 3, 1, 0.0, 1 / 3)]


def test_counts_incidents_within_thirty_days_of_visit(spark, franchise_with):
    times = [
        "03-31 23:59",
        "04-01 00:00",
        "05-01 23:00",
        "05-02 00:00",
        "05-31 23:59",
        "06-01 00:00",
    ]
    incidents = [
        (incident_id, "007", "a", parse_timestamp(f"2019-{time}"), None)
        for incident_id, time in enumerate(times)
    ]
    source_dir = franchise_with(
        incident=incidents * 2, review=FRANCHISE_TABLES["review"][:1]
    )
    assert collect_sorted_rows(jobs.incidents_around_visits(spark, source_dir)) == [
        (1, 7, date_in_2019("05-01"), True, 1, 1, 2)
    ]


def test_school_is_over_capacity_only_while_occupancy_exceeds_capacity(
    spark, franchise_with
):
    capacity_by_date = {"01-01": 1, "06-11": 2, "12-30": Decimal("0.5")}
    source_dir = franchise_with(
        child_extract=[
            (10, MARCH, 1, False),
            (11, MARCH, 1, None),
            (12, MARCH, 1, True),
        ],
        child_event=[
            make_event(i, 10 + i, "ENROLLMENT", f"2019-{month_day}")
            for i, month_day in enumerate(["05-01", "06-01", "01-01"])
        ],
        school_statistic=[
            (1, parse_timestamp(f"2019-{month_day}"), Decimal(capacity))
            for month_day, capacity in capacity_by_date.items()
        ],
    )
    assert collect_sorted_rows(jobs.over_capacity_periods(spark, source_dir)) == [
        (1, date_in_2019("06-01"), date_in_2019("06-10"), 10, 2, 2.0),
        (1, date_in_2019("12-30"), date_in_2019("12-31"), 2, 2, 4.0),
    ]


def test_transfer_reattributes_earlier_days_to_current_school(spark, franchise_with):
    source_dir = franchise_with(
        child_extract=[(10, MARCH, 1, False), (10, JULY, 2, False)],
        child_event=[
            make_event(1, 10, "ENROLLMENT", "2019-06-28"),
            make_event(2, 10, "GRADUATION", "2019-07-02"),
        ],
        child_transition=[],
    )
    assert collect_sorted_rows(jobs.school_attribution_drift(spark, source_dir)) == [
        (1, date_in_2019("06-01"), 3, 0, -3),
        (2, date_in_2019("06-01"), 0, 3, 3),
        (2, JULY, 2, 2, 0),
    ]


def test_tenure_survival_right_censors_active_employees(spark, franchise_with):
    hires = {1: "2019-01-01", 2: "2019-01-01", 3: "2019-01-01", 4: "2020-01-22"}
    separations = {1: "2019-01-11", 2: "2019-01-31"}
    source_dir = franchise_with(
        employee_extract=[
            (employee_id, MARCH, 1, "Cook" if employee_id % 2 else "COOK ")
            for employee_id in hires
        ],
        employee_event=[
            *(
                (employee_id, "HIRE", parse_timestamp(event_date))
                for employee_id, event_date in hires.items()
            ),
            *(
                (employee_id, "SEPARATION", parse_timestamp(event_date))
                for employee_id, event_date in separations.items()
            ),
        ],
    )
    survival = collect_sorted_rows(jobs.staff_tenure_survival(spark, source_dir))
    assert survival == [("cook", 10, 4, 1, 0.75), ("cook", 30, 2, 1, 0.375)]


def test_turnover_divides_separations_by_average_headcount(spark, franchise_with):
    event_specs = [
        (20, "HIRE", "2017-06-01"),
        (21, "HIRE", "2019-01-01"),
        (21, "SEPARATION", "2019-03-14"),
    ]
    source_dir = franchise_with(
        employee_event=[
            (employee_id, event_type, parse_timestamp(event_date))
            for employee_id, event_type, event_date in event_specs
        ]
    )
    assert collect_sorted_rows(jobs.staff_turnover(spark, source_dir)) == [
        (1, 2018, 0, 0, 1.0, 0.0),
        (
            1,
            2019,
            1,
            1,
            pytest.approx((365 + 73) / 365),
            pytest.approx(365 / (365 + 73)),
        ),
    ]


def test_spike_requires_four_incidents_and_over_three_times_eight_week_mean(
    spark, franchise_with
):
    counts_by_date = {"01-06": 11, "03-09": 4, "03-10": 4, "07-01": 3}
    incident_dates = [
        month_day for month_day, count in counts_by_date.items() for _ in range(count)
    ]
    incidents = [
        (incident_id, "7", "a", parse_timestamp(f"2019-{month_day}"), None)
        for incident_id, month_day in enumerate(incident_dates)
    ]
    assert collect_sorted_rows(
        jobs.incident_spike_weeks(spark, franchise_with(incident=incidents * 2))
    ) == [
        (7, date_in_2019("01-06"), 11, 0, 0.0),
        (7, date_in_2019("03-10"), 4, 4, 0.5),
    ]


def test_cohort_retention_uses_first_exit_and_stops_at_run_date(spark, franchise_with):
    later_events = [
        (1, "DEACTIVATION", "10-31"),
        (1, "ENROLLMENT", "11-15"),
        (2, "GRADUATION", "11-01"),
    ]
    event_specs = [
        *((child_id, "ENROLLMENT", "10-01") for child_id in (1, 2, 3, 4)),
        *later_events,
    ]
    source_dir = franchise_with(
        child_event=[
            make_event(i, *fields, f"2019-{month_day}")
            for i, (*fields, month_day) in enumerate(event_specs)
        ]
    )
    assert collect_sorted_rows(jobs.enrollment_cohort_retention(spark, source_dir)) == [
        (date_in_2019("10-01"), 30, 4, 0, 1, 3, 0.75),
        (date_in_2019("10-01"), 90, 4, 1, 1, 2, 0.5),
    ]


def test_weekly_activity_starts_on_sunday_and_includes_empty_weeks(
    spark, franchise_with
):
    registrations = [
        (1, "2018-01-06"),
        (1, "2019-01-01"),
        (1, "2019-01-05 23:59"),
        (2, "2019-01-06"),
    ]
    events = [
        make_event(event_id, child_id, "REGISTRATION", time)
        for event_id, (child_id, time) in enumerate(registrations)
    ]
    weekly_df = jobs.weekly_enrollment_activity(
        spark, franchise_with(child_event=events * 2)
    )
    january_df = weekly_df.filter(
        "year = 2019 AND week_of_year <= 3 AND status = 'registration'"
    )
    assert collect_sorted_rows(january_df.drop("year", "status")) == [
        (1, 2, 1, 2, 1),
        (2, 1, 1, 3, 0),
        (3, 0, 0, 3, 0),
    ]


def test_age_is_unknown_for_null_placeholder_and_future_birth_dates(
    spark, franchise_with
):
    birth_dates = [
        "2019-01-21",
        "2019-01-11",
        "2019-01-01",
        "1900-01-01",
        "2019-02-01",
        None,
    ]
    source_dir = franchise_with(
        person_extract=[
            (child_id, MARCH, "Ana", "Lee", birth_date and parse_timestamp(birth_date))
            for child_id, birth_date in enumerate(birth_dates)
        ],
        child_transition=[
            (child_id, parse_timestamp("2019-01-31"), 1, 1)
            for child_id in range(len(birth_dates) + 1)
        ],
    )
    assert collect_sorted_rows(jobs.program_age_profile(spark, source_dir)) == [
        (1, 2019, 7, 4, 10, 20, 30)
    ]
