import random
from datetime import timedelta

from starloom.operators.intervals import clip, explode_days
from starloom.plans.staging import enrollment
from starloom.settings import DEFAULT_SETTINGS
from tests.support import day, make_df, collect_sorted_rows

EVENT_SCHEMA = (
    "childid bigint, event_date date, event_id bigint, status string, program int"
)
REPORT_YEAR_RANGE = DEFAULT_SETTINGS.report_days


def test_only_latest_event_per_child_before_report_range_is_carried_forward(spark):
    day_before_range = day("2018-12-31")
    superseded = [
        (1, day("2015-01-01"), 9, "tour", 1),
        (1, day_before_range, enrollment.TRANSITION_EVENT_ID, "enrollment", 7),
    ]
    expected = [
        (1, day_before_range, 2, "hold", 1),
        (1, REPORT_YEAR_RANGE.first, 0, "enrollment", 1),
        (2, day("2014-05-01"), 3, "enrollment", 2),
    ]
    assert (
        collect_sorted_rows(
            enrollment.get_effective_events(
                make_df(spark, EVENT_SCHEMA, [*expected, *superseded, expected[0]]),
                REPORT_YEAR_RANGE.first,
            )
        )
        == expected
    )


def test_snapshot_spans_cover_same_days_as_clipped_full_history(spark):
    rng = random.Random(3)
    statuses = ["registration", "enrollment", "hold", "graduation"]
    event_dates = [
        REPORT_YEAR_RANGE.first + timedelta(offset)
        for offset in (-400, -2, -1, -1, 0, 1, 40)
    ]
    status_events = [
        (
            rng.randrange(80),
            rng.choice(event_dates),
            n,
            rng.choice(statuses),
            rng.randrange(2),
        )
        for n in range(300)
    ]
    transition_events = [
        (
            n // 2,
            rng.choice(event_dates),
            enrollment.TRANSITION_EVENT_ID,
            "enrollment",
            n % 2,
        )
        for n in range(100)
    ]
    events_df = make_df(
        spark, EVENT_SCHEMA, [*status_events, *transition_events, *status_events[::5]]
    )
    expected_df = explode_days(
        clip(enrollment.spans(events_df, DEFAULT_SETTINGS), REPORT_YEAR_RANGE), "day"
    ).distinct()
    assert collect_sorted_rows(
        explode_days(enrollment.snapshot_spans(events_df, DEFAULT_SETTINGS), "day")
    ) == collect_sorted_rows(expected_df)
