"""A franchise test dataset small enough to verify by hand. All names and records are synthetic."""

from decimal import Decimal

from tests.support import day, parse_timestamp

MARCH, JULY = day("2019-03-01"), day("2019-07-01")


def make_school(
    school_id, school_number, market="East", name="Oak", is_test=False, taken=MARCH
):
    return (school_id, taken, school_number, name, market, None, "PA", "19000", is_test)


def make_event(event_id, child_id, event_type, event_time, program=None):
    return (
        event_id,
        child_id,
        event_type,
        parse_timestamp(event_time),
        program,
        parse_timestamp("2020-01-01"),
    )


def make_review(
    review_id, review_time, result="Passed", form=1, submitted=True, score=Decimal(90)
):
    return (
        review_id,
        form,
        "7",
        parse_timestamp(review_time),
        submitted,
        result,
        score,
    )


FRANCHISE_TABLES = {
    "school_extract": [
        make_school(1, "007"),
        make_school(2, "8"),
        make_school(3, "9"),
        make_school(4, "10"),
        make_school(5, "11", market="Sandbox", is_test=True),
        make_school(6, "12", market=None),
        make_school(7, "13", name="n" * 51),
    ],
    "school_statistic": [
        (school_id, parse_timestamp(time), capacity and Decimal(capacity))
        for school_id, time, capacity in [
            (1, "2019-01-01", 100),
            (1, "2019-03-01 23:00", 120),
            (1, "2019-03-02", 130),
            (3, "2019-01-01", 90),
            (3, "2019-02-01", None),
            (4, "2019-02-01", 50),
            (4, "2019-02-01", 60),
        ]
    ],
    "person_extract": [
        (person_id, MARCH, "Ana", "Lee", None)
        for person_id in (10, 11, 12, 13, 20, 21, 22)
    ],
    "child_extract": [(child_id, MARCH, 1, False) for child_id in (10, 11, 12, 13)],
    "employee_extract": [
        (employee_id, MARCH, 1, "Cook") for employee_id in (20, 21, 22)
    ],
    "child_event": [
        make_event(1, 10, "REGISTRATION", "2018-12-30"),
        make_event(2, 10, "ENROLLMENT", "2019-01-02", 1),
        make_event(3, 10, "GRADUATION", "2019-01-06"),
        make_event(4, 11, "ENROLLMENT", "2019-12-28", 7),
        make_event(5, 11, "ENROLLMENT", "2019-12-30", 7),
        make_event(6, 11, "DEACTIVATION", "2019-12-31 10:00"),
        make_event(7, 12, "PENDING", "2019-06-01"),
        make_event(8, 13, "DEACTIVATION", "2019-03-01"),
        make_event(9, 13, "GRADUATION", "2019-03-03"),
        make_event(10, None, "PENDING", "2019-03-03"),
    ],
    "child_transition": [
        (10, parse_timestamp("2019-01-04"), 2, 1),
        (10, parse_timestamp("2019-01-05"), 2, 2),
    ],
    "employee_event": [
        (employee_id, event_type, parse_timestamp(time))
        for employee_id, *times in [
            (20, "2019-12-01", "2019-12-03"),
            (21, "2019-12-29", "2019-12-29"),
            (22, "2019-12-01 09:00", "2019-12-03 17:00"),
        ]
        for event_type, time in zip(("HIRE", "SEPARATION"), times)
    ],
    "incident_subject": [("a", "Injury"), ("b", "injury ")],
    "incident": [
        (1, "007", "b", parse_timestamp("2020-02-06 15:00"), "kept"),
        (2, "7", "a", parse_timestamp("2005-12-31"), "too early"),
        (3, "99", "a", parse_timestamp("2019-01-01"), "unknown school"),
        (4, "7", "a", parse_timestamp("2019-01-01"), "saved twice"),
        (5, "07", "b", parse_timestamp("2019-01-01"), "saved twice"),
    ],
    "review_form": [(2, "Audit"), (1, "Quality")],
    "review": [
        make_review(1, "2019-05-01 10:00"),
        make_review(2, "2019-05-02", "Failed"),
        make_review(3, "2019-05-03", None),
        make_review(4, "2019-05-04", submitted=False),
        make_review(5, "2019-05-05", score=None),
        make_review(6, "2019-05-06", form=2),
        make_review(7, "2015-12-31"),
        make_review(8, "2019-05-08 09:00"),
        make_review(9, "2019-05-08 15:00"),
    ],
}
