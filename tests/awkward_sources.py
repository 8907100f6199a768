"""Small synthetic source tables with a high proportion of edge cases.

Values are sampled from short lists, so keys collide and timestamps tie. The lists include nulls, values on both sides
of every date boundary, ids and labels that match the unknown members, and strings at and over each length limit. Keys
are skewed: one child, employee and school each make up about a third of their logs. Extract dates differ by table.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import day, parse_timestamp

EXTRACT_DATES = {
    "school_extract": ["2019-03-01", "2019-07-01", "2019-07-02", "2020-02-06"],
    "person_extract": ["2019-02-27", "2019-07-01", "2019-11-01", "2020-02-06"],
    "child_extract": ["2019-03-01", "2019-07-01", "2019-07-02", "2020-02-06"],
    "employee_extract": ["2019-01-15", "2019-03-01", "2019-07-02", "2020-02-06"],
}
BOUNDARY_TIMESTAMPS = [
    "1900-01-01",
    "1987-12-31 23:59:59",
    "1988-01-01",
    "2005-12-31 23:59:59.999999",
    "2006-01-01",
    "2013-12-31 23:59:59",
    "2014-01-01",
    "2015-12-31 12:00",
    "2016-01-01",
    "2017-10-15",
    "2017-12-31 08:00",
    "2018-11-04",
    "2018-12-31",
    "2019-01-01",
    "2019-06-15",
    "2019-06-15 00:00:00.000001",
    "2019-07-04",
    "2019-12-31",
    "2019-12-31 00:00:01",
    "2020-02-06",
    "2020-02-06 23:59:59",
    "2020-02-07",
    "2031-05-05",
]
SCHOOL_NUMBERS = [
    "1",
    "01",
    " 1 ",
    "+1",
    "2",
    "3",
    "004",
    "5",
    "6",
    "7",
    "8",
    "9",
    "-1",
    "",
    "  ",
    "0",
]
INVALID_SCHOOL_NUMBERS = [None, "n/a", "1.0", "\t2", "3\n", "2147483648", "+", "１"]
MARKETS = [
    "North",
    "north ",
    "NORTH",
    " North",
    "Côte",
    "CÔTE",
    "Cote",
    "",
    "Default School Market",
]
GIVEN_NAMES = ["Ana", "ANA ", "Anna", "Ána", "An", "Bo", "B🙂", "", None, "n" * 100]
FAMILY_NAMES = ["Lee", "lee  ", "Lea", "Le", "Leea", "Ким", "КИМ", None]
JOB_TITLES = ["Cook", "COOK ", "Nurse", "Éducatrice", "", None]
CHILD_EVENT_TYPES = [
    *["ENROLLMENT"] * 5,
    "enrollment ",
    " ENROLLMENT",
    "REGISTRATION",
    "Registration",
    "DEACTIVATION",
    "deactivation",
    "GRADUATION",
    "HOLD",
    "HOLD",
    "WAITLIST",
    "",
    None,
    "x" * 51,
    "HOLD" + " " * 50,
    "Default Enrollment Status",
]
EMPLOYEE_EVENT_TYPES = [
    "HIRE",
    "hire ",
    "HIRE",
    "ACTIVE",
    "LEAVE",
    "SEPARATION",
    "Separation",
    "CONGÉ",
    "",
    None,
    "y" * 51,
]
PROGRAMS = [None, -1, 0, 1, 2, 2, 3, 7, 99]
CAPACITIES = [
    None,
    "0",
    "-5",
    "2",
    "2.004",
    "2.005",
    "0.5",
    "0.5",
    "9999.9949",
    "9999.995",
]
DESCRIPTIONS = [
    None,
    "",
    "fell on the slide",
    "FEVER and cough",
    'said "no"\r\nback\\slash\ttab',
    "é🙂 " * 3000,
    "?!",
]
SUBJECTS = [
    ("a", "Injury"),
    ("A", "INJURY "),
    ("b", "Café"),
    ("c", "Cafe"),
    ("d", None),
    ("e", "t" * 101),
    ("f", "default incident type"),
    ("", ""),
]
FORMS = [
    (4, "quality "),
    (1, "Quality"),
    (2, "Hygiene"),
    (3, None),
    (5, "f" * 51),
    (6, "Default Site Visit Type"),
]


def generate_edge_case_tables(seed):
    """Return the generated rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    school_ids = [-1, *range(1, 14)]
    child_ids = [-1, *range(100, 150)]
    employee_ids = [*range(145, 170)]

    def maybe(value, default, probability=0.06):
        return value if rng.random() < probability else default

    def sample_skewed_key(keys):
        return maybe(
            keys[1], maybe(choice([None, 999]), choice(keys)), probability=0.33
        )

    def sample_timestamp(start_date="2017-11-01", days=840, step=1):
        timestamp = parse_timestamp(start_date) + timedelta(
            days=rng.randrange(0, days, step), hours=choice([0, 0, 0, 9, 17])
        )
        return maybe(
            None,
            maybe(
                parse_timestamp(choice(BOUNDARY_TIMESTAMPS)), timestamp, probability=0.2
            ),
            probability=0.03,
        )

    def sample_school_number():
        return maybe(choice(INVALID_SCHOOL_NUMBERS), choice(SCHOOL_NUMBERS))

    def sample_recorded_time():
        return sample_timestamp() or parse_timestamp("2019-12-01")

    def sample_subject_id():
        return maybe(choice([None, "z"]), choice(SUBJECTS)[0])

    def sample_decimal(choices):
        return (text := choice(choices)) and Decimal(text)

    def duplicate_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def generate_extracts(table, ids, *column_generators):
        rows = []
        for key in ids:
            values = [generate(key) for generate in column_generators]
            for extract_date in EXTRACT_DATES[table]:
                values = [
                    maybe(generate(key), value, probability=0.15)
                    for generate, value in zip(column_generators, values)
                ]
                rows += maybe([], [(key, day(extract_date), *values)], probability=0.1)
        return duplicate_and_shuffle(rows)

    birth_dates = [
        None,
        *map(
            parse_timestamp,
            [
                "1900-01-01",
                "2015-03-01",
                "2015-03-01 10:00",
                "2015-03-01",
                "2019-05-05",
            ],
        ),
    ]
    return {
        "school_extract": generate_extracts(
            "school_extract",
            school_ids,
            lambda key: maybe(sample_school_number(), str(key), probability=0.2),
            lambda _: maybe(
                choice([None, "s" * 51]), choice(["Oak", "OAK ", "Elm", "s" * 50])
            ),
            lambda _: maybe(choice([None, "m" * 101]), choice(MARKETS)),
            lambda _: choice(
                [
                    None,
                    parse_timestamp("2001-05-01"),
                    parse_timestamp("2001-05-01 08:00"),
                    parse_timestamp("2010-01-01"),
                ]
            ),
            lambda _: maybe(choice([None, "PAX"]), choice(["PA", "pa", "NJ", ""])),
            lambda _: maybe(choice([None, "123456"]), choice(["19000", "08000"])),
            lambda _: maybe(choice([None, True]), False),
        ),
        "person_extract": generate_extracts(
            "person_extract",
            [-1, *range(102, 175)],
            lambda _: maybe("n" * 101, choice(GIVEN_NAMES)),
            lambda _: choice(FAMILY_NAMES),
            lambda _: choice(birth_dates),
        ),
        "child_extract": generate_extracts(
            "child_extract",
            child_ids,
            lambda _: sample_skewed_key(school_ids),
            lambda _: choice([None, True, False]),
        ),
        "employee_extract": generate_extracts(
            "employee_extract",
            employee_ids,
            lambda _: sample_skewed_key(school_ids),
            lambda _: maybe("j" * 101, choice(JOB_TITLES)),
        ),
        "school_statistic": duplicate_and_shuffle(
            [
                (
                    sample_skewed_key(school_ids),
                    sample_timestamp(step=60),
                    sample_decimal(maybe(CAPACITIES, CAPACITIES[:-1], 0.3)),
                )
                for _ in range(150)
            ]
        ),
        "child_event": duplicate_and_shuffle(
            [
                (
                    key,
                    sample_skewed_key(child_ids),
                    choice(CHILD_EVENT_TYPES),
                    sample_timestamp(step=21),
                    choice(PROGRAMS),
                    sample_recorded_time(),
                )
                for key in range(-20, 600)
            ]
        ),
        "child_transition": duplicate_and_shuffle(
            [
                (
                    sample_skewed_key(child_ids),
                    sample_timestamp(step=21),
                    choice(PROGRAMS),
                    choice([None, 1, 2]),
                )
                for _ in range(150)
            ]
        ),
        "employee_event": duplicate_and_shuffle(
            [
                (
                    sample_skewed_key(employee_ids),
                    choice(EMPLOYEE_EVENT_TYPES),
                    sample_timestamp(step=60),
                )
                for _ in range(300)
            ]
        ),
        "incident": duplicate_and_shuffle(
            [
                (
                    key,
                    sample_school_number(),
                    sample_subject_id(),
                    sample_timestamp("2018-12-10", 50),
                    choice(DESCRIPTIONS),
                )
                for key in range(-5, 500)
            ]
        ),
        "incident_subject": SUBJECTS,
        "review": duplicate_and_shuffle(
            [
                (
                    key,
                    choice([1, 1, 1, 1, 1, 2, 4, 9, None]),
                    sample_school_number(),
                    sample_timestamp("2018-11-25", 150, 2),
                    maybe(choice([None, False]), True),
                    choice(["Passed", "PASSED ", " Passed", "Failed", None]),
                    sample_decimal([None, "0", "55.5", "80", "91.2345", "100", "9000"]),
                )
                for key in range(-5, 400)
            ]
        ),
        "review_form": FORMS,
    }
