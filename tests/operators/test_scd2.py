from dataclasses import replace
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType

from starloom.functions.dates import MIN_DATE, MAX_DATE
from starloom.operators.scd2 import Scd2, scd2_merge
from starloom.operators.versions import get_current_rows
from starloom.storage.scratch import Scratch
from starloom.storage.table import (
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    Lineage,
    Table,
    lineage_columns,
    optional,
    required,
)
from tests.support import day, make_df, collect_sorted_rows

COLUMNS = (
    required("sk", LongType()),
    required("id", LongType()),
    optional("name", StringType()),
    *lineage_columns(),
)
TABLE = Table("people", COLUMNS, ("sk",), unknown={"id": -1, "name": "UNKNOWN"})
SPEC = Scd2("sk", "id", ("name",))
COMPARED_COLUMNS = (
    "sk",
    "id",
    "name",
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    "insert_batch_sk",
    "update_batch_sk",
)
UNKNOWN_MEMBER = (-1, -1, "UNKNOWN", MIN_DATE, MAX_DATE, -1, -1)
SNAPSHOT_DATES = [
    day("2020-02-01"),
    day("2020-02-05"),
    day("2020-02-10"),
    day("2020-02-11"),
]
LIFECYCLE_SNAPSHOTS = [
    [(1, "Lee"), (2, None), (3, "Fox")],
    [(1, "Kim"), (2, "Ray"), (4, "Orr")],
    [(2, "Ray"), (3, "Fox"), (4, "ORR")],
]


def merge_snapshots(spark, snapshots, spec=SPEC, ddl="id bigint, name string"):
    dimension_df = TABLE.initial_rows(spark)
    counts = []
    rejects = []
    for batch_sk, rows in enumerate(snapshots):
        with Scratch(spark) as scratch:
            lineage = Lineage(batch_sk, SNAPSHOT_DATES[batch_sk], "tester", "TEST")
            result = scd2_merge(
                dimension_df, make_df(spark, ddl, rows), spec, lineage, scratch
            )
            dimension_df = spark.createDataFrame(result.dimension.toArrow())
            rejects += (
                collect_sorted_rows(result.rejects, "id", "reject_reason")
                if result.rejected
                else []
            )
        counts.append((result.inserted, result.updated, result.deleted))
    return dimension_df, counts, rejects


def test_default_rules_ignore_null_changes_expire_all_versions_and_never_reopen(spark):
    dimension_df, counts, _ = merge_snapshots(spark, LIFECYCLE_SNAPSHOTS)
    assert counts == [(3, 0, 0), (1, 1, 1), (0, 0, 2)]
    assert collect_sorted_rows(dimension_df, *COMPARED_COLUMNS) == [
        UNKNOWN_MEMBER,
        (0, 1, "Lee", MIN_DATE, day("2020-02-09"), 0, 2),
        (1, 2, None, MIN_DATE, MAX_DATE, 0, -1),
        (2, 3, "Fox", MIN_DATE, day("2020-02-04"), 0, 1),
        (3, 1, "Kim", day("2020-02-05"), day("2020-02-09"), 1, 2),
        (4, 4, "Orr", MIN_DATE, MAX_DATE, 1, -1),
    ]


def test_corrected_rules_produce_accurate_history(spark):
    dimension_df, counts, _ = merge_snapshots(
        spark, LIFECYCLE_SNAPSHOTS, SPEC.corrected()
    )
    assert counts == [(3, 0, 0), (1, 2, 1), (1, 0, 1)]
    assert dimension_df.count() == 1 + 7
    assert collect_sorted_rows(get_current_rows(dimension_df), "id", "name") == [
        (-1, "UNKNOWN"),
        (2, "Ray"),
        (3, "Fox"),
        (4, "Orr"),
    ]


def test_rejected_and_conflicting_rows_leave_existing_versions_unchanged(spark):
    snapshots = [
        [(1, "a", None), (2, "b", None)],
        [(1, "x", "too odd"), (2, "y", None), (2, None, None)],
    ]
    dimension_df, counts, rejects = merge_snapshots(
        spark, snapshots, ddl="id bigint, name string, reject_reason string"
    )
    assert counts[1] == (0, 0, 0)
    assert rejects == [(1, "too odd"), (2, "id: conflicting rows")]
    assert get_current_rows(dimension_df).count() == 3


def reference_merge(snapshots, spec):
    def has_changed(old, new):
        if old is None or new is None:
            return spec.null_safe and old != new
        return old.lower().rstrip(" ") != new.lower().rstrip(" ")

    versions = []
    for batch_sk, snapshot in enumerate(snapshots):
        for key in sorted({version["id"] for version in versions} | set(snapshot)):
            key_versions = [version for version in versions if version["id"] == key]
            current_versions = [
                version
                for version in key_versions
                if version[EXPIRATION_DATE] == MAX_DATE
            ]
            if key in snapshot:
                should_insert = (
                    has_changed(current_versions[0]["name"], snapshot[key])
                    if current_versions
                    else not key_versions or spec.reopen
                )
                to_expire = current_versions if should_insert else []
            else:
                should_insert = False
                to_expire = current_versions if spec.current_only else key_versions
            for version in to_expire:
                version.update(
                    {
                        EXPIRATION_DATE: SNAPSHOT_DATES[batch_sk] - timedelta(1),
                        "update_batch_sk": batch_sk,
                    }
                )
            if should_insert:
                effective_date = SNAPSHOT_DATES[batch_sk] if key_versions else MIN_DATE
                versions.append(
                    dict(
                        zip(
                            COMPARED_COLUMNS,
                            (
                                len(versions),
                                key,
                                snapshot[key],
                                effective_date,
                                MAX_DATE,
                                batch_sk,
                                -1,
                            ),
                        )
                    )
                )
    return [UNKNOWN_MEMBER, *(tuple(version.values()) for version in versions)]


SNAPSHOT_STRATEGY = st.dictionaries(
    st.integers(-1, 12), st.sampled_from([None, "a", "A ", " a", "b", ""]), min_size=8
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(SNAPSHOT_STRATEGY, min_size=4, max_size=4),
    st.booleans(),
    st.booleans(),
    st.booleans(),
)
def test_merge_matches_row_by_row_reference_for_any_rules(
    spark, snapshots, null_safe, current_only, reopen
):
    spec = replace(SPEC, null_safe=null_safe, current_only=current_only, reopen=reopen)
    snapshots_with_duplicates = [list(snapshot.items()) * 2 for snapshot in snapshots]
    assert collect_sorted_rows(
        merge_snapshots(spark, snapshots_with_duplicates, spec)[0], *COMPARED_COLUMNS
    ) == reference_merge(snapshots, spec)
