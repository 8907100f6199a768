from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, VarcharType

from starloom.operators.constraints import (
    DuplicateKeyError,
    conform_to_schema,
    count_constraint_violations,
    count_foreign_key_violations,
    require_unique,
)
from starloom.operators.facts import reject_grain_conflicts
from starloom.operators.lookups import build_code_dimension_rows
from starloom.storage.scratch import Scratch
from starloom.storage.table import optional, required
from tests.support import make_df, collect_sorted_rows

CONSTRAINED_COLUMNS = [
    required("number", IntegerType()),
    optional("code", VarcharType(2)),
    optional("size", DecimalType(6, 2)),
]


@pytest.fixture
def offered(spark):
    rows = [
        ("01", "🙂é", Decimal("9999.9949")),
        ("2", "ab ", None),
        ("3", None, Decimal("9999.995")),
        ("x", "", None),
    ]
    return make_df(
        spark,
        "number string, code string, size decimal(10,4)",
        [*rows, (None, "abc", Decimal("0.005"))],
    )


def test_conform_to_schema_casts_values_and_reports_first_violation(offered):
    assert collect_sorted_rows(conform_to_schema(offered, CONSTRAINED_COLUMNS)) == [
        (None, "", None, "number: not convertible"),
        (None, "abc", Decimal("0.01"), "number: null"),
        (1, "🙂é", Decimal("9999.99"), None),
        (2, "ab ", None, "code: too long"),
        (3, None, None, "size: not convertible"),
    ]


def test_violations_are_counted_per_column(offered):
    expected = [("code", 5, 0, 2, 0), ("number", 5, 1, 0, 1), ("size", 5, 0, 0, 1)]
    assert (
        collect_sorted_rows(count_constraint_violations(offered, CONSTRAINED_COLUMNS))
        == expected
    )


def test_require_unique_reports_most_duplicated_key(spark):
    df = make_df(spark, "key int", [(1,), (1,), (2,), (2,), (2,)])
    require_unique(df.distinct(), ["key"])
    with pytest.raises(DuplicateKeyError, match=r"\(key=2\) in 3 rows"):
        require_unique(df, ["key"])


def test_existing_dimension_code_raises_duplicate_key_error(spark):
    existing_df = make_df(spark, "sk bigint", [(-1,), (1,)])
    assert collect_sorted_rows(
        build_code_dimension_rows(existing_df, {2: "Two"}, "sk", "name")
    ) == [(2, "Two")]
    with pytest.raises(DuplicateKeyError):
        build_code_dimension_rows(existing_df, {1: "One"}, "sk", "name")


def test_grain_conflict_check_ignores_already_rejected_rows(spark):
    rows = [(1, 1, None), (2, 1, None), (3, 1, "odd"), (4, 2, None), (5, 2, "odd")]
    transactions_df = make_df(spark, "id int, key int, reject_reason string", rows)
    with Scratch(spark) as scratch:
        reject_reasons = dict(
            collect_sorted_rows(
                reject_grain_conflicts(transactions_df, "id", ["key"], scratch),
                "id",
                "reject_reason",
            )
        )
    assert reject_reasons == {
        1: "key_clash",
        2: "key_clash",
        3: "odd",
        4: None,
        5: "odd",
    }


def test_foreign_key_requires_parent_in_same_extract(spark):
    child_df = make_df(
        spark, "parent int, extract int", [(1, 1), (1, 2), (1, 3), (1, 3), (None, 1)]
    )
    parent_df = make_df(spark, "id int, extract int", [(1, 1), (1, 1)])
    assert collect_sorted_rows(
        count_foreign_key_violations(child_df, "parent", parent_df, "id", ["extract"])
    ) == [(5, 1, 3, 1)]
    assert collect_sorted_rows(
        count_foreign_key_violations(child_df, "parent", parent_df, "id")
    ) == [(5, 1, 0, 0)]
