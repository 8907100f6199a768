import pytest
from pyspark.sql.functions import desc

from starloom.functions.dates import MAX_DATE
from starloom.operators.keys import (
    assign_surrogate_keys,
    get_max_surrogate_key,
    resolve_surrogate_keys,
)
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows


@pytest.mark.parametrize(
    ("partitions", "row_count"), [(1, None), (13, None), (13, 3000)]
)
def test_surrogate_keys_are_dense_and_ordered_regardless_of_partitioning(
    spark, as_if_large, partitions, row_count
):
    df = spark.range(3000).repartition(partitions)
    keyed_df = assign_surrogate_keys(
        df, "sk", [desc("id")], after=2**40, row_count=row_count
    )
    assert collect_sorted_rows(keyed_df) == [
        (value, 2**40 + 3000 - value) for value in range(3000)
    ]


def test_empty_table_has_no_keys_and_next_key_is_zero(spark):
    assert get_max_surrogate_key(spark.range(0), "id") == -1
    assert (
        collect_sorted_rows(assign_surrogate_keys(spark.range(0), "sk", ["id"])) == []
    )


@pytest.fixture
def dimension(spark):
    rows = [
        (0, 7, "Café ", day("2019-05-01"), day("2019-06-30")),
        (1, 7, "Cafe", day("2019-05-02"), MAX_DATE),
    ]
    return make_df(
        spark,
        "sk bigint, number int, name string, opened date, row_expiration_date date",
        rows,
    )


@pytest.mark.parametrize("skewed", [False, True])
def test_key_lookup_fans_out_across_versions_unless_limited_to_current(
    spark, dimension, skewed
):
    df = make_df(spark, "text string", [("007",), ("8",), (None,)])
    join_keys = ("text", "number")
    assert collect_sorted_rows(
        resolve_surrogate_keys(df, dimension, join_keys, "sk", "integer", skewed=skewed)
    ) == [("007", 0), ("007", 1)]
    resolved_df = resolve_surrogate_keys(
        df,
        dimension,
        join_keys,
        "sk",
        "integer",
        "current",
        keep_unmatched=True,
        skewed=skewed,
    )
    assert collect_sorted_rows(resolved_df) == [(None, None), ("007", 1), ("8", None)]


def test_key_lookup_supports_exact_label_and_day_matching(spark, dimension):
    df = make_df(
        spark,
        "text string, time timestamp_ntz",
        [("CAFÉ", parse_timestamp("2019-05-02 23:00"))],
    )
    assert (
        collect_sorted_rows(
            resolve_surrogate_keys(df, dimension, ("text", "name"), "sk"), "sk"
        )
        == []
    )
    assert collect_sorted_rows(
        resolve_surrogate_keys(df, dimension, ("text", "name"), "sk", "label"), "sk"
    ) == [(0,)]
    assert collect_sorted_rows(
        resolve_surrogate_keys(df, dimension, ("time", "opened"), "sk", "day"), "sk"
    ) == [(1,)]
