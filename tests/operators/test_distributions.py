from pyspark.sql.functions import col, when

from starloom.operators.distributions import (
    find_frequent_values,
    build_histogram,
    median,
    percentile,
    rank_by_count,
)
from tests.support import make_df, collect_sorted_rows


def test_percentiles_are_exact_and_skip_nulls(spark):
    rows = [
        *(("a", value) for value in [*range(1, 11), None]),
        ("b", 5),
        ("b", 5),
        ("b", 9),
        ("c", None),
    ]
    histogram_df = build_histogram(
        make_df(spark, "kind string, value int", rows), ["kind"], "value"
    )
    summary_df = histogram_df.groupBy("kind").agg(
        percentile("value", 10), percentile("value", 70), median("value")
    )
    assert collect_sorted_rows(summary_df) == [
        ("a", 1, 7, 5.5),
        ("b", 5, 9, 5.0),
        ("c", None, None, None),
    ]


def test_tied_counts_have_same_rank(spark):
    df = make_df(spark, "kind string, n int", [("a", 9), ("a", 9), ("a", 2), ("b", 2)])
    assert collect_sorted_rows(rank_by_count(df, ["kind"], "n", "rank")) == [
        ("a", 2, 3),
        ("a", 9, 1),
        ("a", 9, 1),
        ("b", 2, 1),
    ]


def test_finds_frequent_value_at_exact_threshold_in_high_cardinality_column(spark):
    id_col = col("id")
    key_col = (
        when(id_col % 100 == 0, -1)
        .when((id_col % 100 == 1) & (id_col > 1), -2)
        .otherwise(id_col)
    )
    df = spark.range(0, 21_000, numPartitions=7).select(
        when(id_col < 20_000, key_col).alias("key")
    )
    assert collect_sorted_rows(find_frequent_values(df, "key", 0.01)) == [
        (-1, 200, 20_000)
    ]
