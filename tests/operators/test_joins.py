import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from starloom.operators.arrivals import deduplicate_delivery
from starloom.operators.joins import (
    as_of_join,
    followed_within,
    salted_join,
    add_range_sums,
)
from starloom.storage.scratch import Scratch
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    rng = random.Random(5)
    df = make_df(
        spark,
        "key int, id int",
        [(rng.choice([1, 2, None, rng.randrange(400)]), i) for i in range(4000)],
    )
    lookup_df = make_df(
        spark,
        "key bigint, label int",
        [(1, 0), (None, 0), (2**40, 0), *((k, k) for k in range(1, 400, 2))],
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("key", greatest("id", lit(15_000)))
    joined_df = salted_join(skewed_df, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.2 * 30_000 / 8


def test_as_of_join_falls_back_to_first_snapshot_for_earlier_dates(spark):
    march, july = day("2019-03-01"), day("2019-07-01")
    snapshots_df = make_df(
        spark, "key int, taken date, value int", [(1, july, None), (1, march, 10)]
    )
    left_rows = [
        (0, 1, day("2018-01-01")),
        (1, 1, day("2019-06-30")),
        (2, 1, july),
        (3, 1, None),
        (4, 2, july),
    ]
    joined_df = as_of_join(
        make_df(spark, "id int, key int, day date", left_rows),
        snapshots_df,
        "key",
        "day",
        "taken",
    )
    assert collect_sorted_rows(
        joined_df, "id", "then.taken", "then.value", col("newest.taken").alias("newest")
    ) == [
        (0, march, 10, july),
        (1, march, 10, july),
        (2, july, None, july),
        (3, None, None, july),
        (4, None, None, None),
    ]


def test_range_sums_match_brute_force_reference(spark):
    rng = random.Random(7)
    rows, facts = (
        [
            (
                rng.randrange(num_keys),
                day("2019-01-01") + timedelta(rng.randrange(40)),
                i,
            )
            for i in range(80)
        ]
        for num_keys in (4, 3)
    )
    sums_df = add_range_sums(
        make_df(spark, "key int, day date, id int", rows),
        make_df(spark, "key int, day date, amount int", facts),
        "key",
        "day",
        {"before": ("amount", -5, -1), "from_today": ("amount", 0, 3)},
    )

    def reference_sum(key, anchor_date, min_offset, max_offset):
        return sum(
            amount
            for fact_key, fact_date, amount in facts
            if fact_key == key
            and min_offset <= (fact_date - anchor_date).days <= max_offset
        )

    assert collect_sorted_rows(sums_df) == sorted(
        (k, date, i, reference_sum(k, date, -5, -1), reference_sum(k, date, 0, 3))
        for k, date, i in rows
    )


def test_followed_within_matches_pairwise_comparison(spark):
    events = [
        (key, parse_timestamp("1969-12-26") + timedelta(hours=12 * step))
        for key in (1, 2)
        for step in range(0, 30, key)
    ]
    earlier_df, later_df = (
        make_df(spark, f"key int, {name} timestamp_ntz", events) for name in ("a", "b")
    )
    expected = [
        (key, a, b)
        for key, a in events
        for other_key, b in events
        if key == other_key and a < b <= a + timedelta(3)
    ]
    assert collect_sorted_rows(
        followed_within(earlier_df, later_df, "key", "a", "b", 3), "key", "a", "b"
    ) == sorted(expected)


def test_deduplicates_within_delivery_and_against_all_stored_tables(spark):
    delivery_df = make_df(spark, "id bigint", [(1,), (5,), (5,), (7,), (9,)])
    with Scratch(spark) as scratch:
        assert collect_sorted_rows(
            deduplicate_delivery(
                delivery_df, "id", scratch, spark.range(2), spark.range(9, 99)
            )
        ) == [(5,), (7,)]
