import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from starloom.operators.ordering import (
    ROW_POSITION,
    SLICE_ID,
    OrderedLog,
    sort_into_slices,
)
from starloom.operators.picks import first_per_key, latest_per_key
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_ordered_log_matches_window_functions_when_entity_spans_many_slices(spark):
    rng = random.Random(3)
    # Values are sparse enough that some slices are all null, so lag/lead values must propagate across them.
    rows = [
        (
            rng.choice([5, 5, 5, rng.randrange(12)]),
            step,
            step if step % 400 == 7 else None,
        )
        for step in range(1500)
    ]
    log_df = make_df(spark, "entity int, step int, value int", rows)
    ordered_log = (
        OrderedLog.of(log_df, "entity", [desc("step")])
        .numbered("position")
        .with_previous("before", col("value"))
        .with_next("after", col("value"))
    )
    window = Window.partitionBy("entity").orderBy(desc("step"))
    expected_df = log_df.withColumns(
        {
            ROW_POSITION: row_number().over(Window.orderBy("entity", desc("step"))) - 1,
            "position": row_number().over(window),
            "before": expr("lag(value) IGNORE NULLS").over(window),
            "after": expr("lead(value) IGNORE NULLS").over(window),
        }
    )
    assert (
        ordered_log.extended.filter("entity = 5").select(SLICE_ID).distinct().count()
        >= 5
    )
    assert collect_sorted_rows(ordered_log.rows) == collect_sorted_rows(expected_df)
    partition_sizes_df = ordered_log.rows.groupBy(spark_partition_id()).agg(
        count_if(col("position") > 0)
    )
    assert (
        max(size for _, size in collect_sorted_rows(partition_sizes_df))
        < 1.3 * len(rows) / 8
    )


def test_duplicate_rows_are_distributed_across_slices_and_numbered_consecutively(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit(1).alias("entity"), lit(0).alias("step")
    )
    _, slices = sort_into_slices(duplicates_df, ["entity", "step"])
    assert max(slices["size"].to_pylist()) <= 2000
    positions = collect_sorted_rows(
        OrderedLog.of(duplicates_df, "entity", ["step"]).numbered("position").rows,
        "position",
    )
    assert positions == [(position,) for position in range(1, 8001)]


def test_first_and_latest_per_key_sort_nulls_first_and_break_ties_on_other_columns(
    spark,
):
    df = make_df(
        spark,
        "k int, t int, v int",
        [(1, None, 9), (1, 2, None), (1, 2, 4), (1, 2, 4), (2, None, None)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t"], count_as="n")) == [
        (1, 2, 4, 4),
        (2, None, None, 1),
    ]
    assert collect_sorted_rows(first_per_key(df, ["k"], ["t"])) == [
        (1, None, 9),
        (2, None, None),
    ]
