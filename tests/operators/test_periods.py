from itertools import product

import pytest
from pyspark.sql.functions import col, concat_ws

from starloom.functions.dates import ONE_DAY, DayRange
from starloom.operators.periods import build_history_from_snapshots, backfill_snapshot
from tests.support import day, make_df, collect_sorted_rows

DATES = [day("2019-03-01"), day("2019-07-01"), day("2019-07-02"), day("2020-02-06")]
ABSENT = "absent"


@pytest.mark.parametrize("skipped", range(3))
def test_backfill_matches_in_order_history_and_preserves_surrogate_keys(spark, skipped):
    all_histories = enumerate(
        product([ABSENT, None, "a", "A ", "b"], repeat=len(DATES))
    )
    rows = [
        (key, snapshot_date, value)
        for key, history in all_histories
        for snapshot_date, value in zip(DATES, history)
        if value != ABSENT
    ]
    snapshots_df = make_df(spark, "id int, taken date, value string", rows)
    late_date, next_date = DATES[skipped : skipped + 2]

    stored_df = build_history_from_snapshots(
        snapshots_df,
        "id",
        ["value"],
        "taken",
        [date for date in DATES if date != late_date],
    )
    stored_df = stored_df.withColumn("sk", concat_ws("@", "id", "valid_from"))
    backfilled_df = backfill_snapshot(
        stored_df,
        snapshots_df.filter(col("taken") == late_date),
        DayRange(late_date, next_date - ONE_DAY),
        snapshots_df.filter(col("taken") == next_date),
        "id",
        ["value"],
    )
    expected_df = build_history_from_snapshots(
        snapshots_df, "id", ["value"], "taken", DATES
    )
    assert collect_sorted_rows(
        backfilled_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        backfilled_df.filter("sk IS NOT NULL"), "sk"
    ) == collect_sorted_rows(stored_df, "sk")
    assert set(
        collect_sorted_rows(backfilled_df.filter("NOT redated"), *stored_df.columns)
    ) == set(collect_sorted_rows(stored_df)) & set(
        collect_sorted_rows(backfilled_df, *stored_df.columns)
    )
