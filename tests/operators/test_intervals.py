import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    array_min,
    col,
    count_distinct,
    lit,
    size,
    spark_partition_id,
)

from starloom.functions.dates import DayRange
from starloom.operators.facts import build_daily_snapshot
from starloom.operators.intervals import (
    Lifecycle,
    clip,
    count_spans_by_day,
    explode_days,
    merge_intervals,
    build_status_spans,
    remove_overlaps,
)
from starloom.operators.restatements import (
    DAYS,
    explode_changed_days,
    pack_monthly_bitmaps,
    diff_monthly_bitmaps,
    unpack_days,
)
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows

SPAN_SCHEMA = "key int, first_day date, last_day date"
WINTER_RANGE = DayRange(day("2019-12-01"), day("2020-03-31"))


def generate_random_spans(seed):
    rng = random.Random(seed)
    starts = [
        (rng.randrange(6), WINTER_RANGE.first + timedelta(rng.randrange(80)))
        for _ in range(40)
    ]
    return [
        (key, first, first + timedelta(rng.choice([0, 0, 1, 3, 9, 40])))
        for key, first in starts
    ]


def expand_spans(spans):
    return [
        (key, first + timedelta(offset))
        for key, first, last in spans
        for offset in range((last - first).days + 1)
    ]


@pytest.mark.parametrize("end_inclusive", [True, False])
def test_status_spans_match_brute_force_reference(spark, end_inclusive):
    rng = random.Random(11)
    start = parse_timestamp("2019-01-01")
    as_of = parse_timestamp("2019-01-06")
    events = [
        (
            rng.randrange(150),
            start + timedelta(rng.randrange(8), hours=rng.choice([0, 0, 5, 9])),
            rng.choice("eeost"),
        )
        for _ in range(1500)
    ]
    expected = set()
    for key in range(150):
        key_events = sorted(event for event in events if event[0] == key)
        for (_, span_start, status), next_event in zip(
            key_events, [*key_events[1:], None]
        ):
            if next_event:
                span_end = next_event[1] - timedelta(microseconds=not end_inclusive)
            else:
                span_end = {"t": span_start, "o": as_of}.get(status)
            midnights = (start + timedelta(offset) for offset in range(10))
            expected |= {
                (key, status, ts.date())
                for ts in midnights
                if span_end and span_start <= ts <= span_end
            }

    events_df = make_df(spark, "key int, time timestamp_ntz, status string", events)
    lifecycle = Lifecycle(terminal=["t"], ongoing=["o"])
    spans_df = build_status_spans(
        events_df,
        "key",
        "time",
        ["status"],
        lifecycle,
        as_of.date(),
        end_inclusive=end_inclusive,
    )
    assert set(collect_sorted_rows(explode_days(spans_df, "day"))) == expected


def test_reversed_open_ended_and_out_of_range_spans_yield_no_days(spark):
    january = day("2020-01-10")
    march = day("2020-03-30")
    before_range = day("2019-01-01")
    after_range = day("2999-12-31")
    spans = [
        (1, march, january),
        (2, january, None),
        (3, before_range, before_range),
        (4, march, after_range),
    ]
    assert collect_sorted_rows(
        explode_days(clip(make_df(spark, SPAN_SCHEMA, spans), WINTER_RANGE), "day")
    ) == [(4, march), (4, WINTER_RANGE.last)]


def test_snapshot_of_non_overlapping_spans_has_unique_days_partitioned_by_month(spark):
    spans_df = remove_overlaps(
        make_df(spark, SPAN_SCHEMA, generate_random_spans(1)), ["key"]
    )
    expected_days = sorted(set(expand_spans(generate_random_spans(1))))
    dates_df = build_daily_snapshot(spans_df, WINTER_RANGE, ["key", "day"], "day")
    date_keys_df = build_daily_snapshot(
        spans_df, WINTER_RANGE, ["key", "day"], "day", as_date_key=True
    )
    assert collect_sorted_rows(dates_df, "key", "day", "month") == [
        (key, date, date.replace(day=1)) for key, date in expected_days
    ]
    assert collect_sorted_rows(date_keys_df, "key", "day") == [
        (key, int(f"{date:%Y%m%d}")) for key, date in expected_days
    ]
    assert (
        dates_df.groupBy(spark_partition_id())
        .agg(count_distinct("month").alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def test_daily_counts_match_counts_of_expanded_spans(spark):
    spans = generate_random_spans(2)
    total_counts = Counter(expand_spans(spans))
    single_day_counts = Counter(
        expand_spans(span for span in spans if span[1] == span[2])
    )
    conditions = {"everyone": lit(True), "single": col("first_day") == col("last_day")}
    assert collect_sorted_rows(
        count_spans_by_day(
            make_df(spark, SPAN_SCHEMA, spans), ["key"], "day", conditions
        )
    ) == sorted(
        (*key_day, count, single_day_counts[key_day])
        for key_day, count in total_counts.items()
    )


def test_merged_intervals_preserve_coverage_and_are_not_adjacent(spark):
    merged_df = merge_intervals(
        make_df(spark, SPAN_SCHEMA, generate_random_spans(3)),
        ["key"],
        "first_day",
        "last_day",
        lit(1),
    )
    merged_spans = collect_sorted_rows(merged_df.drop("run"))
    expected_days = set(expand_spans(generate_random_spans(3)))
    assert expand_spans(merged_spans) == sorted(expected_days)
    assert not any(
        (key, last + timedelta(1)) in expected_days for key, _, last in merged_spans
    )


@pytest.mark.parametrize("open_files", ["0", "4"])
def test_snapshot_is_sorted_by_key_when_statuses_share_a_day(spark, conf, open_files):
    conf("spark.sql.maxConcurrentOutputFileWriters", open_files)
    change_dates = [
        WINTER_RANGE.first + timedelta(offset) for offset in (0, 5, 5, 6, 50, 60)
    ]
    spans = [
        (key, change_dates[n], change_dates[n + 1], 9 - n)
        for key in range(20)
        for n in range(5)
    ]
    snapshot_df = build_daily_snapshot(
        make_df(spark, f"{SPAN_SCHEMA}, status int", spans),
        WINTER_RANGE,
        ["key", "day", "status"],
        "day",
    )
    rows = snapshot_df.select(spark_partition_id(), "key", "day", "status").collect()
    assert rows == sorted(set(rows)) and len(rows) == 20 * 65


def test_snapshot_as_lists_isolates_span_endpoints_but_not_month_endpoints(spark):
    spans_df = make_df(
        spark,
        f"{SPAN_SCHEMA}, status int",
        [(1, day("2020-01-10"), day("2020-03-20"), 0)],
    )
    lists_df = build_daily_snapshot(
        spans_df,
        WINTER_RANGE,
        ["key", "day", "status"],
        "day",
        as_date_key=True,
        as_lists=True,
    )
    assert collect_sorted_rows(lists_df.select(array_min("day"), size("day"))) == [
        (20200110, 1),
        (20200111, 21),
        (20200201, 29),
        (20200301, 19),
        (20200320, 1),
    ]


def test_snapshot_as_ranges_does_not_explode_days(spark):
    spans_df = make_df(spark, SPAN_SCHEMA, [(1, day("2019-01-10"), day("2020-03-20"))])
    day_range = DayRange(day("2019-12-15"), day("2020-03-05"))
    ranges_df = build_daily_snapshot(
        spans_df, day_range, ["key", "day"], "day", as_date_key=True, as_ranges=True
    )
    assert collect_sorted_rows(ranges_df, "day.*", "month") == [
        (20191215, 20191231, day("2019-12-01")),
        (20200101, 20200131, day("2020-01-01")),
        (20200201, 20200229, day("2020-02-01")),
        (20200301, 20200305, day("2020-03-01")),
    ]


def test_restatement_returns_exactly_the_changed_days(spark):
    old_spans = generate_random_spans(4)
    new_spans = [span for span in generate_random_spans(5) if span[0] != 2]
    old_days = set(expand_spans(old_spans))
    new_days = set(expand_spans(new_spans))
    stored_df, recomputed_df = (
        pack_monthly_bitmaps(make_df(spark, SPAN_SCHEMA, spans), ["key"])
        for spans in (old_spans, new_spans)
    )
    diff_df = diff_monthly_bitmaps(stored_df, recomputed_df, ["key", "month"])
    assert collect_sorted_rows(
        unpack_days(recomputed_df, DAYS, "day"), "key", "day"
    ) == sorted(new_days)
    assert collect_sorted_rows(
        explode_changed_days(diff_df, "day"), "key", "day", "change"
    ) == sorted(
        (*row, "insert" if row in new_days else "delete") for row in old_days ^ new_days
    )
