from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DateType, LongType, StringType

from starloom.storage import exploded
from starloom.storage.folders import Folder
from starloom.storage.table import Table, optional, required
from starloom.storage.warehouse import Warehouse
from tests.support import day, make_df, collect_sorted_rows

TODAY = day("2020-02-06")
MAY = day("2019-05-01")
JUNE = day("2019-06-01")
_COLUMNS = {
    "id": LongType(),
    "note": StringType(),
    "day": LongType(),
    "month": DateType(),
}
DAYS_TABLE = Table(
    "days", [optional(*column) for column in _COLUMNS.items()], partition_by="month"
)

ARRAY_ROWS = [
    (1, "ä", [1, 2, 2], MAY),
    (2, "empty", [], MAY),
    (None, None, [3, None], JUNE),
    (4, "missing", None, day("2019-07-01")),
    (5, "", [5], None),
    (6, "b", [6], MAY),
]
EXPLODED_ROWS = [
    (key, note, element, month)
    for key, note, days, month in ARRAY_ROWS
    for element in days or []
]


def make_input_df(spark):
    return spark.createDataFrame(
        ARRAY_ROWS, "id int, note string, day array<int>, month date"
    ).coalesce(1)


def write_batch(warehouse, array_df):
    with warehouse.batch(DAYS_TABLE, TODAY) as batch:
        batch.refresh(array_df, explode="day")
    return batch


def assert_contains_all_rows(warehouse):
    assert sorted(collect_sorted_rows(warehouse.read(DAYS_TABLE)), key=repr) == sorted(
        EXPLODED_ROWS, key=repr
    )


def test_writes_and_counts_one_row_per_array_element(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a 100% ödd name"))
    batch = write_batch(warehouse, make_input_df(spark))
    assert (batch.inserted, len(batch.added)) == (len(EXPLODED_ROWS), 3)
    assert_contains_all_rows(warehouse)
    empty_batch = write_batch(warehouse, make_input_df(spark).limit(0))
    assert (
        empty_batch.inserted,
        empty_batch.deleted,
        warehouse.read(DAYS_TABLE).count(),
    ) == (0, len(EXPLODED_ROWS), 0)


def test_writes_same_rows_to_spark_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.days.link./store", tmp_path.as_uri())
    warehouse = Warehouse(session, "viewfs://days/store/warehouse")
    assert write_batch(warehouse, make_input_df(session)).inserted == len(EXPLODED_ROWS)
    assert_contains_all_rows(warehouse)


@pytest.mark.parametrize("only_spark", [False, True])
@pytest.mark.parametrize(
    ("kind", "nth"),
    [(LongType(), lambda n: 2**40 + n), (DateType(), lambda n: MAY.replace(day=n))],
)
def test_writes_and_counts_one_row_per_range_value(
    spark, tmp_path, kind, nth, only_spark
):
    session = spark.newSession()
    session.conf.set(
        f"fs.viewfs.mounttable.{(mount := uuid4().hex)}.link./store", tmp_path.as_uri()
    )
    warehouse = Warehouse(
        session, f"viewfs://{mount}/store/warehouse" if only_spark else str(tmp_path)
    )
    columns = [
        required("id", LongType()),
        required("day", kind),
        required("month", DateType()),
    ]
    table = Table("ranges", columns, partition_by="month")
    bounds = [(3, 5), (9, 7), (None, 2), (2, None), (4, 4), (5, 4), (1, 2)]
    range_rows = [
        (key, start and nth(start), end and nth(end), MAY)
        for key, (start, end) in enumerate(bounds)
    ]
    ranges_df = make_df(
        session,
        "id bigint, a {0}, b {0}, month date".format(kind.simpleString()),
        range_rows,
    ).coalesce(1)
    with warehouse.batch(table, TODAY) as batch:
        batch.refresh(ranges_df.withColumn("day", struct("a", "b")), explode="day")
    expected = [
        (key, nth(n), MAY)
        for key, n in [(0, 3), (0, 4), (0, 5), (4, 4), (6, 1), (6, 2)]
    ]
    assert (batch.inserted, collect_sorted_rows(warehouse.read(table))) == (6, expected)
    assert collect_sorted_rows(
        warehouse.read(table).filter(col("day") == nth(4)), "id"
    ) == [(0,), (4,)]


def test_row_groups_are_bounded_and_ordered_regardless_of_arrow_batch_size(
    spark, conf, tmp_path, monkeypatch
):
    conf(exploded.ARROW_BATCH_ROWS_KEY, "0")
    original_byte_limit = spark.conf.get(exploded.ARROW_BATCH_BYTES_KEY, None)
    monkeypatch.setattr(exploded, "LISTS_PER_ROW_GROUP", 4)
    array_df = spark.range(0, 10, 1, 1).withColumns(
        {"note": lit("a"), "day": lit([1, 2]), "month": lit(MAY)}
    )
    write_batch(Warehouse(spark, str(tmp_path)), array_df)
    (parquet_file,) = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    assert [
        parquet_file.metadata.row_group(i).num_rows
        for i in range(parquet_file.num_row_groups)
    ] == [8, 8, 4]
    assert parquet_file.read(["id", "day"]).to_pylist() == [
        {"id": key, "day": n} for key in range(10) for n in (1, 2)
    ]
    assert (
        spark.conf.get(exploded.ARROW_BATCH_ROWS_KEY),
        spark.conf.get(exploded.ARROW_BATCH_BYTES_KEY, None),
    ) == ("0", original_byte_limit)


def test_write_interrupted_between_files_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    original_rename = Folder.rename

    def rename_then_interrupt(*args):
        original_rename(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_then_interrupt)
        write_batch(Warehouse(spark, str(tmp_path)), make_input_df(spark))
    assert sorted(
        path.name.startswith("_") for path in tmp_path.rglob("*.parquet")
    ) == [False, True, True]
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    assert reopened_warehouse.read(DAYS_TABLE).isEmpty()
    write_batch(reopened_warehouse, make_input_df(spark))
    assert_contains_all_rows(reopened_warehouse)
