from uuid import uuid4

import pytest
from starloom.plans.schema import DIM_PERSON, DIM_SITE_VISIT_TYPE
from starloom.sources.landing import (
    REJECTED_CASES,
    STAGED_CASES,
    MALFORMED_LINES_TABLE,
    land_incident_export,
)
from starloom.sources.tables import SCHEMAS
from starloom.sources.text_files import write_export
from starloom.storage.warehouse import Warehouse
from tests.support import day, make_df, parse_timestamp, collect_sorted_rows

TODAY = day("2020-02-06")


def test_export_ingestion_is_lossless_and_idempotent(spark, tmp_path):
    timestamp = parse_timestamp("2017-10-15 00:30:00.000123")
    # Synthetic strings that commonly break text formats.
    edge_case_strings = [
        None,
        "",
        "  null ",
        'a "quote", a \\ and\r\na line\n',
        "\x00\u2028é🙂",
        "long " * 20_000,
    ]
    valid_rows = [
        (incident_id, " 007", "s", timestamp, text)
        for incident_id, text in enumerate(edge_case_strings)
    ]
    valid_rows += [
        (6, "", "", parse_timestamp("0001-01-01"), None),
        (7, "7", "s", parse_timestamp("9999-12-31 23:59:59.999999"), None),
    ]
    rejected_rows = [
        (10, None, None, None, "", "no_time"),
        (11, None, None, timestamp, "", "no_number"),
        (12, "7 B", None, timestamp, "", "bad_number"),
        (13, "7", None, timestamp, "", "no_subject"),
    ]
    export_dir = str(tmp_path / "export")
    warehouse = Warehouse(spark)
    write_export(
        make_df(spark, SCHEMAS["incident"], (valid_rows + rejected_rows) * 2),
        export_dir,
    )
    # Deliberately malformed JSON records.
    (tmp_path / "export" / "damaged.json").write_text(
        '{"incidentid": 20, "createdon": "soon"}\n{"incid\n{}\n'
    )

    for _ in range(2):
        landed_df = land_incident_export(warehouse, export_dir, TODAY)
        assert (
            collect_sorted_rows(landed_df)
            == [(*row, None) for row in valid_rows] + rejected_rows
        )
        row_counts = [
            warehouse.read(table).count()
            for table in (STAGED_CASES, REJECTED_CASES, MALFORMED_LINES_TABLE)
        ]
        assert row_counts == [8, 4, 3]
    assert warehouse.newest_load(STAGED_CASES).added == []


@pytest.fixture
def database(spark):
    """Return the JDBC URL of an in-memory Derby database in the Spark JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"
