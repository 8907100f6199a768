"""Ingest the CRM text export into a typed, validated staging table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_if, isnotnull, isnull, when
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from starloom.functions.text import as_json, parse_integer
from starloom.operators.arrivals import deduplicate_delivery
from starloom.sources.text_files import MALFORMED_LINE, read_export
from starloom.storage.table import REJECT_REASON, Table, optional, required
from starloom.storage.warehouse import Warehouse

CASE_COLUMNS = (
    required("incidentid", LongType()),
    optional("accountnumber", StringType()),
    optional("subjectid", StringType()),
    optional("createdon", TimestampNTZType()),
    optional("description", StringType()),
)

STAGED_CASES = Table("staged_incident", CASE_COLUMNS, key=("incidentid",))
REJECTED_CASES = Table(
    "staged_incident_quarantine",
    (*CASE_COLUMNS, required(REJECT_REASON, StringType())),
    key=("incidentid",),
)
MALFORMED_LINES_TABLE = Table(
    "staged_incident_unreadable", (required(MALFORMED_LINE, StringType()),)
)


def land_incident_export(
    warehouse: Warehouse, export_dir: str, as_of: date
) -> DataFrame:
    """Ingest new cases from an export and return all ingested cases, with ``reject_reason`` set on rejected ones.

    Cases missing a timestamp, a valid school number or a subject are quarantined. Lines that are malformed or
    lack an id are stored as text in a separate table. The load is idempotent.
    """
    read_table = warehouse.read
    is_well_formed = isnull(MALFORMED_LINE) & isnotnull("incidentid")
    reject_reason = (
        when(isnull("createdon"), "no_time")
        .when(isnull("accountnumber"), "no_number")
        .when(isnull(parse_integer("accountnumber")), "bad_number")
        .when(isnull("subjectid"), "no_subject")
    )
    with warehouse.batch(STAGED_CASES, as_of) as batch:
        export_df = read_export(warehouse.spark, export_dir, "incident")
        lines_df, counts = batch.scratch.save(
            export_df, unreadable=count_if(~is_well_formed)
        )
        existing_dfs = (read_table(STAGED_CASES), read_table(REJECTED_CASES))
        new_cases_df = deduplicate_delivery(
            lines_df.filter(is_well_formed), "incidentid", batch.scratch, *existing_dfs
        )
        validated_df = new_cases_df.withColumn(REJECT_REASON, reject_reason)
        batch.inserted = batch.append(
            STAGED_CASES, validated_df.filter(isnull(REJECT_REASON))
        )
        batch.rejected = batch.append(
            REJECTED_CASES, validated_df.filter(isnotnull(REJECT_REASON))
        )
        if counts["unreadable"]:
            line_text = coalesce(MALFORMED_LINE, as_json("*")).alias(MALFORMED_LINE)
            malformed_df = (
                lines_df.filter(~is_well_formed)
                .select(line_text)
                .subtract(read_table(MALFORMED_LINES_TABLE))
            )
            batch.rejected += batch.append(MALFORMED_LINES_TABLE, malformed_df)
    return read_table(STAGED_CASES).unionByName(
        read_table(REJECTED_CASES), allowMissingColumns=True
    )
