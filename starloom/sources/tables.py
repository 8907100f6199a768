"""Source tables and their declared schemas.

All columns are nullable except the ids and dates that identify a row, and any table may contain duplicate
rows. The four ``*_extract`` tables hold full snapshots of an operational table, one per ``extract_date``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.dates import ONE_DAY, start_of_day
from starloom.storage.folders import Folder

EXTRACT_DATE = "extract_date"

SCHEMAS = {
    # Operations system. In school_extract, regionnumber is the market name and region is the state code.
    "school_extract": (
        "id bigint, extract_date date, number string, name string, regionnumber string, opened timestamp_ntz, "
        "region string, postalcode string, istestschool boolean"
    ),
    "person_extract": "id bigint, extract_date date, givenname string, familyname string, birthdate timestamp_ntz",
    "child_extract": "id bigint, extract_date date, schoolid bigint, isdropinonly boolean",
    "employee_extract": "id bigint, extract_date date, schoolid bigint, jobtitle string",
    "school_statistic": "schoolid bigint, calculationdate timestamp_ntz, ftecapacity decimal(10,4)",
    "child_event": (
        "id bigint, childid bigint, type string, dateofoccurrence timestamp_ntz, newprimaryprogram int, "
        "recordedon timestamp_ntz"
    ),
    "child_transition": "childid bigint, actualtransitiondate timestamp_ntz, nextprimaryprogram int, version bigint",
    "employee_event": "employeeid bigint, type string, dateofoccurrence timestamp_ntz",
    # CRM. accountnumber holds the school number as a string.
    "incident": (
        "incidentid bigint, accountnumber string, subjectid string, createdon timestamp_ntz, description string"
    ),
    "incident_subject": "subjectid string, title string",
    # Review and forms systems.
    "review": (
        "review_id bigint, form_id bigint, school_number string, time_stamp timestamp_ntz, submitted boolean, "
        "results string, finalscore decimal(10,4)"
    ),
    "review_form": "form_id bigint, form_name string",
}


def get_extract_dates(extracts_df: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order. There is at most one per day, so collecting is safe."""
    return sorted(
        extract_date
        for (extract_date,) in extracts_df.select(EXTRACT_DATE).distinct().collect()
    )


@dataclass(frozen=True)
class Sources:
    """Reader for the source tables in ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    Tables in ``staged``, such as copies of remote tables, take precedence. If ``known_through`` is set, rows
    marked as delivered after that date are excluded, so a past nightly run can be reproduced.
    """

    spark: SparkSession
    folder: str
    staged: Mapping[str, DataFrame] = field(default_factory=dict)
    known_through: date | None = None

    def read(self, table: str) -> DataFrame:
        """Read a source table, including duplicates."""
        df = self.staged.get(table)
        if df is None:
            df = self.spark.read.schema(SCHEMAS[table]).parquet(
                f"{self.folder}/{table}.parquet"
            )
        if self.known_through and table.endswith("_extract"):
            return df.filter(col(EXTRACT_DATE) <= self.known_through)
        if self.known_through and table == "child_event":
            return df.filter(
                col("recordedon") < start_of_day(self.known_through + ONE_DAY)
            )
        return df

    def version(self, *tables: str) -> str:
        """Return a short fingerprint that changes whenever the files of these tables change."""
        table_versions = [
            (
                self.staged[table].inputFiles()
                if table in self.staged
                else Folder(self.spark, f"{self.folder}/{table}.parquet").version()
            )
            for table in tables
        ]
        return sha256(repr([self.known_through, *table_versions]).encode()).hexdigest()[
            :16
        ]

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        path = f"{self.folder}/{table}.parquet"
        # The file stream source treats a plain path as a directory, so a single-file table needs a glob pattern.
        return reader.parquet(
            path
            if Folder(self.spark, path).exists()
            else f"{self.folder}/{{{table}.parquet}}"
        )

    def extract_dates(self, table: str) -> list[date]:
        """Return a table's extract dates in ascending order."""
        return get_extract_dates(self.read(table))

    def extract(self, table: str, extract_date: Column | date) -> DataFrame:
        """Read the extract for ``extract_date``, including duplicates."""
        return (
            self.read(table)
            .filter(col(EXTRACT_DATE) == extract_date)
            .drop(EXTRACT_DATE)
        )

    def last_extract_date(self, table: str) -> Column:
        """Return the table's latest extract date as a scalar subquery."""
        return self.read(table).agg(F.max(EXTRACT_DATE)).scalar()

    def last_extract(self, table: str) -> DataFrame:
        """Read the table's latest extract, deduplicated by ``id``."""
        return self.extract(table, self.last_extract_date(table)).dropDuplicates(["id"])
