"""Star schema definition: eleven dimension tables and four fact tables."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    VarcharType,
)

from starloom.operators.intervals import MONTH
from starloom.storage.table import (
    UNKNOWN_KEY,
    Table,
    lineage_columns,
    optional,
    required,
)

# Source system codes: operations, customer relations, forms, and values derived in the warehouse.
OPERATIONS = "FMS"
CRM = "CRM"
FORMS = "FORMAPP"
DERIVED = "DERIVED"

_SINGLE_PHASE = ("LOAD", "LOAD")


def _define_dimension(
    name: str,
    source_system: str,
    *attributes: tuple[StructField, object],
    validity: DataType | None = None,
    versioned: bool = False,
) -> Table:
    """Define ``dim_<name>`` with surrogate key ``<name>_sk``. Each attribute is a (field, unknown member value) pair."""
    surrogate_key = f"{name}_sk"
    columns = (
        required(surrogate_key, LongType()),
        *(column for column, _ in attributes),
        *lineage_columns(validity),
    )
    unknown_member = {column.name: value for column, value in attributes}
    phases = ("STAGE", "INSERT") if versioned else (None, None)
    return Table(
        f"dim_{name}",
        columns,
        (surrogate_key,),
        source_system,
        unknown_member,
        phases=phases,
    )


def _define_key_columns(*names: str) -> tuple[StructField, ...]:
    return tuple(required(name, LongType()) for name in names)


DIM_DATE = _define_dimension(
    "date",
    DERIVED,
    (required("date_value", DateType()), date(1899, 12, 31)),
    (required("day_of_week", ByteType()), 0),
    (required("day_name", VarcharType(15)), ""),
    (required("day_name_abrev", VarcharType(3)), ""),
    (required("day_of_month", ByteType()), 0),
    (required("day_of_month_suffix", VarcharType(2)), ""),
    (required("day_of_year", ShortType()), 0),
    (required("week_of_month", ByteType()), 0),
    (required("week_of_year", ByteType()), 0),
    (required("month_of_year", ByteType()), 0),
    (required("month_name", VarcharType(15)), ""),
    (required("month_name_abrev", VarcharType(3)), ""),
    (required("quarter_of_year", ByteType()), 0),
    (required("year", ShortType()), 0),
    (required("weekday_ind", BooleanType()), False),
    (required("holiday_ind", BooleanType()), False),
)

DIM_PROGRAM = _define_dimension(
    "program",
    OPERATIONS,
    (optional("program_name", VarcharType(50)), "DEFAULT PROGRAM"),
)

DIM_SCHOOL_MARKET = _define_dimension(
    "school_market",
    OPERATIONS,
    (optional("school_market_name", VarcharType(100)), "DEFAULT SCHOOL MARKET"),
)

DIM_ENROLLMENT_STATUS = _define_dimension(
    "enrollment_status",
    OPERATIONS,
    (required("enrollment_status_desc", VarcharType(50)), "DEFAULT ENROLLMENT STATUS"),
)

DIM_EMPLOYMENT_STATUS = _define_dimension(
    "employment_status",
    OPERATIONS,
    (required("employment_status_desc", VarcharType(50)), "DEFAULT EMPLOYMENT STATUS"),
)

DIM_INCIDENT_TYPE = _define_dimension(
    "incident_type",
    CRM,
    (required("incident_type_desc", VarcharType(100)), "DEFAULT INCIDENT TYPE"),
    (optional("incident_type_subtype_desc", VarcharType(25)), "DEFAULT"),
)

DIM_SITE_VISIT_TYPE = _define_dimension(
    "site_visit_type",
    FORMS,
    (optional("site_visit_type_name", VarcharType(50)), "DEFAULT SITE VISIT TYPE"),
)

DIM_PERSON = _define_dimension(
    "person",
    OPERATIONS,
    (required("fms_person_id", LongType()), UNKNOWN_KEY),
    (optional("first_name", VarcharType(100)), "DEFAULT PERSON"),
    (optional("last_name", VarcharType(100)), "DEFAULT PERSON"),
    (optional("date_of_birth", TimestampNTZType()), None),
    versioned=True,
)

DIM_SCHOOL = _define_dimension(
    "school",
    OPERATIONS,
    (required("school_number", IntegerType()), UNKNOWN_KEY),
    (required("school_name", VarcharType(50)), "DEFAULT_SCHOOL"),
    (required("fms_school_id", LongType()), UNKNOWN_KEY),
    (required("school_market_sk", LongType()), UNKNOWN_KEY),
    (optional("opening_date", DateType()), None),
    (required("capacity", DecimalType(6, 2)), 0),
    (required("state_code", VarcharType(2)), ""),
    (required("zip_code", VarcharType(5)), ""),
    validity=TimestampNTZType(),
    versioned=True,
)

DIM_CHILD = _define_dimension(
    "child",
    OPERATIONS,
    (required("person_sk", LongType()), UNKNOWN_KEY),
    (required("school_sk", LongType()), UNKNOWN_KEY),
    (required("fms_child_id", LongType()), UNKNOWN_KEY),
    (optional("drop_in_ind", BooleanType()), False),
    versioned=True,
)

DIM_FRANCHISE_EMPLOYEE = _define_dimension(
    "franchise_employee",
    OPERATIONS,
    (required("person_sk", LongType()), UNKNOWN_KEY),
    (required("school_sk", LongType()), UNKNOWN_KEY),
    (required("fms_employee_id", LongType()), UNKNOWN_KEY),
    (optional("job_title", VarcharType(100)), "DEFAULT FRANCHISE EMPLOYEE"),
    versioned=True,
)

_ENROLLMENT_GRAIN = (
    "school_sk",
    "child_sk",
    "program_sk",
    "enrollment_status_date_sk",
    "enrollment_status_sk",
)
ENROLLMENT_FACT = Table(
    "enrollment_fact",
    (
        *_define_key_columns(*_ENROLLMENT_GRAIN),
        *lineage_columns(),
        required(MONTH, DateType()),
    ),
    key=_ENROLLMENT_GRAIN,
    system=OPERATIONS,
    partition_by=MONTH,
    phases=("WORK", "LOAD"),
)

_EMPLOYMENT_GRAIN = (
    "franchise_employee_sk",
    "employment_status_sk",
    "employment_status_date_sk",
)
EMPLOYMENT_FACT = Table(
    "franchise_employment_fact",
    (*_define_key_columns(*_EMPLOYMENT_GRAIN), required(MONTH, DateType())),
    key=_EMPLOYMENT_GRAIN,
    partition_by=MONTH,
    phases=_SINGLE_PHASE,
)

INCIDENT_FACT = Table(
    "incident_fact",
    (
        *_define_key_columns("school_sk", "incident_type_sk"),
        required("incident_date", TimestampNTZType()),
        optional("incident_desc", StringType()),
    ),
    key=("school_sk", "incident_type_sk", "incident_date"),
    phases=_SINGLE_PHASE,
)

_VISIT_GRAIN = ("school_sk", "site_visit_type_sk", "site_visit_date_sk")
SITE_VISIT_FACT = Table(
    "site_visit_fact",
    (
        *_define_key_columns(*_VISIT_GRAIN),
        required("pass_ind", BooleanType()),
        optional("score_value", DecimalType(10, 4)),
    ),
    key=_VISIT_GRAIN,
    phases=_SINGLE_PHASE,
)

VERSIONED_DIMENSIONS = (DIM_PERSON, DIM_SCHOOL, DIM_CHILD, DIM_FRANCHISE_EMPLOYEE)
FACTS = (ENROLLMENT_FACT, EMPLOYMENT_FACT, INCIDENT_FACT, SITE_VISIT_FACT)
DIMENSIONS = (
    DIM_DATE,
    DIM_PROGRAM,
    DIM_SCHOOL_MARKET,
    DIM_ENROLLMENT_STATUS,
    DIM_EMPLOYMENT_STATUS,
    DIM_INCIDENT_TYPE,
    DIM_SITE_VISIT_TYPE,
    *VERSIONED_DIMENSIONS,
)


def get_foreign_keys(table: Table) -> dict[str, Table]:
    """Map each foreign key column to the dimension it references. Its name ends with that dimension's surrogate key."""
    return {
        name: dimension
        for name in table.schema.names
        for dimension in DIMENSIONS
        if dimension is not table and name.endswith(dimension.sk)
    }


def get_date_key_column(fact: Table) -> str:
    """Return the name of the fact's foreign key to the date dimension."""
    (name,) = (
        name
        for name, dimension in get_foreign_keys(fact).items()
        if dimension is DIM_DATE
    )
    return name
