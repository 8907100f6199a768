"""Spark SQL views over the star schema."""

from starloom.functions.dates import MAX_DATE
from starloom.plans import schema
from starloom.storage.audit import AUDIT_TABLE, SUCCEEDED
from starloom.storage.folders import Folder
from starloom.storage.table import EXPIRATION_DATE, UNKNOWN_KEY, Table
from starloom.storage.warehouse import BATCH_SK, Warehouse

# A view defined in SQL refreshes its file listing on every query. Each snapshot of an SCD2 dimension is one
# partition. The view reads only the partition of the latest successful batch that wrote one and was not rolled back.
_CURRENT_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW {table}_cur AS
WITH succeeded AS (
    SELECT batch.*
    FROM (
        SELECT from_json(value, 'batch_sk bigint, status_code string, undoes bigint, added array<string>') AS batch
        FROM text.`{root}/{audit}`
    )
    WHERE batch.status_code = '{succeeded}'
)
SELECT {columns}
FROM parquet.`{root}/{table}`
WHERE {expiration} = DATE '{open}' AND batch_sk = (
    SELECT coalesce(max(batch_sk), {unknown})
    FROM succeeded AS loaded
    LEFT ANTI JOIN succeeded AS later ON later.undoes = loaded.batch_sk
    WHERE array_contains(added, concat('{table}/batch_sk=', batch_sk))
)
"""


def register_current_view(warehouse: Warehouse, dimension: Table) -> None:
    """Register an SCD2 dimension's current rows, including the unknown member, as the view ``<table>_cur``.

    The view reflects later loads and rollbacks from any process, provided that a load had already created
    the table when the view was registered.
    """
    if not (
        warehouse.folders(dimension)
        or _get_initial_batch_folder(warehouse, dimension).exists()
    ):
        dimension.initial_rows(warehouse.spark).createOrReplaceTempView(
            f"{dimension.name}_cur"
        )
        return
    statement = _CURRENT_VIEW_SQL.format(
        table=dimension.name,
        columns=", ".join(dimension.schema.names),
        root=warehouse.root.replace("`", "``"),
        audit=AUDIT_TABLE,
        succeeded=SUCCEEDED,
        expiration=EXPIRATION_DATE,
        open=MAX_DATE,
        unknown=UNKNOWN_KEY,
    )
    warehouse.spark.sql(statement)


def create_if_missing(warehouse: Warehouse, dimension: Table) -> None:
    """Seed a dimension that has no data with its unknown member, so that its view has a backing table."""
    initial_folder = _get_initial_batch_folder(warehouse, dimension)
    if not (warehouse.folders(dimension) or initial_folder.exists()):
        dimension.initial_rows(warehouse.spark).write.parquet(initial_folder.path)


def register_views(warehouse: Warehouse) -> None:
    """Register the four current views, plus point-in-time views of the fifteen tables and the audit table."""
    for table in (*schema.DIMENSIONS, *schema.FACTS):
        warehouse.read(table).createOrReplaceTempView(table.name)
    for dimension in schema.VERSIONED_DIMENSIONS:
        register_current_view(warehouse, dimension)
    warehouse.audit.table().createOrReplaceTempView(AUDIT_TABLE)


def _get_initial_batch_folder(warehouse: Warehouse, dimension: Table) -> Folder:
    return Folder(
        warehouse.spark, f"{warehouse.root}/{dimension.name}/{BATCH_SK}={UNKNOWN_KEY}"
    )
