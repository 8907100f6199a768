"""Run context passed to every load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.versions import drop_unknown_member
from starloom.settings import DEFAULT_SETTINGS, Settings
from starloom.sources.tables import Sources
from starloom.storage.table import Table
from starloom.storage.warehouse import Warehouse


class OutOfOrderExtractError(ValueError):
    """Raised when a pending extract is older than one that has already been merged."""


@dataclass(frozen=True)
class Run:
    """The sources, target warehouse and settings of a pipeline run."""

    sources: Sources
    warehouse: Warehouse
    settings: Settings = DEFAULT_SETTINGS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> "Run":
        """Create a run. If ``warehouse_dir`` is omitted, start an empty warehouse in the shared directory."""
        sources = Sources(spark, source_dir, known_through=settings.known_through)
        return cls(sources, Warehouse(spark, warehouse_dir), settings)

    def members(self, dimension: Table, as_of: date | None = None) -> DataFrame:
        """Read a dimension, excluding its unknown member."""
        return drop_unknown_member(self.warehouse.read(dimension, as_of), dimension.sk)

    def rows(self, table: Table) -> DataFrame:
        """Read a fact or dimension table, excluding the unknown member if it has one."""
        return (
            self.warehouse.read(table) if table.unknown is None else self.members(table)
        )

    def pending_extracts(self, table: Table, source: str) -> list[date]:
        """Return the dates of the ``source`` extracts not yet merged into ``table``, in ascending order."""
        return get_unmerged_dates(
            self.warehouse, table, self.sources.extract_dates(source)
        )


def get_unmerged_dates(
    warehouse: Warehouse, table: Table, extract_dates: Sequence[date]
) -> list[date]:
    """Return the ``extract_dates`` that have no batch in ``table``.

    Raises ``OutOfOrderExtractError`` if one predates a merged extract, as merging it would corrupt history.
    """
    merged_dates = {record.as_of for record in warehouse.loads_of(table)}
    pending_dates = sorted(set(extract_dates) - merged_dates)
    if pending_dates and merged_dates and pending_dates[0] < max(merged_dates):
        raise OutOfOrderExtractError(
            f"{table.name} already holds the extract of {max(merged_dates)}; undo the batches after {pending_dates[0]} first"
        )
    return pending_dates
