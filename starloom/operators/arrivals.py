"""Deduplicate incoming rows against previously delivered data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.storage.scratch import Scratch


def deduplicate_delivery(
    delivery: DataFrame, id_col: str, scratch: Scratch, *existing_tables: DataFrame
) -> DataFrame:
    """Return one row for each id in the delivery that is not already in any of ``existing_tables``.

    The existing tables serve as the deduplication state, so duplicates are detected however late they arrive.
    Only their id column is read, and only within the delivery's id range, which lets Parquet skip most older
    files. The result is valid only while ``scratch`` is open.
    """
    deduplicated, id_range = scratch.save(
        delivery.dropDuplicates([id_col]), low=F.min(id_col), high=F.max(id_col)
    )
    existing_ids = reduce(
        DataFrame.union, (table.select(id_col) for table in existing_tables)
    )
    ids_in_range = existing_ids.filter(
        col(id_col).between(lit(id_range["low"]), lit(id_range["high"]))
    )
    # Semi-join against the delivery first, so a small delivery never triggers a shuffle of the existing ids.
    duplicate_ids = ids_in_range.join(deduplicated.select(id_col), id_col, "left_semi")
    return deduplicated.join(duplicate_ids, id_col, "left_anti")
