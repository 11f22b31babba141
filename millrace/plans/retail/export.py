"""CSV export of the star schema for spreadsheet users, with one folder per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from millrace.errors import JobError
from millrace.plans.retail.star import STAR_SCHEMAS
from millrace.session import run_together
from millrace.sources.csv_files import read_written_csv, write_csv
from millrace.sources.warehouse import Warehouse

# Internal columns used for warehouse maintenance, which are not relevant to end users.
_EXCLUDED_COLUMNS = ("nk_item", "ano_mes")


def _export_table(warehouse: Warehouse, table: str, folder: str) -> DataFrame:
    schema = {
        name: data_type
        for name, data_type in STAR_SCHEMAS[table].items()
        if name not in _EXCLUDED_COLUMNS
    }
    source_df = warehouse.read(table).select(*schema)
    write_csv(source_df, f"{folder}/{table}")
    exported_df = read_written_csv(warehouse.spark, f"{folder}/{table}", schema)
    source_count = source_df.count()
    exported_count = exported_df.count()
    if source_count != exported_count:
        raise JobError(
            f"{table} has {source_count} rows, but its export reads back with {exported_count}"
        )
    return exported_df


def export_star(warehouse: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Overwrite each star schema table's export, verify its row count, and return the tables read back from CSV."""
    export_tasks = (
        partial(_export_table, warehouse, table, folder) for table in STAR_SCHEMAS
    )
    return dict(zip(STAR_SCHEMAS, run_together(warehouse.spark, *export_tasks)))
