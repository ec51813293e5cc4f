"""Create the warehouse tables and migrate data from an existing warehouse."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.union import union_all
from ledgerloom.plans.parallel import run_independently
from ledgerloom.schema import Table
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import CORE_TABLES, DETAIL_TABLES, LOG, LOG_HISTORY


def create_layers(warehouse: Warehouse) -> None:
    """Create the detail, mart and log tables if they do not exist."""
    for table in CORE_TABLES:
        warehouse.declare(table)


def take_over(
    warehouse: Warehouse,
    source: TableFolder,
    tables: Iterable[Table] = (*DETAIL_TABLES, LOG),
) -> None:
    """Populate each empty table in `tables` from `source`. Non-empty tables are skipped."""

    def populate_if_empty(table: Table) -> None:
        if warehouse.read(table).isEmpty():
            warehouse.overwrite(
                table, source.read(LOG_HISTORY if table == LOG else table)
            )

    run_independently(warehouse.spark, populate_if_empty, tables)


def get_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return `column_count` and `row_count` per core table, excluding derived partition columns."""

    def get_table_stats(table: Table) -> DataFrame:
        row_count_df = warehouse.read(table).agg(F.count("*").alias("row_count"))
        stored_df = warehouse.spark.table(warehouse.identifier(table))
        stored_columns = (
            stored_df.drop(*table.partitions) if table.derived else stored_df
        ).columns
        return row_count_df.select(
            F.lit(table.full_name).alias("table_name"),
            F.lit(len(stored_columns)).alias("column_count"),
            "row_count",
        )

    return union_all(map(get_table_stats, CORE_TABLES))
