"""Build small test tables from Python rows. Dates may be ISO strings; amounts, strings or ints."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType

from ledgerloom import Ledger, Warehouse, tables
from ledgerloom.schema import DATE, Table

Rows = Iterable[Sequence[object] | dict[str, object]]


def to_typed_rows(table: Table, rows: Rows) -> list[tuple]:
    """Cast rows to the types Spark would return. Columns missing from a dict row are null."""

    def cast_value(value: object, column_type: DataType) -> object:
        if isinstance(value, str) and column_type == DATE:
            return date.fromisoformat(value)
        if value is not None and isinstance(column_type, DecimalType):
            return Decimal(value)
        return value

    positional_rows = (
        map(row.get, table.columns) if isinstance(row, dict) else row for row in rows
    )
    return [
        tuple(
            cast_value(value, field.type)
            for value, field in zip(row, table.fields, strict=True)
        )
        for row in positional_rows
    ]


def arrow(table: Table, rows: Rows) -> pa.Table:
    records = [dict(zip(table.columns, row)) for row in to_typed_rows(table, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_dataframe(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows), table.schema)


def write_table(folder: Path, table: Table, rows: Rows) -> None:
    pq.write_table(arrow(table, rows), folder / f"{table.name}.parquet")


def read_table(folder: str, table: Table) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def make_ledger(spark: SparkSession, **table_rows: Rows) -> Ledger:
    """Build a ledger from `postings=`, `snapshots=`, `accounts=`, etc. Omitted tables are empty."""
    rows_by_table = {
        getattr(tables, name.upper()): list(rows) for name, rows in table_rows.items()
    }
    return Ledger(
        lambda table: make_dataframe(spark, table, rows_by_table.get(table, []))
    )


def read_audit_statuses(warehouse: Warehouse) -> list[tuple[str, str]]:
    """Return the table name and status of each audit log entry, ordered by `log_id`."""
    entries = warehouse.read(tables.LOG).orderBy("log_id").collect()
    return [(entry.affected_table_name, entry.status) for entry in entries]
