"""Warehouse storage: external Parquet tables in the Spark catalog, under a single root folder.

Parquet has no transactions. Each table must have a single writer at a time, and every write here
can be safely retried after a failure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.staging import create_scratch_folder
from ledgerloom.periods import Period
from ledgerloom.schema import Table
from ledgerloom.sources import filesystem

Partition = tuple[str, ...]


class Warehouse:
    """The data layers under `root`. A namespace `prefix` lets multiple warehouses share a catalog.

    Tables are registered on first use. The files are the source of truth, so a new catalog can
    recover the tables from them.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.prefix = prefix
        self._declared: set[Table] = set()
        self._declaring = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder; its files are deleted on application exit."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"tmp_{uuid.uuid4().hex[:12]}_",
        )

    def identifier(self, table: Table) -> str:
        """Return the table's qualified Spark SQL name."""
        return self.prefix + table.full_name

    def declare(self, table: Table) -> None:
        """Create the table and its namespace if they do not exist, preserving any existing data."""
        name = self.identifier(table)
        with self._declaring:
            self._require_partitioned(table)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{table.layer}"
                f" LOCATION {_quote_literal(f'{self.root}/{table.layer}')}"
            )
            if self.spark.catalog.tableExists(name):
                self._require_own(table)
            else:
                is_new = filesystem.make_folder(self.spark, self._location(table))
                self.spark.sql(self._definition(table))
                if not is_new:
                    self._find_partitions(table)
            self._declared.add(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data. Call again after a write; the DataFrame does not refresh.

        Reads never modify files. If a merge is in progress or was interrupted, its result is read
        from the standby folder.
        """
        df = (
            self._read_standby(table)
            if self._awaits_standby(table)
            else self._stored(table)
        )
        return df.select(*table.columns)

    def days(self, table: Table) -> list[date]:
        """List the partition dates of a table partitioned by day, using only catalog metadata."""
        return sorted(date.fromisoformat(day) for (day,) in self._partitions(table))

    def periods(self, table: Table) -> list[Period]:
        """List the stored periods of a table partitioned by period start and end date."""
        bounds = sorted(self._partitions(table))
        return [
            Period(date.fromisoformat(start), date.fromisoformat(end))
            for start, end in bounds
        ]

    def numbers(self, table: Table) -> list[int]:
        """List the partition values of a table partitioned by a single integer column."""
        return sorted(int(value) for (value,) in self._partitions(table))

    def append(self, table: Table, df: DataFrame) -> None:
        self._finish_interrupted_merge(table)
        self._insert(table, _prepare_for_write(table, df), overwrite=False)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        if table.partitions and not table.full_refresh:
            self.replace_partitions(table, df, self._partitions(table))
        else:
            self._insert(table, _prepare_for_write(table, df), overwrite=True)

    def clear(self, table: Table) -> None:
        """Truncate and drop every partition."""
        for partition in self._partitions(table):
            self._clear(table, partition)

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[date], dealt: bool = False
    ) -> None:
        self.replace_partitions(table, df, [(day,) for day in days], dealt)

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Iterable[Period]
    ) -> None:
        self.replace_partitions(
            table, df, [(period.start, period.end) for period in periods]
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Sequence[object]] = (),
        dealt: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`.

        Dynamic partition overwrite alone would leave stale rows in partitions that receive no data.

        Args:
            dealt: Whether `df` is already repartitioned into suitably sized tasks. If so, each task
                writes its own file per table partition, with no further shuffle.
        """
        if table.full_refresh or not table.partitions:
            raise ValueError(f"{table.full_name} can only be replaced as a whole")
        df = _prepare_for_write(table, df, dealt)
        stale_partitions = {tuple(map(str, values)) for values in partitions}
        if stale_partitions:
            stale_partitions &= self._partitions(table)
        if not stale_partitions:
            self._insert(table, df, overwrite=True)
            return
        observation = Observation()
        written_partitions = F.collect_set(F.concat_ws("/", *table.partitions)).alias(
            "written"
        )
        self._insert(table, df.observe(observation, written_partitions), overwrite=True)
        for partition in stale_partitions - {
            tuple(p.split("/")) for p in observation.get["written"]
        }:
            self._clear(table, partition)

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        touched: Collection[object] | None = None,
    ) -> None:
        """Write `merge_fn(existing_df, changes_df)`, which may upsert rows but must not delete any.

        Only the partitions present in `changes_df` are read and rewritten; pass their values as
        `touched` if already known. An unpartitioned table is first staged in a standby folder so
        that an interrupted overwrite can be recovered.
        """
        if not table.partitions:
            self._finish_interrupted_merge(table)
            merged_df = _prepare_for_write(
                table, merge_fn(self.read(table), changes_df)
            )
            merged_df.write.mode("overwrite").parquet(self._standby(table))
            self._publish_standby(table)
            return
        (partition_column,) = table.partitions
        if touched is None:
            touched = changes_df.agg(
                F.collect_set(F.expr(table.derived or partition_column))
            ).first()[0]
        if touched:
            existing_df = self._stored(table).filter(
                F.col(partition_column).isin(*touched)
            )
            self.replace_partitions(
                table, merge_fn(existing_df.select(*table.columns), changes_df)
            )

    def _stored(self, table: Table) -> DataFrame:
        name = self._open(table)
        if table.stored_with:
            self._find_partitions(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _open(self, table: Table) -> str:
        if table not in self._declared:
            self.declare(table)
        return self.identifier(table)

    def _require_own(self, table: Table) -> None:
        name = self.identifier(table)
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        (location,) = (row.data_type for row in metadata if row.col_name == "Location")
        if filesystem.qualify_path(self.spark, location) != self._location(table):
            raise ValueError(
                f"{name} is stored at {location}; give this warehouse its own prefix"
            )

    def _require_partitioned(self, table: Table) -> None:
        """Raise on data files outside partition folders (a legacy layout), which Spark would skip."""
        if table.partitions and filesystem.list_matching_paths(
            self.spark, self._location(table), "part-*"
        ):
            raise ValueError(
                f"{table.full_name} is not partitioned; take it over into a new root"
            )

    def _location(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def _standby(self, table: Table) -> str:
        return f"{self.root}/standby/{table.folder}"

    def _definition(self, table: Table) -> str:
        columns_ddl = ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in table.fields
        )
        if table.derived:
            columns_ddl += f", {table.partitions[0]} int"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {self.identifier(table)} ({columns_ddl})
            USING parquet
            OPTIONS (
                compression 'zstd',
                partitionOverwriteMode '{"static" if table.full_refresh else "dynamic"}'
            )
            {partition_clause}
            LOCATION {_quote_literal(self._location(table))}
        """

    def _partitions(self, table: Table) -> set[Partition]:
        specs = self.spark.sql(f"SHOW PARTITIONS {self._open(table)}").collect()
        return {
            tuple(part.split("=")[1] for part in spec.split("/")) for (spec,) in specs
        }

    def _insert(self, table: Table, prepared_df: DataFrame, overwrite: bool) -> None:
        prepared_df.write.insertInto(self._open(table), overwrite=overwrite)
        if table.partitions and table.stored_with:
            self._open(table.stored_with)
            self._find_partitions(table.stored_with)

    def _find_partitions(self, table: Table) -> None:
        """Recover partitions written through a previous catalog or a table sharing the same files."""
        if table.partitions:
            self.spark.catalog.recoverPartitions(self.identifier(table))

    def _clear(self, table: Table, partition: Partition) -> None:
        name = self.identifier(table)
        spec = ", ".join(
            f"{c} = {_quote_literal(v)}" for c, v in zip(table.partitions, partition)
        )
        nulls = ", ".join(
            "NULL" for column in table.columns if column not in table.partitions
        )
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")

    def _read_standby(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._standby(table))

    def _publish_standby(self, table: Table) -> None:
        self._insert(table, self._read_standby(table), overwrite=True)

    def _awaits_standby(self, table: Table) -> bool:
        def has_success_marker(folder: str) -> bool:
            return filesystem.exists(self.spark, f"{folder}/_SUCCESS")

        if table.partitions:
            return False
        return has_success_marker(self._standby(table)) and not has_success_marker(
            self._location(table)
        )

    def _finish_interrupted_merge(self, table: Table) -> None:
        if self._awaits_standby(table):
            self._publish_standby(table)


def _prepare_for_write(table: Table, df: DataFrame, dealt: bool = False) -> DataFrame:
    """Cast and reorder columns to match the catalog; unless `dealt`, rebalance for even file sizes."""
    fields = sorted(table.fields, key=lambda field: field.name in table.partitions)
    df = df.selectExpr(
        *(f"CAST({f.name} AS {f.type.simpleString()}) {f.name}" for f in fields)
    )
    if table.derived:
        df = df.withColumn(table.partitions[0], F.expr(table.derived))
    return (
        df.hint("rebalance", *table.partitions)
        if table.partitions and not dealt
        else df
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
