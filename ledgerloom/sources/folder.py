"""A read-only folder of input tables, each a Parquet file or folder `<table>.parquet` or `<table>`.

A warehouse's `ds` folder can also be read this way.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import Table
from ledgerloom.sources import filesystem

# Limit the micro-batch size so a large backlog is processed in individually retryable batches.
DEFAULT_BATCH_BYTES = 16 * 1024**3


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self._location(table))
        return df.selectExpr(*table.columns)

    def stream(self, table: Table, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read the table as a stream that also picks up part files added later.

        The source must be append-only. A warehouse's own postings table is rejected because each
        load replaces its files, so the stream would reprocess existing rows as new.
        """
        if table.full_refresh and self.path.rstrip("/").endswith(f"/{table.layer}"):
            raise ValueError(
                f"loads replace {table.full_name}; stream from an append-only folder"
            )
        location = self._location(table)
        if not filesystem.is_folder(self.spark, location):
            # A file stream treats a plain path as a folder, so use a glob to match a single file.
            location = f"{self.path}/{table.name}[.]parquet"
        return (
            self.spark.readStream.schema(table.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(location)
            .selectExpr(*table.columns)
        )

    def _location(self, table: Table) -> str:
        base_path = f"{self.path}/{table.name}"
        return (
            base_path
            if filesystem.is_folder(self.spark, base_path)
            else f"{base_path}.parquet"
        )
