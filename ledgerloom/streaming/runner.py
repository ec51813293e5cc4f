"""Run streaming queries that write their micro-batches to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schema import BIGINT, DATE, Field
from ledgerloom.sources import filesystem
from ledgerloom.sources.warehouse import Warehouse

BATCH_ID = Field("batch_id", BIGINT)
MONTH_START = Field("month_start", DATE)

_FILE_LOG_SCHEMA = "path string, timestamp long, batchId long"


@dataclass(frozen=True)
class StreamRunner:
    """Runs streams into `warehouse` at trigger interval `every`, or else until no input is left.

    Checkpoints are stored in the warehouse because the batch IDs in its tables are meaningless
    without them. Restarting a job resumes it from its checkpoint.
    """

    warehouse: Warehouse
    every: str | None = None

    def has_started(self, name: str) -> bool:
        return filesystem.exists(self.warehouse.spark, self._checkpoint(name))

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint(name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_adding(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Like `start`, but guard an additive job against double-counting rewritten files.

        A folder with new files must still contain every file previously read from it. Otherwise the
        stream fails before processing the batch. A folder that gets no more files may be archived.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            if path := self._replaced_file(name, batch_id):
                raise ValueError(
                    f"{path} is gone; if it was rewritten, it would be added twice"
                )
            process_batch(batch_df, batch_id)

        return self.start(name, stream_df, validate_and_process)

    def files_of(self, name: str, batch_id: int) -> DataFrame:
        """Return the `path` (a URI) and `timestamp` of each file in a file stream's micro-batch.

        Reads the stream's checkpoint, which also lists the empty files that a scan skips.
        """
        reader = self.warehouse.spark.read.schema(_FILE_LOG_SCHEMA)
        log_entries = reader.json(f"{self._file_log(name)}/{batch_id}{{,.compact}}")
        return log_entries.filter(F.col("batchId") == batch_id)

    def _replaced_file(self, name: str, batch_id: int) -> str | None:
        """Return a previously processed file missing from this micro-batch's folders, if any."""
        spark = self.warehouse.spark
        log_path = self._file_log(name)
        if batch_id == 0 or not filesystem.exists(spark, log_path):
            return None
        folder = F.regexp_replace("path", "/[^/]*$", "")
        folders = self.files_of(name, batch_id).agg(F.collect_set(folder)).first()[0]
        if not folders:
            return None
        existing_files = spark.read.format("binaryFile").load(
            [unquote(uri) for uri in folders]
        )
        missing_files = (
            spark.read.json(log_path, _FILE_LOG_SCHEMA)
            .filter((F.col("batchId") < batch_id) & folder.isin(folders))
            .select(_normalize_uri("path"))
            .subtract(existing_files.select(_normalize_uri("_metadata.file_path")))
        )
        # The scan skips empty files, so confirm that each candidate is actually missing.
        paths = (unquote(uri) for (uri,) in missing_files.toLocalIterator())
        return next(
            (path for path in paths if not filesystem.exists(spark, path)), None
        )

    def _file_log(self, name: str) -> str:
        return f"{self._checkpoint(name)}/sources/0"

    def _checkpoint(self, name: str) -> str:
        return f"{self.warehouse.root}/checkpoints/{name}"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID.name, F.lit(batch_id).cast(BATCH_ID.type))


def _normalize_uri(column: str) -> Column:
    """Normalize URIs such as `file:///folder` to `file:/folder`."""
    return F.regexp_replace(column, r"^(\w+):///", "$1:/")
