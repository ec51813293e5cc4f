"""Streaming ingestion of delivered lines and files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.union import union_all
from ledgerloom.operators.upsert import get_latest_per_key, upsert_newer
from ledgerloom.plans.loads import validate_delivery
from ledgerloom.schema import BIGINT, DATE, INT, TEXT, Field, Table
from ledgerloom.sources.deliveries import BundleDelivery
from ledgerloom.sources.folder import DEFAULT_BATCH_BYTES
from ledgerloom.sources.validation import conform_to_schema, good_lines
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.runner import BATCH_ID, StreamRunner, with_batch_id
from ledgerloom.tables import ACCOUNTS, LOG_DETAIL, POSTING_EXTRACT, POSTINGS, SNAPSHOTS

POSTING_INTAKE = Table(
    "ds",
    "ft_posting_intake",
    (
        Field("line_no", BIGINT),
        Field("received_on", DATE),
        *POSTINGS.fields,
        Field("days_late", INT),
        BATCH_ID,
    ),
    partitions=(BATCH_ID.name,),
)
POSTING_QUARANTINE = POSTING_EXTRACT.extended(
    "ft_posting_quarantine",
    Field("reason", TEXT),
    BATCH_ID,
    layer="ds",
    partitions=(BATCH_ID.name,),
)
# These share the detail tables' files and add a version column identifying each row's delivery, so
# an older delivery cannot overwrite newer data. The column is null for rows not written by a stream.
LIVE_SNAPSHOTS = SNAPSHOTS.overlaid("ft_balance_live", Field("line_no", BIGINT))
LIVE_ACCOUNTS = ACCOUNTS.overlaid("md_account_live", Field("file_no", BIGINT))

# By default, a file stream ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def ingest_postings(runner: StreamRunner, lines: DataFrame) -> StreamingQuery:
    """Append valid postings as typed rows; quarantine invalid ones with their raw values and reason.

    Each micro-batch overwrites its own partition in both tables, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_columns = {name: F.col(f"raw_{name}") for name in POSTINGS.columns}
        with StagedFrame(
            with_batch_id(conform_to_schema(batch_df, POSTINGS), batch_id)
        ) as validated:
            valid_df = validated.rows.filter("violations IS NULL")
            invalid_df = validated.rows.filter("violations IS NOT NULL")
            runner.warehouse.replace_partitions(
                POSTING_INTAKE,
                valid_df.withColumn(
                    "days_late", F.datediff("received_on", "oper_date")
                ),
            )
            runner.warehouse.replace_partitions(
                POSTING_QUARANTINE,
                invalid_df.withColumns({**raw_columns, "reason": F.col("violations")}),
            )

    return runner.start(POSTING_INTAKE.name, lines, process_batch)


def upsert_balances(runner: StreamRunner, lines: DataFrame) -> StreamingQuery:
    """Upsert valid snapshots, keeping the highest `line_no` per key regardless of arrival order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _upsert(
            runner.warehouse,
            LIVE_SNAPSHOTS,
            batch_df,
            order="line_no",
            version="line_no",
        )

    valid_df = good_lines(lines, SNAPSHOTS).select(*LIVE_SNAPSHOTS.columns)
    return runner.start(LIVE_SNAPSHOTS.name, valid_df, process_batch)


def watch_account_files(runner: StreamRunner, folder: str) -> StreamingQuery:
    """Upsert accounts from `.csv` files as they are moved into `folder`.

    Each file is validated, upserted or rejected, and logged once. For each key, the last line in
    the highest-numbered file is kept, regardless of arrival order. The file number is the name's
    numeric prefix, as in `1042_accounts.csv`, falling back to the modification time. Files whose
    names start with `_` or `.` are treated as still being written and are skipped.
    """
    warehouse, spark, query_name = (
        runner.warehouse,
        runner.warehouse.spark,
        LIVE_ACCOUNTS.name,
    )
    # Only the first micro-batch after a restart can be a replay.
    may_be_replay = runner.has_started(query_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        files_df = union_all(
            [
                batch_df,
                _find_empty_files(runner.files_of(query_name, batch_id), batch_df),
            ]
        )
        delivery = BundleDelivery(ACCOUNTS, files_df.withColumn("file_no", _file_no()))
        with validate_delivery(warehouse, delivery) as accepted:
            attempt = accepted.attempt
            lines = accepted.lines.select("position", *LIVE_ACCOUNTS.columns)
            _upsert(
                warehouse, LIVE_ACCOUNTS, lines, order="position", version="file_no"
            )
            attempt.origin = f"{folder}, micro-batch {batch_id}"
            if may_be_replay:
                logged_df = warehouse.read(LOG_DETAIL).filter(
                    F.col("origin") == attempt.origin
                )
                attempt.files = attempt.files.join(logged_df, "file_name", "left_anti")
        may_be_replay = False

    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("pathGlobFilter", "*.csv")
        .option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(folder)
        .selectExpr(
            "substring_index(path, '/', -1) AS file_name", "modificationTime", "content"
        )
    )
    return runner.start(query_name, stream_df, process_batch)


def _find_empty_files(listed_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark's scan skips, so they can be rejected and logged."""
    files_df = listed_df.selectExpr(
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
        "timestamp_millis(timestamp) AS modificationTime",
        "binary('') AS content",
    )
    return files_df.join(scanned_df.select("file_name"), "file_name", "left_anti")


def _file_no() -> Column:
    numeric_prefix = F.regexp_extract("file_name", r"^-?\d+", 0).try_cast(BIGINT)
    return F.coalesce(numeric_prefix, F.unix_micros("modificationTime"))


def _upsert(
    warehouse: Warehouse, table: Table, lines: DataFrame, order: str, version: str
) -> None:
    merge_fn = partial(upsert_newer, key=table.key, version=version)
    with StagedFrame(get_latest_per_key(lines, table.key, order)) as latest:
        if latest.count:
            warehouse.merge(table, latest.rows, merge_fn)
