"""Audit logging for every load or calculation attempt, whether it succeeds or fails.

Each `log_id` is the logging time in nanoseconds plus a per-row offset. IDs therefore increase over
time, and separate applications need not share a sequence or query the log for the maximum ID.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import FAILED, LOG_DETAIL, SUCCESS

# Tables load in parallel threads, so appends to the log must be serialized.
_append_lock = Lock()
# IDs are interleaved across write tasks, keeping offsets small so IDs never run ahead of the clock.
_WRITERS = 16
_ROW_IN_TASK_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"


@dataclass
class Attempt:
    """An in-progress load or calculation on `table_name`.

    A load sets `files` (`file_no`, `file_name`, `data_lines`, `error_message`) to log one row per
    file instead of one per attempt. A streaming job sets `origin` to identify its log rows later.
    """

    table_name: str
    started: datetime
    files: DataFrame
    origin: str | None = None


@contextmanager
def audit_attempt(
    warehouse: Warehouse, table_name: str, file_no: int | None = None
) -> Iterator[Attempt]:
    """Log the timing and status of the enclosed block. Exceptions are logged and re-raised."""
    default_files_df = warehouse.spark.sql(
        "SELECT ? AS file_no, NULL AS file_name, NULL AS data_lines, NULL AS error_message",
        args=[file_no],
    )
    attempt = Attempt(table_name, _utc_now(), default_files_df)
    error = None
    try:
        yield attempt
    except BaseException as exc:
        error = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        _append_audit_log(warehouse, attempt, _utc_now(), error)


def _append_audit_log(
    warehouse: Warehouse, attempt: Attempt, ended: datetime, error: str | None
) -> None:
    """Append the attempt's log rows. File-level errors are more specific and take precedence."""
    outcomes_df = attempt.files.coalesce(_WRITERS).withColumns(
        {
            "affected_table_name": F.lit(attempt.table_name),
            "error_message": F.coalesce("error_message", F.lit(error)),
            "origin": F.lit(attempt.origin),
        }
    )
    with _append_lock:
        log_df = outcomes_df.selectExpr(
            "*",
            f"{time.time_ns()} + {_WRITERS} * {_ROW_IN_TASK_SQL} + spark_partition_id() AS log_id",
            f"TIMESTAMP_NTZ '{attempt.started}' AS start_timestamp",
            f"TIMESTAMP_NTZ '{ended}' AS end_timestamp",
            f"{(ended - attempt.started).total_seconds():.6f} AS duration",
            f"if(error_message IS NULL, '{SUCCESS}', '{FAILED}') AS status",
            "if(error_message IS NULL, data_lines, NULL) AS row_count",
        )
        warehouse.append(LOG_DETAIL, log_df)


def _utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, independent of the session time zone."""
    return datetime.now(UTC).replace(tzinfo=None)
