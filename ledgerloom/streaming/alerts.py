"""Streaming alerts on postings and audit log records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.controls.reversals import (
    MIRROR_COLUMN_MAP,
    mirror_columns_unless,
    filter_reversible_postings,
)
from ledgerloom.functions.bookkeeping import month_start
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.upsert import upsert_rows
from ledgerloom.periods import collect_distinct_days, get_month_starts
from ledgerloom.schema import BIGINT, DATE, TEXT, TIMESTAMP, Field, Table
from ledgerloom.streaming.runner import (
    BATCH_ID,
    MONTH_START,
    StreamRunner,
    with_batch_id,
)
from ledgerloom.tables import FAILED, POSTINGS

# Deduplicated reversal candidates, each stored under the micro-batch in which it first arrived.
SEEN_POSTINGS = Table(
    "dm",
    "dm_reversal_candidates",
    (*POSTINGS.fields, MONTH_START, BATCH_ID),
    partitions=(MONTH_START.name, BATCH_ID.name),
)
REVERSAL_ALERTS = Table(
    "dm",
    "dm_reversal_alerts",
    (*POSTINGS.fields, Field("reversal_date", DATE), BATCH_ID),
    partitions=(BATCH_ID.name,),
)
FAILURE_WINDOWS = Table(
    "logs",
    "failure_windows",
    (
        Field("window_start", TIMESTAMP),
        Field("affected_table_name", TEXT),
        Field("attempts", BIGINT),
        Field("failures", BIGINT),
        Field("last_failed_log_id", BIGINT),
    ),
    key=("window_start", "affected_table_name"),
)


def alert_on_reversals(
    runner: StreamRunner, postings: DataFrame, days: int = 7
) -> StreamingQuery:
    """Append an alert when a posting is reversed 1 to `days` days later, in either arrival order.

    Each pair is reported only by the micro-batch that first completes it, so duplicates and replays
    produce no extra alerts. Only history within `days` days of the batch's dates is read.
    """
    warehouse = runner.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = collect_distinct_days(batch_df, "oper_date")
        window_days = {
            day + timedelta(days=offset)
            for day in batch_days
            for offset in range(-days, days + 1)
        }

        def read_candidates() -> DataFrame:
            month_filter = F.col(MONTH_START.name).isin(get_month_starts(window_days))
            return warehouse.read(SEEN_POSTINGS).filter(
                month_filter & F.col("oper_date").isin(window_days)
            )

        history_df = read_candidates().filter(F.col("batch_id") < batch_id)
        new_df = batch_df.distinct().join(history_df, POSTINGS.columns, "left_anti")
        new_df = with_batch_id(new_df.select("*", month_start("oper_date")), batch_id)
        warehouse.replace_partitions(SEEN_POSTINGS, new_df)
        warehouse.replace_partitions(
            REVERSAL_ALERTS, _find_new_reversal_pairs(read_candidates(), batch_id, days)
        )

    return runner.start(
        REVERSAL_ALERTS.name, filter_reversible_postings(postings), process_batch
    )


def _find_new_reversal_pairs(
    candidates_df: DataFrame, batch_id: int, days: int
) -> DataFrame:
    """Return the reversal pairs completed by this micro-batch.

    Candidates are deduplicated, so each matches at most one mirror posting per day.
    """
    mirrors_df = candidates_df.selectExpr(
        *(f"{opposite} AS {name}" for name, opposite in MIRROR_COLUMN_MAP.items()),
        "oper_date AS mirror_date",
        "batch_id AS mirror_batch_id",
    )
    is_original = F.expr("oper_date < mirror_date")
    # A pair within one batch matches in both directions; keep only the original posting's match.
    return (
        candidates_df.filter(F.col("batch_id") == batch_id)
        .join(mirrors_df, list(MIRROR_COLUMN_MAP))
        .filter(F.abs(F.datediff("mirror_date", "oper_date")).between(1, days))
        .filter(is_original | (F.col("mirror_batch_id") < batch_id))
        .select(
            F.least("oper_date", "mirror_date").alias("oper_date"),
            *mirror_columns_unless(is_original),
            F.greatest("oper_date", "mirror_date").alias("reversal_date"),
            "batch_id",
        )
    )


def alert_on_load_failures(
    runner: StreamRunner, log: DataFrame, min_failures: int = 2
) -> StreamingQuery:
    """Report repeated load failures per table over 1-hour windows sliding every 15 minutes.

    Windows never expire, so late data still updates them. Streaming state grows by up to 96 small
    rows per table per day, regardless of the number of attempts.
    """
    is_failure = F.col("status") == FAILED
    windows_df = (
        log.groupBy(
            F.window("start_timestamp", "1 hour", "15 minutes"), "affected_table_name"
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure).alias("failures"),
            F.max(F.when(is_failure, F.col("log_id"))).alias("last_failed_log_id"),
        )
        .filter(F.col("failures") >= min_failures)
        .withColumn("window_start", F.col("window.start"))
        .select(*FAILURE_WINDOWS.columns)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with StagedFrame(batch_df) as updates:
            if updates.count:
                merge_fn = partial(upsert_rows, key=FAILURE_WINDOWS.key)
                runner.warehouse.merge(FAILURE_WINDOWS, updates.rows, merge_fn)

    return runner.start(FAILURE_WINDOWS.name, windows_df, process_batch)
