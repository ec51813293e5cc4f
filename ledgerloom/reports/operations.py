"""Operational reports on the warehouse audit log and delivery timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.bookkeeping import month_start
from ledgerloom.functions.timing import seconds_between
from ledgerloom.operators.running import add_running_totals
from ledgerloom.tables import FAILED, SUCCESS


def compute_run_statistics(log_df: DataFrame) -> DataFrame:
    """Aggregate attempts, outcomes and durations (end minus start timestamp) by table and day."""
    duration_seconds = seconds_between(F.col("start_timestamp"), F.col("end_timestamp"))
    run_date = F.col("start_timestamp").cast("date").alias("run_date")
    return log_df.groupBy("affected_table_name", run_date).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.isnull("end_timestamp")).alias("unfinished"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def find_failure_incidents(log_df: DataFrame) -> DataFrame:
    """Group each table's consecutive failures into incidents, with the recovery attempt if any."""
    is_success = F.col("status") == SUCCESS
    is_failure = F.col("status") == FAILED
    order_cols = ["start_timestamp", "log_id"]
    attempts_df = add_running_totals(
        log_df.filter(is_success | is_failure).drop("duration"),
        group="affected_table_name",
        order=order_cols,
        totals={"successes": is_success.cast("int")},
    )
    # An incident's failures and its recovery share the same count of prior successes.
    incident_id = F.col("successes") - is_success.cast("int")
    failure_sort_key = F.when(is_failure, F.struct(*order_cols))
    return (
        attempts_df.groupBy("affected_table_name", incident_id)
        .agg(
            F.min(failure_sort_key).alias("first"),
            F.count_if(is_failure).alias("failures"),
            F.max_by("error_message", failure_sort_key).alias("last_error"),
            F.max(F.when(is_success, F.struct("log_id", "end_timestamp"))).alias(
                "recovery"
            ),
        )
        .filter("failures > 0")
        .selectExpr(
            "first.log_id AS first_log_id",
            "affected_table_name",
            "first.start_timestamp AS started_at",
            "failures",
            "last_error",
            "recovery.log_id AS recovery_log_id",
            "recovery.end_timestamp AS recovered_at",
        )
    )


def compute_arrival_lag(postings_df: DataFrame) -> DataFrame:
    """Measure posting completeness by days after month end, to help schedule the month-end close.

    Returns the posting count and cumulative `complete_share` per month and `days_after_month`,
    which is derived from `received_on`. Postings received within the month count as day 0.
    """
    lag_days = F.greatest(F.datediff("received_on", F.last_day("oper_date")), F.lit(0))
    month_window = Window.partitionBy("month_start")
    cumulative_count = F.sum("postings").over(month_window.orderBy("days_after_month"))
    return (
        postings_df.groupBy(
            month_start("oper_date"), lag_days.alias("days_after_month")
        )
        .agg(F.count("*").alias("postings"))
        .withColumn(
            "complete_share", cumulative_count / F.sum("postings").over(month_window)
        )
    )
