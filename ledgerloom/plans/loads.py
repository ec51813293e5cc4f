"""Load deliveries into their target tables.

Each file is fully validated before it is written, and any validation error rejects the whole file.
Keyed tables are upserted; tables without a key get a full refresh. Every file gets an audit row.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.upsert import get_latest_per_key, upsert_columns, upsert_rows
from ledgerloom.plans.audit import Attempt, audit_attempt
from ledgerloom.plans.parallel import run_independently
from ledgerloom.schema import Table
from ledgerloom.sources import filesystem
from ledgerloom.sources.deliveries import BundleDelivery, Delivery, PathDelivery
from ledgerloom.sources.validation import (
    GOOD,
    aggregate_file_verdicts,
    validate_lines,
    with_first_faults,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import DETAIL_TABLES


class RejectedFileError(ValueError):
    """Raised when a file is rejected and cannot be loaded."""


@dataclass(frozen=True)
class LoadCounts:
    """Load metrics. `lines_loaded` counts accepted data lines, including duplicate keys."""

    files_loaded: int
    files_refused: int
    lines_loaded: int


@dataclass(frozen=True)
class ValidatedDelivery:
    """A validated delivery: the typed `lines` of its accepted files and its audit log entry.

    `last_file_no` is the highest `file_no` among accepted files, including those with no data.
    """

    table: Table
    lines: DataFrame
    counts: LoadCounts
    last_file_no: int | None
    attempt: Attempt


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, strict: bool = False
) -> LoadCounts:
    """Load a delivery's valid files. If `strict`, raise on any invalid file and load nothing."""
    with validate_delivery(warehouse, delivery, strict) as validated:
        store(warehouse, validated)
    return validated.counts


@contextmanager
def validate_delivery(
    warehouse: Warehouse, delivery: Delivery, strict: bool = False
) -> Iterator[ValidatedDelivery]:
    """Validate a delivery, yield the result, and log each file's outcome on exit.

    The text is parsed once and staged. Validation results are partially aggregated within tasks,
    so even a large file stays distributed across the cluster.
    """
    table = delivery.table
    with ExitStack() as stack, audit_attempt(warehouse, table.full_name) as attempt:
        validated_df = validate_lines(delivery.lines(), table).select(
            "file_no",
            "file_name",
            "position",
            "fault",
            *table.columns,
            *(f"has_{name}" for name in table.value_columns),
        )
        staged_lines = stack.enter_context(StagedFrame(validated_df))
        is_valid = F.col("verdict") == GOOD
        staged_files = stack.enter_context(
            StagedFrame(
                aggregate_file_verdicts(staged_lines.rows),
                refused=F.count_if(~is_valid),
                lines=F.sum(F.when(is_valid, F.col("data_lines"))),
                last_good=F.max(F.when(is_valid, F.col("file_no"))),
            )
        )
        if rejected_count := staged_files.metrics["refused"]:
            attempt.files = with_first_faults(
                staged_files.rows, staged_lines.rows, rejected_count
            )
        else:
            attempt.files = staged_files.rows.withColumn("error_message", F.lit(None))
        if strict and rejected_count:
            (error,) = attempt.files.selectExpr(
                "min(file_name || ': ' || error_message)"
            ).first()
            raise RejectedFileError(error)
        counts = LoadCounts(
            staged_files.count - rejected_count,
            rejected_count,
            staged_files.metrics["lines"] or 0,
        )
        accepted_df = _filter_accepted_lines(
            staged_lines.rows, staged_files.rows.filter(~is_valid), rejected_count
        )
        yield ValidatedDelivery(
            table, accepted_df, counts, staged_files.metrics["last_good"], attempt
        )


def find_rejected_files(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Log and return the files a load would reject, with error details from `with_first_faults`."""
    with audit_attempt(warehouse, delivery.table.full_name) as attempt:
        validated_df = validate_lines(delivery.lines(), delivery.table)
        with (
            StagedFrame(
                validated_df.select("file_no", "file_name", "position", "fault")
            ) as staged_lines,
            StagedFrame(
                aggregate_file_verdicts(staged_lines.rows).filter(
                    F.col("verdict") != GOOD
                )
            ) as rejected,
        ):
            attempt.files = StagedFrame(
                with_first_faults(rejected.rows, staged_lines.rows, rejected.count)
            ).rows
    return attempt.files


def store(warehouse: Warehouse, validated: ValidatedDelivery) -> None:
    """Write a validated delivery. No-op if it has no valid files, even for a full-refresh table."""
    table = validated.table
    if not validated.counts.files_loaded:
        return
    if table.full_refresh:
        warehouse.overwrite(table, validated.lines)
    else:
        warehouse.merge(table, validated.lines, partial(upsert_lines, table))


def upsert_lines(table: Table, stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert `lines` into `stored` in order. Each line updates only the columns in its file."""
    if all(field.required for field in table.fields):
        latest_df = get_latest_per_key(
            lines.select("position", *table.columns), table.key, "position"
        )
        return upsert_rows(stored, latest_df, table.key)
    presence_flags = {name: F.col(f"has_{name}") for name in table.value_columns}
    return upsert_columns(stored, lines, table.key, "position", presence_flags)


def load_detail_layer(
    warehouse: Warehouse, deliveries: Sequence[Delivery], strict: bool = False
) -> DataFrame:
    """Load the six detail tables in parallel, applying each table's deliveries in the given order.

    Returns each table's `LoadCounts` with its `rows_before` and `rows_after`. Rejected files are
    counted, and raise only if `strict`. An error in one table is raised after the others finish.
    """

    def load_table(table: Table) -> dict[str, object]:
        rows_before = warehouse.read(table).count()
        table_deliveries = [
            delivery for delivery in deliveries if delivery.table == table
        ]
        load_counts = [
            load_delivery(warehouse, delivery, strict) for delivery in table_deliveries
        ]
        return {
            "table_name": table.full_name,
            "files_loaded": sum(counts.files_loaded for counts in load_counts),
            "files_refused": sum(counts.files_refused for counts in load_counts),
            "lines_loaded": sum(counts.lines_loaded for counts in load_counts),
            "rows_before": rows_before,
            "rows_after": warehouse.read(table).count(),
        }

    table_metrics = run_independently(warehouse.spark, load_table, DETAIL_TABLES)
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(table_metrics))


def get_landing_deliveries(
    spark: SparkSession, folder: str, tables: Iterable[Table] = DETAIL_TABLES
) -> list[Delivery]:
    """Return one delivery per table: landing subfolder `<name>` if it exists, else `<name>.csv`."""

    def resolve_path(table: Table) -> str:
        base_path = f"{folder}/{table.name}"
        return (
            base_path if filesystem.is_folder(spark, base_path) else f"{base_path}.csv"
        )

    return [PathDelivery(table, spark, resolve_path(table)) for table in tables]


def load_file_by_file(
    warehouse: Warehouse, bundle_df: DataFrame, tables: Iterable[Table]
) -> dict[int, RejectedFileError]:
    """Load each file in a bundle as a separate attempt with its own audit timestamps.

    Returns rejection errors keyed by `file_no`. Each file triggers several Spark jobs, so this
    suits a few reference data files; use `load_delivery` for bulk loads.
    """
    allowed_tables = {table.name: table for table in tables}
    errors = {}

    def load_file(table_name: str, file_no: int) -> None:
        if table_name not in allowed_tables:
            with audit_attempt(warehouse, f"ds.{table_name}", file_no):
                raise RejectedFileError(f"this sender may not load {table_name}")
        file_df = bundle_df.filter(F.col("file_no") == file_no)
        load_delivery(
            warehouse, BundleDelivery(allowed_tables[table_name], file_df), strict=True
        )

    def load_table(table_name: str) -> None:
        file_numbers = (
            bundle_df.filter(F.col("target_table") == table_name)
            .select("file_no")
            .collect()
        )
        for (file_no,) in sorted(file_numbers):
            try:
                load_file(table_name, file_no)
            except RejectedFileError as error:
                errors[file_no] = error

    table_names = [
        table_name
        for (table_name,) in bundle_df.select("target_table").distinct().collect()
    ]
    run_independently(warehouse.spark, load_table, table_names)
    return errors


def _filter_accepted_lines(
    lines: DataFrame, rejected_df: DataFrame, rejected_count: int
) -> DataFrame:
    lines = lines.filter("position IS NOT NULL")
    if not rejected_count:
        return lines
    rejected_df = rejected_df.selectExpr(
        "file_no AS refused_no", "file_name AS refused_name"
    )
    join_condition = F.expr("file_no <=> refused_no AND file_name = refused_name")
    return lines.join(
        broadcast_if_small(rejected_df, rejected_count), join_condition, "left_anti"
    )
