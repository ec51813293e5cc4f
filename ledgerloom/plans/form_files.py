"""Export and import Form 101 as spreadsheet-compatible CSV with no loss of precision."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.delimited import BYTE_ORDER_MARK, QUOTE, SEPARATOR
from ledgerloom.operators.staging import create_scratch_folder
from ledgerloom.plans.loads import LoadCounts, load_delivery, validate_delivery
from ledgerloom.schema import Table
from ledgerloom.sources import filesystem
from ledgerloom.sources.deliveries import BundleDelivery, PathDelivery
from ledgerloom.sources.validation import conform_to_schema
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import FORM, FORM_COPY

_EXPORT_SORT_COLUMNS = (
    "from_date",
    "ledger_account",
    "to_date",
    "chapter",
    "characteristic",
)


def export_form(
    warehouse: Warehouse, folder: str, run_date: date | None = None, form: Table = FORM
) -> str:
    """Export all stored periods to one sorted CSV named after the run date and return its path.

    The file is `;`-delimited UTF-8 with a BOM and a header. A single partition is enough: the form
    has one row per period, ledger account and type, regardless of account and posting volume. A
    legacy `form` is exported under the same name for comparison with another warehouse's file.
    """
    spark = warehouse.spark
    output_path = f"{folder}/{FORM.name}_{run_date or date.today():%Y%m%d}.csv"
    first_column, *other_columns = FORM.columns
    # Cast to string so zero amounts keep eight decimal places instead of being written as 0E-8.
    export_df = (
        warehouse.read(form)
        .repartition(1)
        .sortWithinPartitions(*map(F.asc_nulls_last, _EXPORT_SORT_COLUMNS))
        .selectExpr(*(f"CAST({name} AS string)" for name in FORM.columns))
        .toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    )
    temp_dir = create_scratch_folder(spark, "export")
    export_df.write.csv(
        temp_dir,
        mode="append",
        sep=SEPARATOR,
        header=True,
        escape=QUOTE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    filesystem.copy_file(spark, f"{temp_dir}/part-*", output_path)
    filesystem.remove_temporary_folder(spark, temp_dir)
    return output_path


def read_form_file(spark: SparkSession, path: str, form: Table = FORM) -> DataFrame:
    """Read an exported file as typed rows, with `line_no` numbering its data lines from 1."""
    lines_df = PathDelivery(form, spark, path).lines().filter("position IS NOT NULL")
    line_no = F.row_number().over(Window.partitionBy("file_no").orderBy("position"))
    return conform_to_schema(lines_df, form).select(
        line_no.cast("bigint").alias("line_no"), *FORM.columns
    )


def import_form(warehouse: Warehouse, path: str) -> None:
    """Overwrite the copy table with an exported file. Raise if the file is missing or invalid."""
    load_delivery(
        warehouse, PathDelivery(FORM_COPY, warehouse.spark, path), strict=True
    )


def import_edited_forms(warehouse: Warehouse, files_df: DataFrame) -> LoadCounts:
    """Import a bundle of spreadsheet-edited files, parsing their null markers as null.

    Each valid file is a full refresh of the copy table, so only the last one is written. Invalid
    files are logged and skipped.
    """
    delivery = BundleDelivery(replace(FORM_COPY, null_words=True), files_df)
    with validate_delivery(warehouse, delivery) as validated:
        if validated.counts.files_loaded:
            is_last_file = F.col("file_no") == validated.last_file_no
            warehouse.overwrite(FORM_COPY, validated.lines.filter(is_last_file))
    return validated.counts
