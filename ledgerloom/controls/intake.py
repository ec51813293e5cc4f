"""Dry-run checks that apply the loader's validation rules to a delivery without writing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import Table
from ledgerloom.sources.deliveries import BundleDelivery, ExtractDelivery
from ledgerloom.sources.validation import (
    conform_to_schema,
    aggregate_file_verdicts,
    validate_lines,
)


def inspect_files(delivery: BundleDelivery) -> DataFrame:
    """Report each file's encoding, byte-order mark, line counts and any rejection reason."""
    file_verdicts = aggregate_file_verdicts(
        validate_lines(delivery.lines(), delivery.table), "encoding", "has_bom"
    )
    return file_verdicts.select(
        "file_no",
        F.lit(delivery.table.name).alias("target_table"),
        "encoding",
        "has_bom",
        "data_lines",
        "verdict",
        "bad_lines",
    )


def find_field_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Return one row per invalid field, with its `column_name`, `raw_value` and violated `rule`.

    Columns of `lines` outside the table schema, such as the line number, are passed through.
    """
    field_structs = ", ".join(
        f"named_struct('column_name', '{name}', 'raw_value', raw_{name}, 'rule', rule_{name})"
        for name in table.columns
    )
    passthrough_columns = [name for name in lines.columns if name not in table.columns]
    return (
        conform_to_schema(lines, table)
        .selectExpr(
            *passthrough_columns,
            f"inline(if(violations IS NULL, NULL, array({field_structs})))",
        )
        .filter("rule IS NOT NULL")
    )


def preview_upsert(delivery: ExtractDelivery, target_df: DataFrame) -> DataFrame:
    """Preview the upsert action for each key in an extract: `insert`, `update` or `unchanged`.

    `lines` counts the key's lines in accepted files, and `line_no` identifies the last one, which
    is kept after deduplication. `changed_columns` lists the columns an update would change.
    """
    table = delivery.table
    lines = conform_to_schema(delivery.rows, table)
    rejected_files = (
        lines.filter("violations IS NOT NULL").select("file_name").distinct()
    )
    latest_records = (
        lines.join(rejected_files, "file_name", "left_anti")
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("lines"),
            F.max("line_no").alias("line_no"),
            F.max_by(F.struct(*table.value_columns), "line_no").alias("new"),
        )
    )
    existing_records = target_df.select(
        *table.key, F.struct(*table.value_columns).alias("old")
    )
    diff_exprs = ", ".join(
        f"if(new.{c} <=> old.{c}, NULL, '{c}')" for c in table.value_columns
    )
    return latest_records.join(existing_records, list(table.key), "left").selectExpr(
        *table.key,
        "lines",
        "line_no",
        "if(old IS NULL, 'insert', if(old = new, 'unchanged', 'update')) AS action",
        f"if(old != new, concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
    )
