"""Validation of delivered lines and files against the target table's schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.fields import get_violated_rule, parse_field, normalize_nulls
from ledgerloom.operators.skew import join_lookup
from ledgerloom.schema import Table

GOOD = "good"
# File rejection reasons, most severe first, mapped to the rules that trigger them.
REJECTION_RULES = {
    "hidden_file": ["hidden_file"],
    "no_header": ["no_header"],
    "bad_encoding": ["bad_encoding"],
    "bad_header": ["unknown_column", "repeated_column"],
    "long_line": ["long_line"],
    "bad_line": ["unreadable", "too_long", "required", "repeated_header"],
}
_LINE_RULES = ["long_line", "unreadable", "too_long", "required"]
NO_FAULT = "CAST(NULL AS struct<rule: string, column_name: string, raw_value: string>)"


def build_fault_sql(
    rule: str, column_name: str = "NULL", raw_value: str = "NULL"
) -> str:
    """Build SQL for a fault struct from SQL expressions for the violated rule and invalid field."""
    field_sql = f"string({column_name}) AS column_name, nullif(string({raw_value}), '') AS raw_value"
    return f"struct({rule} AS rule, {field_sql})"


def conform_to_schema(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the table's columns from strings to their declared types and validate every field.

    Adds `raw_<column>` (the original string), `rule_<column>` (the violated rule, if any) and
    `violations`, which lists the line's violated rules and is null if and only if the line is valid.
    Other columns pass through. Also supports streaming DataFrames.
    """
    for projection in _build_conform_projections(table):
        lines_df = lines_df.withColumns(projection)
    return lines_df.drop(*(f"_text_{name}" for name in table.columns))


def good_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid lines with typed columns, regardless of errors elsewhere in their files."""
    return (
        conform_to_schema(lines_df, table)
        .filter("violations IS NULL")
        .select(*lines_df.columns)
    )


def validate_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Apply `conform_to_schema` and set each well-formed line's `fault` to its first field error."""
    when_clauses = " ".join(
        f"WHEN rule_{name} IS NOT NULL THEN {build_fault_sql(f'rule_{name}', repr(name), f'raw_{name}')}"
        for name in table.columns
    )
    fault = F.expr(
        f"coalesce(fault, CASE WHEN position IS NULL THEN NULL {when_clauses} END)"
    )
    return conform_to_schema(lines_df, table).withColumn("fault", fault)


def aggregate_file_verdicts(validated_df: DataFrame, *file_columns: str) -> DataFrame:
    """Aggregate a delivery's validated lines into one row per file.

    Returns `file_no`, `file_name`, any extra `file_columns`, `data_lines`, `verdict` (`good` or the
    most severe applicable reason in `REJECTION_RULES`) and `bad_lines` (null for a malformed file,
    where field-level validation is meaningless).
    """
    rule = F.col("fault.rule")
    severity_rank = F.coalesce(
        *(
            F.when(rule.isin(rules), rank)
            for rank, rules in enumerate(REJECTION_RULES.values())
        )
    )
    verdict = F.coalesce(
        F.get(F.lit(list(REJECTION_RULES)), F.min(severity_rank)), F.lit(GOOD)
    )
    return validated_df.groupBy("file_no", "file_name", *file_columns).agg(
        F.count("position").alias("data_lines"),
        verdict.alias("verdict"),
        F.when(verdict.isin(GOOD, "bad_line"), F.count(rule)).alias("bad_lines"),
    )


def with_first_faults(
    files_df: DataFrame, validated_df: DataFrame, rejected_count: int
) -> DataFrame:
    """Add each rejected file's first fault and `error_message` to `aggregate_file_verdicts` output.

    The fault columns are `rule`, `column_name`, `raw_value` and `data_line`. `data_line` is the
    1-based index among the file's data lines, or null for a header or file-level fault.
    """
    lines_df = validated_df.select(
        "position", "fault", F.xxhash64("file_no", "file_name").alias("file")
    )
    first_faults_df = (
        lines_df.filter("fault IS NOT NULL")
        .groupBy("file")
        .agg(F.expr("min(struct(position, fault)) AS first"))
    )
    fault_details_df = (
        join_lookup(
            lines_df.drop("fault"), first_faults_df, "file", table_rows=rejected_count
        )
        .filter("position <= first.position OR position IS NULL")
        .select("file", "position", "first.fault")
        .groupBy("file", "fault")
        .agg(
            F.when(F.col("fault.rule").isin(_LINE_RULES), F.count("position")).alias(
                "data_line"
            )
        )
        .select("file", "fault.*", "data_line")
    )
    message_sql = """concat_ws(' ', verdict || ': first fault', rule, 'in line ' || data_line,
        'at column ' || column_name, 'with the value "' || raw_value || '"')"""
    return (
        files_df.withColumn("file", F.xxhash64("file_no", "file_name"))
        .join(fault_details_df, "file", "left")
        .withColumn(
            "error_message", F.when(F.col("verdict") != GOOD, F.expr(message_sql))
        )
        .drop("file")
    )


@cache
def _build_conform_projections(table: Table) -> list[dict[str, Column]]:
    """Build sequential projections so that each field is parsed only once. Cached per table."""
    text_exprs, parse_exprs, rule_exprs = {}, {}, {}
    for field in table.fields:
        column = F.col(field.name)
        text = F.col(f"_text_{field.name}")
        text_exprs[f"raw_{field.name}"] = column
        text_exprs[f"_text_{field.name}"] = (
            normalize_nulls(column) if table.null_words else column
        )
        parse_exprs[field.name] = parse_field(text, field, table.date_layout)
        rule_exprs[f"rule_{field.name}"] = get_violated_rule(text, column, field)
    violations_sql = ", ".join(
        f"concat('{name}: ', rule_{name})" for name in table.columns
    )
    return [
        text_exprs,
        parse_exprs,
        rule_exprs,
        {"violations": F.expr(f"nullif(concat_ws(', ', {violations_sql}), '')")},
    ]
