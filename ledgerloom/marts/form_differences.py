"""Line-by-line comparison of two versions of Form 101."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.periods import PERIOD_COLUMNS
from ledgerloom.tables import FORM_AMOUNTS, FORM_LINE, FORM_MEASURES

_FORM_VERSIONS = ("old", "new")


def subtract_forms(old: DataFrame, new: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Compute `new` minus `old` for each amount, per period and line in either form.

    Missing lines count as 0. `presence` is `both` or `<name>_only`, using the forms' `names`.
    """

    def apply_sign(form: DataFrame, name: str, sign: str) -> DataFrame:
        amounts = (f"{sign}{amount} AS {amount}" for amount in FORM_AMOUNTS)
        return form.selectExpr(
            *PERIOD_COLUMNS, *FORM_LINE, f"'{name}_only' AS presence", *amounts
        )

    old_name, new_name = names
    return (
        apply_sign(new, new_name, "+")
        .unionByName(apply_sign(old, old_name, "-"))
        .groupBy(*PERIOD_COLUMNS, *FORM_LINE)
        .agg(
            F.expr(
                "if(min(presence) = max(presence), min(presence), 'both') AS presence"
            ),
            *(total(amount).alias(amount) for amount in FORM_AMOUNTS),
        )
    )


def find_changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the result of `subtract_forms`, excluding unchanged lines."""
    has_diff = " OR ".join(f"{amount} != 0" for amount in FORM_AMOUNTS)
    return subtract_forms(old, new, names=("old", "new")).filter(
        f"presence != 'both' OR {has_diff}"
    )


def find_restated_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `changed` lines with their before and after totals."""
    totals = (
        F.col(f"{version}.{measure}_total").alias(f"{measure}_{suffix}")
        for measure in FORM_MEASURES
        for version, suffix in (("old", "before"), ("new", "after"))
    )
    change = _classify_added_or_removed().otherwise("changed").alias("change")
    return _find_differing_lines(old, new).select(
        *PERIOD_COLUMNS, *FORM_LINE, change, *totals
    )


def diff_form_copy(stored: DataFrame, copy: DataFrame) -> DataFrame:
    """Diff the stored form against a copy that may contain duplicates or nulls.

    `change` is `added`, `removed`, `repeated` (multiple rows on either side) or `edited`. For
    edited lines, `changed_columns` lists the amounts that differ. Each `_diff` column is the
    copy's sum minus the stored sum.
    """
    has_duplicates = F.greatest("old_rows", "new_rows") > 1
    change = (
        _classify_added_or_removed()
        .when(has_duplicates, "repeated")
        .otherwise("edited")
    )
    changed_cols = (
        F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in FORM_AMOUNTS
    )
    return _find_differing_lines(stored, copy).select(
        *PERIOD_COLUMNS,
        *FORM_LINE,
        change.alias("change"),
        F.col("old_rows").alias("stored_rows"),
        F.col("new_rows").alias("copy_rows"),
        F.when(change == "edited", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        *(f"{amount}_diff" for amount in FORM_AMOUNTS),
    )


def _find_differing_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines containing a row whose occurrence count differs between versions.

    Each line has row counts (`old_rows`, `new_rows`), the amounts of one row per version (`old`,
    `new`) and a `_diff` column per amount.
    """
    amounts = F.struct(*FORM_AMOUNTS)
    is_new = F.col("is_new")
    signed = {a: F.when(is_new, F.col(a)).otherwise(-F.col(a)) for a in FORM_AMOUNTS}
    return (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .groupBy(*PERIOD_COLUMNS, *FORM_LINE, *FORM_AMOUNTS)
        .agg(
            F.count_if(~is_new).alias("in_old"),
            F.count_if(is_new).alias("in_new"),
            *(F.sum(value).alias(f"{amount}_diff") for amount, value in signed.items()),
        )
        .groupBy(*PERIOD_COLUMNS, *FORM_LINE)
        .agg(
            F.expr("bool_or(in_old != in_new) AS differs"),
            *(
                F.sum(f"in_{version}").alias(f"{version}_rows")
                for version in _FORM_VERSIONS
            ),
            *(
                F.max(F.when(F.col(f"in_{v}") > 0, amounts)).alias(v)
                for v in _FORM_VERSIONS
            ),
            *(
                total(f"{amount}_diff").alias(f"{amount}_diff")
                for amount in FORM_AMOUNTS
            ),
        )
        .filter("differs")
    )


def _classify_added_or_removed() -> Column:
    return F.when(F.col("old_rows") == 0, "added").when(
        F.col("new_rows") == 0, "removed"
    )
