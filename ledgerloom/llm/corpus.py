"""Helpers for selecting, identifying and removing corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.staging import StagedFrame


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def cast_id_to_long(column: str = "doc_id") -> Column:
    return F.col(column).cast("long").alias(column)


def row_key(documents_df: DataFrame) -> Column:
    """Build a document key that handles null and duplicate IDs. Sorts by ID, nulls last."""
    return F.struct(
        documents_df["doc_id"].isNull().alias("unnamed"),
        documents_df["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents_df["text"]).alias("text_hash"),
    )


def without(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `keys_df`.

    The keys are counted and, if few enough, broadcast so the anti join does not shuffle the text.
    """
    staged_keys = StagedFrame(keys_df.select("key").distinct())
    excluded_df = broadcast_if_small(staged_keys.rows, staged_keys.count)
    return documents_df.join(
        excluded_df, row_key(documents_df) == excluded_df["key"], "left_anti"
    )


def as_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all but `excluded_cols` into a struct to avoid collisions with temporary columns."""
    included_cols = df.drop(*excluded_cols).columns
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in included_cols))


def split_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
