"""Bloom filter for pruning non-matching rows before a shuffle join.

The filter is built from the join keys as a table of 64-bit words that is always small enough to
broadcast. Too many keys for its size raise the false positive rate but never cause false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_rows

_KEYS_PER_WORD = 8


def add_bloom_filter_flag(
    df: DataFrame, probe_cols: list[str], keys: DataFrame, max_keys: int, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is false only if none of the integer `probe_cols` is in `keys`.

    Args:
        keys: A single integer column, which may contain duplicates.
        max_keys: An upper bound on the number of keys, used to size the filter.
    """
    num_words = min(1 + max_keys // _KEYS_PER_WORD, broadcast_rows(df.sparkSession))
    if num_words < 1:
        return df.withColumn(flag_col, F.lit(True))
    word_index, mask = _hash_to_word_and_mask(keys.columns[0], num_words)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_set"))
    )
    df = df.withColumn(flag_col, F.lit(False))
    for column in probe_cols:
        word_index, mask = _hash_to_word_and_mask(column, num_words)
        df = (
            df.join(bloom_filter, word_index == F.col("_word"), "left")
            .withColumn(
                flag_col,
                F.col(flag_col) | F.col("_set").bitwiseAND(mask).eqNullSafe(mask),
            )
            .drop("_word", "_set")
        )
    return df


def _hash_to_word_and_mask(key: str, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask, derived from separate parts of one hash."""
    hash_sql = f"xxhash64(bigint({key}))"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return F.expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}"), F.expr(mask_sql)
