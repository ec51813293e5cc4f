"""Consecutive row numbering within groups that may be too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import get_shuffle_partitions


def with_group_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str
) -> DataFrame:
    """Add `index_col`, a consecutive zero-based row index within each group.

    Groups are bucketed by the hash of `order_col`, which should be unique within a group. Each
    bucket is numbered independently and offset by the row count of the preceding buckets. Indices
    therefore depend on the data and the number of shuffle partitions, not on input order.

    `df` is read twice and `group_col` must not contain nulls.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(order_col), F.lit(num_buckets))
    )
    offset_window = Window.partitionBy(group_col).orderBy("_bucket")
    bucket_offsets = (
        bucketed.groupBy(group_col, "_bucket")
        .count()
        .select(
            group_col,
            "_bucket",
            (F.sum("count").over(offset_window) - F.col("count")).alias("_first"),
        )
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, "_bucket").orderBy(order_col)
    )
    return (
        bucketed.join(bucket_offsets.hint("merge"), [group_col, "_bucket"])
        .withColumn(index_col, F.col("_first") + row_in_bucket - 1)
        .drop("_bucket", "_first")
    )
