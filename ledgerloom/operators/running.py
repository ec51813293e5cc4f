"""Running totals within groups of any size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    get_shuffle_partitions,
)
from ledgerloom.operators.staging import StagedFrame

Order = Sequence[Column | str]


def add_running_totals(
    df: DataFrame,
    group: str,
    order: Order,
    totals: Mapping[str, Column],
    hot_keys: Collection[object] | None = None,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each expression in `totals`.

    Regular groups use a plain window. That would sort a skewed group in a single task, so skewed
    groups are range-partitioned instead. Rows that tie in `order` are accumulated one at a time.
    Null keys form their own group, and null values count as zero.

    Args:
        hot_keys: The keys of the skewed groups, if already known.
    """
    group_key = F.col(group)
    if hot_keys is None:
        group_key = F.xxhash64(group)
        hot_keys = find_hot_keys(df.select(group_key.alias("group_hash")), "group_hash")
    df = df.withColumns(
        {name: F.coalesce(value, F.lit(0)) for name, value in totals.items()}
    )

    running_sums = {
        name: F.sum(name).over(_cumulative_window([group], order)) for name in totals
    }
    if not hot_keys:
        return df.withColumns(running_sums)
    is_hot = group_key.isin(*hot_keys)
    hot_totals = _sum_by_range_partition(df.filter(is_hot), group, order, list(totals))
    return df.filter(~is_hot).withColumns(running_sums).unionByName(hot_totals)


def _sum_by_range_partition(
    df: DataFrame, group: str, order: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals in parallel over evenly sized range partitions of (group, order).

    Only groups that cross a partition boundary need an offset: their total in earlier partitions.
    The input partition ID breaks ties, so even identical rows can be split across partitions.
    """
    # Range boundaries are sampled, so materialise the partitions before two plans read them.
    partitioned = StagedFrame(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(group, *order, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
    ).rows

    partition_sums = partitioned.groupBy(group, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_sums.select(
        F.col(group).alias("_carried_group"),
        F.col("_slice").alias("_carried_slice"),
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        *(
            F.sum(name)
            .over(preceding_window)
            .cast(partition_sums.schema[name].dataType)
            .alias(f"_carry_{name}")
            for name in sum_cols
        ),
    ).filter("_earlier_slices > 0")

    # At most one group crosses each boundary, so the partition count bounds the offset rows.
    joined = partitioned.join(
        broadcast_if_small(offsets, get_shuffle_partitions(df.sparkSession)),
        F.col(group).eqNullSafe(F.col("_carried_group"))
        & F.expr("_slice = _carried_slice"),
        "left",
    )
    running_window = _cumulative_window([group, "_slice"], order)
    return joined.withColumns(
        {
            name: F.sum(name).over(running_window)
            + F.coalesce(f"_carry_{name}", F.lit(0))
            for name in sum_cols
        }
    ).select(*df.columns)


def _cumulative_window(partition_cols: Sequence[str], order: Order) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
