"""Size-balanced sharding that keeps groups together, using longest processing time first (LPT).

Groups are assigned, largest first, to the least loaded shard (Graham, 1969). The algorithm is
sequential, but groups of equal size are interchangeable. The driver therefore runs the heap over a
size histogram to decide how many groups of each size a shard gets, and the executors assign the
individual groups.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import as_struct
from ledgerloom.llm.numbering import with_group_index
from ledgerloom.llm.workers import create_local_dataframe
from ledgerloom.operators.skew import broadcast_or_merge, join_lookup
from ledgerloom.operators.staging import StagedFrame

# Sizes are bucketed by this many leading bits. Sizes below 4,096 stay exact, larger ones are
# accurate to 0.05%, and the histogram has at most about 100,000 entries for any input.
_SIZE_BITS = 12


def assign_shards(
    df: DataFrame, shard_count: int, *, group: Column, size: Column, key: Column
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Shard sizes differ by at most the size of the largest group. Load ties go to the lowest shard
    number, and groups of equal size are assigned in hash order. To support arbitrarily large
    groups, sizes are partially aggregated before the shuffle and rows are numbered in chunks.

    Args:
        group: Grouping key, compared as a string. Rows with the same value share a shard, and
            nulls form their own group.
        size: The row's contribution to its shard's size. Null and negative sizes count as 0.
        key: Identifies a row within its group. Duplicate rows each get their own slot.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    # A hash collision is harmless: the two groups just share a shard.
    hashed_rows = StagedFrame(
        df.select(
            as_struct(df, "shard", "slot").alias("row"),
            F.xxhash64(group.cast("string")).alias("group_hash"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(key, group).alias("row_hash"),
        )
    ).rows
    dropped_bits = f"greatest(length(bin(size)) - {_SIZE_BITS}, 0)"
    size_class = F.expr(f"shiftleft(shiftright(size, {dropped_bits}), {dropped_bits})")
    group_sizes = hashed_rows.groupBy("group_hash").agg(F.sum("size").alias("size"))
    groups = StagedFrame(group_sizes.withColumn("size_class", size_class)).rows
    histogram = groups.groupBy("size_class").agg(
        F.expr("sum(size) DIV count(*)"), F.count("*")
    )

    shard_ranges = list(_allocate_shard_ranges(histogram.collect(), shard_count))
    shard_ranges_df = create_local_dataframe(
        df.sparkSession,
        shard_ranges,
        "size_class long, first_rank long, last_rank long, shard int",
    )
    shard_lookup = (
        with_group_index(groups, "size_class", "group_hash", "rank")
        .join(broadcast_or_merge(shard_ranges_df, len(shard_ranges)), "size_class")
        .filter("rank BETWEEN first_rank AND last_rank")
        .select("group_hash", "shard")
    )
    assigned = StagedFrame(
        join_lookup(hashed_rows, shard_lookup, "group_hash").select(
            "row", "row_hash", "shard"
        )
    )
    return with_group_index(assigned.rows, "shard", "row_hash", "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by `shard` and sorted by `slot`."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _allocate_shard_ranges(
    histogram: Iterable[tuple[int, int, int]], shard_count: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each shard's range of group ranks, given the mean size and count per size class."""
    heap = [(0, shard) for shard in range(shard_count)]
    for size_class, mean_size, group_count in sorted(histogram, reverse=True):
        first_rank = 0
        for shard, assigned_count in _assign_to_least_loaded(
            heap, max(mean_size, 1), group_count
        ).items():
            yield size_class, first_rank, first_rank + assigned_count - 1, shard
            first_rank += assigned_count


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], group_size: int, group_count: int
) -> Counter[int]:
    """Greedily assign groups to the least loaded shard, in time independent of `group_count`.

    Each shard is guaranteed the groups that fit below the target load, which is the load reached
    if groups could be split fractionally. After that bulk step, fewer groups than shards remain.
    """
    assigned_counts: Counter[int] = Counter()
    if group_count > len(heap):
        cumulative_loads = accumulate(sorted(load for load, _ in heap))
        target_load = min(
            (total + group_size * group_count) // n
            for n, total in enumerate(cumulative_loads, start=1)
        )
        assigned_counts += Counter(
            {shard: (target_load - load) // group_size for load, shard in heap}
        )
        heap[:] = sorted(
            (load + group_size * assigned_counts[shard], shard) for load, shard in heap
        )
    for _ in range(group_count - assigned_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        assigned_counts[shard] += 1
    return assigned_counts
