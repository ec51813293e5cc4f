"""Skew handling for joins: hot key detection, salting and broadcasting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.ledgerloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
TASK_ROWS_SETTING = "spark.ledgerloom.minRowsPerTask"
DEFAULT_TASK_ROWS = 50_000
MAX_TASK_ROWS_SETTING = "spark.ledgerloom.maxRowsPerTask"
DEFAULT_MAX_TASK_ROWS = 2_500_000
SALT = "_salt"

_SAMPLED_ROWS_PER_BUCKET = 200
# The maximum number of values that Spark's frequent items sketch can track.
_SKETCH_CAPACITY = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for `row_count` rows, capped at the session's shuffle partitions."""
    return min(
        get_shuffle_partitions(spark), 1 + row_count // _min_rows_per_task(spark)
    )


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by `key` into tasks of bounded size, for a workload of about `row_count` rows.

    Spark sizes tasks by compressed bytes, a poor proxy for memory use, and never exceeds the
    session's shuffle partition count. Tasks are made smaller when cores would otherwise be idle.
    """
    spark = df.sparkSession
    required_tasks = row_count / int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    parallelism = min(spark.sparkContext.defaultParallelism, int(8 * required_tasks))
    return df.repartition(max(2, parallelism, math.ceil(required_tasks)), key)


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast threshold."""
    return row_count <= broadcast_rows(spark)


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df.sparkSession, row_count) else df


def broadcast_or_merge(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for generated rows, whose size Spark underestimates."""
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, row_count) else "merge"
    )


def find_hot_keys(
    df: DataFrame, key: str, row_count: int | None = None
) -> dict[int, int]:
    """Map each hot value of the integer column `key` to its number of salt buckets.

    A key is hot if it fills more than one bucket, which is half a shuffle partition. Counts are
    estimated from a sample whose size depends on the partition count, not the row count. Sampling
    error affects balance, never results. There are at most about two hot keys per partition.
    """
    row_count = df.count() if row_count is None else row_count
    bucket_size = _rows_per_salt_bucket(df.sparkSession, row_count)
    if row_count <= bucket_size:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / bucket_size)
    hot_keys = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.ceil(F.count(key) / (fraction * bucket_size)).alias("pieces"))
        .filter("pieces > 1")
    )
    return dict(hot_keys.collect())


def sketch_frequent_keys(spark: SparkSession, key: str) -> Column:
    """Return an aggregate mapping frequent keys to estimated counts, for `compute_salt_buckets`.

    Unlike `find_hot_keys`, it needs no row count, so it can share a scan with other aggregates.
    """
    top_k = min(2 * get_shuffle_partitions(spark), _SKETCH_CAPACITY)
    max_items_tracked = min(32 * top_k, _SKETCH_CAPACITY)
    return F.expr(
        f"map_from_entries(approx_top_k({key}, {top_k}, {max_items_tracked}))"
    )


def compute_salt_buckets(
    spark: SparkSession, key_counts: Mapping[int, int], row_count: int
) -> dict[int, int]:
    """Map each hot key to its number of salt buckets, like `find_hot_keys`, from known counts."""
    bucket_size = _rows_per_salt_bucket(spark, row_count)
    return {
        value: math.ceil(count / bucket_size)
        for value, count in key_counts.items()
        if count > bucket_size
    }


def _rows_per_salt_bucket(spark: SparkSession, row_count: int) -> float:
    return max(
        _min_rows_per_task(spark), row_count / (2 * get_shuffle_partitions(spark))
    )


def _min_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class Salting:
    """Splits each hot value of the integer column `key` into `pieces[value]` salt buckets."""

    key: str
    pieces: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> Salting:
        """Allocate salt buckets by key frequency, keeping replicas to a few per partition."""
        return cls(key, find_hot_keys(df, key))

    def scatter(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing `hash_cols` (default: all).

        The salt does not depend on row order, so it is stable across task retries. Including the
        input partition ID in the hash spreads out even identical rows.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *(hash_cols or df.columns))
        return df.withColumn(SALT, F.pmod(row_hash, self._piece_count()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        if not self.pieces:
            return F.lit(1)
        values = ", ".join(f"{value}L" for value in self.pieces)
        entries = ", ".join(
            f"{value}L, {count}" for value, count in self.pieces.items()
        )
        return F.expr(f"if({self.key} in ({values}), map({entries})[{self.key}], 1)")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    table_rows: int | None = None,
    also: Column | None = None,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    hot: dict[int, int] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to a `lookup` table with few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled with hot keys salted.

    Args:
        table_rows: An upper bound on the row count of `lookup`. If omitted, it is never broadcast.
        also: An additional join condition.
        how: `inner` or `left`.
        keys_from: A DataFrame with the same keys as `df` that is cheaper to scan for hot keys.
        hot: The result of `find_hot_keys` for the join key, if already known.
        spread_by: The columns hashed into the salt. Defaults to all, which prevents column pruning.
    """
    join_condition = F.col(key) == F.col("_table_key")
    if also is not None:
        join_condition &= also
    if table_rows is not None and fits_broadcast(df.sparkSession, table_rows):
        lookup = F.broadcast(lookup)
    else:
        key_source = df if keys_from is None else keys_from
        salting = Salting.measure(key_source, key) if hot is None else Salting(key, hot)
        df = salting.scatter(df, spread_by)
        lookup = salting.replicate(lookup).hint("merge")
        join_condition &= F.col(SALT) == F.col("_table_salt")
    lookup = lookup.withColumnsRenamed({key: "_table_key", SALT: "_table_salt"})
    return df.join(lookup, join_condition, how).drop("_table_key", "_table_salt", SALT)
